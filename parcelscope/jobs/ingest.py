"""Ingestion jobs that write valid records to a clean table and quarantine invalid ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.reports.audits import with_rule_violations
from parcelscope.sources.scratch import checkpoint
from parcelscope.sources.stored import StoredTable
from parcelscope.sources.uploads import parse_uploads


@dataclass(frozen=True)
class IngestTables:
    """A table of valid records and its quarantine table."""

    clean: StoredTable
    quarantine: StoredTable

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> IngestTables:
        return cls(
            StoredTable(spark, f"{location}/clean"),
            StoredTable(spark, f"{location}/quarantine"),
        )


def ingest_uploads(
    uploads_df: DataFrame, table_name: str, targets: IngestTables
) -> None:
    """Append the records from one table's uploaded files, skipping files that were already ingested.

    The clean table is written last, so any file that appears in it has been fully processed. An
    interrupted run is safe to retry.
    """
    records_df = checkpoint(
        parse_uploads(filter_new_rows(targets.clean, uploads_df, "file_id"), table_name)
    )
    is_invalid = F.col("problem").isNotNull()
    targets.quarantine.append(
        filter_new_rows(targets.quarantine, records_df.where(is_invalid), "file_id")
    )
    targets.clean.append(records_df.where(~is_invalid).drop("problem"))


def filter_new_rows(table: StoredTable, df: DataFrame, key_col: str) -> DataFrame:
    """Return the rows whose ``key_col`` value is not already in the table."""
    if not table.exists():
        return df
    return df.join(table.read().select(key_col).distinct(), key_col, "left_anti")


def validate_timelines(orders_df: DataFrame, targets: IngestTables) -> None:
    """Overwrite the clean table with valid orders, and the quarantine with invalid orders and their violations."""
    validated_df = with_rule_violations(orders_df)
    is_valid = F.size("broken_rules") == 0
    targets.quarantine.overwrite(validated_df.where(~is_valid))
    targets.clean.overwrite(validated_df.where(is_valid).drop("broken_rules"))
