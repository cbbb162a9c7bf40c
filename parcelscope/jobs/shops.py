"""Ingest the CSV folders uploaded by shops and build an order mart for each upload."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.jobs.ingest import filter_new_rows
from parcelscope.marts.items import CATEGORY, LOCAL_CATEGORY_COL
from parcelscope.marts.orders import MART_COLUMNS, order_mart
from parcelscope.operators.concurrency import run_concurrently
from parcelscope.operators.joins import union_by_name
from parcelscope.sources.schemas import CORE_TABLES
from parcelscope.sources.scratch import materialize_to_parquet
from parcelscope.sources.stored import StoredTable
from parcelscope.sources.tables import Tables
from parcelscope.sources.uploads import validate_upload_folders, parse_upload_records

UNIQUE_KEYS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
    "sellers": "seller_id",
    "translation": LOCAL_CATEGORY_COL,
}
ID_COLUMNS = ("order_id", "customer_id", "product_id", "seller_id")


@dataclass(frozen=True)
class ShopTables:
    """The job's output tables: rejected uploads, valid records per source table, quarantined records and the mart."""

    rejected: StoredTable
    records: dict[str, StoredTable]
    quarantine: StoredTable
    mart: StoredTable

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> ShopTables:
        def get_table(name: str) -> StoredTable:
            return StoredTable(spark, f"{location}/{name}")

        return cls(
            get_table("rejected"),
            {name: get_table(name) for name in CORE_TABLES},
            get_table("quarantine"),
            get_table("mart"),
        )


def load_shop_uploads(uploads_df: DataFrame, targets: ShopTables) -> None:
    """Validate each upload folder, load the complete ones, and append their orders to the mart.

    Each table skips uploads it already contains and the mart is written last, so an interrupted run
    is safe to retry.
    """
    spark = uploads_df.sparkSession
    validation_df = materialize_to_parquet(
        filter_new_rows(targets.mart, validate_upload_folders(uploads_df), "drop_id")
    )
    accepted_df = uploads_df.join(
        validation_df.where("drop_ok").select("drop_id").distinct(),
        "drop_id",
        "left_semi",
    )
    records_by_table = run_concurrently(
        spark,
        CORE_TABLES,
        lambda name: materialize_to_parquet(_validate_records(accepted_df, name)),
    )

    is_valid = F.col("problem").isNull()
    valid_by_table = {
        name: df.where(is_valid).select("drop_id", *CORE_TABLES[name].required)
        for name, df in records_by_table.items()
    }
    invalid_dfs = (
        df.where(~is_valid).withColumn("table_name", F.lit(name))
        for name, df in records_by_table.items()
    )
    pending_appends = {
        targets.records[name]: df for name, df in valid_by_table.items()
    } | {
        targets.rejected: validation_df.where(~F.col("drop_ok")).drop("drop_ok"),
        targets.quarantine: union_by_name(invalid_dfs),
    }
    run_concurrently(
        spark,
        pending_appends,
        lambda table: table.append(
            filter_new_rows(table, pending_appends[table], "drop_id")
        ),
    )
    targets.mart.append(build_mart_by_upload(valid_by_table))


def build_mart_by_upload(records_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Build all uploads' order marts in one pass. Join keys are prefixed with ``drop_id`` to keep uploads isolated."""
    prefix = F.concat(F.col("drop_id").cast("string"), F.lit(":"))
    translated_df = records_by_table["products"].join(
        records_by_table["translation"], ["drop_id", LOCAL_CATEGORY_COL], "left"
    )
    tables = dict(records_by_table) | {
        "products": translated_df.withColumn(
            LOCAL_CATEGORY_COL, F.coalesce(CATEGORY, LOCAL_CATEGORY_COL)
        ).drop(CATEGORY),
        "translation": records_by_table["translation"].limit(0),
    }

    def add_id_prefix(table_name: str) -> DataFrame:
        df = tables[table_name].withColumns(
            {
                name: F.concat(prefix, name)
                for name in ID_COLUMNS
                if name in tables[table_name].columns
            }
        )
        return df if table_name == "orders" else df.drop("drop_id")

    def strip_id_prefix(col_name: str) -> Column:
        return (
            F.substr(col_name, F.length(prefix) + 1).alias(col_name)
            if col_name in ID_COLUMNS
            else F.col(col_name)
        )

    return order_mart(Tables(add_id_prefix)).select(
        "drop_id", *map(strip_id_prefix, MART_COLUMNS)
    )


def _validate_records(uploads_df: DataFrame, table_name: str) -> DataFrame:
    """Parse required columns and flag null or duplicate keys. The first parseable record per upload and key is valid."""
    records_df = parse_upload_records(
        uploads_df, table_name, CORE_TABLES[table_name].required
    )
    if table_name not in UNIQUE_KEYS:
        return records_df
    key_col = F.col(UNIQUE_KEYS[table_name])
    row_number = F.row_number().over(
        Window.partitionBy("drop_id", key_col, "problem").orderBy(
            "file_id", "record_no"
        )
    )
    validation_error = F.coalesce(
        "problem",
        F.when(key_col.isNull(), "null_key").when(row_number > 1, "repeated_key"),
    )
    return records_df.withColumn("problem", validation_error)
