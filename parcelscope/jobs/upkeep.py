"""Incremental maintenance of the orders table and order mart, both partitioned by purchase month.

Updates affect recent orders, so each batch rewrites a few partitions and leaves older ones untouched.
Batches are idempotent and can be applied in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.marts.changes import to_versioned_orders, newest_versions
from parcelscope.marts.orders import order_mart
from parcelscope.marts.sampling import filter_related_tables
from parcelscope.operators.joins import prefilter_by_keys
from parcelscope.sources.scratch import checkpoint, materialize_to_parquet
from parcelscope.sources.stored import Partition, StoredTable
from parcelscope.sources.tables import Tables


def get_monthly_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(spark, location, partition_by="purchase_month")


def load_orders(target_table: StoredTable, orders_df: DataFrame) -> None:
    """Write the initial orders snapshot that the change feed is applied to."""
    target_table.overwrite(to_versioned_orders(orders_df))


def upsert_orders(
    target_table: StoredTable, updates_df: DataFrame, batch_id: int | None = None
) -> list[Partition]:
    """Upsert orders, keeping the latest version of each, and return the rewritten partitions."""
    return target_table.upsert(
        checkpoint(newest_versions(to_versioned_orders(updates_df))),
        ["order_id"],
        newest_versions,
        batch_id,
    )


def load_mart(target_table: StoredTable, source_tables: Tables) -> None:
    """Write the full order mart, including each row's source order version."""
    target_table.overwrite(
        order_mart(
            source_tables.replace(orders=to_versioned_orders(source_tables.orders))
        )
    )


def refresh_mart(
    target_table: StoredTable,
    source_tables: Tables,
    updates_df: DataFrame,
    new_reviews_df: DataFrame,
) -> list[Partition]:
    """Rebuild the mart rows for orders with updates or new reviews, and return the rewritten partitions.

    ``source_tables.reviews`` must already include the new reviews. Affected orders are recomputed from their
    source rows rather than patched, so a late-arriving order also picks up related rows that arrived before it.
    """
    versioned_updates_df = to_versioned_orders(updates_df)
    affected_ids_df = materialize_to_parquet(
        updates_df.select("order_id")
        .union(new_reviews_df.select("order_id"))
        .distinct()
    )
    existing_df = prefilter_by_keys(
        target_table.read().select(versioned_updates_df.columns),
        affected_ids_df,
        "order_id",
    ).join(affected_ids_df, "order_id", "left_semi")
    latest_df = newest_versions(existing_df.unionByName(versioned_updates_df))
    return target_table.upsert(
        checkpoint(order_mart(filter_related_tables(source_tables, latest_df))),
        ["order_id"],
    )
