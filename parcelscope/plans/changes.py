"""Queries that apply the order change feed in batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.measures import null_as_false, cast_money_to_double
from parcelscope.functions.times import timestamp_ntz_literal
from parcelscope.jobs import upkeep
from parcelscope.marts.changes import build_status_history
from parcelscope.sources.schemas import ORDERS
from parcelscope.sources.scratch import create_scratch_folder
from parcelscope.sources.tables import read_tables

# Export time of the orders table. The change feed and the reviews include later records.
SNAPSHOT_TIME = datetime(2023, 1, 1)


def orders_upsert(
    spark: SparkSession, data_dir: str, snapshot_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Upsert the change feed in two batches, before and since the snapshot, and return the stored orders."""
    tables = read_tables(spark, data_dir)
    orders = upkeep.get_monthly_table(spark, create_scratch_folder(spark, "orders"))
    upkeep.load_orders(orders, tables.orders)
    since_snapshot = F.col("updated_at") >= timestamp_ntz_literal(snapshot_time)
    for batch_filter in (~since_snapshot, since_snapshot):
        upkeep.upsert_orders(orders, tables.updates.where(batch_filter))
    return orders.read().select(*ORDERS.columns, "update_id", "updated_at")


def order_mart_incremental(
    spark: SparkSession, data_dir: str, snapshot_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the mart as of the snapshot, then refresh it incrementally with the change feed and later reviews."""
    tables = read_tables(spark, data_dir)
    since_snapshot = null_as_false(
        F.col("review_answer_timestamp") >= timestamp_ntz_literal(snapshot_time)
    )
    mart = upkeep.get_monthly_table(spark, create_scratch_folder(spark, "mart"))
    upkeep.load_mart(
        mart, tables.replace(reviews=tables.reviews.where(~since_snapshot))
    )
    upkeep.refresh_mart(
        mart, tables, tables.updates, tables.reviews.where(since_snapshot)
    )
    return cast_money_to_double(mart.read()).select(
        "order_id",
        "purchase_month",
        "order_status",
        "customer_state",
        "seller_state",
        "primary_category",
        "total_gmv",
        "payment_value",
        "review_score",
        "review_count",
        "delivery_days",
        "delay_days",
        "delivered_flag",
        "late_flag",
        "low_review_flag",
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time intervals that each order spent in each status."""
    return build_status_history(read_tables(spark, data_dir).updates)
