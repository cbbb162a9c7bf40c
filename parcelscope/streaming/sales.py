"""Jobs on the order, item and payment streams. They reuse the transformations of the batch reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.measures import safe_divide
from parcelscope.marts.items import build_item_facts
from parcelscope.reports.dashboard import payment_totals
from parcelscope.reports.delivery import daily_deliveries
from parcelscope.sources.stored import StoredTable
from parcelscope.sources.tables import Tables
from parcelscope.streaming.job import (
    StreamJob,
    build_append_sink,
    build_foreach_batch_sink,
    build_overwrite_sink,
    table_location,
)


def delivery_counts(orders: DataFrame, customers: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks deliveries, late deliveries and average delivery time per day and customer state.

    Each batch's totals are added to the stored totals. A streaming aggregate would disable adaptive query
    execution, and with it the skew join handling for hot customer keys.
    """
    group_keys = ["delivery_date", "customer_state"]
    schema = daily_deliveries(orders, customers).schema
    totals_table = StoredTable(
        orders.sparkSession, table_location(folder), schema=schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sums = (
            F.sum(name).alias(name) for name in schema.names if name not in group_keys
        )
        totals_table.overwrite(
            totals_table.read()
            .union(daily_deliveries(batch_df, customers))
            .groupBy(group_keys)
            .agg(*sums),
            batch_id,
        )

    def read_result() -> DataFrame:
        avg_delivery_days = safe_divide("delivery_days", "timed_deliveries").alias(
            "avg_delivery_days"
        )
        return totals_table.read().select(
            *group_keys, "deliveries", "late_deliveries", avg_delivery_days
        )

    return build_foreach_batch_sink(orders, folder, process_batch, read_result)


def running_payment_totals(payments: DataFrame, folder: str) -> StreamJob:
    """Build a job that aggregates transactions, value and instalments per payment type."""
    return build_overwrite_sink(payment_totals(payments), folder)


def enriched_items(
    items: DataFrame,
    tables: Tables,
    folder: str,
    hot_keys: Mapping[str, Sequence[str]] | None = None,
) -> StreamJob:
    """Build a job that enriches sold items with category and seller state. See ``build_item_facts`` for ``hot_keys``."""
    return build_append_sink(
        build_item_facts(tables.replace(items=items), hot_keys), folder
    )
