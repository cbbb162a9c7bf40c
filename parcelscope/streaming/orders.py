"""Jobs on the order change feed. Streaming state holds each order's latest version, so no batch scans for it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.orders import (
    DELIVERY_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_COL,
    is_delivered,
    is_late,
    is_open,
)
from parcelscope.functions.times import days_between
from parcelscope.marts.changes import FIRST_SEEN_COL, VERSION_COLUMNS
from parcelscope.marts.orders import ColumnGroup, combine_rollups, with_measures
from parcelscope.reports.dashboard import monthly_report_from_totals, monthly_totals
from parcelscope.sources.stored import StoredTable
from parcelscope.sources.tables import Tables
from parcelscope.streaming.current import (
    DAY,
    daily_table,
    day_of,
    collect_known_days,
    merge_batch,
    build_change_sink,
)
from parcelscope.streaming.job import StreamJob, table_location
from parcelscope.streaming.replay import single_batch_stream

ORDER_VALUES = ("item_revenue", "freight_revenue", "review_score")


def _get_latest_orders(
    versions_df: DataFrame, timestamp_col: str, *aggregates: Column
) -> DataFrame:
    """Return each order's latest version, with ``DAY`` derived from ``timestamp_col``. Null update times rank as oldest."""
    latest_version = F.max(
        F.struct(
            *VERSION_COLUMNS,
            "order_status",
            PURCHASE_COL,
            DELIVERY_COL,
            ESTIMATED_DELIVERY_COL,
        )
    ).alias("newest")
    aggregated_df = versions_df.groupBy("order_id").agg(
        latest_version, collect_known_days(timestamp_col), *aggregates
    )
    return (
        aggregated_df.select("*", "newest.*")
        .drop("newest")
        .withColumn(DAY, day_of(timestamp_col))
    )


def order_state(updates: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains each order's current status and late delivery flag."""
    latest_df = _get_latest_orders(
        updates, PURCHASE_COL, F.min("updated_at").alias(FIRST_SEEN_COL)
    )
    orders_table = daily_table(latest_df, table_location(folder))

    def read_result() -> DataFrame:
        late_flag = is_late().alias("late_flag")
        return orders_table.read().select(
            "order_id",
            "update_id",
            "updated_at",
            "order_status",
            DELIVERY_COL,
            ESTIMATED_DELIVERY_COL,
            late_flag,
            FIRST_SEEN_COL,
        )

    return build_change_sink(
        latest_df, folder, partial(merge_batch, orders_table), read_result
    )


def overdue_orders(updates: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks open orders past their estimated delivery, as of the ``updated_at`` high-water mark.

    Only open orders are stored, partitioned by due date. A batch refreshes the overdue partitions that it changed
    and those that the high-water mark advanced through. The mark is written last, so retrying a batch is idempotent.
    """
    latest_df = _get_latest_orders(updates, ESTIMATED_DELIVERY_COL)
    open_table = daily_table(latest_df, f"{folder}/open")
    overdue_table = daily_table(latest_df, table_location(folder))
    high_water_mark = StoredTable(
        updates.sparkSession,
        f"{folder}/clock",
        schema=updates.select("updated_at").schema,
    )

    def get_max_updated_at(df: DataFrame) -> str | None:
        return df.agg(F.max("updated_at").cast("string")).first()[0]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_days = merge_batch(open_table, batch_df, batch_id, keep=is_open())
        previous_max = get_max_updated_at(high_water_mark.read())
        current_max = get_max_updated_at(
            high_water_mark.read().union(batch_df.select("updated_at"))
        )
        elapsed_days = [
            day
            for day in open_table.partitions()
            if day and previous_max and previous_max[: len(day)] <= day <= current_max
        ]
        affected_days = {*changed_days, *elapsed_days}
        as_of = F.lit(current_max).cast("timestamp_ntz")
        overdue_table.overwrite(
            open_table.read(affected_days).where(F.col(ESTIMATED_DELIVERY_COL) < as_of),
            partitions=affected_days,
        )
        high_water_mark.overwrite(
            batch_df.sparkSession.range(1).select(as_of.alias("updated_at"))
        )

    def read_result() -> DataFrame:
        as_of = F.lit(get_max_updated_at(high_water_mark.read())).cast("timestamp_ntz")
        return overdue_table.read().select(
            "order_id",
            "order_status",
            ESTIMATED_DELIVERY_COL,
            days_between(ESTIMATED_DELIVERY_COL, as_of).alias("overdue_days"),
            days_between("updated_at", as_of).alias("silent_days"),
        )

    return build_change_sink(latest_df, folder, process_batch, read_result)


def monthly_report(updates: DataFrame, tables: Tables, folder: str) -> StreamJob:
    """Build a job that maintains the dashboard's monthly report from the ``tables.orders`` snapshot and the change feed.

    The first batch seeds the state with the snapshot and each order's revenue and review score. After each batch,
    totals for the affected days are recomputed from their current orders and rolled up by month. This retracts
    a changed order's previous contribution and prevents errors from accumulating.
    """
    spark = updates.sparkSession
    order_values_df = combine_rollups(
        tables, ColumnGroup.BASKET | ColumnGroup.REVIEWS
    ).select("order_id", *ORDER_VALUES)
    snapshot_stream = single_batch_stream(
        tables.orders.join(order_values_df, "order_id", "full"), f"{folder}/start"
    )
    versions_df = updates.unionByName(snapshot_stream, allowMissingColumns=True)
    latest_df = _get_latest_orders(
        versions_df, PURCHASE_COL, *(F.max(name).alias(name) for name in ORDER_VALUES)
    )
    orders_table = daily_table(latest_df, f"{folder}/orders")

    def compute_daily_totals(days: list[str]) -> DataFrame:
        return monthly_totals(with_measures(orders_table.read(days)), DAY)

    totals_table = StoredTable(
        spark, f"{folder}/totals", schema=compute_daily_totals([]).schema
    )
    report_table = StoredTable(
        spark,
        table_location(folder),
        schema=monthly_report_from_totals(totals_table.read()).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_days = merge_batch(
            orders_table,
            batch_df,
            batch_id,
            keep=is_delivered() & F.col(DAY).isNotNull(),
        )
        totals_table.overwrite(
            totals_table.read()
            .where(~F.col(DAY).isin(changed_days))
            .unionByName(compute_daily_totals(changed_days))
            .coalesce(1)
        )
        report_table.overwrite(monthly_report_from_totals(totals_table.read()))

    return build_change_sink(
        latest_df,
        folder,
        process_batch,
        lambda: report_table.read().orderBy("purchase_month"),
    )
