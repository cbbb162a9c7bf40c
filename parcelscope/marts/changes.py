"""Process the order change feed. Each row is a full post-update record and may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.measures import null_as_zero
from parcelscope.functions.orders import PURCHASE_COL
from parcelscope.functions.times import days_between, month_of
from parcelscope.operators.ordering import (
    RANGE_PARTITION_COLUMN,
    join_boundary_groups,
    assign_range_partitions,
)
from parcelscope.sources.schemas import ORDERS, UPDATES

# Sort key for the versions of an order: greater values are newer.
VERSION_COLUMNS = ("updated_at", "update_id")
FIRST_SEEN_COL = "first_seen_at"


def to_versioned_orders(orders: DataFrame) -> DataFrame:
    """Convert change feed or snapshot rows to the stored order schema. Any update supersedes a snapshot."""
    missing_cols = [name for name in VERSION_COLUMNS if name not in orders.columns]
    return orders.withColumns(
        {name: F.lit(None).cast(UPDATES.types[name]) for name in missing_cols}
    ).select(
        *ORDERS.columns,
        "update_id",
        "updated_at",
        F.col("updated_at").alias(FIRST_SEEN_COL),
        month_of(PURCHASE_COL).alias("purchase_month"),
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order, regardless of input ordering or duplicates."""
    value_cols = [
        name
        for name in versions.columns
        if name not in ("order_id", FIRST_SEEN_COL, *VERSION_COLUMNS)
    ]
    return (
        versions.groupBy("order_id")
        .agg(
            F.max(F.struct(*VERSION_COLUMNS, *value_cols)).alias("newest"),
            F.min(FIRST_SEEN_COL).alias(FIRST_SEEN_COL),
        )
        .select("order_id", FIRST_SEEN_COL, "newest.*")
        .select(versions.columns)
    )


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per contiguous period an order spent in one status.

    The feed is range-partitioned to spread heavily updated orders across tasks. Runs of the same
    status are detected within each partition and then merged across partition boundaries.
    """
    deduplicated = updates.select(
        "order_id", *VERSION_COLUMNS, "order_status"
    ).distinct()
    runs = _status_runs_per_slice(
        assign_range_partitions(deduplicated, ["order_id", *VERSION_COLUMNS])
    )
    runs = join_boundary_groups(runs, _resolve_slice_boundaries(runs), ["order_id"])

    ends_in_partition = F.col("valid_to").isNotNull()
    valid_to = F.coalesce("valid_to", "next_from")
    return runs.where((F.col("run") > 1) | ~F.col("continues").eqNullSafe(True)).select(
        "order_id",
        (F.col("run") + null_as_zero("period_offset")).cast("int").alias("period_no"),
        "order_status",
        "valid_from",
        valid_to.alias("valid_to"),
        days_between("valid_from", valid_to).alias("days"),
        (
            F.col("updates")
            + F.when(ends_in_partition, 0).otherwise(null_as_zero("updates_beyond"))
        ).alias("updates"),
    )


def _status_runs_per_slice(updates: DataFrame) -> DataFrame:
    window = Window.partitionBy("order_id", RANGE_PARTITION_COLUMN).orderBy(
        *VERSION_COLUMNS
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = updates.withColumns(
        {
            "place": F.row_number().over(window),
            "places": F.count("*").over(unbounded_window),
            "previous": F.lag("order_status").over(window),
        }
    )
    return numbered.where(
        (F.col("place") == 1) | ~F.col("order_status").eqNullSafe(F.col("previous"))
    ).select(
        "order_id",
        RANGE_PARTITION_COLUMN,
        "order_status",
        F.row_number().over(window).alias("run"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(window).alias("valid_to"),
        (
            F.coalesce(F.lead("place").over(window), F.col("places") + 1)
            - F.col("place")
        ).alias("updates"),
    )


def _resolve_slice_boundaries(runs: DataFrame) -> DataFrame:
    """For each order and partition, find whether the first run continues a period and where the last period ends."""
    is_first = F.col("run") == 1
    is_last = F.col("valid_to").isNull()
    partitions = runs.groupBy("order_id", RANGE_PARTITION_COLUMN).agg(
        F.count("*").alias("runs"),
        F.sum("updates").alias("updates"),
        F.max(
            F.when(
                is_first, F.struct("order_status", "valid_from", "valid_to", "updates")
            )
        ).alias("first"),
        F.max(F.when(is_last, F.col("order_status"))).alias("last_status"),
    )
    window = Window.partitionBy("order_id").orderBy(RANGE_PARTITION_COLUMN)
    follows_same_status = F.col("first.order_status").eqNullSafe(
        F.lag("last_status").over(window)
    )
    partitions = partitions.withColumns(
        {
            "continues": (F.row_number().over(window) > 1) & follows_same_status,
            "updates_so_far": F.sum("updates").over(window),
        }
    )

    def make_period_start(offset: Column, timestamp: Column) -> Column:
        return F.struct(offset.alias("place"), timestamp.alias("time"))

    updates_before = F.col("updates_so_far") - F.col("updates")
    first_new_period = F.when(
        ~F.col("continues"),
        make_period_start(updates_before, F.col("first.valid_from")),
    ).when(
        F.col("runs") > 1,
        make_period_start(
            updates_before + F.col("first.updates"), F.col("first.valid_to")
        ),
    )
    following_window = (
        Window.partitionBy("order_id")
        .orderBy(F.desc(RANGE_PARTITION_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_period = F.min(first_new_period).over(following_window)
    cumulative_periods = F.sum(F.col("runs") - F.col("continues").cast("int")).over(
        window
    )
    return partitions.select(
        "order_id",
        RANGE_PARTITION_COLUMN,
        "continues",
        (cumulative_periods - F.col("runs")).alias("period_offset"),
        next_period["time"].alias("next_from"),
        (
            F.coalesce(
                next_period["place"], F.max("updates_so_far").over(following_window)
            )
            - F.col("updates_so_far")
        ).alias("updates_beyond"),
    )
