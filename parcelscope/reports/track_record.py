"""Point-in-time seller risk features, computed as of each purchase to avoid data leakage.

Purchases, deliveries and reviews are unioned into one timeline per seller, and running totals are taken at
each purchase. This avoids a self-join on orders and distributes a large seller's timeline across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.measures import (
    null_as_false,
    null_as_zero,
    safe_divide,
    total,
)
from parcelscope.functions.orders import DELIVERY_COL, PURCHASE_COL
from parcelscope.marts.items import order_sellers
from parcelscope.marts.rollups import aggregate_per_order
from parcelscope.operators.joins import lookup, union_by_name
from parcelscope.operators.ordering import running_totals
from parcelscope.sources.scratch import checkpoint

# If an order has at most this many reviews, they are always replicated to each of its sellers' timelines.
MAX_REPLICATED_REVIEWS = 32

REVIEW_AMOUNTS = ("reviews", "points")
AMOUNTS = ("deliveries", "late", *REVIEW_AMOUNTS)
# Correction columns, added to the running totals at each purchase.
CORRECTIONS = {name: f"{name}_correction" for name in AMOUNTS}


def seller_track_record(
    mart: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    max_replicated: int = MAX_REPLICATED_REVIEWS,
) -> DataFrame:
    """For each order and seller, aggregate deliveries and reviews of the seller's other orders before the purchase."""
    orders = mart.select(
        "order_id", PURCHASE_COL, DELIVERY_COL, "delivered_flag", "late_flag"
    )
    sales = checkpoint(lookup(order_sellers(items), orders, ["order_id"], "inner"))
    purchases = sales.select(
        "seller_id", F.col(PURCHASE_COL).alias("time"), "order_id"
    ).dropna()
    deliveries = sales.where(
        F.col("delivered_flag") & F.col(DELIVERY_COL).isNotNull()
    ).withColumns(
        {
            "time": F.col(DELIVERY_COL),
            "deliveries": F.lit(1),
            "late": F.col("late_flag").cast("int"),
        }
    )
    scores = reviews.select(
        "order_id", F.col("review_answer_timestamp").alias("time"), "review_score"
    ).dropna()
    review_events = aggregate_per_order(
        scores, "time", reviews=F.count("*"), points=F.sum("review_score")
    )

    parts, fanout_sales = [purchases], sales
    skewed_orders = checkpoint(
        aggregate_per_order(scores, reviews=F.count("*")).where(
            F.col("reviews") > max_replicated
        )
    )
    if not skewed_orders.isEmpty():
        skewed_pairs = checkpoint(
            _sellers_with_fewer_orders_than_reviews(sales, skewed_orders)
        )
        fanout_sales = sales.join(skewed_pairs, ["order_id", "seller_id"], "left_anti")
        parts.append(_review_corrections(purchases, skewed_pairs, review_events))
    parts.append(
        _to_timeline_rows(
            union_by_name(
                [deliveries, lookup(fanout_sales, review_events, ["order_id"], "inner")]
            )
        )
    )

    sums = (total(name).alias(name) for name in (*AMOUNTS, *CORRECTIONS.values()))
    totals = _totals_at_purchases(
        union_by_name(parts).groupBy(purchases.columns).agg(*sums), "seller_id", AMOUNTS
    )
    prior_totals = {
        name: F.col(f"{name}_before") + F.col(CORRECTIONS[name]) for name in AMOUNTS
    }
    return totals.select(
        "order_id",
        "seller_id",
        prior_totals["deliveries"].alias("prior_deliveries"),
        prior_totals["late"].alias("prior_late"),
        prior_totals["reviews"].alias("prior_reviews"),
        safe_divide(prior_totals["points"], prior_totals["reviews"]).alias(
            "prior_avg_review"
        ),
    )


def _totals_at_purchases(
    timelines: DataFrame, group_key: str, value_cols: tuple[str, ...]
) -> DataFrame:
    """Return the running totals at each purchase.

    Only purchases have an order ID, so they sort before other events with the same timestamp.
    """
    totals = running_totals(
        timelines,
        [group_key],
        ["time", F.asc_nulls_last("order_id"), "seller_id"],
        value_cols,
    )
    return totals.where(F.col("order_id").isNotNull())


def _to_timeline_rows(events: DataFrame) -> DataFrame:
    """Convert events to timeline rows.

    An event that predates its own order's purchase also emits a correction that subtracts it from that purchase.
    """
    predates_order = null_as_false(F.col("time") < F.col(PURCHASE_COL))
    is_correction = F.col("corrects")
    return events.withColumn(
        "corrects", F.explode(F.array_distinct(F.array(F.lit(False), predates_order)))
    ).select(
        "seller_id",
        F.when(is_correction, F.col(PURCHASE_COL))
        .otherwise(F.col("time"))
        .alias("time"),
        F.when(is_correction, F.col("order_id")).alias("order_id"),
        *(F.when(~is_correction, F.col(name)).alias(name) for name in AMOUNTS),
        *(
            F.when(is_correction, -F.col(name)).alias(CORRECTIONS[name])
            for name in AMOUNTS
        ),
    )


def _sellers_with_fewer_orders_than_reviews(
    sales: DataFrame, skewed_orders: DataFrame
) -> DataFrame:
    """Return order-seller pairs where replicating the seller's purchases is cheaper than replicating the reviews.

    Without this, an order with many sellers and many reviews would fan out to their Cartesian product.
    """
    order_counts = sales.groupBy("seller_id").agg(F.count("*").alias("orders"))
    pairs = lookup(
        lookup(sales, skewed_orders, ["order_id"], "inner"),
        order_counts,
        ["seller_id"],
        "inner",
    )
    return pairs.where(F.col("orders") < F.col("reviews")).select(
        "order_id", "seller_id"
    )


def _review_corrections(
    purchases: DataFrame, skewed_pairs: DataFrame, review_events: DataFrame
) -> DataFrame:
    """Compute review corrections for purchases from sellers in ``skewed_pairs``, using a timeline per skewed order."""
    source_orders = skewed_pairs.withColumnRenamed("order_id", "source")
    as_of_rows = lookup(purchases, source_orders, ["seller_id"], "inner").where(
        F.col("source") != F.col("order_id")
    )
    events = lookup(
        review_events,
        skewed_pairs.select("order_id").distinct(),
        ["order_id"],
        "left_semi",
    )
    events = events.withColumnRenamed("order_id", "source")
    timelines = union_by_name([as_of_rows, events]).withColumns(
        {name: null_as_zero(name) for name in REVIEW_AMOUNTS}
    )
    return _totals_at_purchases(timelines, "source", REVIEW_AMOUNTS).select(
        *purchases.columns,
        *(F.col(f"{name}_before").alias(CORRECTIONS[name]) for name in REVIEW_AMOUNTS),
    )
