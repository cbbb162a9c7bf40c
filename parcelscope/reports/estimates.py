"""Low-cost approximations of the expensive reports, built from bounded-size sketches and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import orders as rules
from parcelscope.functions.times import month_of
from parcelscope.marts.rollups import review_rollup
from parcelscope.operators.joins import lookup, combine_summaries
from parcelscope.sources.tables import Tables

# 2**14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5_000
PERCENTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# A product is a heavy hitter if it accounts for at least 1 / HEAVY_HITTER_DENOMINATOR of items in low-review orders.
HEAVY_HITTER_DENOMINATOR = 1_000
ALL_PERIODS = "all"


def _hll_sketch(id_col: str, only: Column | None = None) -> Column:
    """Build a HyperLogLog sketch of ``id_col``. IDs are hashed first because the sketch ignores empty strings."""
    condition = (
        F.col(id_col).isNotNull() if only is None else F.col(id_col).isNotNull() & only
    )
    return F.hll_sketch_agg(F.when(condition, F.xxhash64(id_col)), SKETCH_BITS)


def headline_estimates(tables: Tables) -> DataFrame:
    """Estimate distinct counts and median delivery time with one scan per table and no row-level shuffle."""
    return combine_summaries(
        tables.orders.where(rules.is_delivered()).agg(
            F.count("*").alias("delivered_orders"),
            F.percentile_approx(rules.delivery_days(), 0.5, RANK_ACCURACY).alias(
                "median_delivery_days"
            ),
        ),
        tables.customers.agg(
            F.hll_sketch_estimate(_hll_sketch("customer_unique_id")).alias("customers")
        ),
        tables.items.agg(
            F.hll_sketch_estimate(_hll_sketch("product_id")).alias("products_sold"),
            F.hll_sketch_estimate(_hll_sketch("seller_id")).alias("active_sellers"),
        ),
    ).select(
        "delivered_orders",
        "customers",
        "products_sold",
        "active_sellers",
        "median_delivery_days",
    )


def delivery_percentiles(mart: DataFrame) -> DataFrame:
    """Estimate delivery time percentiles per customer state, for each month and across all months."""
    periods = F.array(month_of(rules.PURCHASE_COL), F.lit(ALL_PERIODS))
    estimates = F.percentile_approx(
        "delivery_days", list(PERCENTILES.values()), RANK_ACCURACY
    )
    return (
        mart.where(F.col("delivered_flag") & F.col("delivery_days").isNotNull())
        .withColumn("purchase_month", F.explode(periods))
        .groupBy("purchase_month", "customer_state")
        .agg(
            F.count("*").alias("orders"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def monthly_reach_sketches(mart: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches per category and month of customers with any delivery and with a late delivery."""
    return (
        mart.where("delivered_flag")
        .dropna(subset=["primary_category", "purchase_month", "customer_unique_id"])
        .groupBy("primary_category", "purchase_month")
        .agg(
            F.count("*").alias("orders"),
            _hll_sketch("customer_unique_id").alias("people"),
            _hll_sketch("customer_unique_id", only=F.col("late_flag")).alias(
                "late_people"
            ),
        )
    )


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct customers per category by merging the monthly sketches."""
    periods = F.array(
        "purchase_month",
        F.substring_index("purchase_month", "-", 1),
        F.lit(ALL_PERIODS),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("primary_category", "period")
        .agg(
            F.sum("orders").alias("orders"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("people", "late_people")
            ),
        )
    )


def frequent_low_review_products(
    items: DataFrame, reviews: DataFrame, denominator: int = HEAVY_HITTER_DENOMINATOR
) -> DataFrame:
    """Return products that account for at least ``1 / denominator`` of the items in low-review orders.

    Counts are exact because counting is cheaper than the preceding join. At most ``denominator`` products
    can meet the threshold, so a top-k with one extra row for the grand total includes all of them.
    """
    low_review_orders = (
        review_rollup(reviews).where(rules.is_low_review()).select("order_id")
    )
    top_products = (
        lookup(
            items.where(F.col("product_id").isNotNull()),
            low_review_orders,
            ["order_id"],
            "left_semi",
        )
        .rollup("product_id")
        .agg(F.count("*").alias("estimated_items"))
        .orderBy(F.desc("estimated_items"))
        .limit(denominator + 1)
        .withColumn("total_items", F.max("estimated_items").over(Window.partitionBy()))
    )
    return top_products.where(
        F.col("product_id").isNotNull()
        & (F.col("estimated_items") * denominator >= F.col("total_items"))
    )
