"""Analyze factors associated with low reviews. The first four reports use the hypothesis mart.

Orders with an unknown route or unknown sellers fall into the baseline segment of each comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import orders as rules
from parcelscope.functions.measures import null_as_false, safe_divide, total
from parcelscope.operators.joins import union_by_name
from parcelscope.operators.ordering import equal_frequency_bin, running_totals

MIN_CATEGORY_ORDERS = 100
TOP_LOW_REVIEW_CATEGORIES = 20
FREIGHT_BANDS = 5
STRATA = ("purchase_month", "customer_state", "primary_category")

# Maps each comparison metric to the hypothesis mart column it averages.
MEANS = {
    "low_review_rate": "low_review",
    "delay_rate": "late",
    "avg_review_score": "review_score",
    "avg_delivery_days": "delivery_days",
    "avg_freight": "freight",
}


def _compare_segments(orders: DataFrame, segment: Column, *metrics: str) -> DataFrame:
    reviewed_orders = orders.where(
        (F.col("delivered") == 1) & F.col("review_score").isNotNull()
    )
    avg_exprs = (F.avg(MEANS[name]).alias(name) for name in metrics)
    return reviewed_orders.groupBy(segment).agg(
        F.count("*").alias("orders"), *avg_exprs
    )


def late_vs_on_time(orders: DataFrame) -> DataFrame:
    """Compare late orders with all others, sorted by low review rate descending."""
    segment = (
        F.when(F.col("late") == 1, "late_delivery")
        .otherwise("on_time_or_early")
        .alias("segment")
    )
    segment_stats = _compare_segments(
        orders, segment, "low_review_rate", "avg_review_score", "avg_delivery_days"
    )
    return segment_stats.orderBy(F.desc("low_review_rate"), "segment")


def cross_state_vs_same_state(orders: DataFrame) -> DataFrame:
    """Compare cross-state orders with same-state orders."""
    route = (
        F.when(F.col("cross_state") == 1, "cross_state")
        .otherwise("same_state")
        .alias("route_type")
    )
    return _compare_segments(
        orders,
        route,
        "avg_delivery_days",
        "avg_freight",
        "delay_rate",
        "low_review_rate",
    )


def category_pain(
    orders: DataFrame,
    min_orders: int = MIN_CATEGORY_ORDERS,
    limit: int = TOP_LOW_REVIEW_CATEGORIES,
) -> DataFrame:
    """Return the top categories by low review count, among those with at least ``min_orders`` reviewed orders."""
    category_stats = _compare_segments(
        orders,
        F.col("primary_category"),
        "low_review_rate",
        "delay_rate",
        "avg_freight",
        "avg_delivery_days",
    )
    low_review_count = F.rint(F.col("low_review_rate") * F.col("orders"))
    return (
        category_stats.where(F.col("orders") >= min_orders)
        .orderBy(low_review_count.desc(), F.asc_nulls_last("primary_category"))
        .limit(limit)
    )


def multi_vs_single_seller(orders: DataFrame) -> DataFrame:
    """Compare multi-seller orders with single-seller orders."""
    segment = F.when(F.col("sellers_count") > 1, "multi_seller").otherwise(
        "single_seller"
    )
    return _compare_segments(
        orders,
        segment.alias("seller_complexity"),
        "low_review_rate",
        "delay_rate",
        "avg_delivery_days",
    )


def combine_hypothesis_results(orders: DataFrame) -> DataFrame:
    """Union the four comparisons into one table, filling missing metrics with nulls."""
    results = {
        "late_vs_on_time": late_vs_on_time(orders),
        "route_friction": cross_state_vs_same_state(orders),
        "category_pain": category_pain(orders),
        "seller_complexity": multi_vs_single_seller(orders),
    }
    return union_by_name(
        df.withColumnRenamed(df.columns[0], "segment").withColumn(
            "hypothesis", F.lit(name)
        )
        for name, df in results.items()
    ).select("hypothesis", "segment", "orders", *MEANS)


def review_risk_profile(basic_mart: DataFrame) -> DataFrame:
    """Compare average metrics of low-review orders with those of other reviewed orders."""
    return (
        basic_mart.where(rules.is_delivered() & F.col("review_score").isNotNull())
        .groupBy(rules.is_low_review().cast("int").alias("low_review"))
        .agg(
            F.count("*").alias("orders"),
            F.avg(rules.delivery_days()).alias("avg_delivery_days"),
            F.avg(rules.delay_days()).alias("avg_delay_days"),
            F.avg("items_count").alias("avg_items_count"),
            F.avg("sellers_count").alias("avg_sellers_count"),
            F.avg("revenue").alias("avg_revenue"),
            F.avg("freight").alias("avg_freight"),
            F.avg("payment_installments").alias("avg_installments"),
        )
    )


def friction_effects_adjusted(mart: DataFrame) -> DataFrame:
    """Compute crude and adjusted odds ratios of a low review for late, cross-state and multi-seller orders.

    The adjusted ratio is the Mantel-Haenszel estimate, stratified by month, customer state and category.
    """
    factors = {
        "late": F.col("late_flag"),
        "cross_state": null_as_false(F.col("cross_state") == 1),
        "multi_seller": null_as_false(F.col("sellers_count") > 1),
    }
    is_low_review = F.col("low_review_flag")
    stratum_counts = (
        mart.where(rules.is_reviewed())
        .groupBy(*STRATA)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_low_review).alias("low"),
            *(
                F.count_if(is_exposed).alias(f"{name}_orders")
                for name, is_exposed in factors.items()
            ),
            *(
                F.count_if(is_exposed & is_low_review).alias(f"{name}_low")
                for name, is_exposed in factors.items()
            ),
        )
    )
    return stratum_counts.agg(
        F.array(*map(_odds_ratios, factors)).alias("factors")
    ).select(F.inline("factors"))


def _odds_ratios(factor: str) -> Column:
    orders = F.col("orders")
    exposed = F.col(f"{factor}_orders")
    exposed_low = F.col(f"{factor}_low").cast("double")
    exposed_not_low = exposed - exposed_low
    unexposed_low = F.col("low") - exposed_low
    unexposed_not_low = orders - exposed - unexposed_low
    crude = safe_divide(
        F.sum(exposed_low) * F.sum(unexposed_not_low),
        F.sum(exposed_not_low) * F.sum(unexposed_low),
    )
    adjusted = safe_divide(
        F.sum(exposed_low * unexposed_not_low / orders),
        F.sum(exposed_not_low * unexposed_low / orders),
    )
    return F.struct(
        F.lit(factor).alias("factor"),
        total(exposed).alias("exposed_orders"),
        total(orders - exposed).alias("unexposed_orders"),
        crude.alias("crude_odds_ratio"),
        adjusted.alias("adjusted_odds_ratio"),
    )


def freight_burden_bands(mart: DataFrame, num_bands: int = FREIGHT_BANDS) -> DataFrame:
    """Aggregate review metrics by late flag and equal-frequency band of the freight-to-price ratio."""
    ratio_stats = (
        mart.where(rules.is_reviewed() & (F.col("item_revenue") > 0))
        .groupBy(
            safe_divide("freight_revenue", "item_revenue").alias("ratio"), "late_flag"
        )
        .agg(
            F.count("*").alias("orders"),
            F.sum("review_score").alias("scores"),
            F.count_if("low_review_flag").alias("low_reviews"),
        )
    )
    return (
        running_totals(ratio_stats, [], ["ratio"], ["orders"])
        .groupBy(
            (equal_frequency_bin("orders", num_bands) + 1).alias("band"), "late_flag"
        )
        .agg(
            F.sum("orders").alias("orders"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
            safe_divide(F.sum("scores"), F.sum("orders")).alias("avg_review"),
            safe_divide(F.sum("low_reviews"), F.sum("orders")).alias("low_review_rate"),
        )
    )
