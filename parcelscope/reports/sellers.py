"""Seller reports. A multi-seller order is counted once per seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.measures import rate, safe_divide
from parcelscope.functions.orders import (
    CARRIER_HANDOVER_COL,
    is_reviewed,
    low_review_if_scored,
)
from parcelscope.marts.items import CATEGORY, order_sellers
from parcelscope.operators.clustering import assign_clusters
from parcelscope.operators.components import connected_components
from parcelscope.operators.effects import adjusted_means
from parcelscope.operators.joins import lookup
from parcelscope.operators.ordering import summarise_with_quantiles
from parcelscope.sources.scratch import checkpoint

TOP_LOW_REVIEW_SELLERS = 20
SERVICE_PROFILES = 5
# Regularization: shrinks each seller and state towards the global mean, as if adding this many average orders.
EFFECT_PENALTY = 10.0

SERVICE_MEASURES = ("avg_delivery_days", "delay_rate", "low_review_rate")


def seller_scorecard(mart: DataFrame, items: DataFrame) -> DataFrame:
    """Summarize volume, revenue, delivery performance, late handovers and low review rate per seller."""
    shipments = (
        items.where(F.col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(
            F.count("*").alias("items"),
            F.sum("price").alias("revenue"),
            F.max("shipping_limit_date").alias("deadline"),
        )
    )
    is_delivered = F.col("delivered_flag")
    orders = mart.withColumn("days", F.when(is_delivered, F.col("delivery_days")))
    return summarise_with_quantiles(
        lookup(shipments, orders, ["order_id"], "inner"),
        by=["seller_id"],
        value="days",
        quantiles={"median_delivery_days": 0.5},
        sums={
            "items": F.col("items"),
            "revenue": F.col("revenue"),
            "orders": F.lit(1),
            "delivered_orders": is_delivered.cast("int"),
            "late_handovers": (F.col(CARRIER_HANDOVER_COL) > F.col("deadline")).cast(
                "int"
            ),
        },
        means={
            "delay_rate": F.when(is_delivered, F.col("late_flag").cast("int")),
            "low_review_rate": F.when(is_delivered, low_review_if_scored().cast("int")),
        },
    ).select(
        "seller_id",
        "items",
        F.col("revenue").cast("double"),
        "orders",
        "delivered_orders",
        "delay_rate",
        "median_delivery_days",
        "low_review_rate",
        "late_handovers",
    )


def category_pain_sellers(
    mart: DataFrame,
    items: DataFrame,
    products: DataFrame,
    limit: int = TOP_LOW_REVIEW_SELLERS,
) -> DataFrame:
    """Return the top sellers per category by low review count. ``products`` maps product IDs to categories.

    Spark also applies the rank limit before the shuffle, so no single task receives all sellers of a large
    category. Computing category totals in the same window would prevent that pushdown, so they are joined in.
    """
    order_lines = (
        items.select("order_id", "product_id", "seller_id").dropna().distinct()
    )
    sales = order_lines.join(products, "product_id").drop("product_id").distinct()
    reviewed_orders = mart.where(is_reviewed()).select(
        "order_id", "low_review_flag", "late_flag"
    )
    seller_stats = checkpoint(
        lookup(sales, reviewed_orders, ["order_id"], "inner")
        .groupBy(CATEGORY, "seller_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("low_review_flag").alias("low_reviews"),
            F.count_if("late_flag").alias("late_orders"),
        )
        .where(F.col("low_reviews") > 0)
    )
    window = Window.partitionBy(CATEGORY).orderBy(F.desc("low_reviews"), "seller_id")
    ranked = seller_stats.withColumn("seller_rank", F.row_number().over(window)).where(
        F.col("seller_rank") <= limit
    )
    category_totals = seller_stats.groupBy(CATEGORY).agg(
        F.sum("low_reviews").alias("category_low_reviews")
    )
    return ranked.join(category_totals, CATEGORY).select(
        CATEGORY,
        "seller_rank",
        "seller_id",
        "orders",
        "low_reviews",
        "late_orders",
        safe_divide("low_reviews", "category_low_reviews").alias("pain_share"),
    )


def _sellers_per_order(sales: DataFrame) -> DataFrame:
    return sales.groupBy("order_id").agg(
        F.min("seller_id").alias("first_seller"), F.count("*").alias("sellers")
    )


def seller_groups(items: DataFrame) -> DataFrame:
    """Group sellers into connected components based on shared orders.

    Each seller in an order is linked to that order's minimum seller ID. This yields the same components
    as linking every pair, with only one edge per seller.
    """
    sales = checkpoint(
        items.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .distinct()
    )
    shared_orders = _sellers_per_order(sales).where(F.col("sellers") > 1)
    edges = checkpoint(
        lookup(sales, shared_orders, ["order_id"])
        .groupBy("seller_id", "first_seller")
        .agg(F.count("first_seller").alias("shared_orders"))
    )
    components = connected_components(edges.select("seller_id", "first_seller")).toDF(
        "seller_id", "group_id"
    )
    sellers = checkpoint(
        edges.groupBy("seller_id")
        .agg(F.sum("shared_orders").alias("shared_orders"))
        .join(components, "seller_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "seller_id"))
    )
    groups = sellers.groupBy("group_id").agg(
        F.min("seller_id").alias("name"), F.count("*").alias("group_size")
    )
    return lookup(sellers, groups, ["group_id"]).select(
        "seller_id", F.col("name").alias("group_id"), "group_size", "shared_orders"
    )


def seller_adjusted_delivery(
    mart: DataFrame, items: DataFrame, penalty: float = EFFECT_PENALTY
) -> DataFrame:
    """Estimate each seller's mean delivery time on single-seller orders, adjusted for customer state."""
    single_seller_orders = _sellers_per_order(order_sellers(items)).where(
        F.col("sellers") == 1
    )
    deliveries = (
        mart.where("delivered_flag")
        .dropna(subset=["delivery_days", "customer_state"])
        .join(single_seller_orders, "order_id")
    )
    adjusted = adjusted_means(
        deliveries, "first_seller", "customer_state", "delivery_days", penalty
    )
    return adjusted.toDF("seller_id", "orders", "adjusted_days")


def seller_segments(
    mart: DataFrame, items: DataFrame, num_segments: int = SERVICE_PROFILES
) -> DataFrame:
    """Cluster sellers by delivery time, delay rate and low review rate. Segment 1 has the best service."""
    reviewed_orders = mart.where(is_reviewed() & F.col("delivery_days").isNotNull())
    # Sum as a decimal so that sellers with identical deliveries get identical feature vectors.
    delivery_days = F.col("delivery_days").cast("decimal(28,18)")
    seller_features = (
        lookup(order_sellers(items), reviewed_orders, ["order_id"], "inner")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("orders"),
            safe_divide(F.sum(delivery_days), F.count("*")).alias("avg_delivery_days"),
            rate("late_flag").alias("delay_rate"),
            rate("low_review_flag").alias("low_review_rate"),
        )
    )
    return assign_clusters(seller_features, SERVICE_MEASURES, num_segments, "segment")
