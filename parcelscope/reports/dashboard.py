"""Descriptive dashboard reports. Results are rounded to four decimal places as the final step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.measures import (
    money_mean,
    money_total,
    rate,
    safe_divide,
    round_double_columns,
    total,
)
from parcelscope.functions.orders import UNKNOWN, is_reviewed, low_review_if_scored
from parcelscope.marts.items import CATEGORY
from parcelscope.marts.rollups import baskets_by_attribute
from parcelscope.operators.joins import combine_summaries
from parcelscope.operators.ordering import summarise_with_quantiles
from parcelscope.sources.tables import Tables

DECIMALS = 4
TOP_CATEGORIES = 20
COUNTED_TABLES = (
    "orders",
    "items",
    "payments",
    "reviews",
    "products",
    "customers",
    "sellers",
)


def executive_summary(tables: Tables, mart: DataFrame) -> DataFrame:
    """Return one row of headline KPIs. Volumes cover full tables; rates and averages cover delivered orders."""
    delivered_orders = mart.where("delivered_flag")
    order_stats = tables.orders.agg(F.count("*").alias("orders"))
    delivery_stats = delivered_orders.agg(
        F.count("*").alias("delivered_orders"),
        money_mean("payment_value").alias("avg_order_value"),
        F.avg("review_score").alias("avg_review"),
        (rate(low_review_if_scored()) * 100).alias("low_review_rate_pct"),
        (rate("late_flag") * 100).alias("delay_rate_pct"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )
    delivery_median = summarise_with_quantiles(
        delivered_orders, [], "delivery_days", {"median_delivery_days": 0.5}
    )
    item_stats = tables.items.agg(
        F.count("*").alias("items"),
        (total("price") + total("freight_value")).cast("double").alias("total_gmv"),
        money_total("price").alias("item_revenue"),
        money_total("freight_value").alias("freight_revenue"),
    )
    customer_stats = tables.customers.agg(
        F.count_distinct("customer_unique_id").alias("customers"),
        F.count_distinct("customer_state").alias("customer_states"),
    )
    seller_stats = tables.sellers.agg(
        F.count_distinct("seller_id").alias("sellers"),
        F.count_distinct("seller_state").alias("seller_states"),
    )
    product_stats = tables.products.agg(
        F.count_distinct("product_id").alias("products")
    )
    summary = combine_summaries(
        order_stats,
        delivery_stats,
        delivery_median,
        item_stats,
        customer_stats,
        seller_stats,
        product_stats,
    ).select(
        "orders",
        "delivered_orders",
        "items",
        "customers",
        "sellers",
        "products",
        "customer_states",
        "seller_states",
        "total_gmv",
        "item_revenue",
        "freight_revenue",
        "avg_order_value",
        "avg_review",
        "low_review_rate_pct",
        "delay_rate_pct",
        "avg_delivery_days",
        "median_delivery_days",
    )
    return round_double_columns(summary, DECIMALS)


def monthly_orders_revenue(mart: DataFrame) -> DataFrame:
    """Aggregate delivered orders by purchase month. Revenue includes freight; empty months are omitted."""
    return _build_monthly_report(monthly_totals(mart))


def monthly_totals(mart: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the monthly report's additive sums and counts, grouped by month and ``group_cols``."""
    return (
        mart.where(F.col("delivered_flag") & F.col("purchase_month").isNotNull())
        .groupBy("purchase_month", *group_cols)
        .agg(*(measure.alias(name) for name, measure in _monthly_aggregates().items()))
    )


def monthly_report_from_totals(partial_totals: DataFrame) -> DataFrame:
    """Build the monthly report by merging partial aggregates from ``monthly_totals``."""
    return _build_monthly_report(
        partial_totals.groupBy("purchase_month").agg(
            *(F.sum(name).alias(name) for name in _monthly_aggregates())
        )
    )


def _monthly_aggregates() -> dict[str, Column]:
    return {
        "orders": F.count("*"),
        "gmv": F.sum("total_gmv"),
        "scores": F.sum("review_score"),
        "scored": F.count("review_score"),
        "late": F.count_if("late_flag"),
        "days": F.sum("delivery_days"),
        "timed": F.count("delivery_days"),
    }


def _build_monthly_report(totals: DataFrame) -> DataFrame:
    report = totals.select(
        "purchase_month",
        "orders",
        F.col("gmv").cast("double").alias("revenue"),
        safe_divide("scores", "scored").alias("avg_review"),
        safe_divide("late", "orders").alias("delay_rate"),
        safe_divide("days", "timed").alias("avg_delivery_days"),
    )
    return round_double_columns(report.orderBy("purchase_month"), DECIMALS)


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments by type, regardless of order status. Supports streaming DataFrames."""
    totals = (
        payments.where(F.col("payment_type").isNotNull())
        .groupBy("payment_type")
        .agg(
            F.count("order_id").alias("transactions"),
            money_total("payment_value").alias("value"),
            F.avg("payment_installments").alias("avg_installments"),
        )
    )
    return round_double_columns(totals, DECIMALS)


def payment_summary(payments: DataFrame) -> DataFrame:
    """Return ``payment_totals`` sorted by value in descending order."""
    return payment_totals(payments).orderBy(F.desc("value"), "payment_type")


def route_summary(mart: DataFrame) -> DataFrame:
    """Aggregate delivered orders by route (intrastate or interstate), weighting each order by its item count."""
    route_stats = (
        mart.where(F.col("delivered_flag") & F.col("same_state").isNotNull())
        .groupBy("same_state")
        .agg(
            F.sum("items_count").alias("items"),
            _item_weighted_mean("delivery_days").alias("avg_delivery_days"),
            _item_weighted_mean("late_flag").alias("delay_rate"),
            safe_divide(F.sum("freight_revenue"), F.sum("freight_rows")).alias(
                "avg_freight"
            ),
            money_total("item_revenue").alias("revenue"),
        )
        .withColumn("delay_rate_pct", F.col("delay_rate") * 100)
    )
    return round_double_columns(route_stats.orderBy("same_state"), DECIMALS)


def top_categories(
    mart: DataFrame, items: DataFrame, products: DataFrame, limit: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top categories by revenue among reviewed orders. ``products`` maps product IDs to categories."""
    category_baskets = baskets_by_attribute(items, products).where(
        F.col(CATEGORY).isNotNull()
    )
    reviewed_orders = mart.where(is_reviewed()).select(
        "order_id", "review_score", "low_review_flag", "late_flag"
    )
    category_stats = (
        category_baskets.join(reviewed_orders, "order_id")
        .groupBy(CATEGORY)
        .agg(
            F.count("*").alias("orders"),
            F.sum("items_count").alias("items"),
            money_total("item_revenue").alias("revenue"),
            money_total("freight_revenue").alias("freight"),
            _item_weighted_mean("review_score").alias("avg_review"),
            _item_weighted_mean("low_review_flag").alias("low_review_rate"),
            _item_weighted_mean("late_flag").alias("delay_rate"),
        )
    )
    return round_double_columns(
        category_stats.orderBy(F.desc("revenue"), CATEGORY).limit(limit), DECIMALS
    )


def _item_weighted_mean(measure_col: str) -> Column:
    """Average an order-level measure, weighted by the item counts aggregated before the join."""
    value = F.col(measure_col).cast("double")
    return safe_divide(
        F.sum(value * F.col("item_rows")),
        F.sum(F.when(value.isNotNull(), F.col("item_rows"))),
    )


def data_quality_summary(tables: Tables, mart: DataFrame) -> DataFrame:
    """Return table row counts and the shares of orders with missing data.

    Orders without items are not counted as missing a seller state or category.
    """
    row_counts = [tables[role].agg(F.count("*").alias(role)) for role in COUNTED_TABLES]
    missing_shares = mart.agg(
        rate(F.col("review_score").isNull()).alias("missing_review_share"),
        rate(~F.col("delivered_flag")).alias("undelivered_share"),
        rate(F.col("seller_state").eqNullSafe(UNKNOWN)).alias(
            "missing_seller_state_share"
        ),
        rate(F.col("primary_category").eqNullSafe(UNKNOWN)).alias(
            "missing_category_share"
        ),
    )
    return round_double_columns(
        combine_summaries(*row_counts, missing_shares), DECIMALS
    )
