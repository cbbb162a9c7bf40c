"""Marts for SQL users, registered as temporary views.

Unlike the order mart, the basic and experience marts follow SQL aggregation semantics: counts include
every row, and the sum of all-null values is null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import orders as rules
from parcelscope.functions.measures import cast_money_to_double
from parcelscope.functions.times import date_of
from parcelscope.marts.orders import ColumnGroup, order_mart, with_customer
from parcelscope.marts.rollups import aggregate_per_order, variety_rollup
from parcelscope.sources.schemas import ALL_TABLES, CORE_TABLES
from parcelscope.sources.tables import Tables

FULL_VIEW = "order_mart"
BASIC_VIEW = "order_mart_basic"
EXPERIENCE_VIEW = "order_experience_mart"
HYPOTHESIS_VIEW = "hypothesis_mart"

SQL_MART_SOURCES = ("orders", "items", "payments", "reviews", "customers")
HYPOTHESIS_PARTS = ColumnGroup.STANDARD & ~ColumnGroup.PAYMENTS
# Maps each hypothesis mart column to its source column in the order mart and its data type.
HYPOTHESIS_COLUMNS = {
    "order_id": ("order_id", "string"),
    "delivered": ("delivered_flag", "int"),
    "late": ("late_flag", "int"),
    "low_review": ("low_review_flag", "int"),
    "freight": ("freight_revenue", "double"),
    "cross_state": ("cross_state", "double"),
    "primary_category": ("primary_category", "string"),
    "sellers_count": ("sellers_count", "bigint"),
    "review_score": ("review_score", "double"),
    "delivery_days": ("delivery_days", "double"),
}


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_sources(tables: Tables, roles: Iterable[str] = SQL_MART_SOURCES) -> Tables:
    """Register source tables as temporary views under their physical table names."""
    return tables.replace(
        **{
            role: register_temp_view(tables[role], ALL_TABLES[role].name)
            for role in roles
        }
    )


def register_all_views(tables: Tables) -> None:
    """Make the eight source tables and the four marts available to ``spark.sql``."""
    tables = register_sources(tables, CORE_TABLES)
    register_temp_view(cast_money_to_double(order_mart(tables)), FULL_VIEW)
    register_temp_view(build_basic_mart(tables), BASIC_VIEW)
    register_temp_view(build_experience_mart(tables), EXPERIENCE_VIEW)
    register_temp_view(
        hypothesis_mart(order_mart(tables, HYPOTHESIS_PARTS)), HYPOTHESIS_VIEW
    )


def _orders_with_totals(tables: Tables) -> DataFrame:
    """Build the base DataFrame for the basic and experience marts. Catalyst prunes unused measures and rollups."""
    items = aggregate_per_order(
        tables.items,
        items_count=F.count("*"),
        revenue=F.sum("price"),
        freight=F.sum("freight_value"),
    )
    payments = aggregate_per_order(
        tables.payments,
        payment_value=F.sum("payment_value"),
        payments_count=F.count("*"),
        payment_installments=F.max("payment_installments"),
        payment_types=F.sort_array(F.collect_set("payment_type")),
    )
    reviews = aggregate_per_order(
        tables.reviews,
        review_score=F.avg("review_score"),
        review_count=F.count("*"),
        low_review_flag=rules.is_low_review(F.avg("review_score")).cast("int"),
    )
    orders = with_customer(tables.orders, tables.customers)
    for rollup in (items, variety_rollup(tables.items), payments, reviews):
        orders = orders.join(rollup, "order_id", "left")
    return cast_money_to_double(orders)


def build_basic_mart(tables: Tables) -> DataFrame:
    """Return one row per order with raw timestamps and totals, without derived flags."""
    return _orders_with_totals(tables).select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "order_status",
        rules.PURCHASE_COL,
        rules.DELIVERY_COL,
        rules.ESTIMATED_DELIVERY_COL,
        "items_count",
        F.col("products_count").alias("unique_products"),
        "sellers_count",
        "revenue",
        "freight",
        "payment_value",
        "payment_installments",
        "review_score",
        "review_count",
    )


def build_experience_mart(tables: Tables) -> DataFrame:
    """Return customer experience measures per order. ``delayed_flag`` and the segment ignore the order status."""
    delayed_flag = F.when(
        F.col(rules.DELIVERY_COL).isNotNull(), rules.is_after_estimate().cast("int")
    )
    payment_types = F.when(
        F.size("payment_types") > 0, F.array_join("payment_types", ",")
    )
    return _orders_with_totals(tables).select(
        "order_id",
        "customer_id",
        "customer_state",
        "customer_city",
        "order_status",
        date_of(rules.PURCHASE_COL).alias("purchase_date"),
        date_of(rules.DELIVERY_COL).alias("delivered_date"),
        date_of(rules.ESTIMATED_DELIVERY_COL).alias("estimated_delivery_date"),
        rules.delivery_days().alias("delivery_days"),
        rules.delay_days().alias("delay_days"),
        delayed_flag.alias("delayed_flag"),
        "items_count",
        "products_count",
        "sellers_count",
        F.col("revenue").alias("product_value"),
        F.col("freight").alias("freight_value"),
        "payment_value",
        F.col("payments_count").alias("payment_installments_count"),
        F.col("payment_installments").alias("max_installments"),
        payment_types.alias("payment_types"),
        "review_score",
        "low_review_flag",
        rules.experience_segment().alias("delivery_experience_segment"),
    )


def hypothesis_mart(mart: DataFrame) -> DataFrame:
    """Select, cast and rename the order mart columns used for hypothesis testing, skipping any that are missing."""
    return mart.select(
        [
            F.col(source_col).cast(data_type).alias(name)
            for name, (source_col, data_type) in HYPOTHESIS_COLUMNS.items()
            if source_col in mart.columns
        ]
    )
