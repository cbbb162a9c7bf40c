"""The order mart: one row per order with its customer, basket, payments, reviews and delivery."""

from __future__ import annotations

from enum import Flag, auto
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import orders as rules
from parcelscope.functions.measures import null_as_zero
from parcelscope.functions.times import month_of
from parcelscope.marts.rollups import (
    basket_rollup,
    payment_rollup,
    product_rollup,
    review_rollup,
    seller_rollup,
    variety_rollup,
)
from parcelscope.sources.schemas import CUSTOMERS, ORDERS
from parcelscope.sources.tables import Tables


class ColumnGroup(Flag):
    """Groups of mart columns. Each requires a join, so callers should request only those they need.

    Catalyst cannot eliminate an unused dimension join because it does not know that the join key is
    unique.
    """

    NONE = 0
    CUSTOMER = auto()
    BASKET = auto()
    VARIETY = auto()
    CATEGORY = auto()
    ORIGIN = auto()
    PAYMENTS = auto()
    REVIEWS = auto()
    # Row counts that let reports compute item-level averages without rescanning the items.
    ITEM_WEIGHTS = auto()
    ROUTE = CUSTOMER | ORIGIN
    STANDARD = ROUTE | BASKET | VARIETY | CATEGORY | PAYMENTS | REVIEWS


MART_COLUMNS = (
    *ORDERS.columns,
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "items_count",
    "products_count",
    "sellers_count",
    "item_revenue",
    "freight_revenue",
    "primary_category",
    "seller_state",
    "payment_value",
    "payment_installments",
    "primary_payment_type",
    "review_score",
    "review_count",
    "delivery_days",
    "delay_days",
    "promised_days",
    "delivered_flag",
    "late_flag",
    "low_review_flag",
    "same_state",
    "cross_state",
    "total_gmv",
    "purchase_month",
)


def order_mart(
    tables: Tables, column_groups: ColumnGroup = ColumnGroup.STANDARD
) -> DataFrame:
    """Return all orders with delivery measures and the requested column groups. Monetary columns stay decimal.

    Customers are joined first, so that all later joins reuse the same partitioning by order id.
    """
    mart = tables.orders
    if ColumnGroup.CUSTOMER in column_groups:
        mart = with_customer(mart, tables.customers)
    for rollup in build_order_rollups(tables, column_groups):
        mart = mart.join(rollup, "order_id", "left")
    mart = with_measures(mart)
    extra_cols = [name for name in tables.orders.columns if name not in MART_COLUMNS]
    if ColumnGroup.ITEM_WEIGHTS in column_groups:
        extra_cols += ["item_rows", "freight_rows"]
    return mart.select(
        *(name for name in MART_COLUMNS if name in mart.columns), *extra_cols
    )


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.join(customers.select(CUSTOMERS.columns), "customer_id", "left")


def build_order_rollups(tables: Tables, column_groups: ColumnGroup) -> list[DataFrame]:
    """Build order-level rollups for the requested groups. Each column comes from the first rollup that has it."""
    builders = {
        ColumnGroup.CATEGORY: lambda: product_rollup(tables),
        ColumnGroup.ORIGIN: lambda: seller_rollup(tables),
        ColumnGroup.BASKET
        | ColumnGroup.ITEM_WEIGHTS: lambda: basket_rollup(tables.items),
        ColumnGroup.VARIETY: lambda: variety_rollup(tables.items),
        ColumnGroup.PAYMENTS: lambda: payment_rollup(tables.payments),
        ColumnGroup.REVIEWS: lambda: review_rollup(tables.reviews),
    }
    rollups, seen_cols = [], {"order_id"}
    for rollup in (
        build() for group, build in builders.items() if group & column_groups
    ):
        if new_cols := [name for name in rollup.columns if name not in seen_cols]:
            rollups.append(rollup.select("order_id", *new_cols))
            seen_cols.update(new_cols)
    return rollups


def combine_rollups(tables: Tables, column_groups: ColumnGroup) -> DataFrame:
    """Full outer join the requested rollups on order id, including ids whose order has not arrived yet."""
    return reduce(
        lambda left, right: left.join(right, "order_id", "full"),
        build_order_rollups(tables, column_groups),
    )


def with_measures(orders: DataFrame) -> DataFrame:
    """Add the delivery measures and any other derived columns whose inputs are present."""
    available_cols = set(orders.columns)
    measures = {
        "delivery_days": rules.delivery_days(),
        "delay_days": rules.delay_days(),
        "promised_days": rules.promised_days(),
        "delivered_flag": rules.is_delivered(),
        "late_flag": rules.is_late(),
        "purchase_month": month_of(rules.PURCHASE_COL),
    }
    if "review_score" in available_cols:
        measures["low_review_flag"] = rules.is_low_review()
    if "item_revenue" in available_cols:
        measures["total_gmv"] = null_as_zero("item_revenue") + null_as_zero(
            "freight_revenue"
        )
    if {"customer_state", "seller_state"} <= available_cols:
        same_state = (F.col("customer_state") == F.col("seller_state")).cast("double")
        measures |= {"same_state": same_state, "cross_state": 1 - same_state}
    return orders.withColumns(measures)
