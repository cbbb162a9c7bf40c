"""Aggregate items, payments and reviews to one row per order to prevent join fan-out.

Rows are aggregated map-side before every shuffle and no step collects an order's ids, so orders
with very many rows or duplicates do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.measures import total
from parcelscope.functions.orders import UNKNOWN
from parcelscope.marts.items import english_categories, seller_states
from parcelscope.sources.tables import Tables


def aggregate_per_order(
    rows: DataFrame, /, *within: str, **measures: Column
) -> DataFrame:
    """Aggregate ``measures`` by order id and the ``within`` columns, excluding null order ids."""
    valid_rows = rows.where(F.col("order_id").isNotNull())
    return valid_rows.groupBy("order_id", *within).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def basket_totals() -> dict[str, Column]:
    """Return the aggregate expressions for the additive item measures."""
    return {
        "item_rows": F.count("*"),
        "freight_rows": F.count("freight_value"),
        "items_count": F.count("order_item_id"),
        "item_revenue": total("price"),
        "freight_revenue": total("freight_value"),
    }


def _sum_basket_totals() -> dict[str, Column]:
    return {name: F.sum(name) for name in basket_totals()}


def basket_rollup(items: DataFrame) -> DataFrame:
    return aggregate_per_order(items, **basket_totals())


def variety_rollup(items: DataFrame) -> DataFrame:
    """Count distinct products and sellers per order without joining either dimension."""
    return aggregate_per_order(
        items,
        products_count=F.count_distinct("product_id"),
        sellers_count=F.count_distinct("seller_id"),
    )


def baskets_by_attribute(items: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return basket totals and distinct key counts per order and attribute of a ``(key, attribute)`` dimension."""
    join_key, attribute = dimension.columns
    totals_by_key = aggregate_per_order(items, join_key, **basket_totals()).join(
        dimension, join_key, "left"
    )
    return aggregate_per_order(
        totals_by_key, attribute, keys=F.count(join_key), **_sum_basket_totals()
    )


def _most_frequent(value_col: str, count_col: str) -> Column:
    """Return the mode from precomputed counts, or ``unknown`` if all values are null. Ties go to the smallest."""
    candidate = F.when(
        F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col)
    )
    return F.coalesce(F.min(candidate)[value_col], F.lit(UNKNOWN))


def _with_main_attribute(
    items: DataFrame, dimension: DataFrame, count_col: str, mode_col: str
) -> DataFrame:
    measures = {
        count_col: F.sum("keys"),
        mode_col: _most_frequent(dimension.columns[1], "item_rows"),
    }
    return aggregate_per_order(
        baskets_by_attribute(items, dimension), **_sum_basket_totals(), **measures
    )


def product_rollup(tables: Tables) -> DataFrame:
    """Return each order's basket totals, distinct product count and most frequent category."""
    return _with_main_attribute(
        tables.items, english_categories(tables), "products_count", "primary_category"
    )


def seller_rollup(tables: Tables) -> DataFrame:
    """Return each order's basket totals, distinct seller count and most frequent seller state."""
    return _with_main_attribute(
        tables.items, seller_states(tables), "sellers_count", "seller_state"
    )


def item_rollup(tables: Tables) -> DataFrame:
    """Return all item measures for each order."""
    sellers = seller_rollup(tables).drop(*basket_totals())
    return (
        product_rollup(tables)
        .join(sellers, "order_id", "left")
        .select(
            "order_id",
            "items_count",
            "products_count",
            "sellers_count",
            "item_revenue",
            "freight_revenue",
            "primary_category",
            "seller_state",
        )
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Return each order's total paid, maximum installments and most frequent payment type (by count, not amount)."""
    return aggregate_per_order(
        payments,
        payment_value=total("payment_value"),
        payment_installments=F.max("payment_installments"),
        primary_payment_type=F.coalesce(
            F.mode("payment_type", deterministic=True), F.lit(UNKNOWN)
        ),
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Return each order's mean review score and count of non-null review ids."""
    return aggregate_per_order(
        reviews, review_score=F.avg("review_score"), review_count=F.count("review_id")
    )
