"""Filter the tables to a subset of orders while preserving referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.orders import PURCHASE_COL
from parcelscope.operators.joins import lookup, prefilter_by_keys, union_by_name
from parcelscope.operators.ordering import running_totals
from parcelscope.sources.schemas import CORE_TABLES
from parcelscope.sources.scratch import materialize_to_parquet
from parcelscope.sources.tables import Tables

# The final stage of a top-k runs in a single task, so larger samples use distributed ranking instead.
MAX_TOP_K = 20_000


def get_earliest_orders(
    orders: DataFrame, count: int, max_top_k: int = MAX_TOP_K
) -> DataFrame:
    """Return the first ``count`` orders by purchase time, with nulls last and ties broken by order id."""
    if count < 0:
        raise ValueError(f"The sample size must not be negative, got {count}")
    sort_keys = [F.asc_nulls_last(PURCHASE_COL), F.asc("order_id")]
    if count <= max_top_k:
        return orders.orderBy(*sort_keys).limit(count)
    ranked = running_totals(
        orders.withColumn("orders", F.lit(1)), [], sort_keys, ["orders"]
    )
    return ranked.where(F.col("orders_before") < count).select(orders.columns)


def filter_related_tables(tables: Tables, orders: DataFrame) -> Tables:
    """Return the given orders, their child rows, and the customers, products and sellers they reference.

    Orders and items are materialized first. With accurate size statistics, Spark broadcasts a small sample and
    filters the large tables without a shuffle. For larger samples, only rows that pass a prefilter are shuffled.
    """
    orders = materialize_to_parquet(orders)
    items = materialize_to_parquet(_filter_by_keys(tables.items, orders, "order_id"))
    return tables.replace(
        orders=orders,
        items=items,
        payments=_filter_by_keys(tables.payments, orders, "order_id"),
        reviews=_filter_by_keys(tables.reviews, orders, "order_id"),
        customers=_filter_by_keys(tables.customers, orders, "customer_id"),
        products=_filter_by_keys(tables.products, items, "product_id"),
        sellers=_filter_by_keys(tables.sellers, items, "seller_id"),
    )


def _filter_by_keys(df: DataFrame, key_source: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``df`` whose join key appears in ``key_source``.

    Keys other than the order id are deduplicated because a semi-join cannot split a hot key on its right side.
    """
    keys = (
        key_source.select(join_key)
        if join_key == "order_id"
        else key_source.select(join_key).distinct()
    )
    return lookup(
        prefilter_by_keys(df, key_source, join_key), keys, [join_key], "left_semi"
    )


def sample_cohort(tables: Tables, sample_size: int | None) -> Tables:
    """Return the earliest orders and their related rows, or the unfiltered tables if ``sample_size`` is None."""
    if sample_size is None:
        return tables
    return filter_related_tables(
        tables, get_earliest_orders(tables.orders, sample_size)
    )


def count_rows_per_key(tables: Tables) -> DataFrame:
    """Count each core table's rows by order id, or by the table's own key if it has no order id column."""
    counts = []
    for role, spec in CORE_TABLES.items():
        key = "order_id" if "order_id" in spec.types else spec.columns[0]
        grouped = tables[role].groupBy(
            F.lit(spec.name).alias("table_name"), F.col(key).alias("key_value")
        )
        counts.append(grouped.agg(F.count("*").alias("row_count")))
    return union_by_name(counts)
