"""Approximate queries that accept a bounded error in exchange for speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.marts.orders import ColumnGroup, order_mart
from parcelscope.reports import estimates
from parcelscope.sources.scratch import materialize_to_parquet
from parcelscope.sources.tables import read_tables


def approx_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and median delivery time for a quick preview."""
    return estimates.headline_estimates(read_tables(spark, data_dir))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail delivery time percentiles by month and customer state."""
    return estimates.delivery_percentiles(
        order_mart(read_tables(spark, data_dir), ColumnGroup.CUSTOMER)
    )


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers served and affected by delays per category, from stored monthly sketches."""
    mart = order_mart(
        read_tables(spark, data_dir), ColumnGroup.CUSTOMER | ColumnGroup.CATEGORY
    )
    return estimates.estimate_customer_reach(
        materialize_to_parquet(estimates.monthly_reach_sketches(mart))
    )


def approx_pain_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products in low-review orders."""
    tables = read_tables(spark, data_dir)
    return estimates.frequent_low_review_products(tables.items, tables.reviews)
