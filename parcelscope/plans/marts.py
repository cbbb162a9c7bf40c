"""Queries that return a mart or one of its intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.functions.measures import cast_money_to_double
from parcelscope.marts import items, orders, rollups, sampling, views
from parcelscope.sources.tables import read_tables

SAMPLE_ORDERS = 2_500


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its English category name."""
    tables = read_tables(spark, data_dir)
    return items.product_categories(tables.products, tables.translation)


def item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order item with its category and seller state."""
    return items.build_item_facts(read_tables(spark, data_dir))


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, revenue, freight, primary category and primary seller state per order."""
    return cast_money_to_double(rollups.item_rollup(read_tables(spark, data_dir)))


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total paid, maximum instalment count and primary payment type per order."""
    return cast_money_to_double(
        rollups.payment_rollup(read_tables(spark, data_dir).payments)
    )


def review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score and review count per order."""
    return rollups.review_rollup(read_tables(spark, data_dir).reviews)


def order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its customer, basket, payments, reviews, delivery measures and flags."""
    return cast_money_to_double(orders.order_mart(read_tables(spark, data_dir)))


def order_mart_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the basic mart for SQL users and register it and its source tables as temp views."""
    tables = views.register_sources(read_tables(spark, data_dir))
    return views.register_temp_view(views.build_basic_mart(tables), views.BASIC_VIEW)


def order_experience_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mart of order dates, delays and delivery segments, and register it and its sources as temp views."""
    tables = views.register_sources(read_tables(spark, data_dir))
    return views.register_temp_view(
        views.build_experience_mart(tables), views.EXPERIENCE_VIEW
    )


def hypothesis_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the narrow mart used to test the business hypotheses and register it as a temp view."""
    mart = orders.order_mart(read_tables(spark, data_dir), views.HYPOTHESIS_PARTS)
    return views.register_temp_view(views.hypothesis_mart(mart), views.HYPOTHESIS_VIEW)


def order_cohort_sample(
    spark: SparkSession, data_dir: str, sample_orders: int | None = SAMPLE_ORDERS
) -> DataFrame:
    """Count rows per table and key after filtering the tables to the earliest orders."""
    return sampling.count_rows_per_key(
        sampling.sample_cohort(read_tables(spark, data_dir), sample_orders)
    )
