"""Seller analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.marts.items import english_categories
from parcelscope.marts.orders import ColumnGroup, order_mart
from parcelscope.reports import sellers, track_record
from parcelscope.sources.tables import read_tables


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, revenue, late delivery, missed handover and low review metrics per seller."""
    tables = read_tables(spark, data_dir)
    return sellers.seller_scorecard(
        order_mart(tables, ColumnGroup.REVIEWS), tables.items
    )


def category_pain_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sellers per category by number of low-review orders."""
    tables = read_tables(spark, data_dir)
    return sellers.category_pain_sellers(
        order_mart(tables, ColumnGroup.REVIEWS),
        tables.items,
        english_categories(tables),
    )


def seller_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery and review history of each order's sellers as of the purchase time."""
    tables = read_tables(spark, data_dir)
    return track_record.seller_track_record(
        order_mart(tables, ColumnGroup.NONE), tables.items, tables.reviews
    )


def seller_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sellers connected by shared orders to find candidates for consolidated shipping."""
    return sellers.seller_groups(read_tables(spark, data_dir).items)


def seller_adjusted_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's delivery time, adjusted for destination difficulty."""
    tables = read_tables(spark, data_dir)
    return sellers.seller_adjusted_delivery(
        order_mart(tables, ColumnGroup.CUSTOMER), tables.items
    )


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into five segments by service profile."""
    tables = read_tables(spark, data_dir)
    return sellers.seller_segments(
        order_mart(tables, ColumnGroup.REVIEWS), tables.items
    )
