"""Queries on delivery performance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parcelscope.marts.orders import ColumnGroup, order_mart
from parcelscope.plans.changes import SNAPSHOT_TIME
from parcelscope.plans.marts import order_mart_basic
from parcelscope.reports import delivery
from parcelscope.sources.tables import read_tables


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delivery time, lateness and freight by customer state, using the basic mart view."""
    return delivery.delivery_by_state(order_mart_basic(spark, data_dir))


def state_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare promised and actual delivery days for each state-to-state shipping lane."""
    mart = order_mart(
        read_tables(spark, data_dir),
        ColumnGroup.ROUTE | ColumnGroup.BASKET | ColumnGroup.REVIEWS,
    )
    return delivery.state_lane_performance(mart)


def delivery_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise approval, handling and transit times by month for late and on-time orders."""
    return delivery.delivery_stage_durations(read_tables(spark, data_dir).orders)


def delay_review_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise review scores by days of delivery delay."""
    return delivery.delay_review_curve(
        order_mart(read_tables(spark, data_dir), ColumnGroup.REVIEWS)
    )


def experience_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly breakdown of late, slow and expected deliveries."""
    return delivery.experience_segment_summary(
        order_mart(
            read_tables(spark, data_dir), ColumnGroup.BASKET | ColumnGroup.REVIEWS
        )
    )


def rolling_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late-delivery rate per customer state over a trailing 28-day window."""
    tables = read_tables(spark, data_dir)
    return delivery.rolling_delay_rate(tables.orders, tables.customers)


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders at the end of each day."""
    return delivery.daily_open_backlog(
        order_mart(read_tables(spark, data_dir), ColumnGroup.BASKET)
    )


def delivery_time_survival(
    spark: SparkSession, data_dir: str, snapshot_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Estimate the share of orders delivered within each number of days, treating open orders as censored."""
    return delivery.delivery_time_survival(
        order_mart(read_tables(spark, data_dir), ColumnGroup.CUSTOMER), snapshot_time
    )
