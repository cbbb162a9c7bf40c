"""Queries on unique customers, retention and repeat purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.marts.orders import ColumnGroup, order_mart
from parcelscope.reports import customers
from parcelscope.sources.tables import read_tables


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery dashboard metrics for every combination of month, customer state and category."""
    column_groups = (
        ColumnGroup.CUSTOMER
        | ColumnGroup.BASKET
        | ColumnGroup.CATEGORY
        | ColumnGroup.REVIEWS
    )
    return customers.dashboard_cube(
        order_mart(read_tables(spark, data_dir), column_groups)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track customers, orders and revenue over time for each monthly acquisition cohort."""
    return customers.customer_cohort_retention(
        order_mart(
            read_tables(spark, data_dir), ColumnGroup.CUSTOMER | ColumnGroup.BASKET
        )
    )


def repurchase_after_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure repeat purchases after a first order that was late or received a low review."""
    tables = read_tables(spark, data_dir)
    return customers.repurchase_after_experience(
        order_mart(tables, ColumnGroup.CUSTOMER), tables.orders, tables.reviews
    )
