"""Queries for the dashboard's reports and the business hypotheses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs.hypotheses import export_and_evaluate_hypotheses
from parcelscope.marts.items import english_categories
from parcelscope.marts.orders import ColumnGroup, order_mart
from parcelscope.marts.views import HYPOTHESIS_PARTS, hypothesis_mart
from parcelscope.plans.marts import order_mart_basic
from parcelscope.reports import dashboard, hypotheses
from parcelscope.sources.scratch import create_scratch_folder
from parcelscope.sources.tables import read_tables


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of KPIs for volume, revenue, reviews, lateness and delivery time."""
    tables = read_tables(spark, data_dir)
    return dashboard.executive_summary(
        tables, order_mart(tables, ColumnGroup.PAYMENTS | ColumnGroup.REVIEWS)
    )


def monthly_orders_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delivered orders, revenue, review score and lateness by purchase month."""
    return dashboard.monthly_orders_revenue(
        order_mart(
            read_tables(spark, data_dir), ColumnGroup.BASKET | ColumnGroup.REVIEWS
        )
    )


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise transactions, value and instalments by payment type."""
    return dashboard.payment_summary(read_tables(spark, data_dir).payments)


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare same-state and cross-state item deliveries."""
    return dashboard.route_summary(
        order_mart(
            read_tables(spark, data_dir), ColumnGroup.ROUTE | ColumnGroup.ITEM_WEIGHTS
        )
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty categories by revenue, with review and lateness metrics."""
    tables = read_tables(spark, data_dir)
    return dashboard.top_categories(
        order_mart(tables, ColumnGroup.REVIEWS),
        tables.items,
        english_categories(tables),
    )


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table sizes and the shares of orders missing a review, delivery, seller state or category."""
    tables = read_tables(spark, data_dir)
    return dashboard.data_quality_summary(
        tables,
        order_mart(
            tables, ColumnGroup.CATEGORY | ColumnGroup.ORIGIN | ColumnGroup.REVIEWS
        ),
    )


def review_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare low-review orders with other orders, using the basic mart view."""
    return hypotheses.review_risk_profile(order_mart_basic(spark, data_dir))


def _build_hypothesis_mart(
    spark: SparkSession, data_dir: str, parts: ColumnGroup
) -> DataFrame:
    return hypothesis_mart(
        order_mart(read_tables(spark, data_dir), ColumnGroup.REVIEWS | parts)
    )


def late_vs_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare low-review risk between late and on-time deliveries."""
    return hypotheses.late_vs_on_time(
        _build_hypothesis_mart(spark, data_dir, ColumnGroup.NONE)
    )


def route_friction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivery time, cost and reviews between cross-state and same-state orders."""
    return hypotheses.cross_state_vs_same_state(
        _build_hypothesis_mart(spark, data_dir, ColumnGroup.ROUTE | ColumnGroup.BASKET)
    )


def category_pain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty categories with the most low-review orders."""
    return hypotheses.category_pain(
        _build_hypothesis_mart(
            spark, data_dir, ColumnGroup.CATEGORY | ColumnGroup.BASKET
        )
    )


def seller_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outcomes between multi-seller and single-seller orders."""
    return hypotheses.multi_vs_single_seller(
        _build_hypothesis_mart(spark, data_dir, ColumnGroup.VARIETY)
    )


def assumption_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four business hypotheses on a CSV export of the mart."""
    return export_and_evaluate_hypotheses(
        read_tables(spark, data_dir), create_scratch_folder(spark, "hypotheses")
    )


def friction_effects_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the adjusted effects of lateness, long routes and multiple sellers among comparable orders."""
    return hypotheses.friction_effects_adjusted(
        order_mart(read_tables(spark, data_dir), HYPOTHESIS_PARTS)
    )


def freight_burden_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reviews across bands of the freight-to-price ratio."""
    return hypotheses.freight_burden_bands(
        order_mart(
            read_tables(spark, data_dir), ColumnGroup.BASKET | ColumnGroup.REVIEWS
        )
    )
