"""Dashboard refresh job: builds eleven reports and a manifest from a raw CSV export."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.evaluation.calibration import compute_calibration_bins
from parcelscope.evaluation.decisions import confusion_summary, threshold_sweep
from parcelscope.functions.measures import total
from parcelscope.jobs.outputs import MANIFEST, REPORT_COLUMNS
from parcelscope.marts.items import english_categories
from parcelscope.marts.orders import ColumnGroup, order_mart
from parcelscope.marts.sampling import sample_cohort
from parcelscope.models.comparison import LEARNERS, ModelComparison, Learner
from parcelscope.models.features import FEATURES, model_frame
from parcelscope.models.split import split_sizes, stratified_split
from parcelscope.operators.concurrency import run_concurrently
from parcelscope.reports import dashboard
from parcelscope.sources.csv_files import read_raw_tables
from parcelscope.sources.publishing import Reports, publish
from parcelscope.sources.schemas import CORE_TABLES
from parcelscope.sources.scratch import materialize_to_parquet
from parcelscope.sources.tables import Tables

# Mart column groups and columns used by the descriptive reports.
REPORTED_PARTS = (
    ColumnGroup.STANDARD | ColumnGroup.ITEM_WEIGHTS
) & ~ColumnGroup.VARIETY
REPORTED_COLUMNS = (
    "order_id",
    "purchase_month",
    "delivered_flag",
    "late_flag",
    "delivery_days",
    "items_count",
    "item_rows",
    "freight_rows",
    "item_revenue",
    "freight_revenue",
    "total_gmv",
    "payment_value",
    "review_score",
    "low_review_flag",
    "primary_category",
    "seller_state",
    "same_state",
)


def refresh_dashboard(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    sample_orders: int | None = None,
    file_names: Mapping[str, str] | None = None,
    learners: Mapping[str, Learner] = LEARNERS,
) -> None:
    """Load the raw tables, build the mart, train the models and publish all outputs, writing the manifest last.

    If ``sample_orders`` is set, only that many of the earliest orders and their related rows are used. If
    any step fails, previously published outputs are left unchanged.
    """
    tables = load_raw_tables(spark, raw_dir, sample_orders, file_names)
    mart_df = order_mart(tables, ColumnGroup.STANDARD | REPORTED_PARTS)
    mart_df = materialize_to_parquet(
        mart_df.select(
            [name for name in mart_df.columns if name in (*REPORTED_COLUMNS, *FEATURES)]
        )
    )
    features_df = materialize_to_parquet(model_frame(mart_df))
    comparison = ModelComparison.run(stratified_split(features_df), learners)
    outputs = {
        **build_descriptive_reports(tables, mart_df),
        **build_model_reports(comparison),
        MANIFEST: lambda: build_run_manifest(
            features_df, raw_dir, sample_orders, learners
        ),
    }
    publish(spark, output_dir, outputs)


def load_raw_tables(
    spark: SparkSession,
    raw_dir: str,
    sample_orders: int | None = None,
    file_names: Mapping[str, str] | None = None,
) -> Tables:
    """Load each raw table's required columns, materialized to Parquet to avoid reparsing the CSV for each report."""
    raw_tables = sample_cohort(
        read_raw_tables(spark, raw_dir, file_names), sample_orders
    )
    materialized_tables = run_concurrently(
        spark,
        CORE_TABLES,
        lambda name: materialize_to_parquet(
            raw_tables[name].select(CORE_TABLES[name].required)
        ),
    )
    return Tables.of(**materialized_tables)


def export_descriptive_reports(
    spark: SparkSession, tables: Tables, output_dir: str
) -> list[str]:
    """Publish the six descriptive (non-model) reports from one shared mart and return their file names."""
    mart_df = materialize_to_parquet(
        order_mart(tables, REPORTED_PARTS).select(*REPORTED_COLUMNS)
    )
    reports = build_descriptive_reports(tables, mart_df)
    publish(spark, output_dir, reports)
    return list(reports)


def build_descriptive_reports(tables: Tables, mart_df: DataFrame) -> Reports:
    return {
        "executive_summary.csv": lambda: dashboard.executive_summary(tables, mart_df),
        "monthly_orders_revenue.csv": lambda: dashboard.monthly_orders_revenue(mart_df),
        "payment_summary.csv": lambda: dashboard.payment_summary(tables.payments),
        "same_state_vs_cross_state_delivery.csv": lambda: dashboard.route_summary(
            mart_df
        ),
        "top_categories_summary.csv": lambda: dashboard.top_categories(
            mart_df, tables.items, english_categories(tables)
        ),
        "data_quality_summary.csv": lambda: dashboard.data_quality_summary(
            tables, mart_df
        ),
    }


def build_model_reports(comparison: ModelComparison) -> Reports:
    cases_df = comparison.cases
    return {
        "model_metrics.csv": lambda: comparison.metrics.orderBy("model"),
        "feature_importance.csv": comparison.feature_importance,
        "calibration_by_model.csv": lambda: compute_calibration_bins(cases_df).orderBy(
            "model", "bin"
        ),
        "confusion_matrix_summary.csv": lambda: confusion_summary(cases_df).orderBy(
            "model"
        ),
        "threshold_metrics.csv": lambda: threshold_sweep(cases_df).orderBy(
            "model", "threshold"
        ),
    }


def build_run_manifest(
    features_df: DataFrame,
    raw_dir: str,
    sample_orders: int | None,
    model_names: Iterable[str],
) -> DataFrame:
    """Build a single-row manifest of the run's inputs, test set size, models and exported files."""
    return split_sizes(features_df).agg(
        F.lit(str(raw_dir)).alias("raw_dir"),
        F.lit(sample_orders).cast("int").alias("sample_orders"),
        total("test_rows").alias("test_rows"),
        F.lit(list(model_names)).alias("models"),
        F.lit(list(REPORT_COLUMNS)).alias("dashboard_exports"),
    )
