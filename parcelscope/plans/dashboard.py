"""Queries that publish dashboard files and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs import dashboard, outputs
from parcelscope.marts.orders import order_mart
from parcelscope.models.comparison import LEARNERS, standard_learners
from parcelscope.models.features import model_frame
from parcelscope.models.forest import MAX_TRAINING_ROWS
from parcelscope.plans.marts import SAMPLE_ORDERS
from parcelscope.sources.csv_files import export_raw_tables
from parcelscope.sources.publishing import publish
from parcelscope.sources.scratch import create_scratch_folder
from parcelscope.sources.tables import read_tables


def _run_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    sample_orders: int | None,
    max_training_rows: int,
) -> str:
    raw_dir = create_scratch_folder(spark, "raw")
    output_dir = create_scratch_folder(spark, "dashboard")
    export_raw_tables(read_tables(spark, data_dir), raw_dir)
    learners = standard_learners(max_training_rows)
    dashboard.refresh_dashboard(
        spark, raw_dir, output_dir, sample_orders, learners=learners
    )
    return output_dir


def dashboard_refresh(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Run the full job from raw CSV and return all measures from the eleven reports."""
    return outputs.read_measures(
        spark, _run_dashboard_refresh(spark, data_dir, None, max_training_rows)
    )


def dashboard_smoke_run(
    spark: SparkSession, data_dir: str, sample_orders: int = SAMPLE_ORDERS
) -> DataFrame:
    """Run the full job on the earliest orders and verify its twelve outputs."""
    return outputs.verify_outputs(
        spark,
        _run_dashboard_refresh(spark, data_dir, sample_orders, MAX_TRAINING_ROWS),
        LEARNERS,
    )


def descriptive_reports_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six reports that need no model and return all their measures."""
    output_dir = create_scratch_folder(spark, "reports")
    files = dashboard.export_descriptive_reports(
        spark, read_tables(spark, data_dir), output_dir
    )
    return outputs.read_measures(spark, output_dir, files)


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the manifest of an unsampled run on the source tables."""
    features_df = model_frame(order_mart(read_tables(spark, data_dir)))
    output_dir = create_scratch_folder(spark, "manifest")
    publish(
        spark,
        output_dir,
        {
            outputs.MANIFEST: lambda: dashboard.build_run_manifest(
                features_df, data_dir, None, LEARNERS
            )
        },
    )
    return outputs.read_manifest(spark, output_dir)
