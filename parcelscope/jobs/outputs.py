"""Expected dashboard files and schemas, with helpers to read and validate an output directory."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators.concurrency import run_concurrently
from parcelscope.operators.joins import union_by_name
from parcelscope.sources.csv_files import read_csv
from parcelscope.sources.files import Folder

# CSV header for each dashboard file, in manifest order.
REPORT_COLUMNS = {
    "executive_summary.csv": (
        "orders,delivered_orders,items,customers,sellers,products,customer_states,seller_states,total_gmv,"
        "item_revenue,freight_revenue,avg_order_value,avg_review,low_review_rate_pct,delay_rate_pct,"
        "avg_delivery_days,median_delivery_days"
    ),
    "monthly_orders_revenue.csv": "purchase_month,orders,revenue,avg_review,delay_rate,avg_delivery_days",
    "payment_summary.csv": "payment_type,transactions,value,avg_installments",
    "same_state_vs_cross_state_delivery.csv": (
        "same_state,items,avg_delivery_days,delay_rate,avg_freight,revenue,delay_rate_pct"
    ),
    "top_categories_summary.csv": (
        "product_category_name_english,orders,items,revenue,freight,avg_review,low_review_rate,delay_rate"
    ),
    "model_metrics.csv": "model,accuracy,roc_auc,precision,recall,f1",
    "feature_importance.csv": "feature,importance",
    "data_quality_summary.csv": (
        "orders,items,payments,reviews,products,customers,sellers,missing_review_share,undelivered_share,"
        "missing_seller_state_share,missing_category_share"
    ),
    "calibration_by_model.csv": "model,bin,mean_predicted_probability,observed_rate",
    "confusion_matrix_summary.csv": "model,true_negative,false_positive,false_negative,true_positive",
    "threshold_metrics.csv": "model,threshold,precision,recall,f1,positive_predictions",
}
# Key columns that identify a report row. All other columns are measures.
LABEL_COLUMNS = (
    "purchase_month",
    "payment_type",
    "same_state",
    "product_category_name_english",
    "feature",
    "model",
    "bin",
    "threshold",
)

MANIFEST = "model_run_metadata.json"
MANIFEST_SCHEMA = "raw_dir string, sample_orders int, test_rows bigint, models array<string>, dashboard_exports array<string>"


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.json(f"{output_dir}/{MANIFEST}", MANIFEST_SCHEMA)


def read_measures(
    spark: SparkSession, output_dir: str, file_names: Iterable[str] = REPORT_COLUMNS
) -> DataFrame:
    """Read the published reports and unpivot them into ``(report, row_key, measure, value)`` rows."""

    def read_report_measures(file_name: str) -> DataFrame:
        report_df = read_csv(spark, f"{output_dir}/{file_name}")
        key_cols = [name for name in report_df.columns if name in LABEL_COLUMNS]
        return report_df.select(
            F.lit(_file_stem(file_name)).alias("report"),
            (F.concat_ws("|", *key_cols) if key_cols else F.lit("all")).alias(
                "row_key"
            ),
            *(
                F.col(name).cast("double")
                for name in report_df.columns
                if name not in key_cols
            ),
        ).unpivot(["report", "row_key"], None, "measure", "value")

    return union_by_name(
        run_concurrently(spark, file_names, read_report_measures).values()
    )


def verify_outputs(
    spark: SparkSession, output_dir: str, expected_models: Collection[str]
) -> DataFrame:
    """Return a summary row per output. Raise if files or columns are missing or the models do not match exactly."""
    folder = Folder(spark, output_dir)
    missing_files = [
        file_name
        for file_name in (*REPORT_COLUMNS, MANIFEST)
        if not folder.exists(file_name)
    ]
    if missing_files:
        raise FileNotFoundError(
            f"The dashboard folder {output_dir} lacks {', '.join(missing_files)}"
        )

    outputs = run_concurrently(
        spark, REPORT_COLUMNS, lambda file_name: read_csv(spark, folder.path(file_name))
    )
    actual_cols = {
        file_name: report_df.columns for file_name, report_df in outputs.items()
    }
    expected_cols = {
        file_name: header.split(",") for file_name, header in REPORT_COLUMNS.items()
    }
    manifest = json.loads(folder.read_text(MANIFEST))
    outputs[MANIFEST] = read_manifest(spark, output_dir)
    actual_cols[MANIFEST], expected_cols[MANIFEST] = (
        list(manifest),
        outputs[MANIFEST].columns,
    )
    for file_name, columns in expected_cols.items():
        missing_cols = [name for name in columns if name not in actual_cols[file_name]]
        if missing_cols:
            raise ValueError(f"{file_name} lacks the columns {', '.join(missing_cols)}")

    evaluated_models = [
        row.model for row in outputs["model_metrics.csv"].select("model").collect()
    ]
    for actual_models in (evaluated_models, manifest["models"]):
        if sorted(actual_models) != sorted(expected_models):
            raise ValueError(
                f"Expected the models {sorted(expected_models)} but found {sorted(actual_models)}"
            )

    return union_by_name(
        output_df.agg(
            F.lit(_file_stem(file_name)).alias("output"),
            F.lit(",".join(actual_cols[file_name])).alias("fields"),
            F.sum(
                (
                    F.col("orders") if "orders" in output_df.columns else F.lit(None)
                ).cast("long")
            ).alias("orders"),
            F.count("*").alias("row_count"),
        )
        for file_name, output_df in outputs.items()
    )


def _file_stem(file_name: str) -> str:
    return file_name.rpartition(".")[0]
