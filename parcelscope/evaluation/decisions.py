"""Threshold-based classification metrics and the daily risk queue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.evaluation.cases import count_labels_by_score, filter_valid_scores
from parcelscope.functions.measures import (
    null_as_false,
    null_as_zero,
    safe_divide,
    round_double_columns,
)
from parcelscope.functions.times import date_of
from parcelscope.marts.rollups import aggregate_per_order
from parcelscope.operators.joins import lookup
from parcelscope.operators.ordering import equal_frequency_bin, running_totals
from parcelscope.sources.scratch import materialize_to_parquet

DECISION_THRESHOLD = 0.5
# Thresholds compared on the dashboard.
SWEEP_THRESHOLDS = (0.2, 0.3, 0.4, 0.5, 0.6)
# The support queue holds the top 1 / QUEUE_SIZE_DIVISOR of orders by risk.
QUEUE_SIZE_DIVISOR = 5

METRIC_DECIMALS = 4
DIAGNOSTIC_DECIMALS = 6


def predicted_label() -> Column:
    return (F.col("probability") > DECISION_THRESHOLD).cast("int")


def _precision_recall_f1(
    true_positives: Column, predicted_positives: Column, actual_positives: Column
) -> list[Column]:
    """Return precision, recall and F1 for the positive class. Each is 0 when its denominator is 0."""
    return [
        null_as_zero(safe_divide(true_positives, predicted_positives)).alias(
            "precision"
        ),
        null_as_zero(safe_divide(true_positives, actual_positives)).alias("recall"),
        null_as_zero(
            safe_divide(2 * true_positives, predicted_positives + actual_positives)
        ).alias("f1"),
    ]


def confusion_summary(cases_df: DataFrame) -> DataFrame:
    """Return the confusion matrix counts per model."""
    is_positive = F.col("label") == 1
    is_flagged = predicted_label() == 1
    return cases_df.groupBy("model").agg(
        F.count_if(~is_positive & ~is_flagged).alias("true_negative"),
        F.count_if(~is_positive & is_flagged).alias("false_positive"),
        F.count_if(is_positive & ~is_flagged).alias("false_negative"),
        F.count_if(is_positive & is_flagged).alias("true_positive"),
    )


def classification_metrics(cases_df: DataFrame) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per model."""
    label = F.col("label")
    prediction = predicted_label()
    metrics_df = cases_df.groupBy("model").agg(
        safe_divide(F.count_if(label == prediction), F.count("*")).alias("accuracy"),
        *_precision_recall_f1(
            F.sum(label * prediction), F.sum(prediction), F.sum(label)
        ),
    )
    return round_double_columns(metrics_df, METRIC_DECIMALS)


def threshold_sweep(
    cases_df: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute metrics and alert volume at each threshold in one pass. A score equal to the threshold is flagged."""

    def compute_threshold_metrics(threshold: float) -> Column:
        is_flagged = F.col("probability") >= threshold
        true_positives = F.count_if(is_flagged & (F.col("label") == 1))
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            *_precision_recall_f1(
                true_positives, F.count_if(is_flagged), F.sum("label")
            ),
            F.count_if(is_flagged).alias("positive_predictions"),
        )

    sweeps_df = cases_df.groupBy("model").agg(
        F.array(*map(compute_threshold_metrics, thresholds)).alias("sweep")
    )
    return round_double_columns(
        sweeps_df.select("model", F.inline("sweep")), DIAGNOSTIC_DECIMALS
    )


def precision_recall_curve(cases_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 at every distinct score, marking each model's best threshold by F1."""
    cumulative_df = running_totals(
        count_labels_by_score(cases_df),
        ["model"],
        [F.desc("probability")],
        ["positives", "negatives"],
    )
    true_positives = F.col("positives_before") + F.col("positives")
    predicted_positives = (
        true_positives + F.col("negatives_before") + F.col("negatives")
    )
    curve_df = cumulative_df.select(
        "model",
        F.col("probability").alias("threshold"),
        predicted_positives.alias("flagged"),
        true_positives.alias("true_positive"),
        *_precision_recall_f1(
            true_positives, predicted_positives, F.col("positives_total")
        ),
    )
    # Materialize so Spark knows this side is small enough to broadcast and avoids shuffling the curve by model.
    best_thresholds_df = materialize_to_parquet(
        curve_df.groupBy("model").agg(
            F.max(F.struct("f1", "threshold"))["threshold"].alias("best")
        )
    )
    return (
        lookup(curve_df, best_thresholds_df, ["model"])
        .withColumn("is_best", F.col("threshold") == F.col("best"))
        .drop("best")
    )


def daily_risk_queue(
    scores_df: DataFrame,
    reviews_df: DataFrame,
    queue_size_divisor: int = QUEUE_SIZE_DIVISOR,
) -> DataFrame:
    """Return the highest-risk orders per model and day, excluding those already reviewed at scoring time."""
    first_reviews_df = aggregate_per_order(
        reviews_df, answered_at=F.min("review_answer_timestamp")
    )
    candidates_df = (
        lookup(
            filter_valid_scores(scores_df).where(F.col("scored_at").isNotNull()),
            first_reviews_df,
            ["order_id"],
        )
        .where(~null_as_false(F.col("answered_at") <= F.col("scored_at")))
        .groupBy("model", date_of("scored_at").alias("score_date"), "order_id")
        .agg(F.max("probability").alias("probability"), F.lit(1).alias("orders"))
    )
    ranked_df = running_totals(
        candidates_df,
        ["model", "score_date"],
        [F.desc("probability"), "order_id"],
        ["orders"],
    )
    return ranked_df.where(
        equal_frequency_bin("orders", queue_size_divisor) == 0
    ).select(
        "model",
        "score_date",
        (F.col("orders_before") + 1).cast("int").alias("queue_rank"),
        "order_id",
        "probability",
    )
