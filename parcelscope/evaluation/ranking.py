"""ROC AUC metrics, which measure how well scores rank low-review orders above other orders.

AUC is the fraction of (positive, negative) pairs that are ranked correctly, with ties counting as 0.5.
It is computed from running totals over the distinct scores, without generating the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.evaluation.cases import count_labels_by_score
from parcelscope.evaluation.decisions import METRIC_DECIMALS
from parcelscope.functions.measures import safe_divide, round_double_columns
from parcelscope.functions.times import month_of
from parcelscope.operators.ordering import running_totals

NORMAL_95 = 1.96
MIN_CLASS_SIZE = 10
# These settings keep the estimated AUC within 2 / ESTIMATE_POINTS of the exact value for any distribution.
ESTIMATE_POINTS = 1_000
ESTIMATE_ACCURACY = 10_000


def _cumulative_score_counts(
    cases_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return running_totals(
        count_labels_by_score(cases_df, group_cols),
        group_cols,
        ["probability"],
        ["positives", "negatives"],
    )


def _count_below(count_col: str) -> Column:
    """Count the cases of a class below the current score, with ties counting as 0.5."""
    return F.col(f"{count_col}_before") + F.col(count_col) / 2


def _auc_expr() -> Column:
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return safe_divide(
        F.sum(F.col("positives") * _count_below("negatives")), pair_count
    )


def compute_auc_by_group(
    cases_df: DataFrame, group_cols: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute the exact, unrounded AUC per group. The AUC is null if either class is missing."""
    return (
        _cumulative_score_counts(cases_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _auc_expr().alias("roc_auc"),
        )
    )


def roc_auc(cases_df: DataFrame) -> DataFrame:
    """Return the rounded AUC per model and mark the best model, breaking ties by ascending model name."""
    rank_window = Window.orderBy(F.desc_nulls_last("roc_auc"), "model")
    is_best = (F.row_number().over(rank_window) == 1) & F.col("roc_auc").isNotNull()
    return round_double_columns(
        compute_auc_by_group(cases_df), METRIC_DECIMALS
    ).withColumn("is_best", is_best)


def monthly_model_monitor(cases_df: DataFrame) -> DataFrame:
    """Compute AUC and calibration metrics per model and scoring month."""
    group_cols = ["model", "scored_month"]
    probability = F.col("probability")
    positives = F.col("positives")
    negatives = F.col("negatives")
    case_count = F.sum(positives + negatives)
    return (
        _cumulative_score_counts(
            cases_df.withColumn("scored_month", month_of("scored_at")), group_cols
        )
        .groupBy(*group_cols)
        .agg(
            case_count.alias("cases"),
            (F.sum(probability * (positives + negatives)) / case_count).alias(
                "mean_probability"
            ),
            (F.sum(positives) / case_count).alias("observed_rate"),
            (
                F.sum(positives * (1 - probability) ** 2 + negatives * probability**2)
                / case_count
            ).alias("brier_score"),
            _auc_expr().alias("roc_auc"),
        )
    )


def roc_auc_confidence_interval(
    cases_df: DataFrame, min_class_size: int = MIN_CLASS_SIZE
) -> DataFrame:
    """Compute AUC and its 95% confidence interval using DeLong's method, which needs no resampling."""

    def compute_variance_of_mean(count_col: str, other_count_col: str) -> Column:
        weight = F.col(count_col)
        placement = _count_below(other_count_col) / F.col(f"{other_count_col}_total")
        variance = (
            F.sum(weight * placement**2) / F.sum(weight)
            - (F.sum(weight * placement) / F.sum(weight)) ** 2
        )
        return F.greatest(variance, F.lit(0.0)) / (F.sum(weight) - 1)

    margin = NORMAL_95 * F.sqrt(
        compute_variance_of_mean("positives", "negatives")
        + compute_variance_of_mean("negatives", "positives")
    )
    return (
        _cumulative_score_counts(cases_df, ["model"])
        .where(F.least("positives_total", "negatives_total") >= max(min_class_size, 2))
        .groupBy("model")
        .agg(
            _auc_expr().alias("roc_auc"),
            F.greatest(_auc_expr() - margin, F.lit(0.0)).alias("ci_low"),
            F.least(_auc_expr() + margin, F.lit(1.0)).alias("ci_high"),
        )
    )


def estimated_roc_auc(cases_df: DataFrame) -> DataFrame:
    """Approximate AUC from evenly spaced quantiles of each class, in one pass and without sorting the cases.

    Unlike fixed-width bins, quantiles adapt to skewed score distributions.
    """
    quantile_levels = F.lit(
        [(i + 0.5) / ESTIMATE_POINTS for i in range(ESTIMATE_POINTS)]
    )
    quantiles_df = cases_df.groupBy("model", "label").agg(
        F.count("*").alias("size"),
        F.percentile_approx("probability", quantile_levels, ESTIMATE_ACCURACY).alias(
            "points"
        ),
    )
    is_positive = F.col("label") == 1
    cumulative_window = Window.partitionBy("model").orderBy("probability")
    return (
        quantiles_df.repartition("model")
        .withColumn("probability", F.explode("points"))
        .groupBy("model", "probability")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.max(F.when(is_positive, F.col("size")).otherwise(0)).alias(
                "positive_cases"
            ),
            F.max(F.when(~is_positive, F.col("size")).otherwise(0)).alias(
                "negative_cases"
            ),
        )
        .withColumn(
            "negatives_before",
            F.sum("negatives").over(cumulative_window) - F.col("negatives"),
        )
        .groupBy("model")
        .agg(F.max("positive_cases"), F.max("negative_cases"), _auc_expr())
        .toDF("model", "positives", "negatives", "roc_auc")
    )
