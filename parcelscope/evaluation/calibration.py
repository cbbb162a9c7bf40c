"""Probability calibration: compare scores with observed low-review rates and recalibrate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.evaluation.cases import count_labels_by_score
from parcelscope.evaluation.decisions import DIAGNOSTIC_DECIMALS
from parcelscope.functions.measures import safe_divide, round_double_columns
from parcelscope.operators.isotonic import isotonic_rates
from parcelscope.operators.ordering import running_totals

CALIBRATION_BINS = 5


def _count_cases_per_score(cases_df: DataFrame) -> DataFrame:
    case_count = F.col("positives") + F.col("negatives")
    return count_labels_by_score(cases_df).select(
        "model", "probability", case_count.alias("cases"), "positives"
    )


def compute_calibration_bins(
    cases_df: DataFrame, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Return the mean predicted probability and observed rate per model and quantile bin, omitting empty bins.

    A score exceeds an interpolated quantile if and only if the number of lower-scoring cases exceeds the
    quantile's position. Comparing counts avoids floating-point error at the bin edges.
    """
    cumulative_df = running_totals(
        _count_cases_per_score(cases_df), ["model"], ["probability"], ["cases"]
    )
    above_edge_conditions = (
        F.col("cases_before") * num_bins > (F.col("cases_total") - 1) * edge
        for edge in range(1, num_bins)
    )
    bin_index = sum(
        (condition.cast("int") for condition in above_edge_conditions), F.lit(0)
    )
    bins_df = cumulative_df.groupBy("model", bin_index.alias("bin")).agg(
        safe_divide(F.sum(F.col("probability") * F.col("cases")), F.sum("cases")).alias(
            "mean_predicted_probability"
        ),
        safe_divide(F.sum("positives"), F.sum("cases")).alias("observed_rate"),
    )
    renumbered_df = bins_df.withColumn(
        "bin", F.row_number().over(Window.partitionBy("model").orderBy("bin"))
    )
    return round_double_columns(renumbered_df, DIAGNOSTIC_DECIMALS)


def fit_score_recalibration(cases_df: DataFrame) -> DataFrame:
    """Fit an isotonic regression per model that maps each distinct score to a calibrated low-review rate."""
    fitted_df = isotonic_rates(
        _count_cases_per_score(cases_df), "model", "probability", "cases", "positives"
    )
    return fitted_df.withColumnRenamed("fitted", "calibrated")
