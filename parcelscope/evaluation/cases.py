"""Labelled cases, the input to every evaluation: rows of ``model``, ``probability`` and a 0/1 ``label``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.orders import is_low_review
from parcelscope.marts.rollups import review_rollup
from parcelscope.operators.joins import lookup


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    return scores_df.where(F.col("probability").between(0, 1))


def build_labelled_cases(scores_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Join valid scores to their order's label (1 for a low review), dropping orders without a review score."""
    labels_df = review_rollup(
        reviews_df.where(F.col("review_score").isNotNull())
    ).select("order_id", is_low_review().cast("int").alias("label"))
    return lookup(filter_valid_scores(scores_df), labels_df, ["order_id"], "inner")


def count_labels_by_score(
    cases_df: DataFrame, group_cols: Sequence[str] = ("model",)
) -> DataFrame:
    """Count positive and negative labels per group and distinct probability."""
    return cases_df.groupBy(*group_cols, "probability").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
