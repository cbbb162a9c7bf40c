"""Correlation and drift diagnostics for the model features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.measures import safe_divide
from parcelscope.models.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from parcelscope.operators.joins import lookup, union_by_name
from parcelscope.operators.ordering import equal_frequency_bin, running_totals
from parcelscope.operators.scaling import ScalingStats
from parcelscope.sources.scratch import materialize_to_parquet

DRIFT_BUCKETS = 5


def _unpivot_features(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.unpivot(list(id_cols), list(columns), "feature", "value")


def feature_correlations(
    df: DataFrame, columns: Sequence[str] = (*NUMERIC_FEATURES, "label")
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each column pair, or null if either column is constant.

    Values and ranks are centred first, so each correlation can be computed from sums of products alone.
    """
    value_counts_df = (
        _unpivot_features(df, [], columns)
        .groupBy("feature", "value")
        .agg(F.count("*").alias("rows"))
    )
    centred_rank = F.col("rows_before") + (F.col("rows") - F.col("rows_total")) / 2
    totals_df = running_totals(value_counts_df, ["feature"], ["value"], ["rows"])
    ranks_df = materialize_to_parquet(
        totals_df.select("feature", "value", centred_rank.alias("rank"))
    )
    ranked_df = df.select(*columns)
    for name in columns:
        feature_ranks_df = ranks_df.where(F.col("feature") == name).select(
            F.col("value").alias(name), "rank"
        )
        ranked_df = (
            ranked_df.join(feature_ranks_df, name)
            .withColumn(name, F.col("rank"))
            .drop("rank")
        )
    scaled_df = df.withColumns(ScalingStats.fit(df, columns).columns())
    return (
        union_by_name(
            [
                _pairwise_correlations(scaled_df, columns, "pearson"),
                _pairwise_correlations(ranked_df, columns, "spearman"),
            ]
        )
        .groupBy("feature_a", "feature_b", "orders")
        .agg(F.max("pearson").alias("pearson"), F.max("spearman").alias("spearman"))
    )


def _pairwise_correlations(
    centred_df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    names = sorted(columns)
    sums_sql = ", ".join(
        f"sum(`{min(a, b)}` * `{max(a, b)}`)" for a in names for b in names
    )
    moments_df = centred_df.selectExpr(
        "count(*) AS orders", f"array({sums_sql}) AS products"
    )

    def get_product_sum(row_index: Column, col_index: Column) -> Column:
        return F.col("products")[row_index * len(names) + col_index]

    a, b = F.col("a"), F.col("b")
    correlation = safe_divide(
        get_product_sum(a, b), F.sqrt(get_product_sum(a, a) * get_product_sum(b, b))
    )
    return (
        moments_df.select("*", F.posexplode(F.lit(names)).alias("a", "feature_a"))
        .select("*", F.posexplode(F.lit(names)).alias("b", "feature_b"))
        .where(a < b)
        .withColumn(
            output_col,
            F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(
                correlation
            ),
        )
        .select("feature_a", "feature_b", "orders", output_col)
    )


def compute_feature_drift(
    df: DataFrame, period_col: str = "purchase_month", num_buckets: int = DRIFT_BUCKETS
) -> DataFrame:
    """Compute the total variation distance between each feature's per-period and overall distributions.

    Numeric features are bucketed by overall rank and categorical features by level. The distance is the sum of the
    positive differences between period and overall proportions, so buckets missing from a period need no rows.
    """

    def count_values(columns: Sequence[str]) -> DataFrame:
        return (
            _unpivot_features(df, [period_col], columns)
            .groupBy("feature", "value", period_col)
            .agg(F.count("*").alias("rows"))
        )

    numeric_counts_df = (
        running_totals(count_values(NUMERIC_FEATURES), ["feature"], ["value"], ["rows"])
        .groupBy(
            "feature",
            equal_frequency_bin("rows", num_buckets).cast("string").alias("value"),
            period_col,
        )
        .agg(F.sum("rows").alias("rows"))
    )
    bucket_counts_df = union_by_name(
        [numeric_counts_df, count_values(CATEGORICAL_FEATURES)]
    ).withColumn(
        "bucket_rows", F.sum("rows").over(Window.partitionBy("feature", "value"))
    )
    period_totals_df = (
        df.groupBy(period_col)
        .agg(F.count("*").alias("orders"))
        .withColumn("all_orders", F.sum("orders").over(Window.partitionBy()))
    )
    proportion_diff = F.col("rows") / F.col("orders") - F.col("bucket_rows") / F.col(
        "all_orders"
    )
    return (
        lookup(bucket_counts_df, period_totals_df, [period_col], "inner")
        .groupBy(period_col, "feature", "orders")
        .agg(F.sum(F.greatest(proportion_diff, F.lit(0.0))).alias("drift"))
    )
