"""Ridge regression on two categorical factors, one of which may have arbitrarily high cardinality."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.measures import null_as_zero
from parcelscope.sources.scratch import checkpoint


def adjusted_means(
    df: DataFrame, subject_col: str, context_col: str, value_col: str, l2_penalty: float
) -> DataFrame:
    """Return ``(subject_col, rows, adjusted)``: each subject's mean value, adjusted for context effects.

    The model is ``value = overall mean + subject effect + context effect``, with ``l2_penalty`` on every
    squared effect. Subject effects have a closed form given the context effects, so only the latter are
    fitted. Subjects stay distributed; ``context_col`` should have low cardinality, such as state codes.
    """
    group_stats_df = checkpoint(
        df.groupBy(subject_col, context_col).agg(
            F.count("*").alias("n"), F.avg(value_col).alias("mean")
        )
    )
    overall_mean = group_stats_df.agg(
        F.sum(F.col("n") * F.col("mean")) / F.sum("n")
    ).first()[0]
    residual = F.col("mean")
    if overall_mean is not None:
        indexer = StringIndexer(
            inputCol=context_col, outputCol="level", stringOrderType="alphabetAsc"
        ).fit(group_stats_df)
        group_stats_df = indexer.transform(group_stats_df).withColumns(
            {"level": F.col("level").cast("int"), "mean": F.col("mean") - overall_mean}
        )
        context_effects = _fit_context_effects(
            group_stats_df, subject_col, len(indexer.labels), l2_penalty
        )
        residual = F.col("mean") - F.lit(context_effects)[F.col("level")]
    subject_effect = F.sum(F.col("n") * residual) / (F.sum("n") + l2_penalty)
    return group_stats_df.groupBy(subject_col).agg(
        F.sum("n").alias("rows"), (subject_effect + overall_mean).alias("adjusted")
    )


def _fit_context_effects(
    group_stats_df: DataFrame, subject_col: str, num_levels: int, l2_penalty: float
) -> list[float]:
    """Fit the exact context effects with a single weighted regression.

    Subtracting the fraction ``1 - sqrt(l2_penalty / (subject_count + l2_penalty))`` of a subject's means from
    its values and indicators eliminates its penalised effect, as in the random-effects transformation
    (quasi-demeaning) of panel data.
    """
    subject_window = Window.partitionBy(subject_col)
    subject_count = F.sum("n").over(subject_window)
    group_stats_df = group_stats_df.withColumns(
        {
            "pull": (1 - F.sqrt(l2_penalty / (subject_count + l2_penalty)))
            / subject_count,
            "subject_sum": F.sum(F.col("n") * F.col("mean")).over(subject_window),
            "subject_mix": F.map_from_entries(
                F.collect_list(F.struct("level", "n")).over(subject_window)
            ),
        }
    )
    indicators = F.transform(
        F.sequence(F.lit(0), F.lit(num_levels - 1)),
        lambda level: (level == F.col("level")).cast("double")
        - F.col("pull") * null_as_zero(F.col("subject_mix")[level]),
    )
    label = F.col("mean") - F.col("pull") * F.col("subject_sum")
    weight = F.col("n").cast("double")
    train_df = group_stats_df.select(
        label.alias("label"),
        array_to_vector(indicators).alias("features"),
        weight.alias("n"),
    )

    mean_label = F.sum(weight * F.col("label")) / F.sum(weight)
    mean_square = F.sum(weight * F.col("label") ** 2) / F.sum(weight)
    total_weight, variance = train_df.agg(
        F.sum(weight), mean_square - mean_label**2
    ).first()
    if variance <= 0:
        return [0.0] * num_levels
    # MLlib averages the loss over the weights and divides the penalty by the label's standard deviation.
    reg_param = l2_penalty * variance**0.5 / total_weight
    regression = LinearRegression(
        weightCol="n", fitIntercept=False, standardization=False, regParam=reg_param
    )
    return regression.fit(train_df).coefficients.toArray().tolist()
