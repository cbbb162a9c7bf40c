"""Global feature importance and per-order explanations for the low-review models."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.evaluation.decisions import DIAGNOSTIC_DECIMALS, predicted_label
from parcelscope.functions.measures import round_double_columns, total
from parcelscope.models.bulk import to_bulk_scorer
from parcelscope.models.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from parcelscope.models.logistic import LogisticModel
from parcelscope.models.split import SEED
from parcelscope.models.training import Classifier, TrainingSet
from parcelscope.operators.concurrency import ensure_min_partitions
from parcelscope.operators.joins import union_by_name
from parcelscope.sources.scratch import checkpoint

PERMUTATION_REPEATS = 8
PERMUTATION_BLOCK_ROWS = 100
# Each row is exploded into one variant per feature, so tasks are sized by row count rather than by bytes.
ROWS_PER_TASK = 100_000
REASONS_PER_ORDER = 3

ODDS_RATIO_SCHEMA = (
    "feature string, kind string, level string, orders bigint, odds_ratio double"
)


def _scoring_task_count(df: DataFrame, row_count: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_TASK),
    )


def _substitute_features(
    df: DataFrame, replacements: Mapping[str, Column]
) -> DataFrame:
    """Explode each row into one variant per ``feature`` with that feature replaced, skipping unchanged variants."""
    changed_features = [
        F.when(~F.col(name).eqNullSafe(value), F.lit(name))
        for name, value in replacements.items()
    ]
    feature = F.col("feature")
    updated_cols = {
        name: F.when(feature == name, value).otherwise(F.col(name))
        for name, value in replacements.items()
    }
    return (
        df.withColumn("feature", F.explode(F.array(*changed_features)))
        .where(feature.isNotNull())
        .withColumns(updated_cols)
    )


def with_permuted_values(
    df: DataFrame, row_count: int, columns: Sequence[str], shuffles: int, seed: int
) -> DataFrame:
    """Repeat each row once per ``shuffle`` and add a ``donor`` struct with ``columns`` from another row.

    Each permutation hashes the rows into random blocks, orders each block randomly and shifts its values
    cyclically by one. Every row is therefore a donor exactly once and can receive any other row's values.
    """
    row_hash = F.xxhash64(F.lit(seed), "shuffle", "order_id")
    block_window = Window.partitionBy("shuffle", "block").orderBy(row_hash, "order_id")
    values = F.struct(*columns)
    return (
        df.withColumn("shuffle", F.explode(F.sequence(F.lit(1), F.lit(shuffles))))
        .withColumn(
            "block",
            F.pmod(row_hash, F.lit(max(1, row_count // PERMUTATION_BLOCK_ROWS))),
        )
        .repartition(_scoring_task_count(df, row_count * shuffles), "shuffle", "block")
        .withColumn(
            "donor",
            F.coalesce(
                F.lead(values).over(block_window), F.first(values).over(block_window)
            ),
        )
        .drop("block")
    )


def permutation_importance(
    model: Classifier,
    scored_df: DataFrame,
    features: Sequence[str] = FEATURES,
    shuffles: int = PERMUTATION_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the mean decrease in accuracy from permuting each raw feature, in descending order.

    ``scored_df`` holds the materialised test rows with the model's ``probability``. All permutations of all
    features are scored in a single pass.
    """
    is_correct = (predicted_label() == F.col("label")).cast("int")
    row_count = scored_df.count()
    test_df = scored_df.select(
        "order_id", "label", *features, is_correct.alias("was_correct")
    )
    permuted_df = with_permuted_values(test_df, row_count, features, shuffles, seed)
    rescored_df = to_bulk_scorer(model).score(
        _substitute_features(
            permuted_df, {name: F.col("donor")[name] for name in features}
        )
    )
    losses_df = rescored_df.groupBy("feature").agg(
        F.sum(F.col("was_correct") - is_correct).alias("lost")
    )
    # A constant feature produces no variants but must still be reported with an importance of 0.
    num_trials = max(row_count, 1) * shuffles
    importance_df = losses_df.agg(
        *(
            (total(F.when(F.col("feature") == name, F.col("lost"))) / num_trials).alias(
                name
            )
            for name in features
        )
    ).unpivot([], list(features), "feature", "importance")
    return round_double_columns(
        importance_df.orderBy(F.desc("importance"), "feature"), DIAGNOSTIC_DECIMALS
    )


def risk_reasons(
    model: Classifier,
    orders_df: DataFrame,
    train_df: DataFrame,
    max_reasons: int = REASONS_PER_ORDER,
) -> DataFrame:
    """Return the features that increase the risk most for each order flagged by the model.

    ``risk_added`` is the drop in probability when only that feature is replaced by its baseline among training
    orders with label 0: the median for numeric features and the mode for categorical ones. If no single
    feature increases an order's risk, the order gets one row with a null feature and ``explained`` set to false.
    """
    baseline_row = (
        train_df.where(F.col("label") == 0)
        .agg(
            *(F.percentile_approx(name, 0.5).alias(name) for name in NUMERIC_FEATURES),
            *(
                F.mode(name, deterministic=True).alias(name)
                for name in CATEGORICAL_FEATURES
            ),
        )
        .first()
    )
    replacements = {name: F.lit(baseline_row[name]) for name in FEATURES}

    def to_string_map(values: Mapping[str, Column]) -> Column:
        return F.map_from_arrays(
            F.lit(list(values)),
            F.array(*(value.cast("string") for value in values.values())),
        )

    model = to_bulk_scorer(model)
    # Checkpoint before filtering; otherwise Catalyst pushes the predicate down and evaluates the model twice.
    scored_df = checkpoint(
        model.score(ensure_min_partitions(orders_df.select("order_id", *FEATURES)))
    )
    flagged_df = scored_df.where(predicted_label() == 1).withColumnRenamed(
        "probability", "risk"
    )
    flagged_df = flagged_df.repartition(
        _scoring_task_count(flagged_df, flagged_df.count()), "order_id"
    ).withColumn("values", to_string_map({name: F.col(name) for name in FEATURES}))
    variants_df = (
        _substitute_features(flagged_df, replacements)
        .withColumn("value", F.col("values")[F.col("feature")])
        .drop("values")
    )
    effects_df = model.score(variants_df).select(
        "order_id",
        F.col("risk").alias("probability"),
        "feature",
        "value",
        to_string_map(replacements)[F.col("feature")].alias("typical_value"),
        (F.col("risk") - F.col("probability")).alias("risk_added"),
    )
    fallback_df = flagged_df.select(
        "order_id", F.col("risk").alias("probability"), F.lit(0.0).alias("risk_added")
    )
    rank = F.row_number().over(
        Window.partitionBy("order_id").orderBy(F.desc("risk_added"), "feature")
    )
    reasons_df = union_by_name([effects_df, fallback_df]).withColumns(
        {"reason_rank": rank, "explained": F.col("risk_added") > 0}
    )
    return reasons_df.where(
        F.col("reason_rank") <= F.when(F.col("explained"), max_reasons).otherwise(1)
    ).select(
        "order_id",
        "probability",
        "reason_rank",
        "feature",
        "value",
        "typical_value",
        "risk_added",
        "explained",
    )


def odds_ratios(df: DataFrame) -> DataFrame:
    """Fit a logistic regression on all rows and return each input's odds ratio for label 1.

    Ratios for numeric features are per standard deviation. The result is empty unless both labels are present.
    """
    if df.select("label").distinct().count() < 2:
        return df.sparkSession.createDataFrame([], ODDS_RATIO_SCHEMA)
    training_set = TrainingSet.of(df)
    model = LogisticModel.fit(training_set)

    numeric_features_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(NUMERIC_FEATURES))).alias("feature"),
        F.lit("numeric").alias("kind"),
        F.lit(0).alias("slot"),
        F.lit(training_set.size).alias("train_rows"),
    )
    level = F.when(F.col("kind") == "frequent", F.col("level")).otherwise("")
    coefficients = F.coalesce(
        *(
            F.when(F.col("feature") == name, F.lit(values))
            for name, values in model.coefficients.items()
        )
    )
    return (
        union_by_name([numeric_features_df, model.encoder.vocabulary])
        .groupBy("feature", "kind", level.alias("level"))
        .agg(
            F.sum("train_rows").alias("orders"),
            F.exp(F.max(F.get(coefficients, "slot"))).alias("odds_ratio"),
        )
    )
