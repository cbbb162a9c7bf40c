"""Queries that prepare features and train models."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from parcelscope.functions.orders import DELIVERY_COL
from parcelscope.functions.times import quarter_of
from parcelscope.marts.orders import order_mart
from parcelscope.models import (
    checkout,
    diagnostics,
    encoding,
    explanations,
    features,
    split,
)
from parcelscope.models.comparison import (
    ModelComparison,
    backtest,
    fit_and_score_split,
    standard_learners,
)
from parcelscope.models.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from parcelscope.models.forest import MAX_TRAINING_ROWS, ForestModel
from parcelscope.models.logistic import LogisticModel
from parcelscope.models.training import TrainingSet
from parcelscope.operators.scaling import ScalingStats
from parcelscope.sources.scratch import checkpoint, materialize_to_parquet
from parcelscope.sources.tables import read_tables

# For out-of-time validation, models train on orders delivered before this cutoff.
TRAINING_CUTOFF = datetime(2022, 9, 1)


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled table of fourteen features used to train the low-review models."""
    return features.model_frame(order_mart(read_tables(spark, data_dir)))


def _materialize_model_frame(
    spark: SparkSession, data_dir: str, *keep: Column | str
) -> DataFrame:
    return materialize_to_parquet(
        features.model_frame(order_mart(read_tables(spark, data_dir)), *keep)
    )


def _build_split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.stratified_split(_materialize_model_frame(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 80/20 train/test split of the labelled orders, stratified by label."""
    return split.stratified_split(
        checkpoint(model_frame(spark, data_dir).select("order_id", "label"))
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric features using training set statistics."""
    split_df = _build_split_frame(spark, data_dir)
    scaling_stats = ScalingStats.fit(
        split_df.where(split.is_training()), NUMERIC_FEATURES
    )
    return split_df.withColumns(scaling_stats.columns()).select(
        "order_id", "label", "split", *NUMERIC_FEATURES
    )


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's active one-hot indicator for each categorical feature."""
    split_df = _build_split_frame(spark, data_dir)
    vocabulary = encoding.fit_vocabulary(
        split_df.where(split.is_training()), CATEGORICAL_FEATURES
    )
    return encoding.encode_levels(split_df, vocabulary, CATEGORICAL_FEATURES)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance low and other reviews during training."""
    return split.class_weights(split.split_sizes(model_frame(spark, data_dir)))


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled order's low-review risk with the class-balanced logistic model."""
    return fit_and_score_split(_build_split_frame(spark, data_dir), LogisticModel.fit)


def forest_scores(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Score every labelled order's low-review risk with the class-balanced random forest."""
    return fit_and_score_split(
        _build_split_frame(spark, data_dir),
        partial(ForestModel.fit, max_training_rows=max_training_rows),
    )


def model_metrics(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Evaluate both low-review models on the same test set."""
    return ModelComparison.run(
        _build_split_frame(spark, data_dir), standard_learners(max_training_rows)
    ).metrics.orderBy("model")


def permutation_importance(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Measure the drop in the best model's accuracy when each feature is permuted."""
    return ModelComparison.run(
        _build_split_frame(spark, data_dir), standard_learners(max_training_rows)
    ).feature_importance()


def logistic_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-review odds ratios for each feature and categorical level."""
    return explanations.odds_ratios(_materialize_model_frame(spark, data_dir))


def order_risk_reasons(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return the three features that increase risk most for each order flagged by the random forest."""
    split_df = _build_split_frame(spark, data_dir)
    train_df = split_df.where(split.is_training())
    forest = ForestModel.fit(
        TrainingSet.of(train_df), max_training_rows=max_training_rows
    )
    return explanations.risk_reasons(forest, split_df, train_df)


def review_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the logistic model each quarter on earlier data only and report its ROC-AUC for that quarter."""
    return backtest(
        _materialize_model_frame(
            spark, data_dir, quarter_of(DELIVERY_COL).alias("test_quarter")
        ),
        "test_quarter",
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations among the numeric features and the label."""
    return diagnostics.feature_correlations(
        materialize_to_parquet(model_frame(spark, data_dir).drop(*CATEGORICAL_FEATURES))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift against a baseline of all labelled orders."""
    return diagnostics.compute_feature_drift(
        _materialize_model_frame(spark, data_dir, "purchase_month")
    )


def late_risk_at_purchase(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the late-delivery probability of each order since the cutoff, using only data known at checkout."""
    return checkout.predict_late_risk(read_tables(spark, data_dir), cutoff)


def delivery_promise_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a delivery promise for each order since the cutoff, targeting a 90% on-time rate."""
    return checkout.predict_delivery_promises(
        checkout.build_checkout_features(read_tables(spark, data_dir), cutoff)
    )
