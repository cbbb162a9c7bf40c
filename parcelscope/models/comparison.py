"""Train the low-review models and evaluate them on a holdout set or with a backtest."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.evaluation.decisions import classification_metrics, predicted_label
from parcelscope.evaluation.ranking import compute_auc_by_group, roc_auc
from parcelscope.models.bulk import to_bulk_scorer
from parcelscope.models.explanations import permutation_importance
from parcelscope.models.forest import MAX_TRAINING_ROWS, ForestModel
from parcelscope.models.logistic import LogisticModel
from parcelscope.models.split import is_training
from parcelscope.models.training import Classifier, TrainingSet
from parcelscope.operators.concurrency import run_concurrently, ensure_min_partitions
from parcelscope.operators.joins import union_by_name
from parcelscope.sources.scratch import checkpoint

Learner = Callable[[TrainingSet], Classifier]


def standard_learners(max_training_rows: int = MAX_TRAINING_ROWS) -> dict[str, Learner]:
    """Return the learners for the published models by name. Earlier entries win ties in model selection."""
    fit_forest = partial(ForestModel.fit, max_training_rows=max_training_rows)
    return {"Logistic Regression": LogisticModel.fit, "Random Forest": fit_forest}


LEARNERS = standard_learners()


def fit_and_score_split(split_df: DataFrame, learner: Learner) -> DataFrame:
    """Fit on the training rows, then score both the training and test rows."""
    model = learner(TrainingSet.of(split_df.where(is_training())))
    scored_df = model.score(ensure_min_partitions(split_df))
    return scored_df.select(
        "order_id",
        "label",
        "split",
        "probability",
        predicted_label().alias("prediction"),
    )


@dataclass(frozen=True)
class ModelComparison:
    """Models fitted on the same train/test split, with their test predictions and metrics."""

    models: dict[str, Classifier]
    cases: DataFrame
    metrics: DataFrame

    @classmethod
    def run(
        cls, split_df: DataFrame, learners: Mapping[str, Learner] = LEARNERS
    ) -> ModelComparison:
        """Fit preprocessing once, train the models concurrently and evaluate them on the test set."""
        training_set = TrainingSet.of(split_df.where(is_training()))
        models = run_concurrently(
            split_df.sparkSession,
            learners,
            lambda name: to_bulk_scorer(learners[name](training_set)),
        )
        test_df = ensure_min_partitions(split_df.where(~is_training()))
        scored_df = checkpoint(
            union_by_name(
                model.score(test_df).withColumn("model", F.lit(name))
                for name, model in models.items()
            )
        )
        metrics_df = classification_metrics(scored_df).join(roc_auc(scored_df), "model")
        metrics_df = metrics_df.select(
            "model", "accuracy", "roc_auc", "precision", "recall", "f1"
        )
        return cls(models, scored_df, checkpoint(metrics_df))

    def best_model(self) -> str:
        """Return the name of the model with the highest rounded ROC-AUC."""
        auc_by_model = dict(self.metrics.select("model", "roc_auc").collect())
        return max(self.models, key=lambda name: auc_by_model[name] or 0.0)

    def feature_importance(self) -> DataFrame:
        """Compute permutation importance for the best model on the test set."""
        best_name = self.best_model()
        return permutation_importance(
            self.models[best_name], self.cases.where(F.col("model") == best_name)
        )


def backtest(
    df: DataFrame, period_col: str, learner: Learner = LogisticModel.fit
) -> DataFrame:
    """Run an expanding-window backtest: compute each period's ROC-AUC after training on all earlier periods.

    Periods sort lexicographically. A period is skipped unless its training and test sets each contain both labels.
    """
    spark = df.sparkSession
    period_counts = df.groupBy(period_col).agg(F.count("*"), F.sum("label")).collect()
    prior_row_count = prior_positive_count = 0
    train_sizes = {}
    for period, row_count, positive_count in sorted(period_counts):
        if (
            0 < positive_count < row_count
            and 0 < prior_positive_count < prior_row_count
        ):
            train_sizes[period] = prior_row_count
        prior_row_count = prior_row_count + row_count
        prior_positive_count = prior_positive_count + positive_count

    def select_evaluation_columns(scored_df: DataFrame, train_size: int) -> DataFrame:
        return scored_df.select(
            period_col,
            F.lit(train_size).cast("long").alias("train_rows"),
            "label",
            "probability",
        )

    def fit_and_score_period(period: str) -> DataFrame:
        model = learner(TrainingSet.of(df.where(F.col(period_col) < period)))
        return checkpoint(
            select_evaluation_columns(
                model.score(df.where(F.col(period_col) == period)), train_sizes[period]
            )
        )

    empty_df = select_evaluation_columns(
        df.limit(0).withColumn("probability", F.lit(0.0)), 0
    )
    predictions_df = union_by_name(
        [empty_df, *run_concurrently(spark, train_sizes, fit_and_score_period).values()]
    )
    return compute_auc_by_group(predictions_df, [period_col, "train_rows"]).select(
        period_col,
        "train_rows",
        (F.col("positives") + F.col("negatives")).alias("test_rows"),
        F.col("positives").alias("test_positives"),
        "roc_auc",
    )
