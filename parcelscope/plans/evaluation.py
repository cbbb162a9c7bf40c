"""Queries that evaluate the external scorers in the score log against subsequent reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.evaluation import calibration, decisions, ranking
from parcelscope.evaluation.cases import build_labelled_cases
from parcelscope.sources.tables import read_tables


def _load_labelled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir)
    return build_labelled_cases(tables.scores, tables.reviews)


def confusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per scorer."""
    return decisions.confusion_summary(_load_labelled_cases(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per scorer."""
    return decisions.classification_metrics(_load_labelled_cases(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics and alert volume per scorer at five thresholds."""
    return decisions.threshold_sweep(_load_labelled_cases(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per scorer at every possible threshold."""
    return decisions.precision_recall_curve(_load_labelled_cases(spark, data_dir))


def daily_risk_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's highest-risk 20% of the scored orders that had no review yet."""
    tables = read_tables(spark, data_dir)
    return decisions.daily_risk_queue(tables.scores, tables.reviews)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC per scorer and identify the best scorer."""
    return ranking.roc_auc(_load_labelled_cases(spark, data_dir))


def roc_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each scorer's ROC-AUC."""
    return ranking.roc_auc_confidence_interval(_load_labelled_cases(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorer's ROC-AUC in a single pass."""
    return ranking.estimated_roc_auc(_load_labelled_cases(spark, data_dir))


def monthly_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scorer's ranking quality and calibration by month."""
    return ranking.monthly_model_monitor(_load_labelled_cases(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed low-review rates in five quantile bins per scorer."""
    return calibration.compute_calibration_bins(_load_labelled_cases(spark, data_dir))


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic mapping from each scorer's scores to observed low-review rates."""
    return calibration.fit_score_recalibration(_load_labelled_cases(spark, data_dir))
