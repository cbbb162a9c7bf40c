"""Test model evaluation metrics on datasets small enough to verify by hand or by pairwise comparison."""

import random

import pytest

from parcelscope.evaluation import calibration, decisions, ranking
from parcelscope.plans import evaluation
from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.exact import pairwise_auc

PREDICTIONS_SCHEMA = "model string, probability double, label int"

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture
def cases(spark):
    return create_dataframe(
        spark,
        [
            ("m", *pair)
            for pair in zip([0.1, 0.2, 0.5, 0.5, 0.5, 0.9], [0, 0, 0, 1, 1, 1])
        ],
        PREDICTIONS_SCHEMA,
    )


def test_threshold_is_exclusive_for_predictions_and_inclusive_in_sweep(cases):
    assert_rows(decisions.confusion_summary(cases), [("m", 3, 0, 2, 1)])
    assert_rows(
        decisions.classification_metrics(cases), [("m", 0.6667, 1.0, 0.3333, 0.5)]
    )
    sweep_df = decisions.threshold_sweep(cases, [0.5, 1])
    assert_rows(
        sweep_df, [("m", 0.5, 0.75, 1.0, 0.857143, 4), ("m", 1.0, 0.0, 0.0, 0.0, 0)]
    )


def test_equal_scores_share_a_calibration_bin(cases):
    assert_rows(
        calibration.compute_calibration_bins(cases),
        [("m", 1, 0.15, 0.0), ("m", 2, 0.5, 0.666667), ("m", 3, 0.9, 1.0)],
    )


def test_best_model_selection_requires_both_classes_and_breaks_ties_by_name(
    spark, cases
):
    tied_df = cases.replace("m", "a")
    single_class_df = create_dataframe(spark, [("A", 0.3, 1)], PREDICTIONS_SCHEMA)
    expected = [
        ("m", 3, 3, 0.8889, False),
        ("a", 3, 3, 0.8889, True),
        ("A", 1, 0, None, False),
    ]
    assert_rows(ranking.roc_auc(cases.union(tied_df).union(single_class_df)), expected)


def test_exact_and_estimated_auc_match_pairwise_auc_across_score_distributions(spark):
    rng = random.Random(1)
    scorers = {
        "spread": lambda label: rng.random() ** (2 - label),
        "crowded": lambda label: 0.5 + 1e-9 * rng.gauss(label, 1),
        "steps": lambda label: rng.randint(label, 3) / 3,
        "constant": lambda label: 0.5,
    }
    labels = [int(rng.random() < 0.3) for _ in range(5_000)]
    scores = {
        name: [scorer(label) for label in labels] for name, scorer in scorers.items()
    }
    rows = [(name, *pair) for name in scores for pair in zip(scores[name], labels)]
    predictions_df = create_dataframe(
        spark, [*rows, ("one", 0.1, 0)], PREDICTIONS_SCHEMA
    )
    expected = [
        (name, sum(labels), labels.count(0), pairwise_auc(labels, scores[name]))
        for name in scores
    ]
    assert_rows(
        ranking.compute_auc_by_group(predictions_df), [*expected, ("one", 0, 1, None)]
    )
    assert_rows(
        ranking.estimated_roc_auc(predictions_df),
        [*expected, ("one", 0, 1, None)],
        tolerance=0.002,
    )


def test_recalibration_is_monotonic_and_preserves_positive_count(spark, medium_dir):
    recalibrated = (
        evaluation.score_recalibration(spark, medium_dir)
        .toPandas()
        .sort_values("probability")
    )
    assert recalibrated["model"].nunique() == 4
    for _, group in recalibrated.groupby("model"):
        assert (
            group["calibrated"].is_monotonic_increasing
            and group["calibrated"].between(0, 1).all()
        )
        assert (group["cases"] * group["calibrated"]).sum() == pytest.approx(
            group["positives"].sum()
        )
