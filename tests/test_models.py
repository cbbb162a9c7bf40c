"""Test preprocessing and models against exact reference solutions and holdout metrics."""

import math
import random
from collections import Counter
from datetime import timedelta
from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.functions.orders import (
    DELIVERY_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_COL,
)
from parcelscope.models import checkout
from parcelscope.models.bulk import BulkForest
from parcelscope.models.comparison import ModelComparison, fit_and_score_split
from parcelscope.models.encoding import Encoder
from parcelscope.models.explanations import (
    odds_ratios,
    permutation_importance,
    risk_reasons,
    with_permuted_values,
)
from parcelscope.models.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from parcelscope.models.forest import ForestModel
from parcelscope.models.split import is_training, stratified_sample, stratified_split
from parcelscope.models.training import TrainingSet
from parcelscope.plans import models, streams
from parcelscope.plans.models import TRAINING_CUTOFF
from parcelscope.session import session_settings
from parcelscope.sources.scratch import checkpoint
from parcelscope.sources.tables import read_tables
from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.exact import ExactLogistic, run_reference_sql, pairwise_auc


class StubModel:
    """Stub model that computes its probability from a given SQL expression."""

    def __init__(self, probability: str):
        self.probability = probability

    def score(self, df):
        return df.withColumn("probability", F.expr(self.probability).cast("double"))


@pytest.fixture(scope="module")
def frame(medium_dir):
    deliveries = run_reference_sql("order_mart", medium_dir)[["order_id", DELIVERY_COL]]
    return run_reference_sql("model_frame", medium_dir).merge(deliveries)


@pytest.fixture(scope="module")
def split(spark, medium_dir):
    return stratified_split(checkpoint(models.model_frame(spark, medium_dir)))


@pytest.fixture(scope="module")
def forest_scores(spark, medium_dir, frame):
    return frame.merge(models.forest_scores(spark, medium_dir).toPandas())


@pytest.mark.parametrize(
    ("size", "positives"), [(0, 0), (1, 1), (2, 1), (7, 0), (10, 3), (20_001, 2_503)]
)
def test_stratified_split_has_exact_size_and_label_counts(spark, size, positives):
    rows = [(f"o{i}", int(i < positives)) for i in range(size)]
    test_rows = (
        stratified_split(create_dataframe(spark, rows, "order_id string, label int"))
        .where(~is_training())
        .collect()
    )
    test_size = math.ceil(size / 5)
    assert len(test_rows) == test_size
    assert sum(row.label for row in test_rows) == (
        math.floor(test_size * positives / size + 0.5) if size else 0
    )


def test_split_depends_on_seed_but_not_partitioning_or_id_order(spark):
    orders_df = create_dataframe(
        spark, [(f"{i:05}", i % 2) for i in range(5_000)], "order_id string, label int"
    )

    def get_test_ids(df, **options):
        return {
            int(row.order_id)
            for row in stratified_split(df, **options).where(~is_training()).collect()
        }

    test_ids = get_test_ids(orders_df)
    assert test_ids == get_test_ids(
        orders_df.repartition(3).sortWithinPartitions(F.desc("order_id"))
    )
    assert 140 < len(test_ids & get_test_ids(orders_df, seed=1)) < 260
    assert all(
        140 < count < 260
        for count in Counter(order_id // 1_000 for order_id in test_ids).values()
    )


def test_scaled_features_use_training_statistics(spark, medium_dir, frame):
    result = models.scaled_features(spark, medium_dir).toPandas().set_index("order_id")
    raw = (
        frame.set_index("order_id")
        .loc[result.index, list(NUMERIC_FEATURES)]
        .astype(float)
    )
    train = raw[result["split"] == "train"]
    assert len(result) == len(frame)
    np.testing.assert_allclose(
        result[raw.columns], (raw - train.mean()) / train.std(ddof=0), atol=1e-9
    )


def test_category_encoding_uses_training_counts(spark, medium_dir, frame):
    result = models.category_encoding(spark, medium_dir).collect()
    split_by_order = {row.order_id: row.split for row in result}
    expected = []
    for feature in CATEGORICAL_FEATURES:
        levels = dict(zip(frame["order_id"], frame[feature]))
        counts = Counter(
            level
            for order_id, level in levels.items()
            if split_by_order[order_id] == "train"
        )
        frequent = sorted(level for level, count in counts.items() if count >= 20)
        encodings = {level: ("rare", len(frequent)) for level in counts}
        encodings |= {
            level: ("frequent", index) for index, level in enumerate(frequent)
        }
        for order_id, level in levels.items():
            kind, index = encodings.get(level, ("unseen", None))
            expected.append(
                (
                    order_id,
                    feature,
                    level,
                    split_by_order[order_id],
                    counts[level],
                    kind,
                    index,
                )
            )
    assert_rows(result, expected)


def test_one_hot_encoding_groups_rare_levels_and_zeroes_unseen_levels(spark):
    schema = "x int, colour string"
    train_df = create_dataframe(
        spark,
        [(1, "red")] * 20 + [(1, "blue")] * 20 + [(1, "teal")] * 19 + [(1, "pink")],
        schema,
    )
    test_df = create_dataframe(
        spark,
        [(3, colour) for colour in ("blue", "red", "teal", "pink", "new")],
        schema,
    )
    vectors = Encoder.fit(train_df, ["x"], ["colour"]).with_vector(test_df).collect()
    assert {row.colour: row.features.toArray().tolist() for row in vectors} == {
        "blue": [2, 1, 0, 0],
        "red": [2, 0, 1, 0],
        "teal": [2, 0, 0, 1],
        "pink": [2, 0, 0, 1],
        "new": [2, 0, 0, 0],
    }


@pytest.mark.parametrize(("newton_steps", "error"), [(25, 1e-6), (1, 0.002)])
def test_logistic_scores_match_exact_solution(
    spark, medium_dir, frame, monkeypatch, newton_steps, error
):
    monkeypatch.setattr("parcelscope.models.logistic.MAX_NEWTON_STEPS", newton_steps)
    scores = frame.merge(models.logistic_scores(spark, medium_dir).toPandas())
    assert len(scores) == len(frame)
    reference_model = ExactLogistic(scores.query("split == 'train'"))
    np.testing.assert_allclose(
        scores["probability"], reference_model.probabilities(scores), atol=error
    )
    assert (scores["prediction"] == (scores["probability"] > 0.5)).all()


def test_odds_ratios_match_exact_solution(spark, large_dir):
    train = run_reference_sql("model_frame", large_dir)
    reference_model = ExactLogistic(train)
    level_counts = reference_model.inputs(train).sum()
    expected = [
        (
            *key,
            len(train) if key[1] == "numeric" else int(level_counts[key]),
            math.exp(coefficient),
        )
        for key, coefficient in reference_model.coefficients.items()
        if key[0] != "intercept"
    ]
    assert_rows(models.logistic_drivers(spark, large_dir), expected, tolerance=1e-6)


def test_training_requires_both_labels(split):
    with pytest.raises(ValueError, match="lack label 1"):
        TrainingSet.of(split.where("label = 0"))
    assert odds_ratios(split.where("label = 0")).isEmpty()


def test_backtest_trains_only_on_earlier_quarters(spark, small_dir):
    orders = run_reference_sql("model_frame", small_dir).merge(
        run_reference_sql("order_mart", small_dir)[["order_id", DELIVERY_COL]]
    )
    quarters = orders[DELIVERY_COL].dt.to_period("Q").dt.strftime("%Y-Q%q")
    expected = []
    for quarter in quarters.unique():
        train = orders[quarters < quarter]
        test = orders[quarters == quarter]
        if train["label"].nunique() == test["label"].nunique() == 2:
            auc = pairwise_auc(test["label"], ExactLogistic(train).probabilities(test))
            expected.append(
                (quarter, len(train), len(test), int(test["label"].sum()), auc)
            )
    assert_rows(models.review_risk_backtest(spark, small_dir), expected, tolerance=1e-6)


def test_streaming_scores_use_saved_model_trained_before_cutoff(
    spark, medium_dir, frame
):
    mart = run_reference_sql("order_mart", medium_dir).query(
        "delivered_flag and item_revenue != 0"
    )
    mart["freight_ratio"] = mart["freight_revenue"] / mart["item_revenue"]
    mart["same_state"] = mart["same_state"].map({1.0: "same_state", 0.0: "cross_state"})
    new_orders = mart[mart[DELIVERY_COL] >= TRAINING_CUTOFF].dropna(
        subset=[*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    )
    reference_model = ExactLogistic(frame[frame[DELIVERY_COL] < TRAINING_CUTOFF])
    assert new_orders["review_score"].isna().any()
    scores_df = streams.stream_risk_scoring(spark, medium_dir).select(
        "order_id", "probability"
    )
    assert_rows(
        scores_df,
        zip(new_orders["order_id"], reference_model.probabilities(new_orders)),
        tolerance=1e-6,
    )


def test_forest_holdout_auc_beats_delay_baseline(spark, large_dir):
    features = run_reference_sql("model_frame", large_dir)
    scores = features.merge(models.forest_scores(spark, large_dir).toPandas())
    test = scores.query("split == 'test'")
    # With only a few hundred test rows, AUC sampling noise exceeds the gap between model and baseline.
    assert len(test) >= 5_000
    assert len(scores) == len(features) and scores["probability"].between(0, 1).all()
    assert pairwise_auc(test["label"], test["probability"]) > pairwise_auc(
        test["label"], test["delay_days"]
    )


def test_forest_auc_on_small_holdout_meets_delay_baseline_within_tolerance(
    forest_scores,
):
    test = forest_scores.query("split == 'test'")
    assert len(test) >= 500
    assert (
        pairwise_auc(test["label"], test["probability"])
        >= pairwise_auc(test["label"], test["delay_days"]) - 0.02
    )


def test_forest_averages_all_subforests_without_python_udfs(split, capsys):
    forest = ForestModel.fit(TrainingSet.of(split.where(is_training())), trees=11)
    df = split.withColumn(
        "seller_state", F.when(is_training(), F.col("seller_state")).otherwise("unseen")
    )
    vectors_df = checkpoint(forest.encoder.with_vector(df))
    expected = Counter()
    for subforest in forest.groves:
        for order_id, probabilities in (
            subforest.transform(vectors_df).select("order_id", "probability").collect()
        ):
            expected[order_id] += probabilities[1] * subforest.getNumTrees / 11
    assert_rows(forest.score(df).select("order_id", "probability"), expected.items())
    forest.score(df).explain()
    assert "Python" not in capsys.readouterr().out


@pytest.fixture(scope="module")
def random_split(spark):
    numeric_exprs = [
        f"hash(id, '{name}') % 50 / 7 AS {name}" for name in NUMERIC_FEATURES
    ]
    categorical_exprs = [
        f"string(int(log2(1 + pmod(hash(id, '{name}'), 300)))) AS {name}"
        for name in CATEGORICAL_FEATURES
    ]
    df = spark.range(4_001).selectExpr(
        "string(id) AS order_id", *numeric_exprs, *categorical_exprs
    )
    return stratified_split(
        checkpoint(
            df.withColumn("label", F.expr("int(delay_days + hash(order_id) % 9 > 3)"))
        )
    )


@pytest.fixture(scope="module")
def small_forest(random_split):
    return ForestModel.fit(TrainingSet.of(random_split.where(is_training())), trees=19)


@pytest.mark.parametrize("batch_rows", [150, 100_000])
def test_bulk_scores_match_mllib_exactly(spark, random_split, small_forest, batch_rows):
    df = random_split.withColumn(
        "seller_state", F.when(is_training(), F.col("seller_state")).otherwise("unseen")
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "61"}
    ):
        scored_rows = BulkForest.of(small_forest, batch_rows).score(df).collect()
    assert sorted(scored_rows) == sorted(small_forest.score(df).collect())


def test_forest_permutation_importance_uses_bulk_scoring(
    random_split, small_forest, monkeypatch
):
    scored_df = checkpoint(small_forest.score(random_split.where(~is_training())))
    expected = permutation_importance(
        SimpleNamespace(score=small_forest.score), scored_df
    ).collect()
    monkeypatch.delattr(ForestModel, "score")
    assert permutation_importance(small_forest, scored_df).collect() == expected


def test_forest_comparison_uses_bulk_scoring(random_split, small_forest, monkeypatch):
    expected = small_forest.score(random_split.where(~is_training())).collect()
    monkeypatch.delattr(ForestModel, "score")
    comparison = ModelComparison.run(random_split, {"forest": lambda _: small_forest})
    assert sorted(comparison.cases.drop("model").collect()) == sorted(expected)
    assert comparison.feature_importance().first().feature == "delay_days"


def test_forest_risk_reasons_use_bulk_scoring(random_split, small_forest, monkeypatch):
    train_df = random_split.where(is_training())
    expected = risk_reasons(
        SimpleNamespace(score=small_forest.score), random_split, train_df
    ).collect()
    monkeypatch.delattr(ForestModel, "score")
    assert expected and sorted(
        risk_reasons(small_forest, random_split, train_df).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("max_training_rows", [500, 100_000])
def test_forest_training_ignores_test_rows_and_row_order(split, max_training_rows):
    fit_forest = partial(ForestModel.fit, trees=4, max_training_rows=max_training_rows)
    corrupted_df = split.withColumns(
        {
            name: F.when(is_training(), F.col(name)).otherwise(1)
            for name in ("label", "delay_days")
        }
    ).repartition(3)
    expected = fit_and_score_split(split, fit_forest).where(is_training()).collect()
    assert_rows(
        fit_and_score_split(corrupted_df, fit_forest).where(is_training()), expected
    )


def test_forest_caps_training_sample_without_affecting_leaf_size_or_scored_rows(spark):
    df = spark.range(400_000).selectExpr(
        "string(id) order_id", "int(hash(id) % 8 = 0) label", "id x", "'a' kind"
    )
    forest = ForestModel.fit(
        TrainingSet.of(df, ["x"], ["kind"]),
        trees=2,
        max_training_rows=3_000,
        max_bins=1_000,
    )
    for subforest in forest.groves:
        assert (
            subforest.getMinInstancesPerNode() == 15
            and 1 < subforest.totalNumNodes < 2 * 3_000 / 15
        )
    assert forest.score(df).where("probability BETWEEN 0 AND 1").count() == 400_000


@pytest.mark.parametrize(
    ("positives", "size", "drawn"),
    [(2_500, 1_000, 125), (1, 100, 1), (2_500, 20_000, 2_500)],
)
def test_stratified_sample_has_exact_size_and_both_labels(
    spark, positives, size, drawn
):
    df = spark.range(20_000).selectExpr(
        "string(id) AS order_id", f"int(id < {positives}) AS label"
    )
    sample_df = stratified_sample(
        df, {0: 20_000 - positives, 1: positives}, size, seed=1
    )
    assert_rows(sample_df.groupBy("label").count(), [(0, size - drawn), (1, drawn)])


def test_model_metrics_match_metrics_recomputed_on_test_set(
    spark, medium_dir, forest_scores
):
    def compute_metrics(scores) -> list[float]:
        test = scores.query("split == 'test'")
        label = test["label"]
        predicted = test["prediction"]
        tp = (label & predicted).sum()
        auc = pairwise_auc(label, test["probability"])
        precision_recall_f1 = (
            tp / predicted.sum(),
            tp / label.sum(),
            2 * tp / (predicted.sum() + label.sum()),
        )
        return np.round(
            [(label == predicted).mean(), auc, *precision_recall_f1], 4
        ).tolist()

    logistic_scores = models.logistic_scores(spark, medium_dir).toPandas()
    expected = [
        ("Logistic Regression", *compute_metrics(logistic_scores)),
        ("Random Forest", *compute_metrics(forest_scores)),
    ]
    assert_rows(models.model_metrics(spark, medium_dir), expected, ordered=True)


def test_importances_are_sorted_and_scale_to_integer_error_counts(spark, small_dir):
    result = models.permutation_importance(spark, small_dir).toPandas()
    added_errors = (
        result["importance"]
        * 8
        * math.ceil(len(run_reference_sql("model_frame", small_dir)) / 5)
    )
    assert (
        sorted(result["feature"]) == sorted(FEATURES)
        and added_errors.is_monotonic_decreasing
        and added_errors.any()
    )
    np.testing.assert_allclose(added_errors, added_errors.round(), atol=1e-3)


def test_every_order_flagged_by_forest_has_ranked_risk_reasons(
    spark, medium_dir, forest_scores
):
    reasons = (
        models.order_risk_reasons(spark, medium_dir)
        .toPandas()
        .sort_values("reason_rank")
    )
    flagged = forest_scores.query("prediction == 1")
    top_reasons = reasons.query("reason_rank == 1")
    assert_rows(
        zip(top_reasons["order_id"], top_reasons["probability"]),
        zip(flagged["order_id"], flagged["probability"]),
    )
    assert ((reasons["risk_added"] > 0) == reasons["feature"].isin(FEATURES)).all()
    assert reasons["reason_rank"].max() == 3
    assert reasons.groupby("order_id")["risk_added"].is_monotonic_decreasing.all()
    assert (
        top_reasons.merge(flagged.query("delay_days > 3"), on="order_id")["feature"]
        .mode()
        .item()
        == "delay_days"
    )


def test_comparison_evaluates_test_set_and_picks_first_model_on_tie(split):
    rules = {"poor": "0.5", "late": "delay_days > 0", "also late": "delay_days > 0"}
    comparison = ModelComparison.run(
        split,
        {name: lambda _, rule=rule: StubModel(rule) for name, rule in rules.items()},
    )
    test = split.where(~is_training()).toPandas()
    is_late = test["delay_days"] > 0
    expected = round((is_late == test["label"]).mean(), 4), round(
        pairwise_auc(test["label"], is_late.astype(int)), 4
    )
    assert_rows(
        comparison.metrics.where("model = 'late'").select("accuracy", "roc_auc"),
        [expected],
    )
    assert comparison.best_model() == "late"


def test_permutations_cover_all_rows_and_are_uncorrelated(spark):
    size = 3_000
    df = create_dataframe(
        spark, [(f"o{i}", i) for i in range(size)], "order_id string, x int"
    )
    permuted_df = with_permuted_values(df, size, ["x"], shuffles=2, seed=1).select(
        "shuffle", "x", F.col("donor.x").alias("given")
    )
    permutations = permuted_df.toPandas().pivot(
        index="x", columns="shuffle", values="given"
    )
    assert all(sorted(permutations[repeat]) == list(range(size)) for repeat in (1, 2))
    assert (permutations.reset_index().corr() - np.eye(3)).abs().to_numpy().max() < 0.08


def test_permutation_importance_identifies_predictive_feature(spark):
    rng = random.Random(1)
    rows = [(f"o{i}", i % 2, i % 2, rng.random(), "same") for i in range(2_000)]
    test_df = create_dataframe(
        spark,
        rows,
        "order_id string, label int, signal int, noise double, constant string",
    )
    model = StubModel("signal")
    result = permutation_importance(
        model, model.score(test_df), ["noise", "signal", "constant"]
    ).collect()
    assert_rows(
        result,
        [("signal", 0.5), ("constant", 0.0), ("noise", 0.0)],
        ordered=True,
        tolerance=0.02,
    )


def test_risk_reasons_identify_features_that_increase_risk(split):
    model = StubModel("0.1 + 0.5 * int(delay_days > 0) + 0.2 * int(sellers_count > 1)")
    reasons_df = risk_reasons(model, split, split.where(is_training()))
    late_orders = split.where("delay_days > 0").collect()
    expected = [(row.order_id, 1, "delay_days", 0.5) for row in late_orders]
    expected += [
        (row.order_id, 2, "sellers_count", 0.2)
        for row in late_orders
        if row.sellers_count > 1
    ]
    assert_rows(
        reasons_df.select("order_id", "reason_rank", "feature", "risk_added"), expected
    )


def test_risk_is_unexplained_when_no_single_feature_increases_it(split):
    reasons_df = risk_reasons(
        StubModel("0.9 - 0.1 * int(delay_days > 0)"), split, split.where(is_training())
    )
    counts_df = reasons_df.groupBy(
        "reason_rank", "feature", "risk_added", "explained"
    ).count()
    assert_rows(counts_df, [(1, None, 0.0, False, split.count())])


def test_orders_without_delivery_estimate_do_not_affect_late_risk(spark, medium_dir):
    tables = read_tables(spark, medium_dir)
    filtered_tables = tables.replace(
        orders=tables.orders.dropna(subset=ESTIMATED_DELIVERY_COL)
    )
    assert filtered_tables.orders.count() < tables.orders.count()
    expected = checkout.predict_late_risk(filtered_tables, TRAINING_CUTOFF).collect()
    assert_rows(models.late_risk_at_purchase(spark, medium_dir), expected)


def test_checkout_models_beat_baselines_after_cutoff(spark, large_dir):
    orders = (
        run_reference_sql("order_mart", large_dir)
        .query("delivered_flag")
        .dropna(subset="delivery_days")
    )
    new_orders = orders[orders[PURCHASE_COL] >= TRAINING_CUTOFF]
    features_df = checkout.build_checkout_features(
        read_tables(spark, large_dir), TRAINING_CUTOFF
    )

    risks = (
        models.late_risk_at_purchase(spark, large_dir)
        .toPandas()
        .merge(new_orders, on="order_id", how="left")
    )
    assert set(risks["order_id"]) == set(
        new_orders.dropna(subset="promised_days")["order_id"]
    )
    assert (risks["label"] == risks["late_flag"]).all()
    baseline_auc = pairwise_auc(risks["label"], -risks["promised_days"])
    assert pairwise_auc(risks["label"], risks["probability"]) > baseline_auc + 0.1
    assert risks["probability"].mean() == pytest.approx(risks["label"].mean(), abs=0.03)

    promises = checkout.predict_delivery_promises(features_df).toPandas()
    assert set(promises["order_id"]) == set(new_orders["order_id"])

    def pinball_loss(predicted_days) -> float:
        residual = promises["delivery_days"] - predicted_days
        return np.maximum(0.9 * residual, -0.1 * residual).mean()

    assert (
        0.87 < (promises["delivery_days"] <= promises["suggested_days"]).mean() < 0.94
    )
    baseline_days = orders[orders[DELIVERY_COL] < TRAINING_CUTOFF][
        "delivery_days"
    ].quantile(0.9)
    assert pinball_loss(promises["suggested_days"]) < 0.8 * pinball_loss(baseline_days)


def test_checkout_features_do_not_leak_post_purchase_data(spark, small_dir):
    tables = read_tables(spark, small_dir)
    is_new_order = F.col(PURCHASE_COL) >= TRAINING_CUTOFF.isoformat()
    post_purchase_cols = [
        "order_approved_at",
        "order_delivered_carrier_date",
        DELIVERY_COL,
    ]
    shifted_cols = {
        name: F.when(is_new_order, F.col(name) - timedelta(days=400)).otherwise(
            F.col(name)
        )
        for name in post_purchase_cols
    }

    def build_features(source):
        return checkout.build_checkout_features(source, TRAINING_CUTOFF).drop(
            "delivery_days", "label"
        )

    assert_rows(
        build_features(tables.replace(orders=tables.orders.withColumns(shifted_cols))),
        build_features(tables).collect(),
    )


def test_checkout_models_require_training_data_before_cutoff(spark, six_orders_dir):
    cutoff = TRAINING_CUTOFF.replace(year=2000)
    with pytest.raises(ValueError, match="lack label 0 and 1"):
        models.late_risk_at_purchase(spark, six_orders_dir, cutoff)
    with pytest.raises(ValueError, match="no training orders"):
        models.delivery_promise_model(spark, six_orders_dir, cutoff)
