"""Tests for the toxicity classifier chain on held-out documents. The offensive words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from parcelscope.llm import queries
from parcelscope.llm.linear import SparseRows, fit_logistic
from parcelscope.llm.toxicity import score_toxicity, train_chain, sample_training_data
from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.exact import pairwise_auc
from tests.llm.corpus import create_documents_df, edge_case_rows, random_text

CATEGORIES = ("insult", "threat", "toxic")
SAMPLE_SCHEMA = "text string, insult int, threat int, toxic int"


def generate_labelled_rows(seed: int, n_rows: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for _ in range(n_rows):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        toxic_words = [f"Snarglo{random_text(rng, 1)}!"] * is_insult + [
            f"{random_text(rng, 1)}krunx"
        ] * is_threat
        text = " ".join(
            [
                random_text(rng, rng.randrange(80)),
                *toxic_words,
                random_text(rng, rng.randint(1, 80)),
            ]
        )
        rows.append((text, int(is_insult), int(is_threat), int(is_insult or is_threat)))
    return rows


@pytest.fixture(scope="module")
def chain(spark):
    rows = [*generate_labelled_rows(1, 900), (None, 1, 1, 1), ("gap", None, 0, 0)]
    return train_chain(create_dataframe(spark, rows, SAMPLE_SCHEMA), CATEGORIES)


def test_predicts_each_category_on_unseen_documents_and_feeds_final_model(chain):
    texts, *labels = zip(*generate_labelled_rows(2, 500))
    for probabilities, true_labels in zip(
        chain.probabilities(pa.array(texts)).values(), labels
    ):
        assert np.mean((probabilities >= 0.5) == true_labels) > 0.99
    assert [len(model.dense_weights) for model in chain.models.values()] == [0, 1, 2]
    assert (chain.models["toxic"].dense_weights > 0.5).all()


def test_downstream_model_gives_low_weight_to_overfitted_upstream_model(spark):
    rng = random.Random(3)
    random_labels = [int(rng.random() < 0.1) for _ in range(600)]
    vocabulary = [rng.randbytes(4).hex() for _ in range(100_000)]
    rows = [
        (" ".join(rng.sample(vocabulary, 1000)), label, 0, label)
        for label in random_labels
    ]
    chain = train_chain(
        create_dataframe(spark, rows, SAMPLE_SCHEMA), ["insult", "toxic"]
    )
    train_scores = chain.probabilities(pa.array([row[0] for row in rows]))["insult"]
    assert pairwise_auc(random_labels, train_scores) > 0.9
    assert chain.models["toxic"].dense_weights[0] < 0.5


def test_flags_toxic_word_at_end_of_long_text_but_not_edge_case_rows(spark, chain):
    rows = [
        *edge_case_rows(),
        (1, random_text(random.Random(4), 60_000) + " SNARGLOBA"),
    ]
    scored_df = score_toxicity(create_documents_df(spark, rows), chain)
    assert_rows(
        scored_df.select("doc_id", "toxic", "label"),
        [(doc_id, doc_id == 1, "clash") for doc_id, _ in rows],
    )
    assert_rows(
        scored_df.where("text IS NULL OR text = ''")
        .select("p_insult", "p_toxic")
        .distinct(),
        [(0.0, 0.0)],
    )
    assert score_toxicity(create_documents_df(spark, []), chain).collect() == []


@pytest.mark.parametrize("rows", [[], [("fine", 0, 0, 0)]])
def test_flags_nothing_when_trained_without_toxic_examples(spark, rows):
    chain = train_chain(create_dataframe(spark, rows, SAMPLE_SCHEMA), CATEGORIES)
    assert_rows(
        score_toxicity(create_documents_df(spark, [(1, "any")]), chain).select(
            "p_toxic", "toxic"
        ),
        [(0.0, False)],
    )


def test_training_sample_is_bounded_deterministic_and_skips_invalid_labels(spark):
    docs_df = create_documents_df(
        spark, [(i % 200, f"text {i % 200}") for i in range(300)]
    )
    rows = [(i, 0) for i in range(400)] + [(i, 1) for i in range(0, 400, 2)]
    labels_df = create_dataframe(
        spark, [*rows, (None, 1), (3, None)], "doc_id long, toxic int"
    )
    sample = sample_training_data(docs_df, labels_df, max_rows=50).collect()
    assert len(set(sample)) == 50 and all(
        row.toxic != int(row.text.split()[1]) % 2 for row in sample
    )
    assert_rows(
        sample_training_data(
            docs_df.repartition(3), labels_df.repartition(2), max_rows=50
        ),
        sample,
    )


def test_fit_logistic_matches_newton_method_solution():
    rng = np.random.default_rng(1)
    binary_features = rng.random((400, 5)) < 0.3
    dense_feature = rng.random(400)
    train_mask = np.arange(400) < 300
    labels = rng.random(400) < 0.2 + 0.5 * binary_features[:, 0]
    scales = np.array([1, 0.5, 1, 0, 0.2])
    features = np.column_stack([binary_features * scales, dense_feature, np.ones(400)])
    weights = np.zeros(7)
    for _ in range(20):
        expected_probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (
            expected_probs * (1 - expected_probs) * train_mask
        ) @ features + np.eye(7)
        weights -= np.linalg.solve(
            hessian, features.T @ ((expected_probs - labels) * train_mask) + weights
        )
    sparse_features = SparseRows(*np.nonzero(binary_features), *binary_features.shape)
    model = fit_logistic(
        sparse_features, [dense_feature], labels, train_mask, scales, penalty=1
    )
    np.testing.assert_allclose(
        model.predict(sparse_features, [dense_feature]), expected_probs, atol=3e-3
    )


def test_toxicity_scores_agree_with_held_out_labels(spark, large_dir, tmp_path):
    labels_df = queries.read_table(spark, large_dir, "labels")
    queries.read_table(spark, large_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df.where("doc_id % 4 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    held_out_df = labels_df.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    predictions = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(held_out_df, "doc_id")
        .toPandas()
    )
    assert (
        predictions["toxic"][predictions["truth"]].mean() > 0.85
        and predictions["toxic"][~predictions["truth"]].mean() < 0.01
    )
