"""Score toxicity by category with a logistic classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each model's features are a text's words and subwords, plus the probabilities of all earlier categories. In training
those probabilities are out-of-fold: they come from models whose terms and weights were fitted without the document.
Later models therefore learn how reliable earlier ones are on unseen text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.batches import (
    count_buckets,
    to_struct_array,
    make_text_udf,
    unpack_lists,
)
from parcelscope.llm.frames import Workspace, materialize, lookup_join
from parcelscope.llm.linear import LinearModel, SparseRows, fit_logistic
from parcelscope.llm.terms import Lexicon, distinct_terms, count_terms
from parcelscope.sources.scratch import checkpoint

MIN_POSITIVE_DOCUMENTS = 3
MAX_CANDIDATE_TERMS = 1 << 18
TRAINING_ROWS_PER_TASK = 4000

# Terms are scored by the Wilson lower bound, at this z-score, of the positive rate among documents containing them.
WILSON_Z_SCORE = 3.0
L2_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityChain:
    """One model per category, in chain order, with a shared lexicon."""

    lexicon: Lexicon
    models: dict[str, LinearModel]

    def probabilities(self, texts: pa.Array) -> dict[str, np.ndarray]:
        features = self.lexicon.evidence(texts)
        predictions = {}
        for category, model in self.models.items():
            predictions[category] = model.predict(features, list(predictions.values()))
        return predictions


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, seed: int = 42
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by seeded hash, returning their ``text`` and 0/1 label columns.

    Label rows containing a null are dropped. Duplicate ids take the maximum of each label and of the text.
    """
    label_names = [name for name in labels.columns if name != "doc_id"]
    deduplicated_labels = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(*(F.max(F.col(name).cast("int")).alias(name) for name in label_names))
    )
    matched_labels = checkpoint(
        deduplicated_labels.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    # Hashes are uniform, so prefiltering leaves only slightly more than max_rows rows to sort.
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    fraction = (max_rows + 10 * max_rows**0.5 + 50) / max(1, matched_labels.count())
    sampled_labels = materialize(
        matched_labels.where(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash, "doc_id")
        .limit(max_rows)
    )
    joined = lookup_join(
        docs.select("doc_id", "text"),
        sampled_labels,
        {"doc_id": F.col("doc_id")},
        "label",
    )
    texts = (
        joined.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.max("text").alias("text"))
    )
    return texts.select(
        "text", *(F.col("label")[name].alias(name) for name in label_names)
    )


def train_chain(
    sample: DataFrame,
    categories: Sequence[str],
    n_folds: int = 3,
    terms_per_model: int = 2048,
) -> ToxicityChain:
    """Fit one model per category, in order, on ``sample_training_data`` output with a 0/1 column for each.

    Terms are counted in Spark, and only features for the selected terms are collected to the driver. Texts are
    deduplicated and null texts are dropped. A category without a positive example always has probability 0.
    """
    label_array = F.array(
        *(F.coalesce(F.max(F.col(name).cast("int")), F.lit(0)) for name in categories)
    )
    labelled = (
        sample.where(F.col("text").isNotNull())
        .groupBy("text")
        .agg(label_array.alias("labels"))
    )
    with Workspace(sample.sparkSession) as workspace:
        examples = workspace.table(
            labelled.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(n_folds)))
        )
        examples = examples.coalesce(examples.count() // TRAINING_ROWS_PER_TASK + 1)
        lexicon, term_scores = _select_terms(
            examples, len(categories), n_folds, terms_per_model
        )
        features_udf = make_text_udf(
            lambda texts: lexicon.evidence(texts).to_lists(), "array<int>"
        )
        features_df = examples.select(
            F.xxhash64("text").alias("key"),
            "fold",
            "labels",
            features_udf("text").alias("terms"),
        )
        table = features_df.toArrow().sort_by("key")

    features = SparseRows.from_lists(table["terms"], len(lexicon.terms))
    folds = table["fold"].to_numpy()
    labels = unpack_lists(table["labels"])[1].reshape(-1, len(categories)) > 0
    models, oof_predictions = {}, []
    for category_index, category in enumerate(categories):
        *fold_models, models[category] = (
            fit_logistic(
                features,
                oof_predictions,
                labels[:, category_index],
                folds != held_out,
                term_scores[held_out, category_index],
                L2_PENALTY,
            )
            for held_out in range(n_folds + 1)
        )
        oof_predictions.append(
            np.choose(
                folds,
                [model.predict(features, oof_predictions) for model in fold_models],
            )
        )
    return ToxicityChain(lexicon, models)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Add document-level ``p_<category>`` columns and a ``toxic`` flag, set if the last one reaches the threshold.

    Null and empty texts have probability 0 in every category. No shuffle is required.
    """

    def predict(texts: pa.Array) -> pa.Array:
        non_empty = pc.binary_length(texts).to_numpy() > 0
        return to_struct_array(
            **{
                f"p_{name}": values * non_empty
                for name, values in chain.probabilities(texts).items()
            }
        )

    score_names = [f"p_{category}" for category in chain.models]
    scores = make_text_udf(
        predict, f"struct<{', '.join(f'{name}: double' for name in score_names)}>"
    )("text")
    return docs.withColumns(
        {name: scores[name] for name in score_names}
        | {"toxic": scores[score_names[-1]] >= threshold}
    )


def _select_terms(
    examples: DataFrame, n_categories: int, n_folds: int, terms_per_model: int
) -> tuple[Lexicon, np.ndarray]:
    """Return the terms most predictive of any category, and their scores in [0, 1] by held-out fold and category.

    Fold index ``n_folds`` uses all examples.
    """
    candidates = _top_positive_terms(examples)

    def get_bucket_indices(
        texts: pa.Array, labels: pa.Array, folds: pa.Array
    ) -> np.ndarray:
        rows, term_indices, _ = count_terms(texts, candidates)
        counter_mask = np.insert(
            unpack_lists(labels)[1].reshape(-1, n_categories) > 0, 0, True, axis=1
        )
        entries, counter_indices = np.nonzero(counter_mask[rows])
        return np.ravel_multi_index(
            (folds.to_numpy()[rows[entries]], counter_indices, term_indices[entries]),
            shape,
        )

    shape = (n_folds, 1 + n_categories, len(candidates))
    counts = count_buckets(
        examples.select("text", "labels", "fold"), get_bucket_indices, np.prod(shape)
    ).reshape(shape)
    term_scores = np.zeros((n_folds + 1, n_categories, len(candidates)))
    for held_out in range(n_folds + 1):
        totals, *by_category = counts[np.arange(n_folds) != held_out].sum(axis=0)
        for category_index, positives in enumerate(by_category):
            base_rate = positives.sum() / (totals.sum() + 1)
            lift = (
                _wilson_lower_bound(positives, np.maximum(totals, 1)) - base_rate
            ) / (1 - base_rate)
            predictive = np.flatnonzero(
                (lift > 0) & (positives >= MIN_POSITIVE_DOCUMENTS)
            )
            selected = predictive[
                np.argsort(-lift[predictive], kind="stable")[:terms_per_model]
            ]
            term_scores[held_out, category_index, selected] = lift[selected]
    is_used = term_scores.any(axis=(0, 1))
    negative_bytes = (
        examples.where(F.array_max("labels") == 0)
        .agg(F.sum(F.octet_length("text")))
        .first()[0]
    )
    negative_doc_counts = (counts[:, 0] - counts[:, 1:].max(axis=1)).sum(axis=0)
    return (
        Lexicon(
            candidates[is_used], negative_doc_counts[is_used] / (negative_bytes or 1)
        ),
        term_scores[:, :, is_used],
    )


def _top_positive_terms(examples: DataFrame) -> np.ndarray:
    """Return the terms with the highest document frequency among examples with any positive label."""
    positives = examples.where(F.array_max("labels") > 0)
    terms = positives.select(
        F.explode(make_text_udf(distinct_terms, "array<long>")("text")).alias("term")
    )
    frequent_terms = (
        terms.groupBy("term").count().where(F.col("count") >= MIN_POSITIVE_DOCUMENTS)
    )
    return (
        frequent_terms.orderBy(F.desc("count"), "term")
        .limit(MAX_CANDIDATE_TERMS)
        .toArrow()["term"]
        .to_numpy()
    )


def _wilson_lower_bound(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    margin = WILSON_Z_SCORE * np.sqrt(
        successes * (1 - successes / trials) + WILSON_Z_SCORE**2 / 4
    )
    return (successes + WILSON_Z_SCORE**2 / 2 - margin) / (trials + WILSON_Z_SCORE**2)
