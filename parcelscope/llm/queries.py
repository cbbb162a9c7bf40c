"""Named queries that run each operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import (
    bpe,
    jaccard,
    licenses,
    mixing,
    quality_rules,
    resampling,
    substrings,
    topk,
    toxicity,
)
from parcelscope.llm.frames import materialize, lookup_join
from parcelscope.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"

# Keywords that assign categories to training documents labelled toxic. They are not used at inference time.
TOXICITY_KEYWORDS = {
    "insult": "clown disgusting dumb fool idiot imbecile jerk loser moron pathetic scum stupid trash ugly worthless",
    "threat": "destroy hurt kill murder punch shoot stab strangle",
}
TOXICITY_CATEGORIES = (*TOXICITY_KEYWORDS, "veiled", "toxic")

# Phrases whose exact matches are counted in the license report.
BASE_LICENSE_PHRASES = (
    "gnu general public license",
    "apache license",
    "cc by",
    "mit license",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query, written against the stored table names."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def train_production_chain(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityChain:
    """Train the classifier chain in the order insult, threat, veiled, toxic.

    Only ``toxic`` is annotated. The other labels are derived from keywords; ``veiled`` means toxic with no match.
    """
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    sample = toxicity.sample_training_data(
        read_table(spark, data_dir, "documents"), labels
    )
    is_toxic = F.col("toxic") > 0
    patterns = {
        category: rf"(?i)\b({'|'.join(words.split())})s?\b"
        for category, words in TOXICITY_KEYWORDS.items()
    }
    category_flags = {
        category: is_toxic & F.col("text").rlike(pattern)
        for category, pattern in patterns.items()
    }
    labelled_sample = sample.withColumns(category_flags).withColumn(
        "veiled", is_toxic & ~F.greatest(*category_flags)
    )
    return toxicity.train_chain(labelled_sample, TOXICITY_CATEGORIES)


def build_production_mix(docs: DataFrame) -> DataFrame:
    """Build a mix of 1.5 times the corpus, with round-robin source weights 5, 2, 1 and at most 2 copies per document."""
    return mixing.mix_sources(
        docs, mixing.round_robin_weights(5, 2, 1), budget_share=1.5, max_passes=2
    )


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction and per-category probabilities."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"),
        train_production_chain(spark, data_dir),
    )
    return scored.select(
        "doc_id",
        "toxic",
        *(f"p_{category}" for category in reversed(TOXICITY_CATEGORIES)),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix."""
    mixed = build_production_mix(read_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode_documents(
        docs, load_production_vocabulary(), packed=True, decode=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 others by inner product, after quantizing to steps of 1/64."""
    vector = topk.quantize(F.col("embedding"), 64).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return topk.top_k_search(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts, pass/fail flags and likelihood ratio against the documents labelled good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_rules.fit_likelihood_ratio(
        _filter_labelled_good(docs, _load_quality_labels(spark, data_dir)), docs
    )
    scored = quality_rules.apply_quality_rules(docs, model)
    return scored.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document exactly matches a base license phrase, and all its notices including fuzzy matches."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    exact_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0)
        & notice["phrase"].isin(*BASE_LICENSE_PHRASES),
    )
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(exact_matches).cast("long").alias("n_base"),
        F.array_min(exact_matches["word"]).alias("first_word"),
        F.array_max(exact_matches["word"]).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
        F.to_json("notices").alias("notices"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return jaccard.jaccard_join(read_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id",
        "removed_words",
        F.size("removed_spans").alias("removed_passages"),
        "text",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus towards the documents labelled good, using the fraction labelled good as the sampling rate."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _load_quality_labels(spark, data_dir)
    good_fraction = labels.agg(
        F.coalesce(F.avg(F.col("good").cast("double")), F.lit(1.0))
    ).first()[0]
    log_ratios = resampling.fit_importance_weights(
        _filter_labelled_good(docs, labels), docs
    )
    return resampling.resample(docs, log_ratios, k=round(good_fraction * docs.count()))


def _load_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per labelled ``doc_id``, marked ``good`` only if all its non-null quality labels are positive."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").dropna()
    return materialize(
        labels.groupBy("doc_id").agg(F.bool_and(F.col("quality") > 0).alias("good"))
    )


def _filter_labelled_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        lookup_join(docs, labels, {"doc_id": F.col("doc_id")}, "label")
        .where("label.good")
        .drop("label")
    )
