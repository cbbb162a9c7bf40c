"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the Parquet tables ``documents`` and ``labels``.
Every stage except the last returns only ``DOCUMENT_COLUMNS``. Stages accept nulls in any column and duplicate rows,
and return empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.bpe import encode_documents
from parcelscope.llm.frames import Workspace, materialize
from parcelscope.llm.jaccard import drop_near_duplicates
from parcelscope.llm.mixing import repeat_copies
from parcelscope.llm.queries import (
    train_production_chain,
    build_production_mix,
    load_production_vocabulary,
    read_table,
)
from parcelscope.llm.substrings import remove_repeated_passages
from parcelscope.llm.toxicity import score_toxicity
from parcelscope.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on ``labels``. Null and empty texts are kept."""
    return (
        score_toxicity(docs, train_production_chain(spark, sf_dir))
        .where(~F.col("toxic"))
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the smallest ID. Texts without words are all kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and update ``n_chars``. Drop documents emptied by the removal."""
    has_removed_words = F.col("removed_words") > 0
    cleaned_df = remove_repeated_passages(docs).where(
        ~has_removed_words | (F.col("text") != "")
    )
    n_chars = F.when(has_removed_words, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the production mix, one row per copy. Documents without words are dropped."""
    return repeat_copies(build_production_mix(docs)).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and a SHA-256 digest of the decoded text. Null text yields no token IDs."""
    encoded_df = encode_documents(docs, load_production_vocabulary(), decode=True)
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", digest
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        for stage in intermediate_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with the Parquet tables documents and labels"
    )
    parser.add_argument("output_dir", help="new folder for the token ids as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
