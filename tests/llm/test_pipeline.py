"""Tests that each corpus pipeline stage processes the previous stage's output. Injected documents are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelscope.llm.frames import materialize
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
    words,
)

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def test_stages_catch_injected_cases_and_keep_clean_documents(spark, medium_dir):
    rng = random.Random(1)
    clean_texts = {doc_id: random_text(rng, 200) for doc_id in range(30)}
    quote = random_text(rng, 60)
    introduction = random_text(rng, 40)
    injected_texts = {
        100: f"{random_text(rng, 50)} you stupid idiot, worthless pathetic loser",
        101: clean_texts[0],
        102: replace_random_words(rng, clean_texts[1], 2),
        103: f"{random_text(rng, 100)} {quote} {random_text(rng, 100)}",
        104: f"{introduction} {quote} After it.",
        105: quote,
    }
    rows = [
        (doc_id, text, "en", f"source{doc_id % 2}", len(text))
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    docs_df = create_documents_df(
        spark,
        rows + [(*row, None, None, None) for row in edge_case_rows()],
        EXTRA_COLUMNS_DDL,
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, medium_dir))
        outputs.append(docs_df.collect())
    non_toxic, deduplicated, trimmed, mixed, encoded = outputs

    def get_texts_by_id(output) -> dict[int, str]:
        return {row.doc_id: row.text for row in output if row.lang}

    assert all(
        list(output[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for output in outputs[:-1]
    )
    assert get_texts_by_id(non_toxic).keys() == {*clean_texts, *injected_texts} - {100}
    assert (
        get_texts_by_id(deduplicated).keys() == {*clean_texts, 103, 104, 105}
        and len(deduplicated) == len(non_toxic) - 3
    )
    assert get_texts_by_id(trimmed) == clean_texts | {
        103: injected_texts[103],
        104: f"{introduction} After it.",
    }
    assert len(trimmed) == len(deduplicated) - 1
    assert all(row.n_chars == len(row.text) for row in trimmed if row.lang)
    assert set(mixed) <= {row for row in trimmed if words(row.text)} and len(
        mixed
    ) > len(trimmed)
    assert sorted(str(row.doc_id) for row in encoded) == sorted(
        str(row.doc_id) for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_runs_end_to_end_on_empty_and_non_empty_input(
    spark, small_dir, tmp_path, empty
):
    for table in ("documents", "labels"):
        df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        df.where(F.lit(not empty)).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty() == empty
