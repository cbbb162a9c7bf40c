"""Tests for BPE encoding and decoding, using the Hugging Face tokenizers library as the reference."""

import json
import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelscope.llm import queries
from parcelscope.llm.bpe import Encoder, decode_documents, decode_ids, encode_documents
from parcelscope.llm.vocabulary import Vocabulary
from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import create_documents_df, edge_case_rows, random_text

TEXT_FRAGMENTS = [
    *"aaaeelst'!.1ΣİßÅ😀 \n\t\x1c\x85\xa0́ 　᫁꟎",
    "  ",
    "'re",
    "<|endoftext|>",
    "<|",
    "ing",
]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
)


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    path = tokenizer_path(request.param)
    return Vocabulary.from_file(path), Tokenizer.from_file(str(path))


def round_trip_with_library(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def round_trip_with_encoder(
    vocabulary: Vocabulary, encoder: Encoder, texts: list[str]
) -> list[tuple[list[int], str]]:
    offsets, ids = encoder.encode(pa.array(texts, pa.string()))
    decoded = decode_ids(vocabulary, offsets, ids).to_pylist()
    return [
        (token_ids.tolist(), text)
        for token_ids, text in zip(np.split(ids, offsets[1:]), decoded)
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_encode_and_decode_match_reference_tokenizer(tokenizers, texts):
    vocabulary, reference = tokenizers
    assert round_trip_with_encoder(vocabulary, Encoder(vocabulary), texts) == [
        round_trip_with_library(reference, text) for text in texts
    ]


def test_chunk_caching_and_eviction_do_not_affect_output(tokenizers, monkeypatch):
    monkeypatch.setattr("parcelscope.llm.bpe.MAX_REMEMBERED_BYTES", 20_000)
    (vocabulary, reference), rng = tokenizers, random.Random(1)
    encoder = Encoder(vocabulary)
    for _ in range(20):
        texts = [random_text(rng, 100), random_text(rng, 100)]
        assert round_trip_with_encoder(vocabulary, encoder, texts) == [
            round_trip_with_library(reference, text) for text in texts
        ]


def test_encodes_edge_case_rows_without_truncation(spark, tokenizers):
    vocabulary, reference = tokenizers
    encoded_df = encode_documents(
        create_documents_df(spark, edge_case_rows()), vocabulary, decode=True
    )
    assert_rows(
        encoded_df.select("doc_id", "token_ids", "decoded", "label"),
        [
            (doc_id, *round_trip_with_library(reference, text), "clash")
            for doc_id, text in edge_case_rows()
        ],
    )
    assert encode_documents(create_documents_df(spark, []), vocabulary).collect() == []


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = Vocabulary.from_file(tokenizer_path("byte_bpe_50k.json"))
    decoded_df = decode_documents(
        encode_documents(create_documents_df(spark, edge_case_rows()), vocabulary),
        vocabulary,
    )
    assert_rows(
        decoded_df.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in edge_case_rows()],
    )


def test_decode_skips_unknown_ids_and_replaces_truncated_characters(spark, tokenizers):
    vocabulary, reference = tokenizers
    encoded_df = create_dataframe(
        spark, [([70, None, -1, 10**6, 170],), (None,), ([],)], "token_ids array<int>"
    )
    assert_rows(
        decode_documents(encoded_df, vocabulary).select("decoded"),
        [(reference.decode([70, 170]),), ("",), ("",)],
    )


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(tokenizer_path("word_bpe_49k.json").read_text(encoding="utf-8"))
    overrides = {
        "model": {"model": spec["model"] | {"dropout": 0.1}},
        "order of merges": {
            "model": spec["model"] | {"merges": spec["model"]["merges"][::-1]}
        },
        "pre-tokenizer": {"pre_tokenizer": {"type": "Whitespace"}},
        "normaliser": {"normalizer": {"type": "Strip"}},
    }
    for feature, override in overrides.items():
        with pytest.raises(ValueError, match=feature):
            Vocabulary(spec | override)


def test_sample_corpus_digests_match_reference_tokenizer(spark, medium_dir):
    reference = Tokenizer.from_file(str(tokenizer_path(queries.TOKENIZER_FILE)))
    expected = []
    for doc_id, text in (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids, decoded = round_trip_with_library(reference, text)
        digests = (
            sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), decoded.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.token_digests(spark, medium_dir), expected)
