"""Test batch tokenization and hashing against a Python reference, plus the shared operator helpers."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelscope.llm.batches import iter_text_slices
from parcelscope.llm.frames import Workspace, lookup_join
from parcelscope.llm.words import WordBatch, deduplicate_runs
from parcelscope.session import session_settings
from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import shingles

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "\x00",
    "abcdefgh",
    "x" * 47,
    " ",
    " ",
    "\n",
    "\x0b",
    " ",
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
    ),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, n):
    words = WordBatch(pa.array(["skipped", *texts], pa.string())[1:])
    bounds, hashes = deduplicate_runs(
        *words.shingles(words.bounds[:-1], np.diff(words.bounds), n)
    )
    hashed = [set(run) for run in np.split(hashes, bounds[1:])[:-1]]
    expected = [shingles(text, n) for text in texts]
    assert np.diff(bounds).tolist() == [len(shingle_set) for shingle_set in expected]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_text_slices_cover_all_rows_and_keep_columns_aligned(monkeypatch):
    monkeypatch.setattr("parcelscope.llm.batches.SLICE_BYTES", 10)
    texts = ["abcd", None, "efgh", "x" * 35, "", "ijklmnop", "q"]
    slices = list(iter_text_slices(pa.array(texts), pa.array(range(7))))
    assert len(slices) == 3
    assert [
        pair
        for columns in slices
        for pair in zip(*(column.to_pylist() for column in columns))
    ] == [(text or "", index) for index, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_small_tables_with_same_result(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr("parcelscope.llm.frames.MAX_BROADCAST_BYTES", limit)
    lookup_df = create_dataframe(
        spark, [(1, [1] * 20), (None, [2])], "id long, values array<long>"
    )
    df = create_dataframe(spark, [(1,), (2,), (None,)], "id long")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup_join(df, lookup_df, {"id": F.col("id")}, "found").select(
            "id", F.col("found.values")[0]
        )
        joined_df.explain()
        assert_rows(joined_df, [(1, 1), (2, None), (None, 2)])
    assert join in capsys.readouterr().out


def test_workspace_uses_checkpoint_dir_and_cleans_up_only_its_own_tables(spark):
    with Workspace(spark) as outer:
        outer_df = outer.table(spark.range(3))
        with Workspace(spark) as inner:
            inner_file = Path(
                urlparse(inner.table(spark.range(3)).inputFiles()[0]).path
            )
            assert inner_file.exists() and inner_file.is_relative_to(
                spark.conf.get("spark.checkpoint.dir")
            )
        assert not inner_file.exists() and outer_df.count() == 3
