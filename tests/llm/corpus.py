"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya zé ñu".split()

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "size _size _draw _plan _mark _spans count copies copy taken n_words n_tokens token_ids kept toxic p_toxic label "
    "match set item key text_key sketch found notices removed_words log_ratio log_weight rank score part entry"
).split()


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions to the text."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = random_text(rng, 1)
    return " ".join(tokens)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank, very long and whitespace-free texts, null and duplicate IDs, and exact duplicates."""
    rng = random.Random("odd")
    duplicate_row = (9006, random_text(rng, 70))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, random_text(rng, 60_000)),
        (9004, "x" * 100_000),
        (9005, "İ ΟΔΟΣ é \x00\x1c 😀 end\n"),
        duplicate_row,
        duplicate_row,
        (9006, random_text(rng, 30)),
        (None, random_text(rng, 25)),
        (None, None),
        (-1, "one"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[Sequence], extra_ddl: str = ""
) -> DataFrame:
    return with_clashing_columns(
        create_dataframe(spark, rows, f"doc_id long, text string {extra_ddl}")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CLASHING_NAMES})


def words(text: str | None, lower: bool = False) -> list[str]:
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]


def shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    tokens = words(text, lower=True)
    return {
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, bool(tokens)))
    }


def is_similar(left: set, right: set, min_jaccard_percent: int = 80) -> bool:
    intersection_size = len(left & right)
    return intersection_size > 0 and 100 * intersection_size >= min_jaccard_percent * (
        len(left) + len(right) - intersection_size
    )


def components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node."""
    component_by_node = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            for node in component_by_node[dst]:
                component_by_node[node] = component_by_node[src]
    return component_by_node


def uses_python_workers(df: DataFrame, capsys) -> bool:
    df.explain()
    return bool(
        re.search("Python|Pandas|MapInArrow|GroupsInArrow", capsys.readouterr().out)
    )
