"""Test that the skewed lookup join matches a plain join and distributes identical rows across partitions."""

import pytest
from pyspark.sql import functions as F

from parcelscope.operators.hot_keys import (
    MAX_HOT_KEYS,
    find_frequent_keys,
    skewed_lookup_join,
)
from parcelscope.session import session_settings
from tests.building import create_dataframe
from tests.comparing import assert_rows

HOT_KEY_ROWS = 60_000


@pytest.fixture
def flood(spark):
    """Return a skewed DataFrame in which a third of the keys are equal, a third null and a third distinct."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(HOT_KEY_ROWS, numPartitions=32).select(
        key.cast("string").alias("key")
    )


def test_frequent_keys_sketch_is_bounded_and_contains_hot_key(flood):
    frequent_keys = find_frequent_keys(flood, ["key"], most=10)["key"]
    assert (
        "0" in frequent_keys and None not in frequent_keys and len(frequent_keys) <= 10
    )
    assert find_frequent_keys(flood.limit(0), ["key"]) == {"key": []}


@pytest.mark.parametrize(
    "hot_keys", [[], ["a"], ["a", "b", "dangling", "unused", "absent"]]
)
def test_skewed_join_matches_left_join_for_any_hot_keys(spark, hot_keys):
    fact_df = create_dataframe(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "dangling")],
        "n int, key string",
    )
    states = [("a", "north"), ("b", None), ("unused", "south"), (None, "nowhere")]
    joined_df = skewed_lookup_join(
        fact_df,
        create_dataframe(spark, states, "key string, state string"),
        "key",
        hot_keys,
    )
    assert joined_df.columns == ["n", "key", "state"]
    assert_rows(
        joined_df,
        [
            (1, "a", "north"),
            (1, "a", "north"),
            (2, "b", None),
            (3, None, None),
            (4, "dangling", None),
        ],
    )


@pytest.mark.usefixtures("many_slices")
def test_skewed_join_distributes_hot_and_null_keys_across_partitions(spark, flood):
    dimension_df = spark.range(HOT_KEY_ROWS).select(
        F.col("id").cast("string").alias("key"), "id"
    )

    def get_max_partition_rows(joined_df) -> int:
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("id"))
            .collect()
        )
        assert (
            sum(matched_count for _, _, matched_count in partition_counts)
            == HOT_KEY_ROWS * 2 // 3
        )
        return max(row_count for _, row_count, _ in partition_counts)

    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        },
    ):
        assert (
            get_max_partition_rows(flood.join(dimension_df, "key", "left"))
            >= HOT_KEY_ROWS / 3
        )
        hot_keys = find_frequent_keys(flood, ["key"])["key"]
        assert (
            get_max_partition_rows(
                skewed_lookup_join(flood, dimension_df, "key", hot_keys)
            )
            < HOT_KEY_ROWS / 8
        )


def test_skewed_join_raises_when_hot_keys_exceed_broadcast_limit(flood):
    with pytest.raises(ValueError, match="hot keys"):
        skewed_lookup_join(flood, flood, "key", range(MAX_HOT_KEYS + 1))
