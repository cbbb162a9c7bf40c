"""Test the generic operators against brute-force results, with groups that span many range partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.functions.measures import round_double_columns
from parcelscope.operators.clustering import assign_clusters
from parcelscope.operators.components import connected_components
from parcelscope.operators.effects import adjusted_means
from parcelscope.operators.isotonic import isotonic_rates
from parcelscope.operators.joins import lookup
from parcelscope.operators.ordering import running_totals, summarise_with_quantiles
from parcelscope.operators.scaling import ScalingStats
from tests.building import create_dataframe
from tests.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("many_slices")


def test_running_totals_exclude_ties_and_accumulate_across_partitions(spark):
    rng = random.Random(1)
    groups = [rng.choice(["hot"] * 9 + [None] * 4 + [f"g{i}"]) for i in range(500)]
    rows = [(group, rng.randrange(60), rng.randint(-3, 9)) for group in groups]
    totals_df = running_totals(
        create_dataframe(spark, rows, "g string, x int, n int"),
        ["g"],
        [F.desc("x")],
        ["n"],
    )
    expected = [
        (
            g,
            x,
            n,
            sum(m for h, y, m in rows if h == g and y > x),
            sum(m for h, _, m in rows if h == g),
        )
        for g, x, n in rows
    ]
    assert_rows(totals_df, expected)


def test_quantiles_interpolate_and_skip_nulls(spark):
    rng = random.Random(2)
    groups = {
        "spread": [rng.gauss(0, 50) for _ in range(400)],
        "crowded": [5 + rng.random() * 1e-9 for _ in range(301)] + [-1e9, 1e12],
        "tied": [float(rng.randrange(3)) for _ in range(200)],
        "pair": [1.0, 2.0],
        None: [7.0],
        "nothing": [],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    summary_df = summarise_with_quantiles(
        create_dataframe(spark, rows, "g string, x double"),
        ["g"],
        "x",
        quantiles,
        {"rows": F.lit(1)},
        {"mean": F.col("x")},
    )

    def compute_stats(values: list[float]) -> list:
        return (
            [np.mean(values), *np.quantile(values, list(quantiles.values()))]
            if values
            else [None] * 5
        )

    expected = [
        (name, len(values) + 1, *compute_stats(values))
        for name, values in groups.items()
    ]
    assert_rows(summary_df, expected, tolerance=1e-13)


@pytest.mark.parametrize(("match_nulls", "for_null"), [(False, None), (True, "none")])
def test_lookup_is_null_safe_only_when_requested(spark, match_nulls, for_null):
    df = create_dataframe(spark, [("a",), ("",), (None,), ("z",)], "k string")
    lookup_df = create_dataframe(
        spark, [("a", "letter"), ("", "empty"), (None, "none")], "k string, v string"
    )
    expected = [("a", "letter"), ("", "empty"), (None, for_null), ("z", None)]
    assert_rows(lookup(df, lookup_df, ["k"], match_nulls=match_nulls), expected)


def test_connected_components_handle_chain_star_and_degenerate_edges(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(120)]
    star = [("hub", f"leaf{i}") for i in range(80)]
    degenerate_edges = [("x", "y"), ("y", "x"), ("self", "self"), ("solo", None)]
    edges_df = create_dataframe(
        spark, [*chain, *star, *degenerate_edges], "a string, b string"
    )
    members = {}
    for node, component in connected_components(edges_df).collect():
        members.setdefault(component, []).append(node)
    expected = [
        {node for edge in subgraph for node in edge}
        for subgraph in (chain, star, [("x", "y")])
    ]
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))
    assert all(component_id in nodes for component_id, nodes in members.items())


@pytest.mark.parametrize("fan_in", [2, 64])
def test_isotonic_rates_match_min_max_formula(spark, fan_in):
    rng = random.Random(3)
    curves = {
        "rising": lambda x: x,
        "falling": lambda x: 1 - x,
        "wavy": lambda x: abs(np.sin(9 * x)),
        "flat": lambda x: 0,
    }
    rows, expected = [], []
    for name, probability_fn in curves.items():
        size = 90 if name == "wavy" else 30
        trials = [rng.randint(1, 6) for _ in range(size)]
        successes = [
            sum(bool(rng.random() < probability_fn(i / size)) for _ in range(n))
            for i, n in enumerate(trials)
        ]
        cum_trials, cum_successes = np.cumsum([0, *trials]), np.cumsum([0, *successes])
        for i in range(size):
            rate = max(
                (
                    (cum_successes[i + 1 :] - cum_successes[a])
                    / (cum_trials[i + 1 :] - cum_trials[a])
                ).min()
                for a in range(i + 1)
            )
            rows.append((name, i / size, trials[i], successes[i]))
            expected.append((*rows[-1], rate))
    points_df = create_dataframe(
        spark, rows, "g string, x double, trials long, wins long"
    )
    assert_rows(isotonic_rates(points_df, "g", "x", "trials", "wins", fan_in), expected)


def test_adjusted_means_match_ridge_regression(spark):
    rng = random.Random(4)
    pairs = [
        (seller, (seller + rng.randrange(2)) % 5)
        for seller in rng.choices(range(12), [30] + [1] * 11, k=600)
    ]
    pairs += [(12, 5)] * 40
    days = np.array(
        [5 + seller + 4 * state + rng.gauss(0, 2) for seller, state in pairs]
    )
    design = np.hstack(
        [
            np.eye(13)[[seller for seller, _ in pairs]],
            np.eye(6)[[state for _, state in pairs]],
        ]
    )
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(19), design.T @ (days - days.mean())
    )

    rows = [
        (f"s{seller}", f"state{state}", day)
        for (seller, state), day in zip(pairs, days)
    ]
    adjusted_df = adjusted_means(
        create_dataframe(spark, rows, "s string, c string, days double"),
        "s",
        "c",
        "days",
        10.0,
    )
    assert_rows(
        adjusted_df,
        [
            (f"s{i}", int(design[:, i].sum()), days.mean() + effects[i])
            for i in range(13)
        ],
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([("s", "", 3.0)], [("s", 1, 3.0)]),
        (
            [("s", "a", 0.1), ("s", "b", 0.1), ("t", "a", 0.1)],
            [("s", 2, 0.1), ("t", 1, 0.1)],
        ),
        ([("s", "a", 0.0), ("t", "a", 22.0)], [("s", 1, 10.0), ("t", 1, 12.0)]),
    ],
)
def test_adjusted_means_handle_degenerate_input(spark, rows, expected):
    assert_rows(
        adjusted_means(
            create_dataframe(spark, rows, "s string, c string, x double"),
            "s",
            "c",
            "x",
            10.0,
        ),
        expected,
    )


def test_each_distinct_point_gets_own_cluster_when_fewer_than_k(spark):
    points_df = create_dataframe(
        spark,
        [(1.0, 5.0)] * 50 + [(2.0, 5.0), (9.0, 5.0), (9.0, 5.0)],
        "x double, constant double",
    )
    clustered_df = (
        assign_clusters(points_df, ["x", "constant"], 5, "segment")
        .select("x", "segment")
        .distinct()
    )
    assert_rows(clustered_df, [(1.0, 1), (2.0, 2), (9.0, 3)])


def test_clustering_raises_on_empty_cluster(spark):
    # The two smallest values differ, but are the same point once they are standardised.
    points_df = create_dataframe(spark, [(0.0,), (1e-300,), (1.0,)], "x double")
    with pytest.raises(RuntimeError, match="one of 3 clusters empty"):
        assign_clusters(points_df, ["x"], 3, "segment")


def test_scaling_uses_population_stddev_and_unit_scale_for_constants(spark):
    df = create_dataframe(
        spark, [(1, 0.1), (3, 0.1), (1, 0.1), (3, 0.1)], "x int, constant double"
    )
    assert ScalingStats.fit(df, ["x", "constant"]) == ScalingStats(
        {"x": 2.0, "constant": 0.1}, {"x": 1.0, "constant": 1.0}
    )


def test_rounding_matches_numpy(spark):
    values = [n / 20_000 for n in range(-500, 500)]
    rounded_df = round_double_columns(
        create_dataframe(spark, [(value,) for value in values], "x double"), 4
    )
    assert sorted(row.x for row in rounded_df.collect()) == sorted(np.round(values, 4))
