"""Test that approximate aggregates stay within their error bounds and seller models match their definitions."""

import math

import numpy as np
import pandas as pd
import pytest

from parcelscope.plans import estimates, sellers
from tests.building import read_rows
from tests.exact import run_reference_sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_count_near(estimate: int, exact_count: int):
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count) and (
        estimate == 0
    ) == (exact_count == 0)


def assert_rank_near(estimate: float, values, quantile: float, rank_error: float):
    sorted_values, n = sorted(values), len(values)
    low = max(1, math.floor((quantile - rank_error) * n))
    high = min(n, math.ceil((quantile + rank_error) * n) + 1)
    assert sorted_values[low - 1] - 1e-9 <= estimate <= sorted_values[high - 1] + 1e-9


def test_approx_executive_summary(spark, data_dir):
    [row] = estimates.approx_executive_summary(spark, data_dir).collect()
    delivered = run_reference_sql("order_mart", data_dir).query("delivered_flag")
    assert row.delivered_orders == len(delivered)
    counts = [
        (row.customers, "customers", 1),
        (row.products_sold, "items", 2),
        (row.active_sellers, "items", 3),
    ]
    for estimate, role, column_index in counts:
        assert_count_near(
            estimate,
            len(
                {record[column_index] for record in read_rows(data_dir, role)} - {None}
            ),
        )
    assert_rank_near(
        row.median_delivery_days, delivered["delivery_days"].dropna(), 0.5, 0.001
    )


def test_approx_delivery_percentiles(spark, data_dir):
    delivered = (
        run_reference_sql("order_mart", data_dir)
        .query("delivered_flag")
        .dropna(subset="delivery_days")
    )
    with_rollup = pd.concat([delivered, delivered.assign(purchase_month="all")]).fillna(
        {"customer_state": "no state"}
    )
    groups = dict(
        list(with_rollup.groupby(["purchase_month", "customer_state"])["delivery_days"])
    )
    rows = (
        estimates.approx_delivery_percentiles(spark, data_dir)
        .fillna("no state")
        .collect()
    )
    assert len(rows) == len(groups)
    for month, state, order_count, *percentiles in rows:
        assert order_count == len(groups[month, state])
        for estimate, quantile in zip(percentiles, (0.5, 0.9, 0.99)):
            assert_rank_near(estimate, groups[month, state], quantile, 0.002)


def test_approx_customer_reach(spark, data_dir):
    delivered = run_reference_sql("order_mart", data_dir).query("delivered_flag")
    valid_orders = delivered.dropna(subset=["purchase_month", "customer_unique_id"])
    month = valid_orders["purchase_month"]
    periods = pd.concat(
        [valid_orders.assign(period=period) for period in (month, month.str[:4], "all")]
    )
    periods["late_person"] = periods["customer_unique_id"].where(periods["late_flag"])
    exact_counts = periods.groupby(["primary_category", "period"])[
        ["order_id", "customer_unique_id", "late_person"]
    ].nunique()
    rows = estimates.approx_customer_reach(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        order_count, customer_count, late_customer_count = exact_counts.loc[
            row.primary_category, row.period
        ]
        assert row.orders == order_count
        assert_count_near(row.people, customer_count)
        assert_count_near(row.late_people, late_customer_count)


def load_delivered_sales(data_dir: str) -> pd.DataFrame:
    order_sellers = pd.read_parquet(
        f"{data_dir}/order_items.parquet", columns=["order_id", "seller_id"]
    )
    delivered = (
        run_reference_sql("order_mart", data_dir)
        .query("delivered_flag")
        .dropna(subset="delivery_days")
    )
    return order_sellers.dropna().drop_duplicates().merge(delivered)


def test_seller_segments_are_compact_clusters_of_reference_profiles(spark, data_dir):
    feature_columns = ["delivery_days", "late_flag", "low_review_flag"]
    profiles = (
        load_delivered_sales(data_dir)
        .dropna(subset="review_score")
        .groupby("seller_id")[feature_columns]
        .mean()
    )
    result = (
        sellers.seller_segments(spark, data_dir)
        .toPandas()
        .set_index("seller_id")
        .sort_index()
    )
    np.testing.assert_allclose(
        result[["avg_delivery_days", "delay_rate", "low_review_rate"]],
        profiles,
        atol=1e-9,
    )

    standardized = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = standardized.groupby(result["segment"]).mean()
    sq_distances = ((standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(standardized)), result["segment"] - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.6 * (standardized**2).to_numpy().sum()


def test_seller_adjusted_delivery_matches_ridge_regression(spark, data_dir):
    sales = (
        load_delivered_sales(data_dir)
        .query("sellers_count == 1")
        .dropna(subset="customer_state")
    )
    centered_days = sales["delivery_days"] - sales["delivery_days"].mean()
    crosstab = pd.crosstab(sales["seller_id"], sales["customer_state"])
    counts = crosstab.to_numpy()
    lhs = np.block(
        [
            [np.diag(counts.sum(axis=1) + 10), counts],
            [counts.T, np.diag(counts.sum(axis=0) + 10)],
        ]
    )
    rhs = np.concatenate(
        [
            centered_days.groupby(sales[factor]).sum()
            for factor in ("seller_id", "customer_state")
        ]
    )
    expected = (
        sales["delivery_days"].mean() + np.linalg.solve(lhs, rhs)[: len(crosstab)]
    )

    result = (
        sellers.seller_adjusted_delivery(spark, data_dir)
        .toPandas()
        .sort_values("seller_id")
    )
    assert (
        dict(zip(result["seller_id"], result["orders"]))
        == crosstab.sum(axis=1).to_dict()
    )
    np.testing.assert_allclose(result["adjusted_days"], expected, rtol=1e-8)
