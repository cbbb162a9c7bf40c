"""Test that every query with a SQL definition matches DuckDB's result for that definition."""

import pytest

from parcelscope.plans.catalog import get_named_queries, load_sql_definitions
from tests.comparing import assert_matches_sql

QUERIES = get_named_queries()
DEFINITIONS = load_sql_definitions()
SORTED_REPORTS = {
    "monthly_orders_revenue",
    "payment_summary",
    "route_summary",
    "top_categories",
    "delivery_by_state",
    "late_vs_on_time",
    "category_pain",
    "stream_monthly_orders_revenue",
}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_on_sample_data(spark, medium_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, medium_dir),
        DEFINITIONS[name],
        medium_dir,
        name in SORTED_REPORTS,
    )


@pytest.mark.usefixtures("many_slices", "daylight_saving_zone")
@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir),
        DEFINITIONS[name],
        awkward_dir,
        name in SORTED_REPORTS,
    )
