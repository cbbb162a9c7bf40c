"""Tests that corpus queries return the same results as their reference SQL run in DuckDB."""

import duckdb
import pytest

from parcelscope.llm import queries
from tests.comparing import assert_rows


@pytest.mark.parametrize(
    "query", [queries.top_inner_products, queries.near_duplicate_groups]
)
def test_query_matches_duckdb_on_sample_corpus(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.get_reference_sql(query.__name__))
        result_df = query(spark, medium_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
