"""Export the order-level mart as CSV for analysts and evaluate the business hypotheses on that export."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelscope.marts.orders import order_mart
from parcelscope.marts.views import (
    HYPOTHESIS_PARTS,
    register_temp_view,
    hypothesis_mart,
)
from parcelscope.reports.hypotheses import combine_hypothesis_results
from parcelscope.sources.csv_files import read_csv
from parcelscope.sources.publishing import publish_table
from parcelscope.sources.tables import Tables

EXPORT_NAME = "order_level_mart"


def export_and_evaluate_hypotheses(tables: Tables, output_dir: str) -> DataFrame:
    """Export the mart, register the export as a temp view of the same name, and run the four comparisons on it.

    The export has one row per order, so it is written as a directory of CSV part files rather than a single file.
    """
    mart_df = hypothesis_mart(order_mart(tables, HYPOTHESIS_PARTS))
    file_name = f"{EXPORT_NAME}.csv"
    publish_table(mart_df, output_dir, file_name)
    return combine_hypothesis_results(
        register_temp_view(
            read_csv(mart_df.sparkSession, f"{output_dir}/{file_name}", mart_df.schema),
            EXPORT_NAME,
        )
    )
