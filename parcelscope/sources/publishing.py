"""Publish results to fixed paths through a staging folder, so a failed run leaves previous outputs intact."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators.concurrency import run_concurrently
from parcelscope.sources.csv_files import write_csv
from parcelscope.sources.files import Folder

Reports = Mapping[str, Callable[[], DataFrame]]


def publish(spark: SparkSession, output_dir: str, reports: Reports) -> None:
    """Build each report and publish it as a single file whose name ends in ``.csv`` or ``.json``.

    Reports are first written to a hidden staging folder. Once all writes succeed, they are renamed over
    the existing files in the given order, so readers never see a partial file. Each report is coalesced
    to a single partition and must therefore be an aggregate.
    """
    folder = Folder(spark, output_dir)
    staging = folder.new_subfolder("_staging")
    try:
        run_concurrently(
            spark,
            reports,
            lambda name: _write_one_file(
                reports[name](), folder.path(f"{staging}/{name}")
            ),
        )
        for name in reports:
            [part_file] = folder.glob(f"{staging}/{name}/part-*")
            folder.move(part_file, name, replace=True)
    finally:
        folder.discard(staging)


def publish_table(df: DataFrame, output_dir: str, name: str) -> None:
    """Publish a table of any size as a folder of CSV files.

    An existing folder with the same name is archived rather than deleted; see ``list_archived_exports``.
    """
    folder = Folder(df.sparkSession, output_dir)
    staging = folder.new_subfolder("_staging")
    try:
        write_csv(df, folder.path(f"{staging}/{name}"))
        if folder.exists(name):
            folder.move(name, f"_replaced-{time.time_ns()}-{name}", replace=False)
        folder.move(f"{staging}/{name}", name, replace=False)
    finally:
        folder.discard(staging)


def list_archived_exports(spark: SparkSession, output_dir: str) -> list[str]:
    """List the exports archived by ``publish_table``, oldest first, for a retention job to delete."""
    folder = Folder(spark, output_dir)
    return [folder.path(name) for name in folder.glob("_replaced-*")]


def _write_one_file(report: DataFrame, path: str) -> None:
    if path.endswith(".json"):
        report.coalesce(1).write.json(path, ignoreNullFields=False)
    else:
        write_csv(report.coalesce(1), path, rows_per_file=0)
