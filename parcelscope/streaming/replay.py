"""Read a stored table as a stream, to backfill a streaming job from history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.sources.files import Folder
from parcelscope.sources.schemas import ALL_TABLES
from parcelscope.sources.scratch import create_scratch_folder
from parcelscope.sources.tables import parquet_path

REPLAY_BATCHES = 3


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream all rows of a table in approximately the given number of micro-batches.

    A file cannot be split across micro-batches. A table with enough files is read in place; otherwise
    it is first repartitioned into a scratch copy with more files.
    """
    schema = ALL_TABLES[table_name].ddl
    path = parquet_path(data_dir, table_name)
    source_df = spark.read.schema(schema).parquet(path)
    num_files = len(source_df.inputFiles())
    if num_files < max(batches, 2):
        num_files = batches * max(source_df.rdd.getNumPartitions(), 1)
        path = f"{create_scratch_folder(spark, 'replay')}/{table_name}"
        source_df.repartition(num_files).write.parquet(path)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", num_files // batches)
        .parquet(path)
    )


def single_batch_stream(df: DataFrame, location: str) -> DataFrame:
    """Return a stream whose first batch is ``df``. The data is written to ``location`` once and reused on restart."""
    spark = df.sparkSession
    folder = Folder(spark, location)
    if not folder.exists("rows"):
        staging_path = f"{folder.new_subfolder('draft')}/rows"
        df.write.parquet(folder.path(staging_path))
        folder.move(staging_path, "rows", replace=False)
    return spark.readStream.schema(df.schema).parquet(folder.path("rows"))
