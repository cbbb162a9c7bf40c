"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

from parcelscope.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(SHARED_FOLDER_SETTING, None)
                or _create_local_temp_folder(sc.master)
            )
    return sc.getCheckpointDir()


def _create_local_temp_folder(master: str) -> str:
    """Create a local temporary folder. Only valid when all executors run on this machine."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="parcelscope-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    scratch_root = Folder(spark, get_scratch_root(spark))
    return scratch_root.path(scratch_root.new_subfolder(label))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Use when several consumers need all of its columns."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This costs more than a checkpoint, but enables column pruning and gives Spark accurate size
    statistics for planning broadcast joins.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
