"""A versioned Parquet table with partition-level updates and crash-safe commits.

Spark's built-in partition overwrite cannot read the files it replaces, leaves a stale partition behind
when its last row moves elsewhere, and loses data if interrupted. This table instead writes new data
alongside the current files, then commits a small manifest listing the active folders:

    <table>/version=<id>/purchase_month=2022-11/part-*.parquet
    <table>/_versions/<number>.json
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelscope.session import session_settings
from parcelscope.sources.files import Folder

# Changed keys are broadcast up to this total size in bytes; larger key sets are shuffled.
MAX_BROADCAST_BYTES = 32 * 2**20

# Random IDs make up much of each row and compress poorly with Snappy, Spark's default codec.
COMPRESSION = "zstd"

# Small partition writes are dominated by per-folder and per-file overhead, so spread them across all cores.
SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# By default Spark launches one listing task per folder, although one per core is enough.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Tables may be read from several threads, and each must restore the session's original setting.
_listing_lock = threading.Lock()

_VERSION = "version"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = str | None


@dataclass(frozen=True)
class _Version:
    schema: dict | None
    partition_by: str | None
    folders: list[str] = field(default_factory=list)
    batch_id: int | None = None
    rewritten: list[Partition] = field(default_factory=list)


class StoredTable:
    """A versioned Parquet table at ``location``. Supports only one writer at a time.

    ``partition_by`` names a string column and ``schema`` is used to read the table while it is empty.
    Both apply only until the first write. A DataFrame from ``read`` remains valid through one subsequent write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | None = None,
        schema: StructType | None = None,
    ):
        self._spark = spark
        self._data = Folder(spark, location)
        self._log = Folder(spark, self._data.path("_versions"))
        self._number = 0
        self._version = _Version(schema and schema.jsonValue(), partition_by)
        self._own_folders: set[str] = set()
        # A streaming query writes from its own thread while other threads read.
        self._lock = threading.Lock()

    def exists(self) -> bool:
        self._latest()
        return self._number > 0

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the latest version of the table, optionally limited to the given partitions."""
        version = self._latest()
        if version.schema is None:
            raise FileNotFoundError(f"There is no table at {self._data.location}")
        schema = StructType.fromJson(version.schema)
        folders = [
            name
            for name in version.folders
            if partitions is None or _parse_partition_value(name) in partitions
        ]
        reader = self._spark.read.schema(
            StructType(list(schema)).add(_VERSION, "string")
        )
        if folders:
            reader = reader.option("basePath", self._data.location)
        listing_settings = {
            LISTING_PARALLELISM_KEY: str(self._spark.sparkContext.defaultParallelism)
        }
        with _listing_lock, session_settings(self._spark, listing_settings):
            return reader.parquet(*map(self._data.path, folders)).select(schema.names)

    def partitions(self) -> set[Partition]:
        return {_parse_partition_value(name) for name in self._latest().folders}

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the current version, for a retention job to delete between runs."""
        version = self._latest()
        all_folders = self._data.glob(
            f"{_VERSION}=*/*=*" if version.partition_by else f"{_VERSION}=*"
        )
        return [
            self._data.path(name)
            for name in sorted(set(all_folders) - set(version.folders))
        ]

    def overwrite(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite the whole table or the given partitions. ``df`` may be derived from the table's current data.

        Replaying the last ``batch_id`` is a no-op.
        """
        if not self._repeats(batch_id):
            candidate_folders = [] if partitions is None else self._version.folders
            retained_folders = [
                name
                for name in candidate_folders
                if _parse_partition_value(name) not in partitions
            ]
            self._commit(df, retained_folders, batch_id, partitions or ())

    def append(self, df: DataFrame) -> None:
        self._commit(df, kept=self._latest().folders)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        resolver: Callable[[DataFrame], DataFrame] | None = None,
        batch_id: int | None = None,
        within: Collection[Partition] | None = None,
        keep: Column | None = None,
    ) -> list[Partition]:
        """Upsert rows by their non-null keys and return the rewritten partitions.

        ``changes`` is read several times, so pass a materialized DataFrame. ``resolver`` receives the existing and
        incoming rows for the changed keys and returns one row per key; by default the incoming row is used. A change
        that does not satisfy ``keep`` is treated as a delete. If the keys can only exist in certain partitions, pass
        them as ``within`` to prune the rest. Replaying the last ``batch_id`` is a no-op that returns the same result.
        """
        version = self._latest()
        if version.partition_by is None:
            raise ValueError(
                f"The table at {self._data.location} has no partitions to update"
            )
        if self._repeats(batch_id):
            return version.rewritten

        keep = F.lit(True) if keep is None else keep
        key_bytes = F.sum(F.octet_length(F.concat_ws(",", *keys))).alias("key_bytes")
        partition_stats = (
            changes.groupBy(version.partition_by)
            .agg(key_bytes, F.bool_or(keep).alias("gains"))
            .collect()
        )
        target_partitions = [row[0] for row in partition_stats if row.gains]
        changed_keys = changes.select(*keys)
        changes = changes.where(keep)
        if sum(row.key_bytes for row in partition_stats) <= MAX_BROADCAST_BYTES:
            changed_keys = F.broadcast(changed_keys)

        # A changed key may currently be stored in another partition. Scan only the key columns to check.
        candidates = {
            name
            for name in self.partitions() - set(target_partitions)
            if within is None or name in within
        }
        matches = (
            self.read(candidates)
            .join(changed_keys, list(keys), "left_semi")
            .select(version.partition_by)
            .distinct()
        )
        affected_partitions = [
            *target_partitions,
            *(row[0] for row in (matches.collect() if candidates else [])),
        ]

        existing = self.read(affected_partitions)
        if resolver:
            changes = resolver(
                existing.join(changed_keys, list(keys), "left_semi").unionByName(
                    changes
                )
            )
        merged = (
            existing.join(changed_keys, list(keys), "left_anti")
            .unionByName(changes)
            .select(existing.columns)
        )
        self.overwrite(merged, batch_id, affected_partitions)
        return affected_partitions

    def _repeats(self, batch_id: int | None) -> bool:
        return self._latest().batch_id == batch_id and batch_id is not None

    def _latest(self) -> _Version:
        """Return the latest version. Numbers are contiguous, so exponential search avoids a directory listing."""
        with self._lock:
            number, step = self._number, 1
            while step:
                if self._log.exists(f"{number + step}.json"):
                    number, step = number + step, step * 2
                else:
                    step //= 2
            if number > self._number:
                self._number, self._version = number, _Version(
                    **json.loads(self._log.read_text(f"{number}.json"))
                )
            return self._version

    def _commit(
        self,
        df: DataFrame,
        kept: list[str],
        batch_id: int | None = None,
        rewritten: Collection[Partition] = (),
    ) -> None:
        previous, number = self._version, self._number + 1
        partition_cols = [previous.partition_by] if previous.partition_by else []
        folder = f"{_VERSION}={uuid.uuid4().hex}"
        # Rebalance to coalesce small partitions into fewer files and split skewed ones across tasks.
        output_df = df.hint("rebalance", *partition_cols) if partition_cols else df
        with session_settings(
            df.sparkSession, SMALL_WRITE_SETTINGS if rewritten else {}
        ):
            output_df.write.parquet(
                self._data.path(folder),
                partitionBy=partition_cols,
                compression=COMPRESSION,
            )
        new_folders = self._data.glob(f"{folder}/*=*") if partition_cols else [folder]

        version = _Version(
            df.schema.jsonValue(),
            previous.partition_by,
            kept + new_folders,
            batch_id,
            list(rewritten),
        )
        self._log.create_text(f"{number}.json", json.dumps(asdict(version)))

        # Delete only folders written by this instance that neither of the last two versions references.
        referenced_folders = {*previous.folders, *version.folders}
        referenced_folders |= {name.partition("/")[0] for name in referenced_folders}
        for name in self._own_folders - referenced_folders:
            self._data.discard(name)
        self._own_folders = (self._own_folders & referenced_folders) | {
            folder,
            *new_folders,
        }


def _parse_partition_value(folder: str) -> Partition:
    value = unquote(folder.rpartition("/")[2].split("=", 1)[1])
    return None if value == _NULL_PARTITION else value
