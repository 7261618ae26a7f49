"""A merge-on-read Parquet table with idempotent upserts.

Each upsert writes only its own rows to a new version directory, followed by a commit marker.
Readers take the latest committed rows for each key. Committed data is immutable, so a job can be
safely interrupted at any point. Periodically an upsert writes a full snapshot instead, which bounds
the number of versions a read must merge; older versions are then unused and can be expired.

Rows are clustered by a hash bucket of their key, so a lookup can skip row groups that contain none
of its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    isnull,
    lit,
    pmod,
    rank,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructType

from wearcast.operators.joins import Dimension
from wearcast.session import materialize
from wearcast.sources import files

SNAPSHOT_INTERVAL = 16
NUM_BUCKETS = 4_096
BUCKET = "_bucket"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table in ``folder``. Rows with equal, non-null ``keys`` are replaced together.

    Supports one writer at a time. An instance caches the commit log and appends its own commits.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    schema: StructType
    snapshot_every: int = SNAPSHOT_INTERVAL

    def applied(self) -> list[int]:
        """Return the committed batch ids, oldest first."""
        return list(self._markers)

    def __contains__(self, batch_id: int) -> bool:
        return batch_id in self._markers

    def clustered(self, df: DataFrame) -> DataFrame:
        """Add the ``BUCKET`` column and repartition by it to match the table's storage layout.

        Aggregations grouped by the bucket and keys then share this shuffle with ``upsert``.
        """
        return df.withColumn(BUCKET, self._bucket()).repartition(BUCKET)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace all rows for the keys in ``df``. No-op for a committed batch."""
        if batch_id in self:
            return
        version = len(self._markers)
        is_snapshot = version % self.snapshot_every == 0
        is_clustered = BUCKET in df.columns
        df = df.withColumn("_version", lit(version))
        df = df if is_clustered else df.withColumn(BUCKET, self._bucket())
        if is_snapshot and version:
            df, is_clustered = materialize(df), False
            df = df.unionByName(self._current().join(df, list(self.keys), "left_anti"))
        df = df if is_clustered else df.hint("rebalance", BUCKET)
        df.sortWithinPartitions(BUCKET).write.mode("overwrite").parquet(
            self._folder_of(version)
        )
        marker = f"{version:010d}_{'snapshot' if is_snapshot else 'changes'}_{batch_id}"
        files.write_text(self.spark, files.child(self.folder, "commits", marker), "")
        self._markers[batch_id] = marker

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``keys_df``."""
        return self._current(keys_df).select(self.schema.names)

    def _current(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return each key's latest rows, without shuffling them if versions can be broadcast."""
        paths = self._live_folders()
        keys = list(self.keys)
        storage_schema = StructType(list(self.schema)).add("_version", IntegerType())
        rows = self.spark.read.schema(
            storage_schema.add(BUCKET, IntegerType())
        ).parquet(*paths)
        if keys_df is not None and paths:
            buckets = keys_df.agg(collect_set(self._bucket())).first()[0]
            pruned_df = rows.filter(
                f"{BUCKET} IN ({', '.join(map(str, buckets or [-1]))})"
            )
            # Rows with a null bucket may have any key. An OR would prevent Parquet data skipping.
            rows = pruned_df.union(rows.filter(isnull(BUCKET)))
        if not paths or (len(paths) == 1 and keys_df is None):
            return rows

        def filter_keys(df: DataFrame) -> DataFrame:
            return df if keys_df is None else df.join(keys_df, keys, "left_semi")

        latest = Dimension(
            filter_keys(rows.groupBy(*keys).agg(F.max("_version").alias("_last"))), keys
        )
        if latest.is_small:
            join_keys = [*keys, "_version"]
            versions = latest.rows.toDF(*(f"_newest_{name}" for name in join_keys))
            conditions = [
                col(name).eqNullSafe(col(f"_newest_{name}")) for name in join_keys
            ]
            return rows.join(broadcast(versions), conditions, "left_semi")
        version_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("_version")))
        return (
            filter_keys(rows)
            .withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age")
        )

    def _bucket(self) -> Column:
        typed_keys = (col(key).cast(self.schema[key].dataType) for key in self.keys)
        return pmod(xxhash64(*typed_keys), lit(NUM_BUCKETS)).cast("int")

    @cached_property
    def _markers(self) -> dict[int, str]:
        names = files.list_names(self.spark, files.child(self.folder, "commits"))
        return {int(name.rpartition("_")[2]): name for name in names}

    def _folder_of(self, version: int) -> str:
        return files.child(self.folder, f"v{version:010d}")

    def _live_folders(self) -> list[str]:
        markers = self._markers.values()
        start = max(
            (i for i, marker in enumerate(markers) if "_snapshot_" in marker), default=0
        )
        return [self._folder_of(version) for version in range(start, len(markers))]
