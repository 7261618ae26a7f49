"""Persisted histogram statistics, updated incrementally from new and corrected readout deliveries.

Per-delivery aggregates are stored alongside the merged table. A new delivery is merged with the
existing rows for its vehicles. Min and max can't be retracted, so a corrected delivery replaces its
own aggregates, and its vehicles are recomputed from the aggregates of all deliveries. Neither case
rereads the readouts of other deliveries.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wearcast.layout import VEHICLE
from wearcast.operators.features import bin_statistics, pool_bin_statistics
from wearcast.session import materialize
from wearcast.sources import files
from wearcast.sources.keyed_table import BUCKET, KeyedTable
from wearcast.sources.tables import MAX_DELIVERIES, Delivery
from wearcast.validation import InputError, collect_bounded

log = logging.getLogger(__name__)


class BinStore:
    """A store in ``folder`` for the merged ``bin_statistics`` of all applied deliveries.

    ``readouts`` supplies the session and column types. A delivery's aggregates and metadata record
    are written first and take effect only when the table commits the batch, so a job can be safely
    interrupted at any point.
    """

    def __init__(self, readouts: DataFrame, bins: Sequence[str], folder: str):
        self._spark = readouts.sparkSession
        self._bins = bins
        self._folder = folder
        self._table = KeyedTable(
            self._spark, folder, [VEHICLE], self._summary(readouts, 0).schema
        )
        self._applied = self._read_records()

    def is_current(self, delivery: Delivery) -> bool:
        """Return whether this version of the delivery is the one currently applied."""
        return (
            self._applied.get(delivery.load_no, {}).get("version") == delivery.version
        )

    def apply(self, delivery: Delivery) -> None:
        """Merge a delivery into the store, replacing any previous version of it."""
        batch_id = len(self._table.applied())
        record = {
            "batch": batch_id,
            "load_no": delivery.load_no,
            "version": delivery.version,
        }
        summary = self._summary(delivery.read(), delivery.load_no)
        summary.write.mode("overwrite").parquet(self._path("aggregates", batch_id))
        files.write_json(
            self._spark, self._path("deliveries", batch_id) + ".json", record
        )

        applied = self._applied | {delivery.load_no: record}
        new_aggs = self._aggregates(record)
        if previous := self._applied.get(delivery.load_no):
            log.info(
                "Delivery %d has changed, and replaces its earlier version",
                delivery.load_no,
            )
            vehicles = materialize(
                self._aggregates(previous, record).select(VEHICLE).distinct()
            )
            partial_aggs = self._aggregates(*applied.values()).join(
                vehicles, VEHICLE, "left_semi"
            )
            # A vehicle with no remaining readouts gets a tombstone row that hides its old rows.
            updates = vehicles.join(pool_bin_statistics(partial_aggs), VEHICLE, "left")
        else:
            partial_aggs = new_aggs.union(
                self._table.read(new_aggs.select(VEHICLE).distinct())
            )
            updates = pool_bin_statistics(
                self._table.clustered(partial_aggs), [BUCKET, VEHICLE]
            )
        self._table.upsert(updates, batch_id)
        self._applied = applied

    def read(self) -> DataFrame:
        """Return one row per vehicle and bin; ``last_load`` is the vehicle's latest readout load."""
        return self._table.read().filter("bin_name IS NOT NULL")

    def _summary(self, readouts: DataFrame, load_no: int) -> DataFrame:
        return bin_statistics(readouts, self._bins).withColumn(
            "last_load", lit(load_no)
        )

    def _path(self, subdir: str, batch_id: int) -> str:
        return files.child(self._folder, subdir, f"v{batch_id:010d}")

    def _aggregates(self, *records: dict) -> DataFrame:
        paths = (self._path("aggregates", record["batch"]) for record in records)
        return self._spark.read.schema(self._table.schema).parquet(*paths)

    def _read_records(self) -> dict[int, dict]:
        """Return the latest committed record for each delivery, keyed by load number."""
        n_commits = len(self._table.applied())
        folder = files.child(self._folder, "deliveries")
        if not n_commits:
            return {}
        if not files.exists(self._spark, folder):
            raise InputError(
                f"{self._folder} has no record of its deliveries; use a new folder"
            )
        reader = self._spark.read.schema("batch int, load_no int, version string")
        records = reader.json(folder, multiLine=True).filter(col("batch") < n_commits)
        sorted_records = collect_bounded(records, MAX_DELIVERIES, "deliveries").sort_by(
            "batch"
        )
        return {record["load_no"]: record for record in sorted_records.to_pylist()}
