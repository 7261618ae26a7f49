"""Readers for the input tables. Each is a Parquet file or directory named ``{table}.parquet``."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from wearcast.layout import FLEET_LAYOUT
from wearcast.operators.joins import lookup
from wearcast.sources import files
from wearcast.validation import InputError, collect_bounded, require_columns

_SENSOR_FIELDS = ", ".join(f"{sensor} double" for sensor in FLEET_LAYOUT.sensors)

STREAM_SCHEMAS = {
    "readouts": f"vehicle_id bigint, time_step double, {_SENSOR_FIELDS}, split string, load_no int",
    "score_log": "vehicle_id bigint, model_name string, split string, y_true int, y_proba double",
    "score_requests": "request_id bigint, received_at timestamp, body string",
}

MAX_BYTES_PER_TRIGGER = 256 * 2**30
MAX_DELIVERIES = 100_000

# Metadata columns of ingested uploads, and the table that tracks their committed loads.
UPLOAD = "upload"
LOAD_ID = "load_id"
LOADS_TABLE = "loads"
ORIGIN = "origin"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return files.child(data_dir, f"{table}.parquet")


def _filter_committed_loads(df: DataFrame, lake_dir: str) -> DataFrame:
    committed_df = df.sparkSession.read.schema(f"{LOAD_ID} string").parquet(
        table_path(lake_dir, LOADS_TABLE)
    )
    return lookup(df, committed_df.select(LOAD_ID), [LOAD_ID], "left_semi").drop(
        LOAD_ID, UPLOAD
    )


def read_landed(spark: SparkSession, lake_dir: str, table: str) -> DataFrame:
    """Read each upload's latest committed load, including the ``origin`` lineage column."""
    return _filter_committed_loads(
        spark.read.parquet(table_path(lake_dir, table)), lake_dir
    )


def is_lake(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the directory contains ingested uploads."""
    return files.exists(spark, table_path(data_dir, LOADS_TABLE))


def read_table(
    spark: SparkSession, data_dir: str, table: str, *required_cols: str
) -> DataFrame:
    """Read a table, raising ``InputError`` if any of ``required_cols`` is missing.

    For ingested uploads, only rows from the latest committed load are returned.
    """
    df = spark.read.parquet(table_path(data_dir, table))
    if LOAD_ID in df.columns and is_lake(spark, data_dir):
        df = _filter_committed_loads(df, data_dir).drop(ORIGIN)
    return require_columns(df, required_cols, table)


class Delivery(NamedTuple):
    """One load of readouts, with a ``version`` that changes when it is corrected."""

    load_no: int
    version: str
    read: Callable[[], DataFrame]


def _compute_file_versions(source_df: DataFrame, key: str) -> DataFrame:
    """Compute a ``version`` per key that changes when any file containing its rows changes."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
    )
    file_counts_df = source_df.groupBy(key, *metadata_cols).count()
    file_hash = xxhash64(*file_counts_df.columns).cast("decimal(20)")
    return file_counts_df.groupBy(key).agg(F.sum(file_hash).alias("version"))


def deliveries(spark: SparkSession, data_dir: str) -> list[Delivery]:
    """List the readout deliveries, ordered by ``load_no``.

    An ingested upload is versioned by its latest load ID and reads only its own partitions.
    In a plain table, the version is derived from file names, sizes and modification times, since
    values cannot change without a file rewrite. Only ``load_no`` is scanned to find those files.
    """
    readouts_df = spark.read.parquet(table_path(data_dir, "readouts"))
    if LOAD_ID in readouts_df.columns and is_lake(spark, data_dir):
        readouts_schema = readouts_df.drop(UPLOAD).schema.add(UPLOAD, "string")
        readouts_df = spark.read.schema(readouts_schema).parquet(
            table_path(data_dir, "readouts")
        )
        loads_schema = f"load_no int, {LOAD_ID} string, {UPLOAD} string, content string"
        loads_df = spark.read.schema(loads_schema).parquet(
            table_path(data_dir, LOADS_TABLE)
        )
        versions_df = loads_df.filter("content = 'tables'").withColumn(
            "version", col(LOAD_ID)
        )
        keys = [UPLOAD, LOAD_ID]
    else:
        numbered_df = require_columns(readouts_df, ["load_no"], "readouts").dropna(
            subset="load_no"
        )
        keys, versions_df = ["load_no"], _compute_file_versions(numbered_df, "load_no")

    def read_load(load: dict) -> DataFrame:
        return reduce(
            lambda df, key: df.filter(col(key) == load[key]), keys, readouts_df
        )

    loads = (
        collect_bounded(versions_df, MAX_DELIVERIES, "deliveries")
        .sort_by("load_no")
        .to_pylist()
    )
    return [
        Delivery(load["load_no"], str(load["version"]), partial(read_load, load))
        for load in loads
    ]


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an append-only table as a file stream, using its declared schema."""
    if table == "readouts" and is_lake(spark, data_dir):
        raise InputError(
            f"The readouts in {data_dir} are landed uploads. A reload replaces their files, which a"
            " stream would count again; follow a folder that is only appended to"
        )
    path = table_path(data_dir, table)
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = table_path(data_dir, "{" + table + "}")
    reader = spark.readStream.schema(STREAM_SCHEMAS[table])
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER).parquet(path)
