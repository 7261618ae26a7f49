"""SparkSession setup, checkpointing and execution helpers."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 10

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every column dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job on a wide table overflows the default codegen cache, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds session classes, and their class loader makes remote lookups on every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Applied in local mode only; clusters provide their own resource settings.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept your own session."""
    builder = SparkSession.builder.appName("wearcast").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if _is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and default job outputs."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wearcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_and_release(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and trigger cleanup of its shuffle files immediately.

    Use for a series of large passes whose shuffle files would otherwise accumulate on disk.
    """
    checkpointed_df = materialize(frame)
    frame._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def drop_size_estimates(checkpointed_df: DataFrame) -> DataFrame:
    """Strip the size estimate that a materialized DataFrame inherits from its original plan.

    Joins multiply estimates, so in a loop their digits grow exponentially until planning stalls.
    """
    spark = checkpointed_df.sparkSession
    jdf = checkpointed_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def ensure_min_partitions(frame: DataFrame, *keys: str) -> DataFrame:
    """Ensure a scanned or materialized DataFrame has at least one partition per core.

    Use before expensive per-row work. Inputs that already have enough partitions are not shuffled.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame
        if frame.rdd.getNumPartitions() >= n_cores
        else frame.repartition(n_cores, *keys)
    )


def create_literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings, through Arrow so it needs no Python tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
