"""Streaming sinks with exactly-once semantics, including across restarts.

Each function processes the data available since its last checkpoint and then returns, so it can be
run on a schedule. With a trigger ``interval`` such as ``"1 minute"``, it keeps running instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wearcast.sources.keyed_table import KeyedTable
from wearcast.sources.outputs import Outputs


def run(
    writer: DataStreamWriter, outputs: Outputs, name: str, interval: str | None = None
) -> None:
    """Run a streaming query until it terminates, checkpointing under the output directory."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = outputs.path(f"checkpoints/{name}")
    query = (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append(
    stream: DataFrame,
    outputs: Outputs,
    name: str,
    partition_by: Sequence[str] = (),
    interval: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Append a stream to a file-based table, and return the table."""
    writer = stream.writeStream.format(file_format).option("path", outputs.path(name))
    run(writer.partitionBy(*partition_by), outputs, name, interval)
    return outputs.spark.read.load(outputs.path(name), file_format, stream.schema)


def upsert(
    aggregates_df: DataFrame,
    outputs: Outputs,
    name: str,
    keys: Sequence[str],
    transform_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
    output_mode: str = "update",
    interval: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation into a table, and return the table.

    ``transform_batch`` converts each micro-batch of aggregates to table rows. It receives the
    changed rows, or all rows if ``output_mode`` is ``complete``.
    """
    spark = outputs.spark
    schema = transform_batch(spark.createDataFrame([], aggregates_df.schema)).schema
    table = KeyedTable(spark, outputs.path(name), keys, schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table:
            # A replayed batch is already written, but must still run so its state is committed.
            batch_df.write.save(format="noop", mode="append")
        else:
            table.upsert(transform_batch(batch_df), batch_id)

    run(
        aggregates_df.writeStream.outputMode(output_mode).foreachBatch(write_batch),
        outputs,
        name,
        interval,
    )
    return table.read()
