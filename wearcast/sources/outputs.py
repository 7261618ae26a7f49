"""Write job outputs and track their completion status."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wearcast.functions import sql
from wearcast.session import run_concurrently, get_shared_folder
from wearcast.sources import files
from wearcast.sources.csv_files import write_csv

log = logging.getLogger(__name__)

STATUS_FILE = "status.json"
LOGGED_ROWS = 20


class Outputs:
    """Writer for named outputs in one directory. Reusing a name overwrites only that output.

    ``output_dir`` defaults to a new directory under the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = str(
            output_dir
            or files.child(get_shared_folder(spark), f"job-{uuid.uuid4().hex}")
        )
        log.info("Writing to %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return files.child(self.folder, name)

    def table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Write a table and read it back to avoid recomputation downstream."""
        writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
        writer.save(self.path(name), file_format, "overwrite")
        saved_df = self.spark.read.load(self.path(name), file_format, df.schema)
        return (
            saved_df.selectExpr(*map(sql.quoted, df.columns))
            if partition_by
            else saved_df
        )

    def tables(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and write independent Parquet tables concurrently."""

        def write_table(name: str) -> DataFrame:
            return self.table(name, builders[name]())

        saved_dfs = run_concurrently(
            self.spark, [partial(write_table, name) for name in builders]
        )
        return dict(zip(builders, saved_dfs))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report as a Parquet table and log its first rows."""
        saved_df = self.table(name, df)
        if log.isEnabledFor(logging.INFO):
            preview = saved_df.limit(LOGGED_ROWS).toPandas()
            log.info("%s\n%s", name, preview.to_string(index=False))
        return saved_df

    def csv(self, name: str, df: DataFrame) -> None:
        """Write CSV with a header."""
        write_csv(df, self.path(name))

    def lines(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame with a single string column as text lines."""
        df.write.mode("overwrite").text(self.path(name))

    def json(self, name: str, value: Any) -> None:
        """Write a single JSON document."""
        files.write_json(self.spark, self.path(name), value)

    def withdraw(self) -> None:
        """Mark the output directory incomplete so that readers reject its contents."""
        self.json(STATUS_FILE, {"complete": False})

    @contextmanager
    def as_one_set(self) -> Iterator[None]:
        """Mark the output directory incomplete until every write in the block succeeds."""
        self.withdraw()
        yield
        self.json(STATUS_FILE, {"complete": True})


def is_unfinished(spark: SparkSession, output_dir: str) -> bool:
    """Return whether ``output_dir`` is marked incomplete, e.g. after an interrupted job."""
    status_path = files.child(output_dir, STATUS_FILE)
    return (
        files.exists(spark, status_path)
        and not files.read_json(spark, status_path)["complete"]
    )
