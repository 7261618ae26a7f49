"""Helpers for running jobs and comparing DataFrames."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from wearcast.models.trees import LEAF, NODE
from wearcast.session import create_literal_frame

PARALLEL_JOBS = 4

# A decision stump that predicts the positive class unless the first feature is below 2.
STUMP = np.array(
    [
        (0, 2.0, 1, 2, False, 0, 1),
        (LEAF, 0, 0, 0, False, -1, 0),
        (LEAF, 0, 0, 0, False, 1, 0),
    ],
    NODE,
)


def uses_jobs(*jobs):
    """Mark a test as depending on these jobs so that they can run concurrently."""
    return pytest.mark.jobs(list(jobs))


class JobRunner:
    """Runs each job once on the sample tables in a background thread and caches its result."""

    def __init__(self, spark, data_dir, output_root):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = output_root
        self._pool = ThreadPoolExecutor(PARALLEL_JOBS)
        self._results = {}

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self._pool.shutdown(cancel_futures=True)

    def __getitem__(self, job):
        self.start(job)
        return self._results[job].result().copy()

    def start(self, *jobs):
        for job in jobs:
            if job not in self._results:
                self._results[job] = self._pool.submit(self._run, job)

    def folder(self, job):
        """Wait for the job to finish and return its output directory."""
        self[job]
        return self._folder / job.__name__

    def written(self, job, table_name):
        """Read a Parquet table written by the job."""
        return pd.read_parquet(self.folder(job) / table_name)

    def _run(self, job):
        writes_output = "output_dir" in inspect.signature(job).parameters
        options = (
            {"output_dir": str(self._folder / job.__name__)} if writes_output else {}
        )
        return to_pandas(job(self._spark, str(self._data_dir), **options))


def to_pandas(df):
    return df.toArrow().to_pandas()


def create_df(spark, schema, rows):
    return create_literal_frame(spark, rows, schema)


def collect_sorted(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def create_points_df(spark, ids, vectors):
    rows = zip(np.asarray(ids).tolist(), np.asarray(vectors, float).tolist())
    return create_df(spark, "vehicle_id bigint, vector array<double>", rows)


def load(data_dir, table_name):
    return pd.read_parquet(data_dir / f"{table_name}.parquet")


def write_part_file(data_dir, table_name, part_id, data):
    """Write an Arrow table or pandas DataFrame as a Parquet part file in a table directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    is_arrow = isinstance(data, pa.Table)
    arrow_table = data if is_arrow else pa.Table.from_pandas(data, preserve_index=False)
    pq.write_table(arrow_table, table_dir / f"part-{part_id}.parquet")


def assert_same_rows(actual, expected, rtol=1e-9, atol=1e-9):
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)

    def normalize(pdf):
        columns = {}
        for name, column in pdf.items():
            non_null = column.dropna()
            if len(non_null) and isinstance(non_null.iloc[0], str):
                columns[name] = column.astype(object).where(column.notna(), "<null>")
            else:
                columns[name] = column.astype("Float64").astype(float)
        pdf = pd.DataFrame(columns).reset_index(drop=True)
        sorted_index = pdf.round(6).sort_values(list(pdf.columns)).index
        return pdf.loc[sorted_index].reset_index(drop=True)

    pd.testing.assert_frame_equal(
        normalize(actual), normalize(expected), rtol=rtol, atol=atol
    )
