"""Test that streaming and incremental jobs match batch output across loads, restarts and replays."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    write_part_file,
    create_df,
    collect_sorted,
    to_pandas,
    uses_jobs,
)
from wearcast.plans import features, streams
from wearcast.sources.keyed_table import KeyedTable

STATIC_TABLES = ("vehicle_specs", "model_trees", "model_features")
STREAMS = {
    streams.stream_readout_landing: "readouts",
    streams.stream_counter_features: "readouts",
    streams.stream_vehicle_risk: "readouts",
    streams.stream_cost_monitor: "score_log",
    streams.score_request_stream: "score_requests",
    streams.stream_request_health: "score_requests",
}


def remove_last_commit(output_dir):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def crash_and_resume(job, spark, data_dir, folder):
    """Run the job on half the rows, simulate a crash, then resume with the rest added.

    Scoring requests from the first half are delivered again as duplicates.
    """
    input_dir = folder / "in"
    output_dir = folder / "out"
    table = STREAMS[job]
    rows = pq.read_table(data_dir / f"{table}.parquet")
    halves = np.array_split(np.random.default_rng(0).permutation(rows.num_rows), 2)
    write_part_file(input_dir, table, 0, rows.take(halves[0]))
    for name in STATIC_TABLES:
        shutil.copyfile(data_dir / f"{name}.parquet", input_dir / f"{name}.parquet")
    job(spark, str(input_dir), str(output_dir))

    remove_last_commit(output_dir)
    write_part_file(
        input_dir, table, 1, rows if table == "score_requests" else rows.take(halves[1])
    )
    return to_pandas(job(spark, str(input_dir), str(output_dir)))


@pytest.fixture(scope="module")
def resumed(spark, data_dir, tmp_path_factory):
    with ThreadPoolExecutor() as pool:
        yield {
            job: pool.submit(
                crash_and_resume, job, spark, data_dir, tmp_path_factory.mktemp("run")
            )
            for job in STREAMS
        }


@uses_jobs(*STREAMS)
@pytest.mark.parametrize("job", STREAMS)
def test_stream_resumes_after_crash(job, resumed, runs):
    dtypes = {"hour_start": str} if "hour_start" in runs[job] else {}
    assert_same_rows(resumed[job].result().astype(dtypes), runs[job].astype(dtypes))


@uses_jobs(features.incremental_feature_refresh)
def test_loads_are_applied_exactly_once_in_any_order(spark, runs, data_dir, tmp_path):
    job = features.incremental_feature_refresh
    rows = pq.read_table(data_dir / "readouts.parquet")
    job_args = (spark, str(tmp_path / "in"), str(tmp_path / "out"))
    write_part_file(
        tmp_path / "in", "readouts", 0, rows.filter(pc.field("load_no") != 2)
    )
    job(*job_args)
    write_part_file(
        tmp_path / "in", "readouts", 1, rows.filter(pc.field("load_no") == 2)
    )
    assert_same_rows(to_pandas(job(*job_args)), runs[job])

    output_paths = sorted((tmp_path / "out").rglob("*"))
    job(*job_args)
    assert sorted((tmp_path / "out").rglob("*")) == output_paths


def test_load_is_reapplied_when_modified_or_explicitly_requested(spark, tmp_path):
    def run_refresh(values, **options):
        rows = {
            "vehicle_id": 1,
            "time_step": 0.0,
            "split": "train",
            "load_no": 4,
            "s167_0": values,
        }
        write_part_file(tmp_path / "in", "readouts", 0, pd.DataFrame(rows))
        folders = str(tmp_path / "in"), str(tmp_path / "out")
        return collect_sorted(
            features.incremental_feature_refresh(spark, *folders, **options), "mean"
        )

    assert run_refresh([10.0]) == [(10,)]
    assert run_refresh([10.0, 20.0]) == [(15,)]
    assert run_refresh([10.0, 90.0]) == [(50,)]
    assert run_refresh([10.0, 30.0], reapply=[4]) == [(20,)]


def test_refresh_shuffles_and_sorts_stored_rows_once(
    spark, tmp_path, monkeypatch, capsys
):
    rows = {"vehicle_id": 1, "time_step": 0.0, "split": "train", "load_no": [1, 2, 3]}
    write_part_file(
        tmp_path / "in", "readouts", 0, pd.DataFrame(rows | {"s167_0": [1.0, 3.0, 5.0]})
    )
    original_upsert, upserted = KeyedTable.upsert, {}

    def spy_upsert(table, rows, batch_id):
        upserted[table.folder] = rows
        original_upsert(table, rows, batch_id)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    result_df = features.incremental_feature_refresh(
        spark, str(tmp_path / "in"), str(tmp_path)
    )
    for df, expected in ((upserted[str(tmp_path / "bin_features")], 1), (result_df, 0)):
        df.explain()
        plan_text = capsys.readouterr().out
        assert (
            plan_text.count("Exchange hashpartitioning")
            == plan_text.count("Sort [")
            == expected
        )
    assert collect_sorted(result_df) == [(1, "s167_0", 3, 3, 2, 1, 5, 3)]


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000])
def test_keyed_table_reads_latest_rows_at_any_broadcast_threshold(
    spark, tmp_path, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set("spark.wearcast.broadcastBytes", broadcast_bytes)
    initial_df = create_df(
        session, "k int, v string", [(None, "a"), (1, "a"), (2, "a"), (2, "b")]
    )
    table = KeyedTable(session, str(tmp_path), ["k"], initial_df.schema)
    table.upsert(initial_df, 0)
    table.upsert(
        table.clustered(create_df(session, "k int, v string", [(2, "c"), (2, "c")])), 1
    )
    assert collect_sorted(table.read()) == [(None, "a"), (1, "a"), (2, "c"), (2, "c")]
    assert collect_sorted(table.read(create_df(session, "k int", [(2,)]))) == [
        (2, "c"),
        (2, "c"),
    ]


def test_keyed_table_ignores_replayed_batches_and_failed_writes(spark, tmp_path):
    def make_df(*pairs):
        return create_df(spark, "k int, v string", pairs)

    table = KeyedTable(spark, str(tmp_path), ["k"], make_df().schema, snapshot_every=2)
    assert collect_sorted(table.read()) == []
    table.upsert(make_df((1, "a"), (2, "a")), 10)
    table.upsert(make_df((2, "b")), -3)
    table.upsert(make_df((1, "replayed")), 10)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            make_df((1, "x")).selectExpr("k", "string(raise_error('stopped')) AS v"), 11
        )
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]

    table.upsert(make_df((3, "c")), 11)
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b"), (3, "c")]
    assert table.applied() == [10, -3, 11]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 1


def test_keyed_table_lookup_skips_most_rows(scattered, tmp_path):
    df = scattered.range(200_000).selectExpr("id AS k", "id AS v")
    table = KeyedTable(scattered, str(tmp_path), ["k"], df.schema)
    table.upsert(df, 0)
    table.upsert(df.where("k % 2 = 1").selectExpr("k", "-v AS v"), 1)
    assert collect_sorted(table.read(create_df(scattered, "k int", []))) == []

    read_session = scattered.newSession()
    read_session.conf.set("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(read_session, str(tmp_path), ["k"], df.schema)
    result_df = table.read(create_df(read_session, "k int", [(6,), (7,)]))
    assert sorted(map(tuple, result_df.collect())) == [(6, 6), (7, -7)]
    leaves = result_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in str(leaf)
    ]
    rows_scanned = sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
    assert 0 < rows_scanned < 100_000
