"""Tests for CSV upload validation, type casting and ingestion. Malformed lines are synthetic."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    load,
    collect_sorted,
    to_pandas,
    uses_jobs,
)
from wearcast.layout import FLEET_LAYOUT, SensorLayout
from wearcast.plans import features, inputs, profiling, streams
from wearcast.plans import ingest as jobs
from wearcast.sources import csv_files, lake, uploads
from wearcast.sources.files import write_text
from wearcast.sources.keyed_table import KeyedTable
from wearcast.sources.tables import read_table
from wearcast.validation import InputError

LINES_SCHEMA = "file_path string, line_no long, line_text string"
CONTENT = {
    "operational_readouts": ["time_step,vehicle_id,s666_0", "1.5,7,20"],
    "specifications": ["vehicle_id,spec_0", '7,"Cat1, rebuilt"'],
    "tte": ["vehicle_id,length_of_study_time_step,in_study_repair", "7,9.5,1"],
    "labels": ["vehicle_id,class_label", "7,4"],
}


def create_lines_df(spark, files):
    rows = [
        (path, n, text)
        for path, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
    return create_df(spark, LINES_SCHEMA, rows)


def upload(name):
    return {
        f"{name}/{split}/{split}_{kind}.csv": list(CONTENT[kind])
        for split, kind in csv_files.DELIVERY_FILES
    }


@pytest.fixture(scope="module")
def parsed(data_dir):
    return brute_force.read_upload_files(load(data_dir, "upload_lines"))


def test_line_numbers_are_consecutive_across_partitions(spark, tmp_path):
    files = {
        "a/test/x.csv": [f"{n},é\r" * (n % 4) for n in range(300)],
        "b/train/y.csv": ["only"],
    }
    for path, lines in files.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_bytes("\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    assert collect_sorted(uploads.read_lines(session, str(tmp_path))) == collect_sorted(
        create_lines_df(spark, files)
    )


def test_validation_reports_rejection_reasons(spark):
    expected_rejections = {
        '1,-.5e+3,"a ""b"", c"\r': None,
        '"2","",': None,
        "3,1": "wrong_field_count",
        "3,1,a,b": "wrong_field_count",
        ",1,a": "bad_vehicle_id",
        "4.0,1,a": "bad_vehicle_id",
        "9223372036854775808,1,a": "bad_vehicle_id",
        "vehicle_id,x,spec_0": "bad_vehicle_id",
        "5,NaN,a": "bad_number",
        "5, 1,a": "bad_number",
        "5,1d,a": "bad_number",
    }
    lines_df = create_lines_df(
        spark, {"f": ['"vehicle_id",x,spec_0\r', "", "\r", *expected_rejections]}
    )
    validated = {
        row.line_text: row
        for row in uploads.validate_data_lines(
            lines_df, uploads.headers(lines_df)
        ).collect()
    }
    assert {
        text: row.rejection for text, row in validated.items()
    } == expected_rejections
    assert [validated[text].fields for text in list(expected_rejections)[:2]] == [
        ["1", "-.5e+3", 'a "b", c'],
        ["2", "", ""],
    ]


def test_reingestion_overwrites_only_the_matching_upload(spark, tmp_path):
    original, incomplete = upload("a"), upload("c")
    original["a/test/test_labels.csv"].append("#ERR,1")
    del incomplete["c/train/train_tte.csv"]
    files = original | upload("b") | incomplete | {"d/notes.txt": ["x"]}
    report_df = lake.land_uploads(create_lines_df(spark, files), str(tmp_path)).files
    assert set(collect_sorted(report_df, "upload", "landed")) == {
        ("a", True),
        ("b", True),
        ("c", False),
    }
    quarantine_df = read_table(spark, str(tmp_path), "quarantine")
    assert collect_sorted(quarantine_df, "file_path", "line_no", "reason") == [
        ("a/test/test_labels.csv", 3, "bad_vehicle_id")
    ]

    corrected = upload("a")
    corrected["a/train/train_operational_readouts.csv"][1] = "2.5,8,"
    del corrected["a/test/test_operational_readouts.csv"][1]
    lake.land_uploads(create_lines_df(spark, corrected), str(tmp_path))
    readouts_df = read_table(spark, str(tmp_path), "readouts").where(
        "split <> 'validation'"
    )
    assert collect_sorted(
        readouts_df, "split", "vehicle_id", "time_step", "s666_0", "s171_0"
    ) == [
        ("test", 7, 1.5, 20.0, None),
        ("train", 7, 1.5, 20.0, None),
        ("train", 8, 2.5, None, None),
    ]
    assert {
        row.in_study_repair for row in inputs.labels(spark, str(tmp_path)).collect()
    } == {1}
    assert read_table(spark, str(tmp_path), "quarantine").isEmpty()
    assert pd.read_parquet(tmp_path / "quarantine.parquet").empty
    assert len(pd.read_parquet(tmp_path / "readouts.parquet")) == 5


def test_small_uploads_and_large_files_are_written_in_parallel(spark, tmp_path):
    files = {path: lines for name in "abcdef" for path, lines in upload(name).items()}
    lines_df = create_lines_df(spark, files)
    template_df = lines_df.where(
        "file_path = 'a/train/train_operational_readouts.csv' AND line_no = 2"
    )
    line_no_expr = (
        f"explode(transform(sequence(1, 6), n -> n * {lake.LINES_PER_PART})) AS line_no"
    )
    extra_lines_df = template_df.selectExpr("file_path", line_no_expr, "line_text")
    lake.land_uploads(lines_df.unionByName(extra_lines_df), str(tmp_path))
    for folder in (
        "loads.parquet",
        "train_tte.parquet",
        "readouts.parquet/split=train/upload=a",
    ):
        assert (
            len(
                {
                    path.name.split("-")[1]
                    for path in (tmp_path / folder).rglob("part-*")
                }
            )
            > 1
        )
    assert read_table(spark, str(tmp_path), "readouts").count() == 6 * 3 + 6


def write_files(folder, files):
    for path, lines in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text("\n".join(lines))
    return str(folder)


def test_corrected_upload_clears_quarantine_and_feeds_downstream_jobs(spark, tmp_path):
    invalid_upload = upload("a")
    lake_dir = str(tmp_path / "the lake")
    invalid_upload["a/test/test_labels.csv"].append("#ERR,1")
    del invalid_upload["a/train/train_tte.csv"]
    lake.land_uploads(create_lines_df(spark, invalid_upload | upload("b")), lake_dir)
    assert read_table(spark, lake_dir, "quarantine").count() == 1
    lake.land_uploads(create_lines_df(spark, upload("a") | upload("b")), lake_dir)
    assert read_table(spark, lake_dir, "quarantine").isEmpty()

    counts_df = profiling.approx_vehicle_counts(spark, lake_dir).where(
        "split = 'train'"
    )
    assert collect_sorted(counts_df, "load_no", "n_rows") == [(1, 1), (2, 1)]
    assert set(
        collect_sorted(
            features.incremental_feature_refresh(spark, lake_dir), "last_load"
        )
    ) == {(2,)}
    assert (
        inputs.specs(spark, lake_dir).count()
        == inputs.labels(spark, lake_dir).count()
        == 3
    )
    with pytest.raises(InputError, match="count again"):
        streams.stream_counter_features(spark, lake_dir)


def test_load_recovers_from_failure_without_reading_other_uploads(
    spark, tmp_path, monkeypatch
):
    name = "week 1: 100%"
    lake.land_uploads(
        create_lines_df(spark, upload(name) | upload("other")), str(tmp_path)
    )
    other_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("**/upload=other/**/*.parquet")
    }
    assert len(other_files) == 12
    for path in other_files:
        path.write_bytes(b"unreadable")

    invalid_upload = upload(name)
    invalid_upload[f"{name}/test/test_labels.csv"].append("#ERR,1")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(lake._LoadWriter, "finish", lambda _: 1 / 0)
        lake.land_uploads(create_lines_df(spark, invalid_upload), str(tmp_path))
    smaller_upload = upload(name)
    del smaller_upload[f"{name}/test/test_operational_readouts.csv"][1]
    lake.land_uploads(create_lines_df(spark, smaller_upload), str(tmp_path))

    for path, content in other_files.items():
        path.write_bytes(content)
    assert pd.read_parquet(tmp_path / "quarantine.parquet").empty
    assert len(pd.read_parquet(tmp_path / "readouts.parquet")) == 5


def test_load_numbering_recovers_from_truncated_counter_file(spark, tmp_path):
    lake.land_uploads(create_lines_df(spark, upload("b") | upload("c")), str(tmp_path))
    write_text(spark, str(tmp_path / lake.LAST_LOAD_NUMBER_FILE), "")
    lake.land_uploads(create_lines_df(spark, upload("a") | upload("b")), str(tmp_path))
    loads = pd.read_parquet(tmp_path / "loads.parquet")
    assert set(zip(loads.upload, loads.load_no)) == {("b", 1), ("c", 2), ("a", 3)}
    assert int((tmp_path / lake.LAST_LOAD_NUMBER_FILE).read_text()) == 3


def test_incremental_refresh_matches_full_rebuild_after_corrections_and_failures(
    spark, tmp_path, monkeypatch
):
    lake_dir = str(tmp_path / "lake")
    output_dir = str(tmp_path / "stored")

    def ingest_readouts(**lines_by_upload):
        files = {}
        for name, lines in lines_by_upload.items():
            files |= {path: file_lines[:1] for path, file_lines in upload(name).items()}
            files[f"{name}/train/train_operational_readouts.csv"] = [
                "vehicle_id,s167_0",
                *lines,
            ]
        lake.land_uploads(create_lines_df(spark, files), lake_dir)

    def refresh_and_verify():
        actual = to_pandas(
            features.incremental_feature_refresh(spark, lake_dir, output_dir)
        )
        expected = to_pandas(features.histogram_bin_statistics(spark, lake_dir))
        assert_same_rows(actual.drop(columns="last_load"), expected)
        stats = actual[actual.bin_name == "s167_0"]
        return sorted(
            zip(stats.vehicle_id, stats["mean"], stats.min_value, stats.last_load)
        )

    ingest_readouts(a=["7,20", "7,31", "9,4"], b=["7,9", "8,1", "9,6"])
    assert refresh_and_verify() == [(7, 20, 9, 2), (8, 1, 1, 2), (9, 5, 4, 2)]
    ingest_readouts(b=["7,99", "6,3"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        refresh_and_verify()
    assert refresh_and_verify() == [(6, 3, 3, 2), (7, 50, 20, 2), (9, 4, 4, 1)]
    ingest_readouts(a=[], c=["8,2"])
    assert refresh_and_verify() == [(6, 3, 3, 2), (7, 99, 99, 2), (8, 2, 2, 3)]


def test_raw_headers_are_reported_or_renamed(spark, tmp_path):
    files = upload("a")
    path = "a/train/train_operational_readouts.csv"
    files[path][0] = "time_step,vehicle_id,666_0"
    files["a/test/test_labels.csv"][0] = "vehicle_id,outcome"
    missing_label_error = ("a/test/test_labels.csv", ["outcome"], True)
    result = lake.land_uploads(create_lines_df(spark, files), str(tmp_path))
    assert collect_sorted(result.header_faults) == [
        missing_label_error,
        (path, ["666_0"], False),
    ]

    files["a/train/train_specifications.csv"][0] = "vehicle_id,Spec_0"
    result = lake.land_uploads(
        create_lines_df(spark, files), str(tmp_path), raw_headers=True
    )
    assert collect_sorted(result.header_faults) == [missing_label_error]
    assert (
        collect_sorted(inputs.readouts(spark, str(tmp_path)), "s666_0") == [(20.0,)] * 3
    )
    assert (
        collect_sorted(inputs.specs(spark, str(tmp_path)), "spec_0")
        == [("Cat1, rebuilt",)] * 3
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(1, 0.1 + 0.2, ' a, "b" '), (2, None, "Cät"), (3, 1e300, None)]
    df = create_df(spark, "n int, x double, s string", rows)
    csv_files.write_csv(df, str(tmp_path / "table"))
    assert collect_sorted(csv_files.read_csv(spark, str(tmp_path / "table"))) == rows


def test_read_split_folders_requires_files_and_normalizes_schema(spark, tmp_path):
    raw_content = {
        "operational_readouts": "vehicle_id,171_0\n7,3\n",
        "specifications": "vehicle_id,Spec_0\n7,1\n",
    }
    with pytest.raises(InputError, match="train_tte.csv"):
        csv_files.read_split_folders(spark, str(tmp_path))
    for split, kind in csv_files.DELIVERY_FILES:
        (tmp_path / split).mkdir(exist_ok=True)
        content = raw_content.get(kind, "\n".join(CONTENT[kind]))
        (tmp_path / split / f"{split}_{kind}.csv").write_text(content)
    tables = csv_files.read_split_folders(spark, str(tmp_path))
    assert tables["readouts"].dtypes == [
        ("vehicle_id", "bigint"),
        ("s171_0", "double"),
        ("split", "string"),
    ]
    assert collect_sorted(tables["vehicle_specs"], "spec_0") == [("1",)] * 3
    assert collect_sorted(tables["eval_labels"]) == [
        (7, 4, "test"),
        (7, 4, "validation"),
    ]


@uses_jobs(jobs.ingest_uploads)
def test_ingest_report_matches_reference_parser(runs, parsed):
    report = runs[jobs.ingest_uploads]
    assert set(report.groupby("upload").size()) == {9}
    assert report.landed.equals(report.groupby("upload").present.transform("all"))
    for row in report.itertuples():
        path = f"{row.upload}/{row.split}/{row.split}_{row.kind}.csv"
        columns, valid_rows, rejected_count = parsed.get(path, ([], {}, 0))
        cells = [
            cell for fields in valid_rows.values() for cell in zip(columns, fields)
        ]
        assert (row.present, row.valid_rows, row.rejected_rows) == (
            bool(columns),
            len(valid_rows),
            rejected_count,
        )
        assert row.vehicles == len(
            {int(field) for name, field in cells if name == "vehicle_id"}
        )
        assert row.null_cells == sum(not field for _, field in cells)
        measures = [
            field
            for name, field in cells
            if not name.startswith(("vehicle_id", "spec_"))
        ]
        assert row.value_sum == pytest.approx(sum(map(float, filter(None, measures))))

    tables = [f"{table}.parquet" for table in csv_files.TABLE_OF_KIND.values()]
    ingested_count = sum(
        len(runs.written(jobs.ingest_uploads, table)) for table in tables
    )
    assert ingested_count == report.valid_rows[report.landed].sum()
    assert len(runs.written(jobs.ingest_uploads, "absent_files")) == sum(
        ~report.present
    )


@uses_jobs(jobs.upload_column_families)
def test_column_families_match_headers(runs, parsed):
    expected = []
    for path, (columns, _, _) in parsed.items():
        layout = SensorLayout.infer(columns if path.endswith("_readouts.csv") else [])
        expected += [
            (path, columns.index(c), c, "counter", None, None, None)
            for c in layout.counters
        ]
        expected += [
            (path, columns.index(name), name, "bin", family, len(bins), position)
            for family, bins in layout.families.items()
            for position, name in enumerate(sorted(bins, key=columns.index))
        ]
    actual = runs[jobs.upload_column_families]
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


@uses_jobs(jobs.normalize_upload_labels)
def test_labels_match_reference_parser(runs, parsed):
    expected = []
    for path, (columns, valid_rows, _) in parsed.items():
        if not path.endswith(("_tte.csv", "_labels.csv")):
            continue
        label_col = next(
            (c for c in ("in_study_repair", "class_label", "label") if c in columns),
            None,
        )
        if label_col is None:
            expected.append((path, 1, None, None, None))
            continue
        for line_no, fields in valid_rows.items():
            row = dict(zip(columns, fields))
            value = float(row[label_col] or "nan")
            label = float(value == 4) if label_col == "class_label" else value
            expected.append((path, line_no, int(row["vehicle_id"]), label_col, label))
    unlabelled = runs.written(jobs.normalize_upload_labels, "unlabelled_files")
    assert dict(zip(unlabelled.file_path, map(list, unlabelled["columns"]))) == {
        path: parsed[path][0] for path, line_no, *_ in expected if line_no == 1
    }
    actual = runs[jobs.normalize_upload_labels]
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


@uses_jobs(jobs.uploads_to_features)
def test_upload_features_use_per_file_headers(runs, parsed):
    actual = runs[jobs.uploads_to_features]
    assert list(actual.feature) == [
        FLEET_LAYOUT.features[index] for index in actual.feature_no
    ]
    assert (actual.value[actual.filled] == 0).all()
    for (path, vehicle_id), group in actual.groupby(["file_path", "vehicle_id"]):
        columns, valid_rows, _ = parsed[path]
        rows = (
            pd.DataFrame(list(valid_rows.values()), columns=columns)
            .replace("", "nan")
            .astype(float)
        )
        rows, group = rows[rows.vehicle_id == vehicle_id], group.set_index("feature")
        expected = {
            f"{name}_mean": rows[name].mean()
            for name in FLEET_LAYOUT.sensors
            if name in columns
        }
        for family, bins in SensorLayout.infer(columns).families.items():
            bin_counts = rows[
                [c for c in columns if c in bins and c in FLEET_LAYOUT.bins]
            ].fillna(0)
            centroids = (
                bin_counts @ np.arange(bin_counts.shape[1]) / bin_counts.sum(axis=1)
            )
            expected[f"{family}_total_mean"] = bin_counts.sum(axis=1).mean()
            expected[f"{family}_centroid_mean"] = centroids.mean()
        means = group[group.index.str.endswith("_mean") & ~group.filled]
        assert len(group) == 493
        assert dict(means.value) == pytest.approx(expected, nan_ok=True)
