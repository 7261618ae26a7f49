"""Jobs that ingest raw CSV uploads into the data lake.

Uploads are read from the table ``upload_lines`` or, if ``data_dir`` has no such table, from the
files ``{upload}/{split}/{split}_{kind}.csv`` under it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    expr,
    lit,
    posexplode,
)

from wearcast.functions import sql
from wearcast.functions.columns import texts
from wearcast.layout import FLEET_LAYOUT, LABEL, SPLIT, VEHICLE
from wearcast.session import run_concurrently
from wearcast.sources import files, lake, uploads
from wearcast.sources.csv_files import read_split_folders
from wearcast.sources.outputs import Outputs
from wearcast.sources.tables import read_table, table_path

_READOUT_FILES = r"_operational_readouts\.csv\z"
_LABEL_FILES = r"_(tte|labels)\.csv\z"


def _read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    if not files.exists(spark, table_path(data_dir, "upload_lines")):
        return uploads.read_lines(spark, data_dir)
    return read_table(
        spark, data_dir, "upload_lines", "file_path", "line_no", "line_text"
    )


def _read_lines_matching_path(
    spark: SparkSession, data_dir: str, path_pattern: str
) -> DataFrame:
    return _read_upload_lines(spark, data_dir).filter(
        col("file_path").rlike(path_pattern)
    )


def ingest_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raw_headers: bool = False,
) -> DataFrame:
    """Ingest complete uploads into typed tables and report the status of every required file.

    Writes the four raw tables, so ``output_dir`` can serve as the ``data_dir`` of batch jobs, and
    writes rejected lines to ``quarantine.parquet``. Reports ``absent_files`` (missing files that
    block an upload) and ``header_faults`` (unrecognized columns and missing label columns).
    With ``raw_headers``, column names such as ``171_0`` and ``Spec_0`` are also accepted.
    """
    outputs = Outputs(spark, output_dir)
    ingest_result = lake.land_uploads(
        _read_upload_lines(spark, data_dir), outputs.folder, raw_headers
    )
    write_tasks = [
        lambda: outputs.table("file_report", ingest_result.files),
        lambda: outputs.report("absent_files", ingest_result.absent_files),
        lambda: outputs.report("header_faults", ingest_result.header_faults),
    ]
    return run_concurrently(spark, write_tasks)[0]


def ingest_split_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert one well-formed batch of nine CSV files into the input tables for downstream jobs.

    ``data_dir`` contains ``{split}/{split}_{kind}.csv``. Returns row and vehicle counts per table
    and split.
    """
    outputs = Outputs(spark, output_dir)
    all_keys_df = None
    for table_name, df in read_split_folders(spark, data_dir).items():
        written_df = outputs.table(f"{table_name}.parquet", df, [SPLIT])
        keys_df = written_df.select(lit(table_name).alias("table_name"), SPLIT, VEHICLE)
        all_keys_df = keys_df if all_keys_df is None else all_keys_df.union(keys_df)
    return all_keys_df.groupBy("table_name", SPLIT).agg(
        count("*").alias("n_rows"), count_distinct(VEHICLE).alias("vehicles")
    )


def upload_column_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the counter and histogram bin columns of each uploaded readout file, in header order."""
    return uploads.classify_sensor_columns(
        uploads.headers(_read_lines_matching_path(spark, data_dir, _READOUT_FILES))
    )


def normalize_upload_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the binary failure label from whichever label column each label file provides.

    A file without a label column yields one placeholder row and is listed in ``unlabelled_files``.
    """
    lines_df = _read_lines_matching_path(spark, data_dir, _LABEL_FILES)
    headers_df = uploads.with_label_source(uploads.headers(lines_df))
    unlabelled_files_df = Outputs(spark, output_dir).report(
        "unlabelled_files",
        headers_df.filter("source_column IS NULL").select(
            "file_path", col("names").alias("columns")
        ),
    )
    labels_df = (
        uploads.validate_data_lines(
            lines_df, headers_df.filter("source_column IS NOT NULL"), text_prefix=None
        )
        .filter("rejection IS NULL")
        .select(
            "file_path",
            "line_no",
            VEHICLE,
            "source_column",
            uploads.parse_binary_label().alias(LABEL),
        )
    )
    placeholders_df = unlabelled_files_df.select("file_path", lit(1).alias("line_no"))
    return labels_df.unionByName(placeholders_df, allowMissingColumns=True)


def uploads_to_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build vehicle features directly from uploaded readout files, aligned to the fleet layout.

    Writes ``matrix`` and returns it unpivoted to one row per file, vehicle and feature.
    """
    features_df = uploads.compute_file_features(
        _read_lines_matching_path(spark, data_dir, _READOUT_FILES)
    )
    matrix_df = Outputs(spark, output_dir).table("matrix", features_df)
    features = FLEET_LAYOUT.features
    feature_values = expr(sql.array(map(sql.quoted, features))).alias("value")
    exploded_features = posexplode(arrays_zip(feature_values, "filled")).alias(
        "feature_no", "cell"
    )
    return matrix_df.select("file_path", VEHICLE, exploded_features).select(
        "file_path",
        VEHICLE,
        texts(features)[col("feature_no")].alias("feature"),
        "feature_no",
        "cell.*",
    )
