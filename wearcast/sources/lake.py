"""Ingest validated uploads into the typed data lake tables that downstream jobs read."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial
from json import JSONDecodeError
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    col,
    concat,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from wearcast.functions.columns import texts
from wearcast.layout import (
    DECLARED_LENGTH,
    FLEET_LAYOUT,
    LABEL,
    SPEC_COLUMNS,
    SPLIT,
    TIME,
    VEHICLE,
)
from wearcast.operators.joins import Dimension
from wearcast.operators.labels import LABEL_SOURCES
from wearcast.operators.ordering import with_row_number
from wearcast.session import run_concurrently, create_literal_frame, materialize
from wearcast.sources import files, uploads
from wearcast.sources.csv_files import TABLE_OF_KIND
from wearcast.sources.tables import (
    LOAD_ID,
    LOADS_TABLE,
    ORIGIN,
    UPLOAD,
    is_lake,
    table_path,
)
from wearcast.validation import collect_bounded

QUARANTINE_TABLE = "quarantine"
PARTITIONS_TABLE = "load_partitions"
LAST_LOAD_NUMBER_FILE = "last_load_no.json"
MAX_EMPTIED_PARTITIONS = 100_000
MAX_UPLOADS_PER_RELOAD = 100_000
LINES_PER_PART = 500_000

# The columns that each file kind contributes to its table, excluding the vehicle id and label.
_READOUTS = "operational_readouts"
_LABEL_KINDS = ("tte", "labels")
_COLUMNS = {
    _READOUTS: (TIME, *FLEET_LAYOUT.sensors),
    "specifications": SPEC_COLUMNS,
    "tte": (DECLARED_LENGTH,),
    "labels": ("class_label",),
}
_FILE_KEYS = [UPLOAD, SPLIT, "kind"]
_PARTITION_KEYS = [UPLOAD, SPLIT, "table_name"]
_PARTITION_SCHEMA = ", ".join(f"{name} string" for name in _PARTITION_KEYS)


class LoadReport(NamedTuple):
    """Load results: statistics for every expected file, missing files and header errors."""

    files: DataFrame
    absent_files: DataFrame
    header_faults: DataFrame


def _content(table: str) -> str:
    return QUARANTINE_TABLE if table == QUARANTINE_TABLE else "tables"


def _read_upload_records(
    manifest: DataFrame, lake: str, table: str, schema: str
) -> DataFrame:
    """Read a table's records for the uploads in the manifest, pruning all other partitions."""
    names = collect_bounded(
        manifest.select(UPLOAD).distinct(), MAX_UPLOADS_PER_RELOAD, "uploads"
    )
    records = manifest.sparkSession.read.schema(schema).parquet(table_path(lake, table))
    return records.filter(array_contains(texts(names[UPLOAD].to_pylist()), col(UPLOAD)))


def _read_last_load_number(spark: SparkSession, lake: str) -> int:
    """Return the highest allocated load number.

    Falls back to the loads table if the counter file is missing or corrupt.
    """
    counter_path = files.child(lake, LAST_LOAD_NUMBER_FILE)
    if not is_lake(spark, lake):
        return 0
    if files.exists(spark, counter_path):
        with suppress(JSONDecodeError):
            return files.read_json(spark, counter_path)
    load_numbers = spark.read.schema("load_no int").parquet(
        table_path(lake, LOADS_TABLE)
    )
    return load_numbers.agg(F.max("load_no")).first()[0] or 0


@dataclass(frozen=True)
class _LoadWriter:
    """Writer for a single load. Each upload's tables and quarantine get separate load ids."""

    lake: str
    manifest: DataFrame
    token: str = field(default_factory=lambda: uuid.uuid4().hex)

    def _id(self, content: str) -> Column:
        return concat(lit(f"{self.token}/{content}/"), UPLOAD).alias(LOAD_ID)

    def _replaced(self, content: str) -> DataFrame:
        """Return the uploads whose content this load replaces. Rejected ones keep their tables."""
        affected = (
            self.manifest
            if content == QUARANTINE_TABLE
            else self.manifest.filter("landed")
        )
        return affected.select(UPLOAD, "load_no", self._id(content)).distinct()

    def _write(
        self, table: str, df: DataFrame, keys: Sequence[str], line_no: str = "0"
    ) -> None:
        """Overwrite partitions by ``keys``, splitting large source files by ``line_no``.

        The partition count is explicit because AQE would otherwise coalesce small partitions by
        size, leaving a single task to create every upload's directories sequentially.
        """
        spark = df.sparkSession
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
        partitioned = df.repartition(
            n_partitions, *keys, expr(f"{line_no} DIV {LINES_PER_PART}")
        )
        writer = partitioned.write.partitionBy(*keys).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            table_path(self.lake, table)
        )

    def store(
        self, tables: Mapping[str, DataFrame], nonempty_partitions: DataFrame
    ) -> None:
        """Overwrite the uploads' table partitions and truncate any that no longer receive rows.

        Every partition is registered before its first write, so stale partitions from previous or
        interrupted loads can be found from metadata, without scanning other uploads' files.
        """
        spark = self.manifest.sparkSession
        active, stale = nonempty_partitions, []
        if files.exists(spark, table_path(self.lake, PARTITIONS_TABLE)):
            active, stale = self._compared_with_record(nonempty_partitions)
        tracked_partitions = active.union(
            create_literal_frame(spark, stale, _PARTITION_SCHEMA)
        )
        self._write(PARTITIONS_TABLE, tracked_partitions, [UPLOAD])

        tagged_dfs = {
            name: tables[name].select("*", self._id(_content(name))) for name in tables
        }

        def truncate(upload: str, split: str, table: str) -> None:
            path = table_path(self.lake, table)
            folder = files.partition(spark, path, split=split, upload=upload)
            tagged_dfs[table].drop(SPLIT, UPLOAD).limit(0).write.mode(
                "overwrite"
            ).parquet(folder)

        def write_table(table: str) -> None:
            line_no = "line_no" if table == QUARANTINE_TABLE else f"{ORIGIN}.line_no"
            self._write(table, tagged_dfs[table], [SPLIT, UPLOAD], line_no)
            names = files.list_names(spark, table_path(self.lake, table))
            if not any(name.startswith(SPLIT) for name in names):
                # An empty table still needs one file to preserve its schema.
                truncate("none", "train", table)

        writes = [partial(write_table, table) for table in tables]
        run_concurrently(
            spark, writes + [partial(truncate, *partition) for partition in stale]
        )
        if stale:
            self._write(PARTITIONS_TABLE, active, [UPLOAD])

    def _compared_with_record(
        self, nonempty: DataFrame
    ) -> tuple[DataFrame, list[tuple[str, ...]]]:
        """Return the uploads' active partitions after this load, and the stale ones to truncate."""
        unmatched = materialize(
            _read_upload_records(
                self.manifest, self.lake, PARTITIONS_TABLE, _PARTITION_SCHEMA
            )
            .join(self.manifest.select(UPLOAD, "landed").distinct(), UPLOAD)
            .join(nonempty, _PARTITION_KEYS, "left_anti")
        )
        is_replaced = col("landed") | (col("table_name") == QUARANTINE_TABLE)
        stale = unmatched.filter(is_replaced).select(_PARTITION_KEYS)
        retained = unmatched.filter(~is_replaced).select(_PARTITION_KEYS)
        stale_keys = collect_bounded(
            stale, MAX_EMPTIED_PARTITIONS, "partitions to empty"
        )
        return nonempty.union(retained), list(zip(*stale_keys.to_pydict().values()))

    def finish(self) -> None:
        """Commit the load, making its rows visible to readers."""
        tables, quarantine = (
            self._replaced(content).withColumn("content", lit(content))
            for content in ("tables", QUARANTINE_TABLE)
        )
        self._write(LOADS_TABLE, tables.union(quarantine), [UPLOAD, "content"])


def _with_load_numbers(manifest: DataFrame, lake: str) -> DataFrame:
    """Add ``load_no``, a stable sequence number assigned when an upload is first ingested.

    Numbers are reserved before use, so an interrupted load may leave gaps but never duplicates.
    """
    spark = manifest.sparkSession
    existing = manifest.limit(0).select(UPLOAD, lit(0).alias("load_no"))
    if is_lake(spark, lake):
        schema = f"load_no int, {UPLOAD} string, content string"
        existing = _read_upload_records(manifest, lake, LOADS_TABLE, schema).filter(
            "content = 'tables'"
        )
    new_uploads = (
        manifest.filter("landed")
        .select(UPLOAD)
        .distinct()
        .join(existing, UPLOAD, "left_anti")
    )
    last_load_no = _read_last_load_number(spark, lake)
    files.write_json(
        spark,
        files.child(lake, LAST_LOAD_NUMBER_FILE),
        last_load_no + new_uploads.count(),
    )
    assigned = with_row_number(new_uploads, [], [UPLOAD]).select(
        UPLOAD, (col("place") + last_load_no).cast("int")
    )
    return manifest.join(
        existing.select(UPLOAD, "load_no").union(assigned), UPLOAD, "left"
    )


def _parse_data_lines(
    lines: DataFrame, headers: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Validate, cast and audit the data lines of the given file kinds in a single pass."""
    columns = [name for kind in kinds for name in _COLUMNS[kind]]
    indexed_headers = uploads.with_column_indices(
        headers.filter(col("kind").isin(*kinds)), columns
    )
    matching_lines = lines.filter(
        col("file_path").rlike(rf"_({'|'.join(kinds)})\.csv\z")
    )
    output_exprs = [
        *map(expr, uploads.build_typed_field_exprs(columns, columns)),
        uploads.parse_binary_label().alias(LABEL),
        struct(UPLOAD, "file_path", "line_no", "source_column").alias(ORIGIN),
    ]
    validated_lines = uploads.validate_data_lines(matching_lines, indexed_headers)
    return materialize(
        uploads.audit_lines(validated_lines, [*_FILE_KEYS, *output_exprs])
    )


def _find_header_errors(headers: DataFrame) -> DataFrame:
    expected = lit(None)
    for kind, columns in _COLUMNS.items():
        names = texts(
            [VEHICLE, *columns, *(LABEL_SOURCES if kind in _LABEL_KINDS else ())]
        )
        expected = when(col("kind") == kind, names).otherwise(expected)
    return headers.select(
        "file_path",
        array_except("names", expected).alias("unmatched_columns"),
        (col("kind").isin(*_LABEL_KINDS) & isnull("source_column")).alias(
            "lacks_label"
        ),
    ).filter("size(unmatched_columns) > 0 OR lacks_label")


def _get_nonempty_partitions(report: DataFrame) -> DataFrame:
    """Return the partitions that receive rows from the files in ``report``."""
    table = map_from_arrays(texts(TABLE_OF_KIND), texts(TABLE_OF_KIND.values()))[
        col("kind")
    ]
    target_tables = array(
        when(expr("landed AND valid_rows > 0"), table),
        when(col("rejected_rows") > 0, QUARANTINE_TABLE),
    )
    partitions = report.select(UPLOAD, SPLIT, explode(array_compact(target_tables)))
    return partitions.toDF(*_PARTITION_KEYS).distinct()


def land_uploads(lines: DataFrame, lake: str, raw_headers: bool = False) -> LoadReport:
    """Ingest complete uploads and quarantine rejected lines.

    Tables are partitioned by split and upload, and only the given uploads are overwritten; a
    rejected upload keeps its last complete version. Rows are tagged with a load id that is
    committed last, so ``read_table`` never mixes two loads. After an interrupted load, an upload
    is missing rows until it is reloaded.
    """
    spark = lines.sparkSession
    headers = materialize(
        uploads.with_label_source(
            uploads.filter_expected_files(uploads.headers(lines, raw_headers))
        )
    )
    actions = [
        lambda: materialize(
            _with_load_numbers(materialize(uploads.build_upload_manifest(lines)), lake)
        ),
        lambda: _parse_data_lines(lines, headers, [_READOUTS]),
        lambda: _parse_data_lines(
            lines, headers, [kind for kind in _COLUMNS if kind != _READOUTS]
        ),
    ]
    manifest, readouts, other_lines = run_concurrently(spark, actions)
    audited = readouts.unionByName(other_lines, allowMissingColumns=True)
    writer = _LoadWriter(lake, manifest)
    load_numbers = manifest.filter("landed").select(UPLOAD, "load_no").distinct()
    file_stats = uploads.aggregate_file_statistics(audited, _FILE_KEYS)
    manifest_stats = (
        manifest.drop("load_no").join(file_stats, _FILE_KEYS, "left").fillna(0)
    )
    landed_uploads, report = run_concurrently(
        spark,
        [
            partial(Dimension, load_numbers, [UPLOAD]),
            partial(materialize, manifest_stats),
        ],
    )

    def get_valid_rows(kind: str) -> DataFrame:
        df, extra_columns = (
            (readouts, ["load_no"]) if kind == _READOUTS else (other_lines, [])
        )
        extra_columns += [LABEL] if kind in _LABEL_KINDS else []
        valid_df = landed_uploads.attach(
            df.filter(isnull("rejected") & (col("kind") == kind))
        )
        return valid_df.selectExpr(
            VEHICLE, *_COLUMNS[kind], *extra_columns, ORIGIN, SPLIT, UPLOAD
        )

    rejected = audited.filter("rejected IS NOT NULL").select(
        "rejected.*", SPLIT, UPLOAD
    )
    tables = {TABLE_OF_KIND[kind]: get_valid_rows(kind) for kind in _COLUMNS} | {
        QUARANTINE_TABLE: rejected
    }
    writer.store(tables, _get_nonempty_partitions(report))
    writer.finish()
    missing_files = manifest.filter("NOT present").select(*_FILE_KEYS)
    return LoadReport(report, missing_files, _find_header_errors(headers))
