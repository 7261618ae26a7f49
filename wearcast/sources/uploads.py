"""Validation and type casting for uploaded CSV files whose headers vary by file.

The input has one row per line: ``file_path``, a 1-based ``line_no``, and ``line_text``. Lines are
parsed within their partitions and matched to their header with a skew-safe join, so a large file
is never processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_min,
    array_position,
    array_remove,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    expr,
    get,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    rank,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from wearcast.functions import sql
from wearcast.functions.columns import texts
from wearcast.layout import (
    FLEET_LAYOUT,
    SPEC_PREFIX,
    SPLIT,
    TIME,
    VEHICLE,
    SensorLayout,
)
from wearcast.operators.features import histogram_shapes, vehicle_features
from wearcast.operators.joins import lookup
from wearcast.operators.labels import LABEL_SOURCES, is_failure_class
from wearcast.operators.reshape import with_columns_evaluated_once
from wearcast.session import materialize
from wearcast.sources import files
from wearcast.sources.csv_files import DELIVERY_FILES, column_type
from wearcast.sources.tables import UPLOAD

_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_QUOTED_PATTERN = r'(?s)^"(.*)"\z'
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER_OR_EMPTY_PATTERN = rf"^(?:{_DECIMAL_PATTERN})?+\z"
_NUMERIC_LINE_PATTERN = (
    rf"^(?:(?:{_DECIMAL_PATTERN})?+,)*+(?:{_DECIMAL_PATTERN})?+\r?\z"
)
_RAW_SENSOR_PATTERN = r"^[0-9]+_[0-9]+\z"
_RAW_SPEC_PATTERN = r"^Spec_(?=[0-9]+\z)"
_UPLOAD_PATH_PATTERN = r"^([^/]+)/([^/]+)/\2_([^/]+)\.csv\z"


def read_lines(spark: SparkSession, uploads_dir: str) -> DataFrame:
    """Read the ``{upload}/{split}/*.csv`` files under ``uploads_dir`` as numbered lines.

    Large files are read in blocks. Each block's line numbers are offset by the line count of the
    preceding blocks, which avoids sorting the lines.
    """
    block_keys = ["file_path", "start"]
    lines_df = materialize(
        spark.read.text(
            files.child(uploads_dir, "*", "*", "*.csv"), lineSep="\n"
        ).select(
            substring_index("_metadata.file_path", "/", -3).alias("file_path"),
            col("_metadata.file_block_start").alias("start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("start")
    )
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.max("serial").alias("last"))
        .select(*block_keys, (cumulative_lines - col("last")).alias("shift"))
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lookup(lines_df, offsets_df, block_keys).select(
        "file_path", line_no, "line_text"
    )


def _split_csv_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes, and unquote the fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, _QUOTED_PATTERN, 1), lit('""'), lit('"')
        )
        return when(field.rlike(_QUOTED_PATTERN), unescaped).otherwise(field)

    tokens = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(tokens, unquote)).otherwise(
        F.split(line, ",")
    )


def _split_lines(lines_df: DataFrame, name: str) -> DataFrame:
    text = col("line_text")
    content = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return with_columns_evaluated_once(
        lines_df.filter(~text.isin("", "\r")), **{name: _split_csv_fields(content)}
    )


def _parse_integer(field: Column, sql_type: str) -> Column:
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast(sql_type))


def _find_header_index(name: Column | str) -> Column:
    """Return the 0-based index of a column in the header, or -1 if it is missing."""
    return (array_position("names", name) - 1).cast("int")


def _normalize_column_name(name: Column) -> Column:
    return regexp_replace(
        regexp_replace(name, _RAW_SENSOR_PATTERN, "s$0"), _RAW_SPEC_PATTERN, SPEC_PREFIX
    )


def headers(lines_df: DataFrame, normalize: bool = False) -> DataFrame:
    """Return the column ``names`` for each ``file_path`` that has a header.

    With ``normalize``, raw names such as ``171_0`` and ``Spec_0`` become ``s171_0`` and ``spec_0``.
    """
    names = (
        transform("names", _normalize_column_name).alias("names")
        if normalize
        else "names"
    )
    return _split_lines(lines_df.filter("line_no = 1"), "names").select(
        "file_path", names
    )


def validate_data_lines(
    lines_df: DataFrame, headers_df: DataFrame, text_prefix: str | None = SPEC_PREFIX
) -> DataFrame:
    """Parse and validate data lines, adding ``fields``, ``vehicle_id`` and ``rejection``.

    ``rejection`` holds the rejection reason, or null for a valid line. Only columns whose names
    start with ``text_prefix`` may contain non-numeric values.
    """

    def is_malformed(name: Column, field: Column) -> Column:
        is_text = name.startswith(text_prefix) if text_prefix else lit(False)
        return ~is_text & ~field.rlike(_NUMBER_OR_EMPTY_PATTERN)

    # Fast path: most lines pass a single whole-line regex; only the rest are checked per field.
    has_bad_number = ~col("line_text").rlike(_NUMERIC_LINE_PATTERN) & array_contains(
        zip_with("names", "fields", is_malformed), True
    )
    vehicle_id = _parse_integer(get("fields", _find_header_index(VEHICLE)), "bigint")
    rejection = (
        when(size("fields") != size("names"), "wrong_field_count")
        .when(vehicle_id.isNull(), "bad_vehicle_id")
        .when(has_bad_number, "bad_number")
    )
    joined_df = lookup(lines_df.filter("line_no > 1"), headers_df, ["file_path"])
    return with_columns_evaluated_once(
        _split_lines(joined_df, "fields"), vehicle_id=vehicle_id, rejection=rejection
    )


def with_column_indices(headers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``places``: the header index of each of ``columns``, or -1 if it is missing."""
    return headers_df.withColumn(
        "places", transform(texts(columns), _find_header_index)
    )


def build_typed_field_exprs(
    columns: Sequence[str], selected_cols: Sequence[str]
) -> list[str]:
    """Build SQL expressions that extract and cast ``selected_cols`` from parsed lines.

    Requires headers from ``with_column_indices`` with the same ``columns``. Empty fields and
    columns missing from the file become null.
    """
    return [
        f"""try_cast(nullif(get(fields, places[{columns.index(name)}]), '') AS {column_type(name)})
            AS {sql.quoted(name)}"""
        for name in selected_cols
    ]


def filter_expected_files(lines_df: DataFrame) -> DataFrame:
    """Keep rows from expected upload files, adding ``upload``, ``split`` and ``kind``."""
    path_parts = {
        name: regexp_extract("file_path", _UPLOAD_PATH_PATTERN, group)
        for group, name in enumerate((UPLOAD, SPLIT, "kind"), start=1)
    }
    expected_files = [f"{split}/{kind}" for split, kind in DELIVERY_FILES]
    return lines_df.withColumns(path_parts).filter(
        concat_ws("/", SPLIT, "kind").isin(expected_files)
    )


def build_upload_manifest(lines_df: DataFrame) -> DataFrame:
    """Build a manifest with one row per upload and expected file.

    ``present`` means the file exists and has a header; ``landed`` means the upload is complete.
    """
    is_header = (col("line_no") == 1) & ~col("line_text").isin("", "\r")
    paths_df = lines_df.groupBy("file_path").agg(F.max(is_header).alias("has_header"))
    has_header = col("has_header")
    file_statuses = [
        struct(
            lit(split).alias(SPLIT),
            lit(kind).alias("kind"),
            F.max(has_header & (col(SPLIT) == split) & (col("kind") == kind)).alias(
                "present"
            ),
        )
        for split, kind in DELIVERY_FILES
    ]
    return (
        filter_expected_files(paths_df)
        .groupBy(UPLOAD)
        .agg(array(*file_statuses).alias("files"))
        .select(UPLOAD, inline("files"), array_min("files.present").alias("landed"))
    )


def audit_lines(
    validated_df: DataFrame, passthrough_cols: Sequence[str | Column]
) -> DataFrame:
    """Project the output of ``validate_data_lines`` to ``passthrough_cols`` and audit columns.

    Valid lines carry the inputs to control totals; invalid lines carry a ``rejected`` struct.
    """

    def parse_amount(name: Column, field: Column) -> Column:
        is_measure = (name != VEHICLE) & ~name.startswith(SPEC_PREFIX) & (field != "")
        return when(is_measure, field.try_cast("double")).otherwise(0.0)

    is_valid = col("rejection").isNull()
    rejected_record = struct(
        "file_path", "line_no", "line_text", col("rejection").alias("reason")
    )
    amounts = zip_with("names", "fields", parse_amount)
    return validated_df.select(
        *passthrough_cols,
        when(~is_valid, rejected_record).alias("rejected"),
        when(is_valid, col(VEHICLE)).alias(VEHICLE),
        when(is_valid, size("fields") - size(array_remove("fields", ""))).alias(
            "empty"
        ),
        when(is_valid, aggregate(amounts, lit(0.0), lambda acc, x: acc + x)).alias(
            "amount"
        ),
    )


def aggregate_file_statistics(
    audit_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the output of ``audit_lines`` into row counts and control totals per group."""
    return audit_df.groupBy(*group_cols).agg(
        count(VEHICLE).alias("valid_rows"),
        count("rejected").alias("rejected_rows"),
        count_distinct(VEHICLE).alias("vehicles"),
        F.sum("empty").alias("null_cells"),
        F.sum("amount").alias("value_sum"),
    )


def classify_sensor_columns(
    headers_df: DataFrame, layout: SensorLayout = FLEET_LAYOUT
) -> DataFrame:
    """Return one row per counter or bin column in each header, with each bin's index in its family."""
    name = col("column_name")
    prefix = substring_index(name, "_", 1)
    family = when(name.contains("_") & prefix.isin(*layout.families), prefix)
    is_bin = col("family").isNotNull()
    family_window = Window.partitionBy("file_path", "family")
    return (
        headers_df.select(
            "file_path", posexplode("names").alias("column_no", "column_name")
        )
        .withColumn("family", family)
        .filter(is_bin | name.isin(*layout.counters))
        .select(
            "file_path",
            "column_no",
            "column_name",
            when(is_bin, "bin").otherwise("counter").alias("role"),
            "family",
            when(is_bin, count("*").over(family_window).cast("int")).alias(
                "family_size"
            ),
            when(is_bin, rank().over(family_window.orderBy("column_no")) - 1).alias(
                "bin_position"
            ),
        )
    )


def with_label_source(headers_df: DataFrame) -> DataFrame:
    """Add ``source_column``: the highest-priority label column in the file, if any."""
    available_sources = F.filter(
        texts(LABEL_SOURCES), lambda name: array_contains("names", name)
    )
    return headers_df.withColumn("source_column", get(available_sources, 0))


def parse_binary_label() -> Column:
    """Parse a line's failure label. Requires a header from ``with_label_source``."""
    field = get("fields", _find_header_index(col("source_column")))
    label_from_class = is_failure_class(field.try_cast("double"))
    label = when(col("source_column") == "class_label", label_from_class)
    return label.otherwise(_parse_integer(field, "int"))


def compute_file_features(
    lines_df: DataFrame, layout: SensorLayout = FLEET_LAYOUT
) -> DataFrame:
    """Compute the layout's numeric features per file and vehicle from valid readout lines.

    A bin's centroid index is its position among its family's columns in the file. Features of a
    missing sensor or family are filled with 0 and flagged in the ``filled`` array, in feature order.
    """
    columns = (TIME, *layout.sensors)

    def build_indices_sql(sensors: Sequence[str]) -> str:
        return f"slice(places, {columns.index(sensors[0]) + 1}, {len(sensors)})"

    rank_exprs = (
        f"transform({indices}, place -> size(filter({indices}, other -> other >= 0 AND other < place)))"
        for indices in map(build_indices_sql, layout.families.values())
    )
    headers_df = with_column_indices(headers(lines_df), columns)
    indexed_headers_df = headers_df.withColumn(
        "bin_indexes", expr(f"flatten({sql.array(rank_exprs)})")
    )
    readouts_df = (
        validate_data_lines(lines_df, indexed_headers_df)
        .filter("rejection IS NULL")
        .selectExpr(
            "file_path",
            VEHICLE,
            "bin_indexes",
            *build_typed_field_exprs(columns, columns),
        )
    )
    bin_index_exprs = {
        name: f"bin_indexes[{index}]" for index, name in enumerate(layout.bins)
    }
    shapes_df = readouts_df.selectExpr(
        "* EXCEPT (bin_indexes)", *histogram_shapes(layout, bin_index_exprs)
    )
    features_df = vehicle_features(
        materialize(shapes_df), ["file_path", VEHICLE], layout
    )

    # A feature is zero-filled if its sensor (or whole family, for a total or centroid) is missing.
    source_cols = {sensor: (sensor,) for sensor in layout.sensors}
    source_cols |= {
        shape: layout.families[shape.rpartition("_")[0]] for shape in layout.shapes
    }
    feature_sources = texts(
        ",".join(source_cols.get(name.rpartition("_")[0], ()))
        for name in layout.features
    )
    filled_flags = transform(
        feature_sources,
        lambda sources: (sources != "")
        & ~arrays_overlap("names", F.split(sources, ",")),
    )
    filled_flags_df = headers_df.select("file_path", filled_flags.alias("filled"))
    return lookup(features_df, filled_flags_df, ["file_path"]).selectExpr(
        "file_path",
        VEHICLE,
        *(
            f"if(filled[{index}], 0D, {name}) AS {name}"
            for index, name in enumerate(map(sql.quoted, layout.features))
        ),
        "filled",
    )
