"""The JSON protocol of the scoring service.

A request is ``{"data": [{feature: value, ...}, ...]}``. The response is ``{"results": [...]}``,
in the order of the request's objects, or ``{"error": message}``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat,
    exists,
    expr,
    flatten,
    from_json,
    get,
    isnull,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    when,
)

from wearcast.functions import sql
from wearcast.functions.columns import nullable_double_array, texts
from wearcast.layout import VEHICLE
from wearcast.operators.reshape import with_columns_evaluated_once
from wearcast.validation import require_columns

# The JSON values 5 and "5" are indistinguishable when parsed as strings, so every string in a body,
# including keys, is prefixed with this marker before parsing. The same replacement invalidates an
# unquoted Infinity, which the parser would otherwise accept along with NaN.
_STRING_MARKER = "~"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)|Infinity|INF'

# The parser returns numbers as strings; NaN and values that overflow are returned in quotes.
_FEATURE_VALUE_PATTERN = r'^(-?[0-9].*|true|false|"?(NaN|-?Infinity)"?)\z'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def serialize_requests(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build one JSON request ``body`` per vehicle, serializing missing features as null."""
    require_columns(df, features, "the rows to pack")
    fields_sql = ", ".join(
        f"{sql.known(feature)} AS {sql.quoted(feature)}" for feature in features
    )
    request = expr(f"named_struct('data', array(struct({fields_sql})))")
    return df.select(
        VEHICLE,
        to_json(request, {"ignoreNullFields": "false"}).alias("body"),
        lit(len(features)).alias("n_keys"),
        size(F.filter(nullable_double_array(features), isnull)).alias("n_null"),
    )


def parse_requests(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace ``body`` with parsed feature ``vectors``, or ``error_kind`` and ``error`` if invalid.

    A request is valid if ``data`` is a non-empty list of objects, every feature appears in at least
    one object, and all feature values are numbers, booleans, null or NaN. Duplicate keys resolve to
    the last value. Returns one row per request without a shuffle, so it also supports streams.
    """
    marked_keys = [_STRING_MARKER + feature for feature in features]
    marked_body = regexp_replace("body", _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    # The parser ignores trailing content after a complete value. Append a sentinel to detect it.
    # The sentinel has no string marker, so a request body cannot spoof it.
    wrapped_body = concat(lit("["), marked_body, lit(',"end"]'))
    document = when(get("enclosed", 1) == "end", get("enclosed", 0))
    data_entries = F.filter(
        map_entries("members"), lambda entry: entry.key == f"{_STRING_MARKER}data"
    )
    fields_ddl = ", ".join(f"{sql.quoted(key)} string" for key in marked_keys)
    values_sql = sql.array(f"record.{sql.quoted(key)}" for key in marked_keys)

    parsed_df = _parse_json(
        requests_df, wrapped_body, enclosed="array<string>"
    ).withColumn("document", document)
    parsed_df = _parse_json(parsed_df, col("document"), members="map<string, string>")
    parsed_df = _parse_json(
        parsed_df,
        try_element_at(data_entries, lit(-1))["value"],
        objects="array<map<string, string>>",
        records=f"array<struct<{fields_ddl}>>",
    )
    extracted_df = with_columns_evaluated_once(
        parsed_df,
        values=expr(f"transform(records, record -> {values_sql})"),
        absent=array_except(
            texts(marked_keys), flatten(transform("objects", map_keys))
        ),
    )
    vectors = transform("values", lambda values: transform(values, _parse_number))
    return with_columns_evaluated_once(
        extracted_df, fault=_build_validation_error()
    ).select(
        *(column for column in requests_df.columns if column != "body"),
        when(isnull("fault"), vectors).alias("vectors"),
        "fault.*",
    )


def _parse_json(df: DataFrame, json_col: Column, /, **schemas: str) -> DataFrame:
    """Parse ``json_col`` into one new column per schema, with null on a schema mismatch."""
    parsed_cols = {
        name: from_json(json_col, schema, _STRICT_JSON_OPTIONS)
        for name, schema in schemas.items()
    }
    return with_columns_evaluated_once(df, **parsed_cols)


def _build_validation_error() -> Column:
    def build_error(kind: str, *message_parts: Column | str) -> Column:
        message = concat(*map(lit, message_parts))
        return struct(lit(kind).alias("error_kind"), message.alias("error"))

    document = col("document")
    lacks_data = document.startswith("[") | ~map_contains_key(
        "members", f"{_STRING_MARKER}data"
    )
    lacks_objects = isnull("absent") | (size("objects") == 0)
    missing_features = array_join(
        transform("absent", lambda key: substr(key, lit(2))), ", "
    )
    has_invalid_values = exists(
        flatten("values"), lambda value: ~value.rlike(_FEATURE_VALUE_PATTERN)
    )
    return (
        when(
            document.isNull(), build_error("invalid", "The body is not a JSON object.")
        )
        .when(lacks_data, build_error("no_data", "The request has no 'data' field."))
        .when(
            lacks_objects,
            build_error("invalid", "'data' must be a non-empty list of objects."),
        )
        .when(
            size("absent") > 0,
            build_error("invalid", "No object has the features: ", missing_features),
        )
        .when(
            has_invalid_values,
            build_error("invalid", "Features must be numbers, booleans or null."),
        )
    )


def _parse_number(value: Column) -> Column:
    number = when(~value.startswith('"'), value.try_cast("double"))
    return (
        when(value == "true", 1.0)
        .when(value == "false", 0.0)
        .when(F.abs(number) < float("inf"), number)
    )
