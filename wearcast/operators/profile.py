"""Data profiling and integrity checks for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from wearcast.functions import sql
from wearcast.functions.columns import known
from wearcast.layout import SPLIT, SPLITS, TIME, VEHICLE
from wearcast.operators.features import drop_null_vehicle_ids
from wearcast.operators.quantiles import describe_columns
from wearcast.operators.reshape import name_columns, numbered_values
from wearcast.session import create_literal_frame
from wearcast.validation import require_columns

# 2^14 registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14

_SUMMARY_SCHEMA = """
    column_no int, n_rows bigint, n_known bigint, mean double, std double, min_value double,
    max_value double, q25 double, q50 double, q75 double"""


def missing_profile(
    frame: DataFrame, columns: Sequence[str], name_col: str = "feature"
) -> DataFrame:
    """Compute ``n_rows``, ``n_missing`` and ``missing_share`` per numeric column.

    The result is empty if the input has no rows.
    """
    counts = (
        numbered_values(frame, columns)
        .groupBy("column_no")
        .agg(F.count("*").alias("n_rows"), count_if(isnull("value")).alias("n_missing"))
        .withColumn("missing_share", col("n_missing") / col("n_rows"))
    )
    return name_columns(counts, columns, name_col)


def value_shares(frame: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute ``n_vehicles`` and ``share`` per value of a low-cardinality column, including null."""
    counts = frame.groupBy(*by, column).agg(F.count("*").alias("n_vehicles"))
    total = F.sum("n_vehicles").over(Window.partitionBy(*by))
    return counts.withColumn("share", col("n_vehicles") / total)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column, with its type, completeness and summary statistics.

    Numeric columns get moments and exact quartiles. The vehicle ID and string columns get a
    distinct count, and string columns also get their mode. All tables share the same few shuffles.
    """
    catalogue, numeric_dfs, string_dfs = [], [], []
    for table, df in tables.items():
        is_measure = {
            field.name: isinstance(field.dataType, NumericType)
            and field.name != VEHICLE
            for field in df.schema
        }
        for is_numeric, unpivot, dfs in (
            (True, numbered_values, numeric_dfs),
            (False, _unpivot_as_strings, string_dfs),
        ):
            columns = [
                column for column in df.columns if is_measure[column] == is_numeric
            ]
            global_column_no = col("column_no") + len(catalogue)
            dfs.append(unpivot(df, columns).withColumn("column_no", global_column_no))
            catalogue += [
                (table, name, dtype) for name, dtype in df.dtypes if name in columns
            ]

    values = reduce(DataFrame.union, numeric_dfs)
    summary_rows = [tuple(summary.values()) for summary in describe_columns(values)]
    numeric_stats = create_literal_frame(
        values.sparkSession, summary_rows, _SUMMARY_SCHEMA
    )
    statistics = numeric_stats.unionByName(
        _describe_strings(reduce(DataFrame.union, string_dfs)), allowMissingColumns=True
    )
    columns = create_literal_frame(
        numeric_stats.sparkSession,
        [(column_no, *entry) for column_no, entry in enumerate(catalogue)],
        "column_no int, table_name string, column_name string, column_type string",
    )
    is_string = col("column_type") == "string"
    return (
        columns.join(statistics, "column_no", "left")
        .fillna(0, ["n_rows", "n_known"])
        .select(
            "table_name",
            "column_name",
            "column_type",
            "n_rows",
            "n_known",
            (1 - try_divide("n_known", "n_rows")).alias("missing_share"),
            *("mean", "std", "min_value", "q25", "q50", "q75", "max_value"),
            when(
                is_string | (col("column_name") == VEHICLE),
                coalesce("n_distinct", lit(0)),
            ).alias("n_distinct"),
            when(is_string, col("top_value")).alias("top_value"),
            when(is_string, col("top_count")).alias("top_count"),
        )
    )


def _unpivot_as_strings(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = sql.array(f"string({sql.quoted(column)})" for column in columns)
    return frame.selectExpr(
        f"posexplode(cast({values} AS array<string>)) AS (column_no, value)"
    )


def _describe_strings(values: DataFrame) -> DataFrame:
    is_not_null = col("value").isNotNull()
    mode = F.min(when(is_not_null, struct((-col("count")).alias("rarity"), "value")))
    return (
        values.groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_not_null, col("count"))).alias("n_known"),
            F.count("value").alias("n_distinct"),
            mode["value"].alias("top_value"),
            (-mode["rarity"]).alias("top_count"),
        )
    )


def time_ranges(
    readouts: DataFrame, keys: Sequence[str] = (SPLIT, VEHICLE)
) -> DataFrame:
    """Compute the count and range of non-missing time steps for each vehicle."""
    return (
        drop_null_vehicle_ids(readouts)
        .select(*keys, known(TIME).alias(TIME))
        .groupBy(*keys)
        .agg(
            F.count(TIME).alias("n_steps"),
            count_distinct(TIME).alias("distinct_steps"),
            F.min(TIME).alias("first_step"),
            F.max(TIME).alias("last_step"),
            (F.max(TIME) - F.min(TIME) + 1).alias("time_range"),
        )
    )


def delivery_coverage(readouts: DataFrame) -> DataFrame:
    """Count rows and estimate distinct and cumulative distinct vehicles per split and delivery."""
    running_window = Window.partitionBy(SPLIT).orderBy("load_no")
    return (
        readouts.groupBy(SPLIT, "load_no")
        .agg(
            F.count("*").alias("n_rows"),
            hll_sketch_agg(VEHICLE, SKETCH_PRECISION).alias("ids"),
        )
        .select(
            SPLIT,
            "load_no",
            "n_rows",
            hll_sketch_estimate("ids").alias("vehicles"),
            hll_sketch_estimate(hll_union_agg("ids").over(running_window)).alias(
                "vehicles_so_far"
            ),
        )
    )


def count_key_violations(
    readouts: DataFrame, labels: DataFrame, specs: DataFrame
) -> DataFrame:
    """Count missing, duplicate and unmatched keys per split and ``check_name``."""
    keys = [SPLIT, VEHICLE]
    require_columns(readouts, [*keys, TIME], "the readouts")
    require_columns(labels, keys, "the labels")
    require_columns(specs, keys, "the specifications")

    row_count = col("count")
    is_time_missing = isnull(TIME)
    step_counts = readouts.groupBy(*keys, known(TIME).alias(TIME)).count()
    source_counts = [
        step_counts.select(
            *keys,
            row_count.alias("readouts"),
            when(is_time_missing, row_count).alias("untimed"),
            (~is_time_missing & (row_count > 1)).cast("long").alias("repeated_steps"),
        ),
        labels.select(*keys, lit(1).alias("labels")),
        specs.select(*keys, lit(1).alias("specs")),
    ]
    count_cols = ("readouts", "untimed", "repeated_steps", "labels", "specs")
    vehicle_counts = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), source_counts)
        .groupBy(*keys)
        .agg(*(F.sum(column).alias(column) for column in count_cols))
    )
    all_splits = create_literal_frame(
        readouts.sparkSession, zip(SPLITS), f"{SPLIT} string"
    )

    has_id = col(VEHICLE).isNotNull()

    def count_vehicles_where(condition: str) -> Column:
        return count_if(has_id & expr(condition))

    checks = {
        "null_vehicle_id": F.sum(when(has_id, 0).otherwise(col("readouts"))),
        "missing_time_step": F.sum("untimed"),
        "repeated_time_step": F.sum(when(has_id, col("repeated_steps")).otherwise(0)),
        "no_label": count_vehicles_where("readouts > 0 AND labels = 0"),
        "no_spec": count_vehicles_where("readouts > 0 AND specs = 0"),
        "label_without_readouts": count_vehicles_where("labels > 0 AND readouts = 0"),
        "spec_without_readouts": count_vehicles_where("specs > 0 AND readouts = 0"),
        "repeated_label_id": count_vehicles_where("labels > 1"),
        "repeated_spec_id": count_vehicles_where("specs > 1"),
    }
    return (
        vehicle_counts.filter(col(SPLIT).isin(*SPLITS))
        .unionByName(all_splits, allowMissingColumns=True)
        .fillna(0, list(count_cols))
        .groupBy(SPLIT)
        .agg(*(count.alias(name) for name, count in checks.items()))
        .unpivot(SPLIT, list(checks), "check_name", "n_found")
    )
