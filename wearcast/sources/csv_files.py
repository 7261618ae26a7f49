"""I/O for well-formed CSV files with headers. For upload validation, see ``sources.uploads``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wearcast.functions import sql
from wearcast.layout import LABEL, SPEC_PREFIX, SPLIT, VEHICLE
from wearcast.sources import files
from wearcast.validation import InputError

# The file kinds expected for each split, at {split}/{split}_{kind}.csv, and their target tables.
SPLIT_KINDS = {
    "train": ("operational_readouts", "specifications", "tte"),
    "validation": ("operational_readouts", "specifications", "labels"),
    "test": ("operational_readouts", "specifications", "labels"),
}
TABLE_OF_KIND = {
    "operational_readouts": "readouts",
    "specifications": "vehicle_specs",
    "tte": "train_tte",
    "labels": "eval_labels",
}
DELIVERY_FILES = tuple(
    (split, kind) for split, kinds in SPLIT_KINDS.items() for kind in kinds
)

_INTEGER_TYPES = {VEHICLE: "bigint", LABEL: "int", "class_label": "int", "label": "int"}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV with a header. If no schema is given, infer it at the cost of an extra scan."""
    reader = spark.read.options(
        **{**_CSV_OPTIONS, "inferSchema": schema is None, **options}
    )
    return reader.csv(path, schema=schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, one file per task, overwriting any existing output."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def column_name(header_name: str) -> str:
    """Normalize a raw header name, e.g. ``171_0`` to ``s171_0`` and ``Spec_0`` to ``spec_0``."""
    return f"s{header_name}" if header_name[:1].isdigit() else header_name.lower()


def column_type(name: str) -> str:
    """Return the SQL type of a raw table column."""
    return (
        "string" if name.startswith(SPEC_PREFIX) else _INTEGER_TYPES.get(name, "double")
    )


def _read_typed(spark: SparkSession, path: str) -> DataFrame:
    column_names = map(column_name, read_csv(spark, path, inferSchema=False).columns)
    schema = ", ".join(
        f"{sql.quoted(name)} {column_type(name)}" for name in column_names
    )
    return read_csv(spark, path, schema, mode="FAILFAST")


def read_split_folders(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the nine CSV files under ``folder`` into raw tables with a ``split`` column."""
    sources = [
        (TABLE_OF_KIND[kind], split, files.child(folder, split, f"{split}_{kind}.csv"))
        for split, kind in DELIVERY_FILES
    ]
    missing_paths = [path for _, _, path in sources if not files.exists(spark, path)]
    if missing_paths:
        raise InputError(f"Absent input files: {', '.join(missing_paths)}")
    table_dfs: dict[str, list[DataFrame]] = {}
    for table, split, path in sources:
        table_dfs.setdefault(table, []).append(
            _read_typed(spark, path).withColumn(SPLIT, lit(split))
        )
    return {
        table: reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
        for table, dfs in table_dfs.items()
    }
