"""Skew-aware many-to-one joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StructType

from wearcast.functions import sql
from wearcast.functions.columns import unique_column_name
from wearcast.session import materialize
from wearcast.validation import require_unique

BROADCAST_SETTING = "spark.wearcast.broadcastBytes"
BROADCAST_BYTES = 32 * 2**20
MAX_HOT_KEYS = 2_000


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast size limit, in bytes, for tables that grow with the data."""
    return int(spark.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value in Spark's row format, rounding up."""
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(16),
        )
    if isinstance(data_type, ArrayType):
        zero = lit(0).cast("long")
        payload_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
    elif isinstance(data_type, NumericType | BooleanType):
        return lit(8)
    else:
        payload_bytes = octet_length(value.cast("string"))
    return 24 + coalesce(payload_bytes, lit(0))


def _measured(rows: DataFrame) -> int:
    return rows.agg(F.sum(_estimate_bytes(struct("*"), rows.schema))).first()[0] or 0


def _is_hot_key(facts: DataFrame, on: Sequence[str]) -> Column:
    """Build a predicate for join keys that are null or among the most frequent, matched by hash."""
    hash_expr = f"xxhash64({', '.join(map(sql.quoted, on))})"
    key_counts = facts.groupBy(expr(hash_expr).alias("key")).count().filter("count > 1")
    hot_hashes = [
        f"{row.key}L"
        for row in key_counts.orderBy(desc("count"), "key").take(MAX_HOT_KEYS)
    ]
    predicates = [f"{sql.quoted(name)} IS NULL" for name in on]
    if hot_hashes:
        predicates.append(f"{hash_expr} IN ({', '.join(hot_hashes)})")
    return expr(" OR ".join(predicates))


def _salted_join(
    facts: DataFrame, rows: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join on a salted key, replicating ``rows`` per salt to spread each key across tasks.

    The salt is derived from the fact's partition ID, so it is stable across task retries.
    """
    num_salts = facts.sparkSession.sparkContext.defaultParallelism
    salt_col = unique_column_name("salt", facts, rows)
    replicated = rows.withColumn(
        salt_col, explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted = facts.withColumn(salt_col, spark_partition_id() % num_salts)
    return salted.join(replicated.hint("merge"), [*on, salt_col], how).drop(salt_col)


class Dimension:
    """A dimension table with one or a few rows per join key ``on``.

    The table is broadcast if its estimated size is within the threshold. Otherwise, facts with a
    null key or one of the ``MAX_HOT_KEYS`` most frequent keys are joined separately, using a
    broadcast join if the matching dimension rows fit and a salted join if not. No key in the
    remaining unsalted shuffle accounts for more than 1 / ``MAX_HOT_KEYS`` of the facts.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], max_bytes: int | None = None
    ):
        self.rows = materialize(rows)
        self.on = list(on)
        self.max_bytes = (
            get_broadcast_threshold(rows.sparkSession)
            if max_bytes is None
            else max_bytes
        )
        self.is_small = _measured(self.rows) <= self.max_bytes

    def attach(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts to the dimension with an inner, left, semi or anti join.

        A large dimension scans the facts three times, so materialize expensive facts first.
        """
        on = self.on
        if self.is_small:
            return facts.join(broadcast(self.rows), on, how)

        is_hot = _is_hot_key(facts, on)
        hot_rows = self.rows.filter(is_hot).dropna(subset=on)
        if _measured(hot_rows) <= self.max_bytes:
            hot_joined = facts.filter(is_hot).join(broadcast(hot_rows), on, how)
        else:
            hot_joined = _salted_join(facts.filter(is_hot), hot_rows, on, how)
        return hot_joined.unionByName(
            facts.filter(~is_hot).join(self.rows.hint("merge"), on, how)
        )


def lookup(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a single-use ``Dimension``."""
    return Dimension(dimension, on).attach(facts, how)


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    name: str,
    validate: bool = True,
) -> DataFrame:
    """Left join a dimension to the facts, keeping unmatched facts.

    Conflicting dimension column names get the suffix ``_{name}``. With ``validate``, duplicate
    dimension keys fail the job; without it, they fan out the matching facts.
    """
    conflicts = (set(facts.columns) & set(dimension.columns)) - set(on)
    renamed = dimension.withColumnsRenamed(
        {column: f"{column}_{name}" for column in conflicts}
    )
    return lookup(
        facts, require_unique(renamed, on, name) if validate else renamed, on, "left"
    )
