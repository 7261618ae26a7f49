"""Skew-aware window computations over groups of any size.

A plain window processes a whole group in one task. These operators range-partition groups first,
so a class, split or test rig that holds most of the rows is still distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc_nulls_last,
    explode,
    first,
    floor,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from wearcast.session import materialize

BLOCK_ROWS = 50_000


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Mapping[str, Column],
    agg_funcs: Mapping[str, Callable[[str], Column]] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add a running total ``{name}_so_far`` and a group total ``{name}_total`` for each measure.

    ``order_by`` must be unique within a group, so aggregate ties first or add a tie-breaker.
    Measures are summed unless ``agg_funcs`` maps them to ``min`` or ``max``. If ``inclusive`` is
    false, the running total excludes the current row and is null for a group's first row.

    Rows are range-partitioned. Each partition computes its own running total, starting from an
    offset row that holds the group's total over the preceding partitions.
    """
    partial_cols = {name: f"_{name}_part" for name in measures}
    aggs = {
        name: (agg_funcs or {}).get(name, F.sum)(col)
        for name, col in partial_cols.items()
    }
    # Range boundaries are sampled; materialize so both passes below use the same ones.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    ).withColumns({partial_cols[name]: measure for name, measure in measures.items()})

    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(*(aggs[name].alias(col) for name, col in partial_cols.items()))
        .select(
            *by,
            "_slice",
            lit(True).alias("_carry"),
            *(
                aggs[name].over(full_window).alias(f"{name}_total")
                for name in partial_cols
            ),
            *(
                aggs[name].over(preceding_window).alias(col)
                for name, col in partial_cols.items()
            ),
        )
    )

    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(desc_nulls_last("_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    running_aggs = {
        f"{name}_so_far": aggs[name].over(running_window) for name in partial_cols
    }
    totals = {
        f"{name}_total": first(f"{name}_total").over(running_window)
        for name in partial_cols
    }
    return (
        partitioned.unionByName(offsets, allowMissingColumns=True)
        .withColumns(running_aggs | totals)
        .filter(F.col("_carry").isNull())
        .select(*df.columns, *running_aggs, *totals)
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add the 1-based row number ``place`` and ``group_size``. ``order_by`` must be unique."""
    counted = running_totals(df, by, order_by, {"_rows": lit(1)})
    return counted.withColumnsRenamed(
        {"_rows_so_far": "place", "_rows_total": "group_size"}
    )


def with_bounded_windows(
    df: DataFrame,
    by: Sequence[str],
    position_col: str,
    reach: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns that read at most ``reach`` preceding or following rows.

    ``position_col`` must number each group's rows without gaps. Groups are split into blocks, and
    rows near a block boundary are replicated to the adjacent block.
    """
    block_rows = max(block_rows, reach)

    def get_block_id(offset: int) -> Column:
        return floor((F.col(position_col) + offset) / block_rows)

    window = Window.partitionBy(*by, "_block").orderBy(position_col)
    return (
        df.withColumn(
            "_block", explode(sequence(get_block_id(-reach), get_block_id(reach)))
        )
        .withColumns(build_columns(window))
        .filter(F.col("_block") == get_block_id(0))
        .drop("_block")
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies a rank limit of up to 1,000 before the shuffle, so groups may be of any size.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)
