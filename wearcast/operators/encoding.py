"""One-hot encoding of the vehicle specifications."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, greatest, lit, when

from wearcast.functions import sql
from wearcast.layout import SPEC_COLUMNS
from wearcast.operators.ordering import running_totals
from wearcast.validation import collect_bounded

MAX_CATEGORIES = 10_000


class OneHotFlag(NamedTuple):
    """A binary feature indicating whether ``column`` exactly equals ``category``."""

    column: str
    category: str

    @property
    def name(self) -> str:
        """The feature's column name, e.g. ``spec_0_cat1`` for ``Cat1``.

        Spark column names are case-insensitive. To avoid collisions, a category that can't be
        recovered by capitalizing its slug, such as ``cat1``, gets a hash suffix.
        """
        slug = re.sub("[^a-z0-9]", "", self.category.lower())
        if slug and slug.capitalize() == self.category:
            return f"{self.column}_{slug}"
        return f"{self.column}_{slug}_{hashlib.sha256(self.category.encode()).hexdigest()[:12]}"


def categories(
    specs: DataFrame, columns: Sequence[str], *id_columns: str | Column
) -> DataFrame:
    """Unpivot ``columns`` into ``spec_column`` and ``category``, retaining ``id_columns``."""
    return specs.unpivot(list(id_columns), list(columns), "spec_column", "category")


def fit_flags(
    train_specs: DataFrame, columns: Sequence[str] = SPEC_COLUMNS
) -> list[OneHotFlag]:
    """Create a flag per training category, dropping each column's first in code point order."""
    distinct = categories(train_specs, columns).dropna().distinct()
    rows = collect_bounded(distinct, MAX_CATEGORIES, "categories to encode").to_pylist()
    flags = []
    for column in columns:
        levels = sorted(row["category"] for row in rows if row["spec_column"] == column)
        flags += [OneHotFlag(column, level) for level in levels[1:]]
    return flags


def flags_from_names(
    features: Iterable[str], columns: Sequence[str] = SPEC_COLUMNS
) -> list[OneHotFlag]:
    """Parse flags from feature names such as ``spec_0_cat1``, for models without a vocabulary."""
    parts = (feature.rpartition("_") for feature in features)
    return [
        OneHotFlag(column, slug.capitalize())
        for column, _, slug in parts
        if column in columns
    ]


def encode(
    specs: DataFrame, flags: Sequence[OneHotFlag], keys: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and one column per flag. Null, baseline and unseen categories are all 0."""
    return specs.selectExpr(
        *keys,
        *(
            f"int({sql.quoted(flag.column)} <=> {sql.text(flag.category)}) {sql.quoted(flag.name)}"
            for flag in flags
        ),
    )


def category_usage(
    specs: DataFrame, is_train: Column, columns: Sequence[str] = SPEC_COLUMNS
) -> DataFrame:
    """Return each category's training and non-training counts, encoding status and flag index."""
    counts = (
        categories(specs, columns, is_train.alias("is_train"))
        .dropna(subset=["category"])
        .groupBy("spec_column", "category")
        .agg(
            count_if("is_train").alias("train_count"),
            count_if(~col("is_train")).alias("other_count"),
        )
    )
    in_train = col("train_count") > 0
    # Running counts of each column's training categories over one global ordering give both the
    # baseline categories and the number of flags that precede a row.
    indicators = {
        f"seen_{index}": (in_train & (col("spec_column") == column)).cast("long")
        for index, column in enumerate(columns)
    }
    running_counts = {name: col(f"{name}_so_far") for name in indicators}
    rank_in_column = sum(
        running_counts[name] * indicator for name, indicator in indicators.items()
    )
    running_flag_count = sum(
        greatest(count - 1, lit(0)) for count in running_counts.values()
    )
    status = (
        when(~in_train, "unseen")
        .when(rank_in_column == 1, "baseline")
        .otherwise("encoded")
    )
    return running_totals(counts, [], ["spec_column", "category"], indicators).select(
        *counts.columns,
        status.alias("status"),
        when(rank_in_column > 1, running_flag_count - 1).cast("int").alias("flag_no"),
    )


def flags_from_usage(usage: DataFrame) -> list[OneHotFlag]:
    """Rebuild the flags from a stored ``category_usage`` table to encode new data consistently."""
    encoded = usage.filter("flag_no IS NOT NULL").select(
        "flag_no", "spec_column", "category"
    )
    rows = collect_bounded(encoded, MAX_CATEGORIES, "categories to encode").sort_by(
        "flag_no"
    )
    return [OneHotFlag(row["spec_column"], row["category"]) for row in rows.to_pylist()]
