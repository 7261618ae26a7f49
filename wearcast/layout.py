"""Column names of the fleet tables and the layout of the feature matrix."""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

VEHICLE = "vehicle_id"
TIME = "time_step"
SPLIT = "split"
LABEL = "in_study_repair"
STUDY_LENGTH = "study_length_time_step"
DECLARED_LENGTH = "length_of_study_time_step"

SPLITS = ("train", "validation", "test")
SPEC_PREFIX = "spec_"
SPEC_COLUMNS = tuple(f"{SPEC_PREFIX}{index}" for index in range(8))

# Fleet sensor codes: cumulative counters, and histogram families with their number of bins.
COUNTERS = (
    "s171_0",
    "s666_0",
    "s427_0",
    "s837_0",
    "s309_0",
    "s835_0",
    "s370_0",
    "s100_0",
)
FAMILY_SIZES = {"s167": 10, "s272": 10, "s291": 11, "s158": 10, "s459": 20, "s397": 36}

# Suffixes of the counter and histogram features, in feature matrix order.
COUNTER_STATISTICS = ("first", "last", "delta", "mean", "std", "slope", "r2")
HISTOGRAM_STATISTICS = ("mean", "std", "min", "max")
HISTOGRAM_SHAPES = ("total", "centroid")


def add_suffixes(names: Iterable[str], suffixes: Sequence[object]) -> tuple[str, ...]:
    """Return every ``{name}_{suffix}`` combination, grouped by name in input order."""
    return tuple(f"{name}_{suffix}" for name in names for suffix in suffixes)


def parse_bin_index(name: str, default: int) -> int:
    """Parse the integer after the last underscore of a bin name, falling back to ``default``."""
    suffix = name.rpartition("_")[2]
    return int(suffix) if suffix.isdecimal() else default


@dataclass(frozen=True)
class SensorLayout:
    """The counter columns of a readout table and the ordered bin columns of each histogram."""

    counters: tuple[str, ...]
    families: Mapping[str, tuple[str, ...]]

    @classmethod
    def infer(
        cls,
        columns: Sequence[str],
        counters: Iterable[str] = COUNTERS,
        families: Iterable[str] = tuple(FAMILY_SIZES),
    ) -> SensorLayout:
        """Infer the layout from column names. Bins are sorted by bin index, not column order."""
        sorted_columns = sorted(
            columns, key=lambda column: parse_bin_index(column, sys.maxsize)
        )
        bins = {
            family: tuple(
                column for column in sorted_columns if column.startswith(f"{family}_")
            )
            for family in families
        }
        return cls(tuple(counters), bins).present_in(columns)

    def present_in(self, columns: Collection[str]) -> SensorLayout:
        """Return the layout restricted to the sensors in ``columns``."""
        bins = {
            family: tuple(name for name in bin_columns if name in columns)
            for family, bin_columns in self.families.items()
        }
        return SensorLayout(
            tuple(counter for counter in self.counters if counter in columns),
            {
                family: bin_columns
                for family, bin_columns in bins.items()
                if bin_columns
            },
        )

    @property
    def bins(self) -> tuple[str, ...]:
        return tuple(
            column for bin_columns in self.families.values() for column in bin_columns
        )

    @property
    def sensors(self) -> tuple[str, ...]:
        return self.counters + self.bins

    @property
    def shapes(self) -> tuple[str, ...]:
        """The total and centroid columns derived from each readout's histograms."""
        return add_suffixes(self.families, HISTOGRAM_SHAPES)

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the numeric vehicle features, in feature matrix order."""
        return (
            *add_suffixes(self.counters, COUNTER_STATISTICS),
            *add_suffixes(self.bins + self.shapes, HISTOGRAM_STATISTICS),
            STUDY_LENGTH,
        )


FLEET_LAYOUT = SensorLayout(
    COUNTERS,
    {
        family: add_suffixes([family], range(size))
        for family, size in FAMILY_SIZES.items()
    },
)

# The subset of the full feature matrix included in the final feature tables.
FLEET_FEATURES = (
    *add_suffixes(["s171_0", "s666_0", "s427_0", "s835_0"], COUNTER_STATISTICS),
    *add_suffixes(
        ["s158_9", "s459_15", "s397_0", "s397_3", "s291_total", "s291_centroid"],
        HISTOGRAM_STATISTICS,
    ),
    STUDY_LENGTH,
    "spec_0_cat1",
    "spec_0_cat2",
    "spec_3_cat1",
    "spec_3_cat2",
    "spec_3_cat3",
    "spec_4_cat1",
    "spec_6_cat18",
)
