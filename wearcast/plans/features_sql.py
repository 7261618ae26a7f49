"""DuckDB SQL reference queries for the feature jobs."""

from wearcast.layout import FLEET_LAYOUT, SPEC_COLUMNS
from wearcast.plans.inputs_sql import (
    COUNTER_AGGREGATES,
    HISTOGRAM_SHAPES,
    NUMERIC_FEATURES,
    known,
    unpivot_sql,
)

_READOUTS_WITH_VEHICLE_ID = "(SELECT * FROM readouts WHERE vehicle_id IS NOT NULL)"


def _counter_statistics_sql(*statistics: str, **aliases: str) -> str:
    columns = (
        f'{COUNTER_AGGREGATES[name]} AS "{aliases.get(name, name)}"'
        for name in statistics
    )
    return f"""
        SELECT vehicle_id, counter, {", ".join(columns)}
        FROM (SELECT vehicle_id, {known("time_step")} AS t,
                     {unpivot_sql(FLEET_LAYOUT.counters, "counter")} FROM {_READOUTS_WITH_VEHICLE_ID})
        GROUP BY vehicle_id, counter"""


COUNTER_TRENDS = _counter_statistics_sql("n_points", "slope", "intercept", "r2", "rate")

COUNTER_FEATURES = _counter_statistics_sql(
    *("n_known", "first", "last", "delta", "mean", "std", "slope", "r2"),
    first="first_reading",
    last="last_reading",
)

HISTOGRAM_TOTALS_CENTROIDS = (
    f"SELECT vehicle_id, time_step, {HISTOGRAM_SHAPES} FROM readouts"
)

HISTOGRAM_BIN_STATISTICS = f"""
    SELECT vehicle_id, bin_name, count(value) AS n_known, avg(value) AS mean,
           stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
    FROM (SELECT vehicle_id, {unpivot_sql(FLEET_LAYOUT.bins, "bin_name")} FROM {_READOUTS_WITH_VEHICLE_ID})
    GROUP BY ALL"""

INCREMENTAL_FEATURE_REFRESH = f"""
    SELECT * FROM ({HISTOGRAM_BIN_STATISTICS})
    JOIN (SELECT vehicle_id, max(load_no) AS last_load FROM readouts GROUP BY ALL)
    USING (vehicle_id)"""

_FAMILY_BINS = ", ".join(
    f"[{', '.join(bins)}]" for bins in FLEET_LAYOUT.families.values()
)

HISTOGRAM_ENTROPY = f"""
    WITH masses AS (
        SELECT vehicle_id, family, [mass FOR mass IN bins IF isfinite(mass) AND mass > 0] AS bins
        FROM (SELECT vehicle_id, unnest({list(FLEET_LAYOUT.families)}) AS family,
                     unnest([{_FAMILY_BINS}]) AS bins FROM {_READOUTS_WITH_VEHICLE_ID})),
    entropies AS (
        SELECT vehicle_id, family, list_sum([mass / whole * ln(whole / mass) FOR mass IN bins]) AS h
        FROM (SELECT *, list_sum(bins) AS whole FROM masses))
    SELECT vehicle_id, family, count(h) AS n_readouts, avg(h) AS entropy_mean,
           stddev_samp(h) AS entropy_std, min(h) AS entropy_min, max(h) AS entropy_max
    FROM entropies GROUP BY ALL"""

_QUANTILES = ", ".join(
    f"quantile_cont(value, 0.{q}) AS q{q}" for q in (10, 25, 50, 75, 90)
)

SENSOR_QUANTILES = f"""
    SELECT vehicle_id, sensor, count(value) AS n_known, min(value) AS min_value, {_QUANTILES},
           max(value) AS max_value
    FROM (SELECT vehicle_id, {unpivot_sql(FLEET_LAYOUT.sensors, "sensor")} FROM {_READOUTS_WITH_VEHICLE_ID})
    GROUP BY ALL"""

SPEC_VOCABULARY = f"""
    WITH counts AS (
        SELECT spec_column, category, count(*) FILTER (split = 'train') AS train_count,
               count(*) FILTER (split <> 'train') AS other_count
        FROM (SELECT split, unnest({list(SPEC_COLUMNS)}) AS spec_column,
                     unnest([{", ".join(SPEC_COLUMNS)}]) AS category FROM vehicle_specs)
        WHERE category IS NOT NULL GROUP BY ALL),
    judged AS (
        SELECT *, CASE WHEN train_count = 0 THEN 'unseen'
                       WHEN category = min(category) FILTER (train_count > 0)
                                       OVER (PARTITION BY spec_column) THEN 'baseline'
                       ELSE 'encoded' END AS status
        FROM counts)
    SELECT *, CASE WHEN status = 'encoded' THEN
        (row_number() OVER (PARTITION BY status ORDER BY spec_column, category) - 1)::INT
    END AS flag_no
    FROM judged"""

BUILD_TRAIN_FEATURES_DECLARED = f"""
    WITH gaps AS (
        SELECT vehicle_id, count(*) AS n_numeric,
               count(*) FILTER (value IS NULL AND feature <> 'study_length_time_step') AS n_null,
               (SELECT count(flag_no) FROM ({SPEC_VOCABULARY})) AS n_flags,
               vehicle_id IN (SELECT vehicle_id FROM vehicle_specs WHERE split = 'train') AS built
        FROM ({NUMERIC_FEATURES}) WHERE split = 'train' GROUP BY vehicle_id)
    SELECT vehicle_id, {known("length_of_study_time_step")} AS study_length_time_step,
           in_study_repair, (n_numeric + n_flags)::INT AS n_features,
           (n_null + (study_length_time_step IS NULL)::INT + if(built, 0, n_flags))::INT
           AS n_missing
    FROM gaps LEFT JOIN train_tte USING (vehicle_id)"""
