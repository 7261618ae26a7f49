"""DuckDB reference queries for the profiling jobs."""

from wearcast.layout import DECLARED_LENGTH, FLEET_LAYOUT, LABEL, SPEC_COLUMNS, TIME
from wearcast.plans.inputs_sql import LABELS, known, unpivot_sql

_SUMMARY_STATISTICS = """
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS max_value"""

EXPLORE_TRAINING_DATA = f"""
    WITH raw AS (SELECT * FROM readouts WHERE split = 'train'),
    builds AS (SELECT * FROM vehicle_specs WHERE split = 'train'),
    numbers AS (
        SELECT 'readouts' AS table_name, {unpivot_sql([TIME, *FLEET_LAYOUT.sensors], "column_name")}
        FROM raw
        UNION ALL
        SELECT 'train_tte', {unpivot_sql([DECLARED_LENGTH, LABEL], "column_name")} FROM train_tte),
    names AS (
        SELECT 'vehicle_specs' AS table_name, unnest({list(SPEC_COLUMNS)}) AS column_name,
               unnest([{", ".join(SPEC_COLUMNS)}]) AS value FROM builds
        UNION ALL SELECT 'vehicle_specs', 'vehicle_id', vehicle_id::VARCHAR FROM builds
        UNION ALL SELECT 'readouts', 'vehicle_id', vehicle_id::VARCHAR FROM raw
        UNION ALL SELECT 'train_tte', 'vehicle_id', vehicle_id::VARCHAR FROM train_tte)
    SELECT table_name, column_name, count(*) AS n_rows, count(value) AS n_known,
           1 - count(value) / count(*) AS missing_share, {_SUMMARY_STATISTICS}
    FROM numbers GROUP BY ALL
    UNION ALL BY NAME
    SELECT table_name, column_name, count(*) AS n_rows, count(value) AS n_known,
           1 - count(value) / count(*) AS missing_share, count(DISTINCT value) AS n_distinct,
           first(value ORDER BY copies DESC, value) FILTER (is_text) AS top_value,
           max(copies) FILTER (is_text) AS top_count
    FROM (SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) AS copies,
                 column_name <> 'vehicle_id' AND value IS NOT NULL AS is_text FROM names)
    GROUP BY table_name, column_name"""

MERGE_TRAINING_TABLES = """
    SELECT r.vehicle_id, r.* EXCLUDE (vehicle_id), t.* EXCLUDE (vehicle_id),
           s.* EXCLUDE (vehicle_id, split), s.split AS split_spec
    FROM readouts r
    LEFT JOIN train_tte t ON t.vehicle_id = r.vehicle_id
    LEFT JOIN vehicle_specs s ON s.vehicle_id = r.vehicle_id AND s.split = 'train'
    WHERE r.split = 'train'"""


def _unmatched_keys_sql(left_table: str, right_table: str) -> str:
    return f"""SELECT split, vehicle_id FROM {left_table} WHERE vehicle_id IS NOT NULL
               EXCEPT SELECT split, vehicle_id FROM {right_table}"""


_INTEGRITY_CHECKS = {
    "null_vehicle_id": "SELECT split FROM readouts WHERE vehicle_id IS NULL",
    "missing_time_step": f"SELECT split FROM readouts WHERE {known(TIME)} IS NULL",
    "repeated_time_step": """
        SELECT split FROM readouts WHERE vehicle_id IS NOT NULL AND isfinite(time_step)
        GROUP BY split, vehicle_id, time_step HAVING count(*) > 1""",
    "no_label": _unmatched_keys_sql("readouts", "outcomes"),
    "no_spec": _unmatched_keys_sql("readouts", "vehicle_specs"),
    "label_without_readouts": _unmatched_keys_sql("outcomes", "readouts"),
    "spec_without_readouts": _unmatched_keys_sql("vehicle_specs", "readouts"),
    "repeated_label_id": """
        SELECT split FROM outcomes GROUP BY split, vehicle_id HAVING count(*) > 1""",
    "repeated_spec_id": """
        SELECT split FROM vehicle_specs GROUP BY split, vehicle_id HAVING count(*) > 1""",
}

KEY_INTEGRITY_AUDIT = f"WITH outcomes AS ({LABELS}) " + " UNION ALL ".join(
    f"""SELECT name AS split, '{check_name}' AS check_name,
               (SELECT count(*) FROM ({violations_sql}) WHERE split = name) AS n_found
        FROM (SELECT unnest(['train', 'validation', 'test']) AS name)"""
    for check_name, violations_sql in _INTEGRITY_CHECKS.items()
)

CLASS_DISTRIBUTION = """
    WITH outcomes AS (
        SELECT 'train' AS split, in_study_repair AS raw, in_study_repair AS target FROM train_tte
        UNION ALL
        SELECT split, class_label, if(class_label = 4, 1, 0) FROM eval_labels),
    splits AS (
        SELECT split, count(*) AS size,
               count(*) FILTER (target = 0) / nullif(count(*) FILTER (target = 1), 0) AS weight
        FROM outcomes GROUP BY split)
    SELECT split, coalesce(raw::VARCHAR, 'missing') AS label, count(*) AS n_vehicles,
           count(*) / size AS share, target, weight AS positive_weight
    FROM outcomes JOIN splits USING (split) GROUP BY split, raw, target, size, weight"""

VEHICLE_TIME_RANGES = f"""
    SELECT split, vehicle_id, count(t) AS n_steps, count(DISTINCT t) AS distinct_steps,
           min(t) AS first_step, max(t) AS last_step, max(t) - min(t) + 1 AS time_range
    FROM (SELECT split, vehicle_id, {known(TIME)} AS t FROM readouts WHERE vehicle_id IS NOT NULL)
    GROUP BY ALL"""

SEQUENCE_LENGTH_SUMMARY = f"""
    SELECT split, measure, count(*) AS n_vehicles, {_SUMMARY_STATISTICS}
    FROM (SELECT split, unnest(['length', 'range']) AS measure,
                 unnest([n_steps::DOUBLE, time_range]) AS value FROM ({VEHICLE_TIME_RANGES}))
    WHERE value IS NOT NULL GROUP BY ALL"""

SENSOR_VALUE_HISTOGRAMS = f"""
    WITH cells AS (
        SELECT * FROM (SELECT {unpivot_sql(FLEET_LAYOUT.sensors, "sensor")} FROM readouts)
        WHERE value IS NOT NULL),
    ranges AS (
        SELECT sensor, if(min(value) = max(value), 0.5, 0) AS pad,
               min(value) - pad AS lo, max(value) + pad AS hi
        FROM cells GROUP BY sensor),
    counts AS (
        SELECT sensor, least(floor((50 * (value - lo)) / (hi - lo)), 49)::INT AS bin_no,
               count(*) AS n
        FROM cells JOIN ranges USING (sensor) GROUP BY ALL)
    SELECT sensor, bin_no, lo + bin_no * (hi - lo) / 50 AS lower_edge,
           lo + (bin_no + 1) * (hi - lo) / 50 AS upper_edge, coalesce(n, 0) AS n_values
    FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges)
    LEFT JOIN counts USING (sensor, bin_no)"""
