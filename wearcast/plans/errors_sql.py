"""DuckDB SQL reference queries for the error analysis jobs."""

from wearcast.layout import FLEET_FEATURES, SPEC_COLUMNS
from wearcast.plans.inputs_sql import (
    ERROR_TYPE,
    LABELS,
    SCORED_READOUT_VEHICLES,
    total,
    unpivot_sql,
)

_CASES = f"(SELECT *, {ERROR_TYPE} AS error_type FROM review_cases)"
_UNPIVOTED_CASES = f"(SELECT vehicle_id, error_type, {unpivot_sql(FLEET_FEATURES, 'feature')} FROM {_CASES})"
_FP = "FILTER (error_type = 'FP')"
_FN = "FILTER (error_type = 'FN')"

SCORE_HISTOGRAM = f"""
    WITH panels AS (
        SELECT 'all' AS panel, 40 AS bins, error_type, y_proba FROM {_CASES}
        UNION ALL
        SELECT 'failures', 30, error_type, y_proba FROM {_CASES} WHERE y_true = 1),
    ranges AS (
        SELECT panel, if(min(y_proba) = max(y_proba), 0.5, 0) AS pad,
               min(y_proba) - pad AS lo, max(y_proba) + pad AS hi
        FROM panels GROUP BY panel)
    SELECT panel, error_type, bin_no, lo + bin_no * (hi - lo) / bins AS lower_edge,
           count(*) FILTER (bin_no = least(floor((bins * (y_proba - lo)) / (hi - lo)), bins - 1))
           AS n_cases
    FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM panels JOIN ranges USING (panel))
    GROUP BY panel, error_type, bin_no, lo, hi, bins"""

SCORE_DENSITY = f"""
    WITH kernels AS (
        SELECT error_type, y_proba, min(y_proba) OVER () AS lo, max(y_proba) OVER () AS hi,
               stddev_samp(y_proba) OVER own * (count(*) OVER own) ** -0.2 AS bandwidth,
               count(DISTINCT y_proba) OVER own AS levels
        FROM {_CASES} WINDOW own AS (PARTITION BY error_type))
    SELECT error_type, point_no, score, max(bandwidth) AS bandwidth,
           avg(exp(-(((score - y_proba) / bandwidth) ** 2) / 2) / (bandwidth * sqrt(2 * pi())))
           AS density
    FROM (SELECT *, lo + point_no * (hi - lo) / 199 AS score
          FROM (SELECT *, unnest(range(200))::INT AS point_no FROM kernels WHERE levels > 1))
    GROUP BY error_type, point_no, score"""

ERROR_ARCHETYPES = f"""
    SELECT feature, avg(value) {_FP} AS mean_fp, avg(value) {_FN} AS mean_fn,
           avg(value) FILTER (error_type = 'Correct') AS mean_correct,
           feature IN ('s158_9_max', 's397_0_max', 's427_0_slope', 's666_0_last',
                       'study_length_time_step') AS headline
    FROM {_UNPIVOTED_CASES} GROUP BY feature"""

COHORT_TOP_MEANS = f"""
    SELECT error_type,
           (row_number() OVER (PARTITION BY error_type ORDER BY avg(value) DESC, feature))::INT
           AS place,
           feature, count(*) AS n_known, avg(value) AS mean_value
    FROM {_UNPIVOTED_CASES} WHERE error_type <> 'Correct' AND value IS NOT NULL
    GROUP BY error_type, feature QUALIFY place <= 20"""

ERROR_EFFECT_SIZES = f"""
    WITH effects AS (
        SELECT feature, count(value) {_FP} AS n_fp, count(value) {_FN} AS n_fn,
               CASE WHEN n_fp < 2 OR n_fn < 2 THEN NULL
                    WHEN count(DISTINCT value) {_FP} = 1 AND count(DISTINCT value) {_FN} = 1 THEN 0
                    ELSE (avg(value) {_FP} - avg(value) {_FN})
                         / sqrt((var_samp(value) {_FP} + var_samp(value) {_FN}) / 2) END AS cohens_d
        FROM {_UNPIVOTED_CASES} GROUP BY feature)
    SELECT *, (row_number() OVER (ORDER BY cohens_d DESC NULLS LAST, feature))::INT AS place
    FROM effects"""

SPARSE_FEATURE_SCREEN = f"""
    SELECT *, n_missing / n_cases AS missing_share, 2 * n_missing < n_cases AS kept,
           (row_number() OVER (ORDER BY n_missing DESC, feature))::INT AS place
    FROM (SELECT feature, count(*) AS n_cases, count(*) - count(value) AS n_missing
          FROM {_UNPIVOTED_CASES} WHERE error_type <> 'Correct' GROUP BY feature)"""

IMPUTE_AND_STANDARDIZE = f"""
    WITH filled AS (
        SELECT vehicle_id, feature, value IS NULL AS was_missing,
               coalesce(value, median(value) OVER (PARTITION BY feature)) AS imputed
        FROM {_UNPIVOTED_CASES})
    SELECT *, if(min(imputed) OVER own = max(imputed) OVER own, 0,
                 (imputed - avg(imputed) OVER own) / stddev_pop(imputed) OVER own) AS z
    FROM filled WHERE imputed IS NOT NULL WINDOW own AS (PARTITION BY feature)"""

ERROR_VEHICLE_TRACES = f"""
    WITH judged AS (
        SELECT split, vehicle_id, {ERROR_TYPE} AS error_type
        FROM ({SCORED_READOUT_VEHICLES})
        JOIN (SELECT *, in_study_repair AS y_true FROM ({LABELS})) USING (split, vehicle_id))
    SELECT split, vehicle_id, error_type,
           vehicle_id = min(vehicle_id) OVER (PARTITION BY split, error_type) AS representative,
           dense_rank() OVER (PARTITION BY split, vehicle_id ORDER BY time_step) AS step_no,
           time_step, {total("s158")} AS s158_total, {total("s397")} AS s397_total,
           {total("s459")} AS s459_total
    FROM readouts JOIN judged USING (split, vehicle_id)
    WHERE error_type <> 'Correct' AND isfinite(time_step)"""

SEGMENT_ERROR_REPORT = f"""
    WITH counted AS (
        SELECT *, quantile_cont(age, [0.25, 0.5, 0.75]) OVER (PARTITION BY split) AS quartiles
        FROM ({SCORED_READOUT_VEHICLES})
        JOIN (SELECT split, vehicle_id, max(time_step) FILTER (isfinite(time_step)) AS age
              FROM readouts GROUP BY ALL) USING (split, vehicle_id)
        JOIN (SELECT *, in_study_repair AS y_true FROM ({LABELS})) USING (split, vehicle_id)
        LEFT JOIN eval_labels USING (split, vehicle_id)
        LEFT JOIN vehicle_specs USING (split, vehicle_id)
        WHERE y_true IN (0, 1)),
    cells AS (
        SELECT * REPLACE (coalesce(segment, 'missing') AS segment)
        FROM (SELECT split, y_true, y_proba, y_proba >= 0.51::DOUBLE AS flagged,
                     unnest({[*SPEC_COLUMNS, "label", "study_length"]}) AS dimension,
                     unnest([{", ".join(SPEC_COLUMNS)},
                             if(split = 'train', y_true, class_label)::TEXT,
                             'q' || (1 + list_sum([(q < age)::INT FOR q IN quartiles]))]) AS segment
              FROM counted)),
    ranked AS (
        SELECT *, (rank() OVER own + count(*) OVER own) / 2 AS mid_rank
        FROM cells WINDOW own AS (PARTITION BY split, dimension, segment ORDER BY y_proba))
    SELECT split, dimension, segment,
           count(*) FILTER (y_true = 0 AND NOT flagged) AS tn,
           count(*) FILTER (y_true = 0 AND flagged) AS fp,
           count(*) FILTER (y_true = 1 AND NOT flagged) AS fn,
           count(*) FILTER (y_true = 1 AND flagged) AS tp,
           50 * fn + fp AS cost, avg(y_proba) AS mean_probability,
           (avg(mid_rank) FILTER (y_true = 1) - (fn + tp + 1) / 2) / nullif(tn + fp, 0) AS roc_auc
    FROM ranked GROUP BY split, dimension, segment"""
