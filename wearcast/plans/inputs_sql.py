"""DuckDB SQL fragments shared by the queries of multiple job modules."""

from __future__ import annotations

from collections.abc import Sequence

from wearcast.layout import FLEET_FEATURES, FLEET_LAYOUT


def known(column: str) -> str:
    """Build SQL that casts the column to DOUBLE and replaces non-finite values with null."""
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


def unpivot_sql(columns: Sequence[str], name_column: str) -> str:
    """Build a select list that unpivots to ``name_column`` and ``value`` (null if not finite)."""
    values = ", ".join(map(known, columns))
    return f"unnest({list(columns)}) AS {name_column}, unnest([{values}]) AS value"


def total(family: str) -> str:
    """Build SQL that sums the bins of a histogram family."""
    return f"coalesce(list_sum([{', '.join(map(known, FLEET_LAYOUT.families[family]))}]), 0)"


def centroid(family: str) -> str:
    """Build SQL for the centroid (weighted mean bin index) of a histogram family."""
    terms = (
        f"{column.split('_')[1]} * {known(column)}"
        for column in FLEET_LAYOUT.families[family]
    )
    return f"list_sum([{', '.join(terms)}]) / nullif({total(family)}, 0)"


HISTOGRAM_SHAPES = ", ".join(
    f"{total(family)} AS {family}_total, {centroid(family)} AS {family}_centroid"
    for family in FLEET_LAYOUT.families
)

# Aggregates over a counter's `value` and time `t`, both of which must be finite or null.
_VALID_POINTS_FILTER = "FILTER (value IS NOT NULL AND t IS NOT NULL)"
_NO_LINE = f"count(DISTINCT t) {_VALID_POINTS_FILTER} < 2"
_FLAT = f"count(DISTINCT value) {_VALID_POINTS_FILTER} = 1"
_FIRST, _LAST = (
    f"{agg_func}(value ORDER BY t, value) {_VALID_POINTS_FILTER}"
    for agg_func in ("first", "last")
)
COUNTER_AGGREGATES = {
    "n_known": "count(value)",
    "n_points": f"count(*) {_VALID_POINTS_FILTER}",
    "first": _FIRST,
    "last": _LAST,
    "delta": f"{_LAST} - {_FIRST}",
    "mean": "avg(value)",
    "std": "stddev_pop(value)",
    "slope": f"CASE WHEN {_NO_LINE} THEN NULL WHEN {_FLAT} THEN 0 ELSE regr_slope(value, t) END",
    "intercept": f"CASE WHEN NOT {_NO_LINE} THEN regr_intercept(value, t) END",
    "r2": f"CASE WHEN NOT ({_NO_LINE} OR {_FLAT}) THEN regr_r2(value, t) END",
    "rate": f"({_LAST} - {_FIRST}) / nullif(max(t) {_VALID_POINTS_FILTER} - min(t) {_VALID_POINTS_FILTER}, 0)",
}

_COUNTER_FEATURES = ["first", "last", "delta", "mean", "std", "slope", "r2"]

# One row per split, vehicle and numeric feature.
NUMERIC_FEATURES = f"""
    SELECT split, vehicle_id, series || '_' || unnest(names) AS feature, unnest(amounts) AS value
    FROM (
        SELECT split, vehicle_id, series, {_COUNTER_FEATURES} AS names,
               [{", ".join(COUNTER_AGGREGATES[name] for name in _COUNTER_FEATURES)}] AS amounts
        FROM (SELECT split, vehicle_id, {known("time_step")} AS t,
                     {unpivot_sql(FLEET_LAYOUT.counters, "series")} FROM readouts)
        GROUP BY split, vehicle_id, series
        UNION ALL
        SELECT split, vehicle_id, series, ['mean', 'std', 'min', 'max'],
               [avg(value), stddev_samp(value), min(value), max(value)]
        FROM (SELECT split, vehicle_id,
                     {unpivot_sql(FLEET_LAYOUT.bins + FLEET_LAYOUT.shapes, "series")}
              FROM (SELECT *, {HISTOGRAM_SHAPES} FROM readouts))
        GROUP BY split, vehicle_id, series
        UNION ALL
        SELECT split, vehicle_id, 'study_length', ['time_step'], [max({known("time_step")})]
        FROM readouts GROUP BY split, vehicle_id
    )
    WHERE vehicle_id IS NOT NULL"""

LABELS = """
    SELECT 'train' AS split, vehicle_id, in_study_repair FROM train_tte
    UNION ALL
    SELECT split, vehicle_id, (class_label IS NOT DISTINCT FROM 4)::INT FROM eval_labels"""

# Parquet statistics ignore NaN, so DuckDB may skip a range predicate that NaN would fail.
USABLE_SCORES = """
    SELECT * FROM score_log
    WHERE y_true IN (0, 1) AND isfinite(y_proba) AND y_proba BETWEEN 0 AND 1"""

ERROR_TYPE = """
    CASE WHEN y_true = 0 AND y_proba >= 0.51::DOUBLE THEN 'FP'
         WHEN y_true = 1 AND y_proba < 0.51::DOUBLE THEN 'FN' ELSE 'Correct' END"""


def predict_proba_sql(features_sql: str, keys: str) -> str:
    """Build a query that computes the stored model's ``y_proba`` per ``keys``.

    ``features_sql`` must return the key columns, ``feature`` and ``value``.
    """
    return f"""
        WITH RECURSIVE
        cells AS MATERIALIZED ({features_sql}),
        tree_nodes AS MATERIALIZED (
            SELECT tree_no, node_no, node.*
            FROM (SELECT tree_no, unnest(range(len(nodes))) AS node_no, unnest(nodes) AS node
                  FROM model_trees)),
        walk AS (
            SELECT {keys}, unnest((SELECT list(tree_no) FROM model_trees)) AS tree_no, 0 AS node_no
            FROM (SELECT DISTINCT {keys} FROM cells)
            UNION ALL
            SELECT {keys}, tree_no,
                   if(coalesce(value < split_value, missing_left), left_node, right_node)
            FROM walk JOIN tree_nodes USING (tree_no, node_no) JOIN cells USING ({keys}, feature))
        SELECT {keys}, 1 / (1 + exp(-sum(leaf_value))) AS y_proba
        FROM walk JOIN tree_nodes USING (tree_no, node_no) GROUP BY {keys}"""


_UNPIVOTED_FLEET_FEATURES = (
    f"SELECT vehicle_id, {unpivot_sql(FLEET_FEATURES, 'feature')} FROM fleet_features"
)

SCORED_FLEET = f"""
    SELECT vehicle_id, split, in_study_repair AS y_true, y_proba
    FROM fleet_features JOIN ({predict_proba_sql(_UNPIVOTED_FLEET_FEATURES, "vehicle_id")}) USING (vehicle_id)"""

_UNPIVOTED_READOUT_FEATURES = f"""
    {NUMERIC_FEATURES}
    UNION ALL
    SELECT split, vehicle_id, feature,
           CASE WHEN builds IS NOT NULL THEN
               (builds[feature[6]::INT + 1] IS NOT DISTINCT FROM 'C' || feature[9:])::INT END
    FROM (SELECT split, vehicle_id,
                 unnest((SELECT list(feature) FROM model_features WHERE feature LIKE 'spec%'))
                 AS feature
          FROM (SELECT DISTINCT split, vehicle_id FROM readouts WHERE vehicle_id IS NOT NULL))
    LEFT JOIN (SELECT split, vehicle_id,
                      [spec_0, spec_1, spec_2, spec_3, spec_4, spec_5, spec_6, spec_7] AS builds
               FROM vehicle_specs) USING (split, vehicle_id)"""

SCORED_READOUT_VEHICLES = predict_proba_sql(
    _UNPIVOTED_READOUT_FEATURES, "split, vehicle_id"
)
