"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from wearcast.plans.evaluation_sql import COST_SWEEP, SPLIT_METRICS
from wearcast.plans.features_sql import COUNTER_FEATURES
from wearcast.plans.scoring_sql import READOUTS_TO_RISK

STREAM_READOUT_LANDING = """
    SELECT split, load_no, count(*) FILTER (lands) AS landed_rows,
           count(*) FILTER (NOT lands) AS quarantined_rows,
           count(DISTINCT vehicle_id) FILTER (lands) AS vehicles
    FROM (SELECT *, coalesce(vehicle_id IS NOT NULL AND isfinite(time_step), false) AS lands
          FROM readouts)
    GROUP BY split, load_no"""

STREAM_COUNTER_FEATURES = COUNTER_FEATURES

STREAM_VEHICLE_RISK = f"SELECT * EXCLUDE (place) FROM ({READOUTS_TO_RISK})"

STREAM_COST_MONITOR = f"""
    SELECT model_name, split, now.tn + now.fp + now.fn + now.tp AS n_rows,
           now.cost AS current_cost, best.threshold AS best_threshold, best.cost AS best_cost
    FROM ({SPLIT_METRICS}) now JOIN ({COST_SWEEP}) best USING (model_name, split)
    WHERE place = 1"""
