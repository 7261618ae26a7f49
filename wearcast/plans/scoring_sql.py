"""DuckDB reference queries for the scoring jobs."""

from wearcast.plans.inputs_sql import SCORED_FLEET, SCORED_READOUT_VEHICLES

_PREDICTION_COLUMNS = (
    "y_proba AS failure_probability, y_proba >= 0.51::DOUBLE AS failure_imminent"
)

SCORE_FLEET = f"""
    SELECT vehicle_id, split, {_PREDICTION_COLUMNS}, 0.51::DOUBLE AS threshold_used FROM ({SCORED_FLEET})"""

READOUTS_TO_RISK = f"""
    SELECT split, vehicle_id, n_readouts, {_PREDICTION_COLUMNS},
           row_number() OVER (PARTITION BY split ORDER BY y_proba DESC, vehicle_id) AS place
    FROM ({SCORED_READOUT_VEHICLES})
    JOIN (SELECT split, vehicle_id, count(*) AS n_readouts FROM readouts GROUP BY ALL)
    USING (split, vehicle_id)"""
