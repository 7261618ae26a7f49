"""DuckDB SQL reference queries for the time series jobs."""

from wearcast.layout import FLEET_LAYOUT
from wearcast.plans.inputs_sql import unpivot_sql

_FROM_VALID_READOUTS = (
    "FROM readouts WHERE vehicle_id IS NOT NULL AND isfinite(time_step)"
)

VEHICLE_SENSOR_TRACES = f"""
    SELECT split, vehicle_id, sensor, step_no, time_step, value
    FROM (SELECT split, vehicle_id, time_step, {unpivot_sql(FLEET_LAYOUT.sensors, "sensor")},
                 dense_rank() OVER (PARTITION BY split, vehicle_id ORDER BY time_step) AS step_no
          {_FROM_VALID_READOUTS})"""

ROLLING_USAGE_FEATURES = f"""
    WITH steps AS (
        SELECT split, vehicle_id, counter, time_step, max(value) AS reading
        FROM (SELECT split, vehicle_id, time_step, {unpivot_sql(FLEET_LAYOUT.counters, "counter")}
              {_FROM_VALID_READOUTS})
        WHERE value IS NOT NULL GROUP BY ALL),
    rises AS MATERIALIZED (
        SELECT *, coalesce(reading < lag(reading) OVER own, false) AS restarted,
               if(restarted, reading, reading - lag(reading) OVER own) AS rise,
               time_step - lag(time_step) OVER own AS gap
        FROM steps WINDOW own AS (PARTITION BY split, vehicle_id, counter ORDER BY time_step))
    SELECT split, vehicle_id, counter, now.time_step, now.reading, now.restarted,
           sum(past.rise) / sum(past.gap) AS recent_rate, max(past.rise / past.gap) AS peak_rate,
           now.lifetime_rate
    FROM (SELECT *, sum(rise) OVER own / sum(gap) OVER own AS lifetime_rate FROM rises
          WINDOW own AS (PARTITION BY split, vehicle_id, counter ORDER BY time_step)) now
    JOIN rises past USING (split, vehicle_id, counter)
    WHERE past.time_step > now.time_step - 48 AND past.time_step <= now.time_step
    GROUP BY ALL"""
