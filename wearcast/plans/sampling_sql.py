"""DuckDB reference query for the only sampling job that uses no randomness."""

STRATIFIED_FOLDS = """
    SELECT vehicle_id, in_study_repair,
           (ntile(3) OVER (PARTITION BY in_study_repair ORDER BY vehicle_id) - 1)::INT AS fold
    FROM fleet_features WHERE split = 'train' AND in_study_repair IN (0, 1)"""
