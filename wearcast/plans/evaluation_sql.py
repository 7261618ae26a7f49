"""DuckDB SQL reference queries for the evaluation jobs."""

from wearcast.plans.inputs_sql import SCORED_FLEET, USABLE_SCORES

_CANDIDATE_THRESHOLD = "step_no * 0.01::DOUBLE + 0.01::DOUBLE"

_CONFUSION_COUNTS = """
    count(*) FILTER (y_true = 0 AND y_proba < threshold) AS tn,
    count(*) FILTER (y_true = 0 AND y_proba >= threshold) AS fp,
    count(*) FILTER (y_true = 1 AND y_proba < threshold) AS fn,
    count(*) FILTER (y_true = 1 AND y_proba >= threshold) AS tp"""

_METRICS = """
    50 * fn + fp AS cost,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

_BANDED_SCORES = f"""
    SELECT *, 'all' AS band FROM ({USABLE_SCORES})
    UNION ALL
    SELECT *, 'mid' FROM ({USABLE_SCORES}) WHERE y_proba > 0.2::DOUBLE AND y_proba < 0.8::DOUBLE"""

_CURVE = f"""
    WITH steps AS (
        SELECT model_name, split, y_proba AS threshold, sum(y_true) AS pos, sum(1 - y_true) AS neg
        FROM ({USABLE_SCORES}) GROUP BY ALL
        UNION ALL
        SELECT DISTINCT model_name, split, NULL, 0, 0 FROM ({USABLE_SCORES}))
    SELECT model_name, split, row_number() OVER down - 1 AS point_no, threshold, pos, neg,
           (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp,
           sum(pos) OVER whole AS positives, sum(neg) OVER whole AS negatives,
           lead(pos) OVER down AS next_pos, lead(neg) OVER down AS next_neg
    FROM steps
    WINDOW whole AS (PARTITION BY model_name, split),
           down AS (PARTITION BY model_name, split ORDER BY threshold DESC NULLS FIRST)"""


def _threshold_sweep_sql(
    scores_sql: str, group_keys: str, n_steps: int, threshold_expr: str
) -> str:
    return f"""
        SELECT *, {_METRICS} FROM (
            SELECT {group_keys}, step_no::INT AS step_no, threshold, {_CONFUSION_COUNTS}
            FROM (SELECT *, {threshold_expr} AS threshold
                  FROM (SELECT *, unnest(range({n_steps})) AS step_no FROM ({scores_sql})))
            GROUP BY ALL)"""


def _ranking_metrics_sql(scores_sql: str, group_keys: str) -> str:
    """Build SQL for ROC-AUC (from positives' mid-ranks) and average precision (row by row)."""
    return f"""
        SELECT {group_keys},
               (sum(mid_rank * y_true) - sum(y_true) * (sum(y_true) + 1) / 2)
                   / nullif(sum(y_true) * sum(1 - y_true), 0) AS roc_auc,
               avg(precision_here) FILTER (y_true = 1) AS average_precision
        FROM (SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
                     avg(y_true) OVER (PARTITION BY {group_keys} ORDER BY y_proba DESC) AS precision_here
              FROM ({scores_sql}) WINDOW up AS (PARTITION BY {group_keys} ORDER BY y_proba))
        GROUP BY ALL"""


SPLIT_METRICS = f"""
    SELECT * EXCLUDE (step_no, threshold),
           fp / (fp + tn + 1e-9) AS fpr, fn / (fn + tp + 1e-9) AS fnr
    FROM ({_threshold_sweep_sql(USABLE_SCORES, "model_name, split", 1, "0.51::DOUBLE")})"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT model_name, split, class::VARCHAR AS entry,
               coalesce(avg(hit) FILTER (y_pred = class), 0) AS p,
               coalesce(avg(hit) FILTER (y_true = class), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
               count(*) FILTER (y_true = class) AS n, avg(hit) AS accuracy
        FROM (SELECT *, (y_proba >= 0.5)::INT AS y_pred, (y_pred = y_true)::INT AS hit,
                     unnest([0, 1]) AS class FROM ({USABLE_SCORES}))
        GROUP BY model_name, split, class)
    SELECT model_name, split, entry, p AS "precision", r AS recall, f AS f1, n AS support, accuracy
    FROM classes
    UNION ALL
    SELECT model_name, split, 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT, max(accuracy)
    FROM classes GROUP BY model_name, split
    UNION ALL
    SELECT model_name, split, 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n),
           sum(f * n) / sum(n), sum(n)::BIGINT, max(accuracy)
    FROM classes GROUP BY model_name, split"""

ROC_CURVE = f"""
    SELECT model_name, split, point_no, threshold, tp, fp,
           tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr,
           point_no <= 1 OR next_pos IS NULL OR pos <> next_pos OR neg <> next_neg AS corner
    FROM ({_CURVE})"""

PR_CURVE = f"""
    SELECT model_name, split, point_no, threshold,
           if(point_no = 0, 1, tp / (tp + fp)) AS "precision",
           if(point_no = 0, 0, tp / nullif(positives, 0)) AS recall,
           positives / (positives + negatives) AS positive_rate
    FROM ({_CURVE})"""

COMPARE_MODELS = f"""
    SELECT split,
           max(roc_auc) FILTER (model_name = 'baseline') AS baseline_roc_auc,
           max(roc_auc) FILTER (model_name = 'tuned') AS tuned_roc_auc,
           tuned_roc_auc - baseline_roc_auc AS roc_auc_gain,
           max(average_precision) FILTER (model_name = 'baseline') AS baseline_ap,
           max(average_precision) FILTER (model_name = 'tuned') AS tuned_ap,
           tuned_ap - baseline_ap AS ap_gain
    FROM ({_ranking_metrics_sql(USABLE_SCORES, "model_name, split")})
    WHERE model_name IN ('baseline', 'tuned') GROUP BY split"""

PRECISION_RECALL_SWEEP = f"""
    SELECT model_name, split, step_no, threshold, tp + fp AS n_flagged, "precision", recall
    FROM ({_threshold_sweep_sql(USABLE_SCORES, "model_name, split", 20, "step_no * (0.98e0 / 19) + 0.01e0")})"""

COST_SWEEP = f"""
    SELECT *,
           (row_number() OVER (PARTITION BY model_name, split ORDER BY cost, step_no))::INT AS place
    FROM ({_threshold_sweep_sql(USABLE_SCORES, "model_name, split", 99, _CANDIDATE_THRESHOLD)})"""

CALIBRATION_CURVE = f"""
    WITH banded AS ({_BANDED_SCORES}),
    sorted AS (
        SELECT model_name, split, band, list(y_proba ORDER BY y_proba) AS scores
        FROM banded GROUP BY ALL),
    edges AS (
        SELECT model_name, split, band,
               [scores[j * (len(scores) - 1) // 10 + 1] FOR j IN range(1, 10)] AS cuts
        FROM sorted)
    SELECT model_name, split, band, len([cut FOR cut IN cuts IF cut < y_proba])::INT AS bin_no,
           count(*) AS n_rows, avg(y_proba) AS mean_score, avg(y_true) AS positive_rate
    FROM banded JOIN edges USING (model_name, split, band) GROUP BY ALL"""

BRIER_SCORE = f"""
    SELECT model_name, split, band, count(*) AS n_rows, avg((y_proba - y_true) ** 2) AS brier
    FROM ({_BANDED_SCORES}) GROUP BY ALL"""

CHOOSE_COST_THRESHOLD = f"""
    WITH scored AS MATERIALIZED (
        SELECT * FROM ({SCORED_FLEET}) WHERE y_true IN (0, 1) AND split IN ('validation', 'test')),
    swept AS ({_threshold_sweep_sql("SELECT * FROM scored", "split", 99, _CANDIDATE_THRESHOLD)})
    SELECT * EXCLUDE (step_no)
    FROM swept JOIN ({_ranking_metrics_sql("SELECT * FROM scored", "split")}) USING (split)
    WHERE step_no = (SELECT first(step_no ORDER BY cost, step_no) FROM swept
                     WHERE split = 'validation')"""
