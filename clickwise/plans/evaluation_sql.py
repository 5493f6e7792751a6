"""DuckDB SQL reference implementations of the queries in ``evaluation``."""

from clickwise.plans.shared_sql import (
    ACCURACY,
    F1,
    HAS_VALID_PREDICTION,
    HAS_VALID_LABEL,
    LOG,
    PRECISION_RECALL,
    HAS_VALID_SCORE,
    roc_auc_sql,
    confusion_counts_sql,
    format_columns,
    saved_model_scores_sql,
)
from clickwise.schema import CONFUSION_COUNTS, QUALITY_METRICS, TIMINGS

_VALID_PREDICTIONS = f"(SELECT * FROM stored_predictions WHERE {HAS_VALID_PREDICTION})"
_DISTINCT_VALID_PREDICTIONS = f"(SELECT DISTINCT * FROM {_VALID_PREDICTIONS})"
_NAN = "'NaN'::DOUBLE"

CONFUSION_MATRIX = f"""
SELECT model_name, unnest([0, 0, 1, 1]) AS y_true, unnest([0, 1, 0, 1]) AS y_pred,
    unnest([true_negative, false_positive, false_negative, true_positive]) AS row_count
FROM (SELECT model_name, {confusion_counts_sql()} FROM {_VALID_PREDICTIONS} GROUP BY model_name)"""

BINARY_METRICS = f"""
SELECT * FROM (
    SELECT model_name, {confusion_counts_sql()}, {ACCURACY}, {PRECISION_RECALL}, {F1}
    FROM {_VALID_PREDICTIONS} GROUP BY model_name)
LEFT JOIN {roc_auc_sql(_VALID_PREDICTIONS, "model_name")} USING (model_name)"""

ERROR_RATE = f"""
SELECT model_name, count(*) AS row_count, count(*) FILTER (y_true != y_pred) AS error_count,
    100 * error_count / row_count AS error_percentage
FROM {_VALID_PREDICTIONS} GROUP BY model_name"""

WORST_ERRORS = f"""
SELECT model_name, error_type,
    row_number() OVER (
        PARTITION BY model_name, error_type ORDER BY if(y_pred = 1, -y_score, y_score) NULLS LAST, id
    )::INT AS error_rank,
    id, y_score
FROM (
    SELECT * REPLACE (nullif(y_score, {_NAN}) AS y_score), if(y_pred = 1, 'fp', 'fn') AS error_type
    FROM {_DISTINCT_VALID_PREDICTIONS} WHERE y_true != y_pred)
QUALIFY error_rank <= 5"""

ROC_AUC = f"""
SELECT * FROM (
    SELECT model_name, count(*) FILTER ({HAS_VALID_SCORE} AND y_true = 1) AS positives,
        count(*) FILTER ({HAS_VALID_SCORE} AND y_true = 0) AS negatives
    FROM stored_predictions GROUP BY model_name)
LEFT JOIN {roc_auc_sql("stored_predictions", "model_name")} USING (model_name)"""

_ROC_STEPS = f"""(
    SELECT *, row_number() OVER falling AS step_no,
        sum(hits) OVER falling AS true_positive, sum(misses) OVER falling AS false_positive,
        nullif(sum(hits) OVER model, 0) AS positives, nullif(sum(misses) OVER model, 0) AS negatives,
        coalesce(hits = lead(hits) OVER falling AND misses = lead(misses) OVER falling, false) AS repeats
    FROM (
        SELECT model_name, y_score, sum(y_true) AS hits, sum(1 - y_true) AS misses
        FROM stored_predictions WHERE {HAS_VALID_SCORE} GROUP BY ALL)
    WINDOW model AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY y_score DESC))"""

ROC_CURVE = f"""
SELECT model_name, step_no AS point_no, y_score AS threshold,
    true_positive::BIGINT AS true_positive, false_positive::BIGINT AS false_positive,
    true_positive / positives AS tpr, false_positive / negatives AS fpr
FROM (
    SELECT model_name, positives, negatives, step_no, y_score, true_positive, false_positive FROM {_ROC_STEPS}
    UNION ALL SELECT DISTINCT model_name, positives, negatives, 0, NULL, 0, 0 FROM {_ROC_STEPS})"""

COMPARE_ROC = f"""
WITH areas AS (FROM {roc_auc_sql("stored_predictions", "model_name")} WHERE roc_auc IS NOT NULL)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY step_no) AS point_no,
    false_positive / negatives AS fpr, true_positive / positives AS tpr, roc_auc
FROM {_ROC_STEPS} JOIN areas USING (model_name) WHERE step_no = 1 OR NOT repeats
UNION ALL SELECT model_name, 0, 0, 0, roc_auc FROM areas
UNION ALL SELECT model_name, 0, NULL, NULL, nullif(roc_auc, {_NAN})
FROM (SELECT model_name FROM stored_predictions UNION SELECT model_name FROM model_metrics)
LEFT JOIN model_metrics USING (model_name) ANTI JOIN areas USING (model_name)"""

THRESHOLD_SWEEP = f"""
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM (
    SELECT model_name, threshold_pct, {confusion_counts_sql(predicted="(y_score > threshold_pct / 100)::INT")},
        {PRECISION_RECALL}, {F1}
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM stored_predictions WHERE {HAS_VALID_SCORE})
    GROUP BY model_name, threshold_pct)"""

SCORE_CALIBRATION = f"""
SELECT model_name, bin_no, count(*) FILTER (own = bin_no) AS row_count,
    avg(y_score) FILTER (own = bin_no) AS mean_score, avg(y_true) FILTER (own = bin_no) AS ctr
FROM (
    SELECT *, least(floor(10 * y_score), 9) AS own, unnest(range(10))::INT AS bin_no
    FROM stored_predictions WHERE {HAS_VALID_SCORE} AND y_score BETWEEN 0 AND 1)
GROUP BY model_name, bin_no"""

SITE_METRICS = f"""
WITH used AS (FROM {_DISTINCT_VALID_PREDICTIONS} JOIN (SELECT DISTINCT id, site_id FROM impressions) USING (id))
SELECT c.*, roc_auc FROM (
    SELECT model_name, site_id, count(*) AS row_count, count(*) FILTER (y_true = 1) AS positives,
        count(*) FILTER (y_true != y_pred) AS error_count
    FROM used GROUP BY model_name, site_id) c
LEFT JOIN {roc_auc_sql("used", "model_name, site_id")} a
    ON a.model_name = c.model_name AND a.site_id IS NOT DISTINCT FROM c.site_id"""

CLASS_BALANCE = f"""
WITH used AS (SELECT DISTINCT id, click FROM impressions WHERE {HAS_VALID_LABEL}),
models AS (SELECT DISTINCT model_name FROM stored_predictions),
assigned AS (
    SELECT model_name, click, if(
        EXISTS (FROM stored_predictions p WHERE p.model_name = m.model_name AND p.id = u.id), 'test', 'rest'
    ) AS split
    FROM models m, used u)
SELECT model_name, split, count(click) AS row_count,
    count(*) FILTER (click = 1) AS positives, count(*) FILTER (click = 0) AS negatives,
    positives / nullif(row_count, 0) AS positive_rate, negatives / nullif(positives, 0) AS imbalance_ratio
FROM (SELECT model_name, unnest(['test', 'rest']) AS split FROM models)
LEFT JOIN assigned USING (model_name, split) GROUP BY model_name, split"""

SAVED_MODEL_DAILY_METRICS = f"""
WITH used AS MATERIALIZED (
    SELECT event_date, click, score, prediction
    FROM {LOG} JOIN {saved_model_scores_sql(LOG)} USING (id) WHERE {HAS_VALID_LABEL})
SELECT c.*, roc_auc FROM (
    SELECT event_date, {confusion_counts_sql("click", "prediction")}, avg(click) AS ctr, avg(score) AS mean_score
    FROM used GROUP BY event_date) c
LEFT JOIN {roc_auc_sql("used", "event_date", "click", "round(score, 9)")} a
    ON a.event_date IS NOT DISTINCT FROM c.event_date"""

PAIRED_MODEL_COMPARISON = f"""
WITH pairs AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b,
        a.y_true = a.y_pred AS a_right, b.y_true = b.y_pred AS b_right,
        a.y_true AS a_true, b.y_true AS b_true, a.y_score AS a_score, b.y_score AS b_score
    FROM {_DISTINCT_VALID_PREDICTIONS} a JOIN {_DISTINCT_VALID_PREDICTIONS} b ON a.id = b.id AND a.model_name < b.model_name),
scored AS (FROM pairs WHERE NOT isnan(a_score) AND NOT isnan(b_score))
SELECT c.*, a.roc_auc AS auc_a, b.roc_auc AS auc_b FROM (
    SELECT model_a, model_b, count(*) AS shared_rows,
        count(*) FILTER (a_right AND b_right) AS both_right,
        count(*) FILTER (a_right AND NOT b_right) AS only_a_right,
        count(*) FILTER (b_right AND NOT a_right) AS only_b_right,
        count(*) FILTER (NOT a_right AND NOT b_right) AS both_wrong
    FROM pairs GROUP BY model_a, model_b) c
LEFT JOIN {roc_auc_sql("scored", "model_a, model_b", "a_true", "a_score")} a USING (model_a, model_b)
LEFT JOIN {roc_auc_sql("scored", "model_a, model_b", "b_true", "b_score")} b USING (model_a, model_b)"""

_METRIC_FORMAT = f"""coalesce(printf('%.4f', nullif("{{c}}", {_NAN})), 'N/A')"""
_SECONDS_FORMAT = f"printf('%.1fs', coalesce(nullif({{c}}, {_NAN}), 0))"

COMPARE_MODELS = f"""
SELECT model_name, unnest(range(1, 9))::INT AS metric_no,
    unnest([
        'ACCURACY', 'PRECISION', 'RECALL', 'F1', 'ROC AUC',
        'Tiempo entrenamiento', 'Tiempo predicción', 'Tamaño dataset']) AS metric,
    unnest([
        {format_columns(_METRIC_FORMAT, QUALITY_METRICS)}, {format_columns(_SECONDS_FORMAT, TIMINGS)},
        coalesce(printf('%,d', dataset_size), 'N/A')]) AS shown
FROM model_metrics"""

_STORED_SECONDS = f"coalesce(nullif({{c}}, {_NAN}), 0)"

COMPARE_TIMINGS = f"""
SELECT model_name, unnest(['training', 'prediction']) AS phase,
    unnest([{format_columns(_STORED_SECONDS, TIMINGS)}]) AS seconds
FROM model_metrics"""

MODEL_COMPARISON_REPORT = f"""
SELECT model_name, if(true_positive IS NULL, 'stored', 'predictions') AS basis,
    coalesce({" + ".join(CONFUSION_COUNTS)}, 0) AS judged_rows,
    {format_columns(f'if(judged_rows > 0, m."{{c}}", nullif(f."{{c}}", {_NAN})) AS "{{c}}"', QUALITY_METRICS)},
    {format_columns(_STORED_SECONDS + " AS {c}", TIMINGS)}, dataset_size
FROM ({BINARY_METRICS}) m FULL JOIN model_metrics f USING (model_name)"""

CV_LEADERBOARD = """
SELECT search_id,
    row_number() OVER (
        PARTITION BY search_id ORDER BY rank_test_score, hidden_layers, alpha, max_iter)::INT AS list_no,
    * EXCLUDE (search_id, failed)
FROM (
    SELECT *, rank() OVER (
        PARTITION BY search_id ORDER BY round(mean_test_score, 12) DESC NULLS LAST)::INT AS rank_test_score
    FROM (
        SELECT search_id, hidden_layers, alpha, max_iter, count(*)::INT AS fold_count,
            bool_or(test_score IS NULL OR isnan(test_score)) AS failed,
            if(failed, NULL, avg(test_score)) AS mean_test_score,
            if(failed, NULL, stddev_pop(test_score) FILTER (isfinite(test_score))) AS std_test_score
        FROM cv_scores GROUP BY search_id, hidden_layers, alpha, max_iter))
QUALIFY list_no <= 10"""

BEST_CONFIGS = """
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY roc_auc DESC, run_id)::INT AS auc_rank,
    run_id,
    format('h={} s={} i={}', hidden_width,
        rtrim(rtrim(step_size::VARCHAR::DECIMAL(38, 20)::VARCHAR, '0'), '.'), max_iter) AS config_label,
    roc_auc, training_seconds
FROM search_runs WHERE NOT isnan(roc_auc) QUALIFY auc_rank <= 6"""

SEARCH_COST_SUMMARY = """
WITH used AS (FROM search_runs WHERE isfinite(roc_auc) AND isfinite(training_seconds))
SELECT hidden_width, step_size, max_iter, count(*) AS run_count,
    count(*) FILTER (NOT outscored) AS best_runs, count(*) FILTER (NOT dominated) AS efficient_runs,
    avg(roc_auc) AS mean_roc_auc, avg(training_seconds) AS mean_training_seconds
FROM (
    SELECT *,
        EXISTS (FROM used o WHERE o.search_id = r.search_id AND o.roc_auc > r.roc_auc) AS outscored,
        EXISTS (
            FROM used o WHERE o.search_id = r.search_id
                AND o.roc_auc >= r.roc_auc AND o.training_seconds <= r.training_seconds
                AND (o.roc_auc > r.roc_auc OR o.training_seconds < r.training_seconds)) AS dominated
    FROM used r)
GROUP BY hidden_width, step_size, max_iter"""

_METRIC_COLUMNS = QUALITY_METRICS + CONFUSION_COUNTS + TIMINGS

METRICS_LONG = f"""
SELECT run_id, unnest({list(_METRIC_COLUMNS)}) AS metric, unnest(range(1, 12))::INT AS metric_no,
    unnest([{format_columns(f'nullif("{{c}}"::DOUBLE, {_NAN})', _METRIC_COLUMNS)}]) AS figure
FROM search_runs"""
