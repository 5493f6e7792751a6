"""DuckDB SQL equivalents of the final output tables of the queries in ``streams``."""

from clickwise.plans.shared_sql import (
    ACCURACY,
    HAS_VALID_LABEL,
    LOG,
    LOG_COLUMNS,
    PRECISION_RECALL,
    RECORDS,
    REQUESTS,
    unpivot_sql,
    confusion_counts_sql,
    saved_model_scores_sql,
    smoothed_rate_sql,
)
from clickwise.schema import ROLES

_DISTINCT_TIMESTAMPED_LOG = (
    f"(SELECT DISTINCT * FROM {LOG} WHERE event_timestamp IS NOT NULL)"
)

STREAM_LOG_INGEST = f"SELECT DISTINCT {LOG_COLUMNS} FROM {RECORDS}"

STREAM_HOURLY_CTR = f"""
SELECT event_timestamp, banner_pos, count(*) AS row_count, count(click) AS volume,
    count(*) FILTER (click = 1) AS positives, positives / nullif(volume, 0) AS ctr
FROM {_DISTINCT_TIMESTAMPED_LOG} GROUP BY event_timestamp, banner_pos"""

STREAM_REQUEST_SCORING = f"""
SELECT DISTINCT id, event_timestamp, score, prediction
FROM {REQUESTS} JOIN {saved_model_scores_sql(REQUESTS)} USING (id)"""

STREAM_TARGET_ENCODING = f"""
SELECT column_name, category, row_count, positives, {smoothed_rate_sql("row_count", "positives", "m")} AS encoded
FROM (
    SELECT column_name, category, count(*) AS row_count, count(*) FILTER (click = 1) AS positives,
        (SELECT avg(click) FROM impressions WHERE {HAS_VALID_LABEL}) AS m
    FROM {unpivot_sql("impressions", ROLES.target_encoded, "click")} WHERE {HAS_VALID_LABEL}
    GROUP BY column_name, category)"""

STREAM_MODEL_MONITOR = f"""
SELECT model_name, event_date, {confusion_counts_sql("click")}, {ACCURACY}, {PRECISION_RECALL}
FROM (SELECT DISTINCT model_name, id, y_pred FROM stored_predictions) JOIN {_DISTINCT_TIMESTAMPED_LOG} USING (id)
WHERE {HAS_VALID_LABEL} AND y_pred IN (0, 1) GROUP BY model_name, event_date"""
