"""DuckDB SQL equivalents of the queries in ``ingestion``."""

from clickwise.plans.shared_sql import (
    LINES,
    LOG_COLUMNS,
    RECORDS,
    format_columns,
    time_features_sql,
)
from clickwise.schema import TABLES

_STATUSES = ("skipped", "bad_width", "bad_id", "bad_click", "bad_code", "accepted")

LOG_FILE_QUALITY = f"""
WITH accepted AS (
    SELECT file_name, line_no, event_timestamp IS NULL AS invalid,
        row_number() OVER (PARTITION BY id ORDER BY received_at, file_name, line_no) > 1 AS repeated
    FROM {time_features_sql(RECORDS)})
SELECT file_name, count(*) AS line_count, {format_columns("count(*) FILTER (status = '{c}') AS {c}", _STATUSES)},
    count(*) FILTER (invalid) AS invalid_hours, count(*) FILTER (repeated) AS seen_before
FROM {LINES} LEFT JOIN accepted USING (file_name, line_no)
GROUP BY file_name"""

LOG_QUARANTINE = f"SELECT file_name, line_no, raw_line, status AS reason FROM {LINES} WHERE status LIKE 'bad%'"

MALFORMED_LINES = f"SELECT * EXCLUDE (line_no) FROM ({LOG_QUARANTINE})"

TYPED_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_no, {LOG_COLUMNS}
FROM {RECORDS} QUALIFY row_no <= 150000"""

LOG_INCREMENTAL_UPSERT = f"""
SELECT {LOG_COLUMNS}, file_name, count(*) OVER (PARTITION BY id) AS versions,
    count(DISTINCT click) OVER (PARTITION BY id) > 1 AS click_changed
FROM {RECORDS}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1"""

PARQUET_ROUNDTRIP = """
SELECT model_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    count(*) FILTER (y_true = 1) AS positives, count(*) FILTER (y_pred = 1) AS predicted_positives,
    count(*) FILTER (y_score IS NULL) AS null_scores, count(*) FILTER (isnan(y_score)) AS nan_scores,
    coalesce(sum(y_score) FILTER (isfinite(y_score)), 0) AS score_sum
FROM stored_predictions GROUP BY model_name"""

METRICS_CSV_ROUNDTRIP = """
SELECT search_id, run_id, hidden_width, step_size, max_iter,
    accuracy, "precision", recall, f1, roc_auc, training_seconds, prediction_seconds
FROM search_runs WHERE NOT isnan(roc_auc)
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY roc_auc DESC, run_id) = 1"""

_NARROW_INTEGER = """CASE
    WHEN count(v) = 0 OR (min(v) >= -128 AND max(v) <= 127) THEN 'tinyint'
    WHEN min(v) >= -32768 AND max(v) <= 32767 THEN 'smallint'
    WHEN min(v) >= -2147483648 AND max(v) <= 2147483647 THEN 'int' ELSE 'bigint' END"""
_NARROW_DOUBLE = """if(
    bool_or(isfinite(v) AND coalesce(abs(v - try_cast(v AS FLOAT)::DOUBLE) > 0.0005, true)), 'double', 'float')"""

NARROW_NUMERIC_TYPES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        {_NARROW_DOUBLE if dtype == "double" else _NARROW_INTEGER} AS narrow_type,
        min(v)::DOUBLE AS min_value, max(v)::DOUBLE AS max_value
    FROM (SELECT "{column}" AS v FROM {table}) WHERE NOT isnan(v::DOUBLE)"""
    for table in ("impressions", "search_runs")
    for column, dtype in TABLES[table].items()
    if dtype != "string"
)
