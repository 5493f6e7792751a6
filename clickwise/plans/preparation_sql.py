"""DuckDB SQL equivalents of the queries in ``preparation``."""

from clickwise.plans.shared_sql import LOG, format_columns
from clickwise.schema import ROLES

TIME_FEATURES = f"""
SELECT id, "hour", event_timestamp, event_day, event_hour, day_of_week, day_of_week_sunday1,
    is_weekend, is_business_hour, time_bucket, franja_horaria
FROM {LOG}"""

CAST_BY_ROLE = f"""
SELECT click::DOUBLE AS click, {format_columns("{c}::VARCHAR AS {c}", ROLES.indexed)},
    {format_columns("{c}::DOUBLE AS {c}", ROLES.numeric)}
FROM {LOG}"""

SELECT_FEATURES = "SELECT * EXCLUDE (id, device_id, device_ip) FROM impressions"

COMPLETE_CASES = f"""
SELECT * FROM (
    SELECT id, click, c1, banner_pos, site_category, app_category, device_type, device_conn_type,
        c14, c15, c16, c17, c18, c19, c20, c21, time_bucket, {", ".join(ROLES.numeric)}
    FROM {LOG})
WHERE COLUMNS(*) IS NOT NULL"""
