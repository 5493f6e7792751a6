"""DuckDB SQL equivalents of the queries in ``profiling``."""

from clickwise.plans.shared_sql import (
    LOG,
    unpivot_sql,
    format_columns,
    round_half_even_sql,
)
from clickwise.schema import (
    CODE_COLUMNS,
    IMPRESSIONS,
    REQUESTS,
    ROLES,
    TABLES,
    TEXT_COLUMNS,
)

_UNION = " UNION ALL "
_RATE_COLUMNS = ("time_bucket", "device_type", "banner_pos", "device_conn_type")

_COLUMN_STATS = _UNION.join(
    f"""SELECT '{name}' AS column_name, '{dtype}' AS dtype, count(*) AS row_count,
        count(*) - count("{name}") AS missing_values, count(DISTINCT "{name}") AS n_unique FROM impressions"""
    for name, dtype in IMPRESSIONS.items()
)

SCHEMA_REPORT = f"""
SELECT column_name, dtype, missing_values,
    {round_half_even_sql("10000 * missing_values", "nullif(row_count, 0)")} / 10000 AS missing_rate, n_unique,
    row_number() OVER (ORDER BY missing_rate DESC, n_unique DESC, column_name)::INT AS report_rank
FROM ({_COLUMN_STATS})"""

CATEGORICAL_CARDINALITY = f"""
SELECT column_name, n_unique, row_number() OVER (ORDER BY n_unique DESC, column_name)::INT AS cardinality_rank
FROM ({_COLUMN_STATS}) WHERE column_name != 'click'"""

_MISSING_COUNTS = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
        count(*) FILTER ("{name}" IS NULL OR {f"isnan({name})" if dtype == "double" else "false"}) AS missing_values
    FROM {table}"""
    for table in ("impressions", "ad_requests", "stored_predictions")
    for name, dtype in TABLES[table].items()
)

MISSING_VALUES = f"""
SELECT *, (sum(missing_values) OVER (PARTITION BY table_name))::BIGINT AS table_missing,
    row_number() OVER (PARTITION BY table_name ORDER BY missing_values, column_name)::INT AS missing_rank
FROM ({_MISSING_COUNTS})"""

DESCRIBE_NUMERIC_COLUMNS = format_columns(
    """SELECT '{c}' AS column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
        min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
        quantile_cont(v, 0.75) AS q75, max(v) AS max_value
    FROM (SELECT {c}::DOUBLE AS v FROM impressions)""",
    ("click", *CODE_COLUMNS),
    _UNION,
)

DESCRIBE_TEXT_COLUMNS = format_columns(
    """SELECT '{c}' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(*) AS n_unique,
        first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
    FROM (SELECT "{c}" AS v, count(*) AS n FROM impressions WHERE v IS NOT NULL GROUP BY v)""",
    TEXT_COLUMNS,
    _UNION,
)

TARGET_DISTRIBUTION = f"""
SELECT click, row_count, parts / 10000 AS "share", parts / 100 AS percentage
FROM (
    SELECT *, {round_half_even_sql("10000 * row_count", "(SELECT count(*) FROM impressions)")} AS parts
    FROM (SELECT click, count(*) AS row_count FROM impressions GROUP BY click))"""

NUMERIC_HISTOGRAMS = f"""
WITH numbers AS (
    SELECT column_name, 2 * category::BIGINT AS twice
    FROM {unpivot_sql(LOG, ("event_hour", "event_day", "c1", "banner_pos", "device_type", "device_conn_type"))}
    WHERE category IS NOT NULL),
ranges AS (
    SELECT column_name, (min(twice) = max(twice))::INT AS flat, min(twice) - flat AS lo, max(twice) + flat AS hi
    FROM numbers GROUP BY column_name),
filled AS (
    SELECT column_name, least(25 * (twice - lo) // (hi - lo), 24) AS bin_no, count(*) AS n
    FROM numbers JOIN ranges USING (column_name) GROUP BY ALL)
SELECT column_name, bin_no::INT AS bin_no, (lo + bin_no * (hi - lo) / 25) / 2 AS lower_edge,
    (lo + (bin_no + 1) * (hi - lo) / 25) / 2 AS upper_edge, coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(25)) AS bin_no FROM ranges) LEFT JOIN filled USING (column_name, bin_no)"""

_CORRELATION_COLUMNS = ("click", *ROLES.numeric, "c1", "banner_pos")

CORRELATION_MATRIX = f"WITH timed AS MATERIALIZED {LOG} " + _UNION.join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        if(count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1, corr({a}, {b}), NULL) AS correlation
    FROM timed WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for index, a in enumerate(_CORRELATION_COLUMNS)
    for b in _CORRELATION_COLUMNS[: index + 1]
)

_EXTENDED_COLUMNS = (
    "click",
    *REQUESTS,
    *ROLES.numeric,
    "time_bucket",
    "franja_horaria",
)

DATASET_SUMMARY = f"""
SELECT count(*) AS row_count, avg(click) AS ctr, 31 AS column_count, 13 AS text_columns, 18 AS numeric_columns,
    {format_columns('count(*) FILTER ("{c}" IS NULL)', _EXTENDED_COLUMNS, " + ")} AS missing_cells
FROM {LOG}"""

CTR_BY_HOUR = f"""
SELECT event_hour, count(click) AS volume, avg(click) AS ctr
FROM {LOG} WHERE event_hour IS NOT NULL GROUP BY event_hour"""


def _category_ctr_sql(columns: tuple[str, ...]) -> str:
    return f"""(
        SELECT column_name, category, count(click) AS volume, sum(click) / nullif(count(click), 0) AS ctr
        FROM {unpivot_sql(LOG, columns, "click")} WHERE category IS NOT NULL GROUP BY ALL)"""


def _category_counts_sql(columns: tuple[str, ...]) -> str:
    return f"(SELECT column_name, category, count(*) AS row_count FROM {unpivot_sql(LOG, columns)} GROUP BY ALL)"


CTR_BY_CATEGORY = f"""
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY ctr NULLS LAST, category)::INT AS ctr_rank,
    ctr >= median(ctr) OVER (PARTITION BY column_name) AS at_or_above_median
FROM {_category_ctr_sql(_RATE_COLUMNS)}"""

RECORDS_BY_DAY = f"SELECT * FROM {_category_counts_sql(('event_day', 'time_bucket'))} WHERE category IS NOT NULL"

TOP_CATEGORIES = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category NULLS LAST)::INT
        AS frequency_rank,
    category, row_count
FROM {_category_counts_sql(("site_id", "site_domain", "app_id", "app_domain", "device_model"))}
QUALIFY frequency_rank <= 12"""

TOP_VOLUME_CTR = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY volume DESC, category)::INT AS volume_rank,
    category, volume, ctr
FROM {_category_ctr_sql(("site_id", "app_id"))} QUALIFY volume_rank <= 10"""

LOG_PROFILE_REPORT = f"""
WITH per_column AS MATERIALIZED ({_COLUMN_STATS})
SELECT 'missing' AS section, column_name, NULL::VARCHAR AS category, missing_values::DOUBLE AS figure
FROM per_column
UNION ALL SELECT 'distinct', column_name, NULL, n_unique FROM per_column
UNION ALL SELECT 'rows', * FROM {_category_counts_sql(("click", "event_day"))}
    WHERE column_name = 'click' OR category IS NOT NULL
UNION ALL SELECT 'top', column_name, category, row_count FROM ({TOP_CATEGORIES})
UNION ALL SELECT 'ctr', column_name, category, ctr FROM {_category_ctr_sql(("event_hour", *_RATE_COLUMNS))}"""
