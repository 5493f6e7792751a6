"""DuckDB SQL equivalents of the queries in ``features``."""

from clickwise.plans.shared_sql import (
    HAS_VALID_LABEL,
    LOG,
    REQUESTS,
    unpivot_sql,
    format_columns,
    smoothed_rate_sql,
)
from clickwise.schema import CODE_COLUMNS, ROLES

_DEVICES = ("device_id", "device_ip", "device_model")
_CATEGORIES = ROLES.target_encoded + ROLES.one_hot
_DISTINCT_REQUESTS = f"(SELECT DISTINCT * FROM {REQUESTS})"


def _row_number_sql(table: str) -> str:
    return f"(SELECT *, row_number() OVER () AS row_no FROM {table})"


def _pivot_sql(value_expr: str, columns: tuple[str, ...], suffix: str = "") -> str:
    """Build aggregate expressions that pivot long-format rows back into columns."""
    return format_columns(
        f"any_value({value_expr}) FILTER (column_name = '{{c}}') AS {{c}}{suffix}",
        columns,
    )


def _frequency_rank_sql(unpivoted: str) -> str:
    """Rank non-null values by descending frequency, with zero-based rank ``place`` and cardinality ``width``."""
    return f"""(
        SELECT column_name, category,
            row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS place,
            count(*) OVER (PARTITION BY column_name) AS width
        FROM {unpivoted} WHERE category IS NOT NULL GROUP BY column_name, category)"""


def _join_ranks_sql(unpivoted: str, ranking: str) -> str:
    """Left join each value to its rank (``place``, null if unranked) and its column's cardinality (``width``)."""
    return f"""(
        WITH ranked AS MATERIALIZED {ranking}
        SELECT c.*, place, coalesce(w.width, 0) AS width FROM {unpivoted} c
        LEFT JOIN ranked USING (column_name, category)
        LEFT JOIN (SELECT DISTINCT column_name, width FROM ranked) w USING (column_name))"""


_LOG_RANKING = _frequency_rank_sql(unpivot_sql(LOG, ROLES.indexed))
_CAPPED = "if(width <= 100 OR place < 100, category, 'OTHER')"

CAP_CARDINALITY = f"""
SELECT id, {_pivot_sql(_CAPPED, ROLES.indexed)}
FROM {_join_ranks_sql(unpivot_sql(_row_number_sql(LOG), ROLES.indexed, "id, row_no"), _LOG_RANKING)} GROUP BY id, row_no"""

CAPPED_CARDINALITY = f"""
SELECT column_name,
    count(DISTINCT category) AS values_before,
    count(DISTINCT {_CAPPED}) FILTER (id IS NOT NULL) AS values_after,
    count(id) FILTER (width > 100 AND coalesce(place >= 100, true)) AS folded_rows
FROM (SELECT unnest({list(ROLES.indexed)}) AS column_name)
LEFT JOIN {_join_ranks_sql(unpivot_sql(LOG, ROLES.indexed, "id"), _LOG_RANKING)} USING (column_name)
GROUP BY column_name"""

VOCABULARY_COVERAGE = f"""
SELECT n.column_name,
    (SELECT count(*) FROM {_LOG_RANKING} r WHERE r.column_name = n.column_name) AS known_values,
    count(id) FILTER (category IS NULL) AS null_rows,
    count(id) FILTER (place < 100) AS kept_rows,
    count(id) FILTER (place >= 100) AS folded_rows,
    count(category) FILTER (place IS NULL) AS unseen_rows,
    count(DISTINCT category) FILTER (place IS NULL) AS unseen_values,
    kept_rows / nullif(count(id), 0) AS kept_share
FROM (SELECT unnest({list(ROLES.indexed)}) AS column_name) n
LEFT JOIN {_join_ranks_sql(unpivot_sql(REQUESTS, ROLES.indexed, "id"), _LOG_RANKING)} USING (column_name)
GROUP BY n.column_name"""

_INDEXES = f"""
SELECT id, {_pivot_sql("coalesce(place, width)::INT", ROLES.indexed, "_idx")}
FROM {_join_ranks_sql(unpivot_sql(_row_number_sql(REQUESTS), ROLES.indexed, "id, row_no"), _LOG_RANKING)}"""

STRING_INDEX = f"{_INDEXES} GROUP BY id, row_no"

ASSEMBLE_FEATURES = f"""
SELECT id,
    [{format_columns("{c}_idx::DOUBLE", ROLES.indexed)}, {format_columns("coalesce({c}, 'NaN'::DOUBLE)", ROLES.numeric)}] AS features
FROM ({_INDEXES} GROUP BY id) JOIN {_DISTINCT_REQUESTS} USING (id)"""


def _one_hot_sql(train_table: str, input_table: str, columns: tuple[str, ...]) -> str:
    """One-hot encode, returning ``category``, ``slot``, ``slot_count`` and ``is_frequent`` per id and column."""
    numeric_value = (
        f"if(column_name IN {CODE_COLUMNS}, try_cast(category AS BIGINT), NULL)"
    )
    value_order = f"{numeric_value} NULLS LAST, category NULLS LAST"
    return f"""(
        WITH seen AS MATERIALIZED (
            SELECT column_name, category, count(*) >= 20
                AND row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, {value_order}) <= 99
                AS frequent
            FROM {unpivot_sql(train_table, columns)} GROUP BY column_name, category),
        own AS (
            SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY {value_order}) - 1 AS own_slot
            FROM seen WHERE frequent),
        sizes AS (
            SELECT column_name, count(*) FILTER (frequent) AS own_slots, bool_or(NOT frequent) AS shared
            FROM seen GROUP BY column_name)
        SELECT id, c.column_name, c.category, coalesce(own_slot, if(shared, own_slots, NULL))::INT AS slot,
            coalesce(own_slots + shared::INT, 0)::INT AS slot_count, own_slot IS NOT NULL AS is_frequent
        FROM {unpivot_sql(input_table, columns, "id")} c
        LEFT JOIN own ON own.column_name = c.column_name AND own.category IS NOT DISTINCT FROM c.category
        LEFT JOIN sizes ON sizes.column_name = c.column_name)"""


ONE_HOT_INFREQUENT = f"SELECT * EXCLUDE (category) FROM {_one_hot_sql(LOG, _DISTINCT_REQUESTS, _CATEGORIES)}"


def _target_encoding_sql(
    train_table: str, input_table: str, columns: tuple[str, ...]
) -> str:
    """Target encode, returning ``encoded`` and its training row count (``support``) per input row and column."""
    return f"""(
        WITH rates AS (
            SELECT column_name, category, count(*) AS n, sum(click) AS clicks
            FROM {unpivot_sql(train_table, columns, "click")} GROUP BY ALL)
        SELECT id, row_no, c.column_name,
            {smoothed_rate_sql("n", "clicks", "m")} AS encoded, coalesce(n, 0) AS support
        FROM (SELECT *, (SELECT avg(click) FROM {train_table}) AS m FROM {unpivot_sql(_row_number_sql(input_table), columns, "id, row_no")}) c
        LEFT JOIN rates r ON r.column_name = c.column_name AND r.category IS NOT DISTINCT FROM c.category)"""


_LABELLED_LOG = f"(SELECT * FROM impressions WHERE {HAS_VALID_LABEL})"

TARGET_ENCODE = f"""
SELECT id, {_pivot_sql("encoded", ROLES.target_encoded, "_enc")}
FROM {_target_encoding_sql(_LABELLED_LOG, "ad_requests", ROLES.target_encoded)} GROUP BY id, row_no"""

TARGET_ENCODE_DEVICES = f"""
SELECT id, {_pivot_sql("encoded", _DEVICES, "_enc")}, {_pivot_sql("support", _DEVICES, "_rows")}
FROM {_target_encoding_sql(_LABELLED_LOG, "ad_requests", _DEVICES)} GROUP BY id, row_no"""


def _stddev_sql(unpivoted: str) -> str:
    """Compute the sample and population standard deviations of each non-constant column."""
    return f"""(
        SELECT column_name, stddev_samp(category::DOUBLE) AS of_sample, stddev_pop(category::DOUBLE) AS of_all
        FROM {unpivoted} GROUP BY column_name HAVING count(DISTINCT category) > 1)"""


SCALE_FEATURES = f"""
SELECT id, column_name, category::DOUBLE AS raw_value,
    coalesce(raw_value / of_sample, raw_value * 0) AS sample_scaled,
    raw_value / coalesce(of_all, 1) AS population_scaled
FROM {unpivot_sql(_DISTINCT_REQUESTS, ROLES.numeric, "id")}
LEFT JOIN {_stddev_sql(unpivot_sql(LOG, ROLES.numeric))} USING (column_name)"""

_ROW_COLUMNS = "row_no, split, id, click"

INDEXED_FEATURE_VECTORS = f"""
WITH used AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM (
        SELECT 'train' AS split, * FROM {LOG} WHERE {HAS_VALID_LABEL}
        UNION ALL BY NAME SELECT 'new' AS split, * FROM {REQUESTS})
    WHERE event_timestamp IS NOT NULL),
raw AS MATERIALIZED {unpivot_sql("used", ROLES.indexed, _ROW_COLUMNS)},
capped AS MATERIALIZED (
    SELECT {_ROW_COLUMNS}, column_name, {_CAPPED} AS category
    FROM {_join_ranks_sql("raw", _frequency_rank_sql("(FROM raw WHERE split = 'train')"))}),
numbers AS MATERIALIZED (
    SELECT {_ROW_COLUMNS}, column_name, coalesce(place, width)::VARCHAR AS category
    FROM {_join_ranks_sql("capped", _frequency_rank_sql("(FROM capped WHERE split = 'train')"))}
    UNION ALL BY NAME FROM {unpivot_sql("used", ROLES.numeric, _ROW_COLUMNS)})
SELECT split, id, click::DOUBLE AS click,
    {_pivot_sql("coalesce(category::DOUBLE / of_sample, 0)", ROLES.indexed + ROLES.numeric)}
FROM numbers LEFT JOIN {_stddev_sql("(FROM numbers WHERE split = 'train')")} USING (column_name)
GROUP BY {_ROW_COLUMNS}"""

_CATEGORIES_NOT_NULL = format_columns("{c} IS NOT NULL", _CATEGORIES, " AND ")

MIXED_FEATURE_VECTORS = f"""
WITH training AS MATERIALIZED (FROM {LOG} WHERE {HAS_VALID_LABEL} AND {_CATEGORIES_NOT_NULL}),
requests AS MATERIALIZED (FROM {_DISTINCT_REQUESTS} WHERE {_CATEGORIES_NOT_NULL}),
parts AS (
    SELECT id, column_name, 0 AS place, 1 AS width, 'target_enc__' || column_name AS feature, encoded
    FROM {_target_encoding_sql("training", "requests", ROLES.target_encoded)}
    UNION ALL
    SELECT id, column_name, slot, slot_count,
        'onehot__' || column_name || '_' || if(is_frequent, category, 'infrequent'), (slot IS NOT NULL)::DOUBLE
    FROM {_one_hot_sql("training", "requests", ROLES.one_hot)}
    UNION ALL
    SELECT id, column_name, 0, 1, 'numeric__' || column_name, category::DOUBLE / coalesce(of_all, 1)
    FROM {unpivot_sql("requests", ROLES.numeric, "id")}
    LEFT JOIN {_stddev_sql(unpivot_sql("training", ROLES.numeric))} USING (column_name))
SELECT id,
    (place - width + sum(width) OVER (
        PARTITION BY id ORDER BY list_position({list(_CATEGORIES + ROLES.numeric)}, column_name)))::INT AS slot,
    feature, encoded
FROM parts QUALIFY encoded != 0"""
