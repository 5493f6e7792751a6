"""Shared DuckDB SQL fragments. They implement the definitions directly and are not optimized for scale."""

from collections.abc import Iterable

from clickwise.schema import CODE_COLUMNS, IMPRESSIONS

HAS_VALID_LABEL = "click IN (0, 1)"
HAS_VALID_PREDICTION = "y_true IN (0, 1) AND y_pred IN (0, 1)"
HAS_VALID_SCORE = "y_true IN (0, 1) AND NOT isnan(y_score)"


def format_columns(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Substitute each column name for ``{c}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("{c}", column) for column in columns)


def time_features_sql(table: str) -> str:
    """Add all time features derived from the hour code to ``table``."""
    return f"""(
        SELECT *,
            event_timestamp::DATE AS event_date,
            day(event_timestamp)::INT AS event_day,
            hour(event_timestamp)::INT AS event_hour,
            (isodow(event_timestamp) - 1)::INT AS day_of_week,
            (dayofweek(event_timestamp) + 1)::INT AS day_of_week_sunday1,
            coalesce(day_of_week >= 5, false)::INT AS is_weekend,
            coalesce(event_hour BETWEEN 8 AND 18, false)::INT AS is_business_hour,
            ['madrugada', 'manana', 'tarde', 'noche'][event_hour // 6 + 1] AS time_bucket,
            ['Madrugada (00-05h)', 'Mañana (06-11h)', 'Tarde (12-17h)', 'Noche (18-23h)'][event_hour // 6 + 1]
                AS franja_horaria
        FROM (
            SELECT *, CASE WHEN regexp_full_match("hour", '[0-9]{{1,8}}')
                THEN try_strptime('20' || lpad("hour", 8, '0'), '%Y%m%d%H') END AS event_timestamp
            FROM {table}))"""


LOG = time_features_sql("impressions")
REQUESTS = time_features_sql("ad_requests")


def unpivot_sql(table: str, columns: Iterable[str], id_columns: str = "") -> str:
    """Unpivot ``columns`` into ``column_name`` and ``category`` (cast to text), retaining ``id_columns``."""
    pairs = format_columns(
        "{'column_name': '{c}', 'category': \"{c}\"::VARCHAR}", columns
    )
    return f"(SELECT unnest([{pairs}], recursive := true), {id_columns} FROM {table})"


def round_half_even_sql(numerator: str, denominator: str) -> str:
    """Divide two integer expressions and round to the nearest integer, with ties rounded to even."""
    quotient = f"(({numerator}) // ({denominator}))"
    twice_remainder = f"2 * (({numerator}) % ({denominator}))"
    return f"({quotient} + ({twice_remainder} + {quotient} % 2 > {denominator})::INT)"


def roc_auc_sql(
    table: str, by: str, actual: str = "y_true", score: str = "y_score"
) -> str:
    """Compute ``roc_auc`` per group with the rank-sum formula, using the average rank for tied scores."""
    return f"""(
        SELECT {by}, (sum(mean_rank * actual) - sum(actual) * (sum(actual) + 1) / 2)
            / nullif(sum(actual) * sum(1 - actual), 0) AS roc_auc
        FROM (
            SELECT {by}, {actual} AS actual, rank() OVER (PARTITION BY {by} ORDER BY {score})
                + (count(*) OVER (PARTITION BY {by}, {score}) - 1) / 2 AS mean_rank
            FROM {table} WHERE {actual} IN (0, 1) AND NOT isnan({score}))
        GROUP BY {by})"""


def confusion_counts_sql(actual: str = "y_true", predicted: str = "y_pred") -> str:
    return f"""
        count(*) FILTER ({actual} = 0 AND {predicted} = 0) AS true_negative,
        count(*) FILTER ({actual} = 0 AND {predicted} = 1) AS false_positive,
        count(*) FILTER ({actual} = 1 AND {predicted} = 0) AS false_negative,
        count(*) FILTER ({actual} = 1 AND {predicted} = 1) AS true_positive"""


ACCURACY = "(true_positive + true_negative) / count(*) AS accuracy"
PRECISION_RECALL = """
    coalesce(true_positive / nullif(true_positive + false_positive, 0), 0) AS "precision",
    coalesce(true_positive / nullif(true_positive + false_negative, 0), 0) AS recall"""
F1 = "coalesce(2 * true_positive / nullif(2 * true_positive + false_positive + false_negative, 0), 0) AS f1"

_FIELD_EXPRS = {name: f"fields[{index}]" for index, name in enumerate(IMPRESSIONS, 1)}
_CODE_FIELDS = ", ".join(_FIELD_EXPRS[name] for name in CODE_COLUMNS)

LINES = f"""(
    SELECT *, string_split(raw_line, ',') AS fields, CASE
        WHEN starts_with(raw_line, 'id,') OR regexp_full_match(raw_line, ' *') THEN 'skipped'
        WHEN len(fields) != 24 THEN 'bad_width'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,20}}') THEN 'bad_id'
        WHEN fields[2] NOT IN ('0', '1') THEN 'bad_click'
        WHEN NOT list_bool_and([regexp_full_match(code, '(-?[0-9]{{1,9}})?') FOR code IN [{_CODE_FIELDS}]])
            THEN 'bad_code'
        ELSE 'accepted' END AS status
    FROM log_lines)"""

TEXT_FIELDS = ", ".join(
    f"nullif({field}, '') AS \"{name}\"" for name, field in _FIELD_EXPRS.items()
)
_TYPED_FIELDS = ", ".join(
    f"nullif({_FIELD_EXPRS[name]}, '')::{dtype} AS \"{name}\""
    for name, dtype in IMPRESSIONS.items()
)
RECORDS = f"(SELECT file_name, line_no, received_at, {_TYPED_FIELDS} FROM {LINES} WHERE status = 'accepted')"
LOG_COLUMNS = format_columns('"{c}"', IMPRESSIONS)

_FEATURE_SOURCE_COLUMNS = [
    *(name for name in IMPRESSIONS if name != "click"),
    *(
        "event_day",
        "event_hour",
        "day_of_week",
        "is_weekend",
        "is_business_hour",
        "time_bucket",
    ),
]


def saved_model_inputs_sql(table: str) -> str:
    """Compute the saved model's ``input_value`` per id and ``feature``, with the id's row count as ``copies``."""
    deduplicated = f"(SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)"
    return f"""(
        SELECT id, copies, i.feature,
            coalesce(if(divisor IS NULL, code, try_cast(s.category AS DOUBLE) / divisor), fallback) AS input_value
        FROM {unpivot_sql(deduplicated, _FEATURE_SOURCE_COLUMNS, "id, copies")} s
        JOIN saved_inputs i ON i.source_column = s.column_name
        LEFT JOIN saved_codes c ON c.feature = i.feature AND c.category = s.category)"""


def saved_model_scores_sql(table: str) -> str:
    """Compute the saved model's ``score`` per id with a layer-by-layer forward pass."""
    return f"""(
        WITH RECURSIVE signals(id, layer, unit, signal) AS (
            SELECT id, 0, feature, input_value FROM {saved_model_inputs_sql(table)}
            UNION ALL
            SELECT s.id, u.layer, u.unit, any_value(u.bias)
                + coalesce(sum(w.weight * if(s.layer = 0, s.signal, greatest(s.signal, 0))), 0)
            FROM signals s
            JOIN (
                SELECT layer, unit, sum(if(origin = 'bias', weight, 0)) AS bias FROM saved_weights GROUP BY ALL
            ) u ON u.layer = s.layer + 1
            LEFT JOIN saved_weights w ON w.unit = u.unit AND w.origin = s.unit
            GROUP BY s.id, u.layer, u.unit)
        SELECT id, 1 / (1 + exp(-signal)) AS score, (score > 0.5)::INT AS prediction
        FROM signals WHERE unit = 'out')"""


def smoothed_rate_sql(row_count: str, positives: str, prior: str) -> str:
    """Compute a category's smoothed target encoding, falling back to the prior for unseen categories."""
    rate = f"({positives} / {row_count})"
    scaled_prior_variance = f"({row_count} * {prior} * (1 - {prior}))"
    weight = f"({scaled_prior_variance} / nullif({scaled_prior_variance} + {rate} * (1 - {rate}), 0))"
    return f"coalesce({weight} * {rate} + (1 - {weight}) * {prior}, {prior})"
