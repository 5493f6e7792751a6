"""DuckDB SQL reference implementations of the queries in ``explanation``."""

from clickwise.plans.shared_sql import HAS_VALID_PREDICTION, LOG, saved_model_inputs_sql

_WEIGHTS = "(SELECT DISTINCT * FROM stored_explanations WHERE NOT isnan(weight))"

EXPLAINER_BACKGROUND = f"""
SELECT feature, avg(input_value) AS mean_value,
    if(count(DISTINCT input_value) = 1, 0, stddev_pop(input_value)) AS std_value,
    if(std_value = 0, 1, std_value) AS scale_value
FROM saved_inputs
LEFT JOIN (SELECT *, unnest(range(copies)) FROM {saved_model_inputs_sql(LOG)}) USING (feature)
GROUP BY feature"""

EXPLANATION_TABLE = f"""
SELECT model_name, id, feature, weight,
    row_number() OVER (PARTITION BY model_name, id ORDER BY abs(weight) DESC, feature)::INT AS strength_rank,
    row_number() OVER (PARTITION BY model_name, id ORDER BY weight DESC, feature)::INT AS signed_rank
FROM {_WEIGHTS}"""

SIGNED_CONTRIBUTIONS = f"""
SELECT model_name, id, if(weight > 0, 'click', 'no_click') AS direction,
    row_number() OVER (
        PARTITION BY model_name, id, weight > 0 ORDER BY abs(weight) DESC, feature)::INT AS strength_rank,
    feature, weight
FROM {_WEIGHTS} WHERE weight != 0 QUALIFY strength_rank <= 5"""

ERROR_FEATURE_IMPORTANCE = f"""
SELECT model_name, ['tn', 'fp', 'fn', 'tp'][2 * y_true + y_pred + 1] AS outcome, feature,
    count(*) AS explained_rows, count(*) FILTER (weight > 0) AS towards_click,
    avg(weight) AS mean_weight, avg(abs(weight)) AS mean_abs_weight
FROM {_WEIGHTS} JOIN (SELECT DISTINCT * FROM stored_predictions WHERE {HAS_VALID_PREDICTION}) USING (model_name, id)
WHERE isfinite(weight) GROUP BY model_name, outcome, feature"""
