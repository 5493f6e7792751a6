"""Table schemas for a click study and column roles for the impression log."""

from collections.abc import Mapping
from dataclasses import dataclass

# Maps column names to Spark SQL types, in column order.
TableSchema = Mapping[str, str]

IMPRESSIONS: TableSchema = {
    "id": "string",
    "click": "tinyint",
    "hour": "string",
    "c1": "int",
    "banner_pos": "int",
    "site_id": "string",
    "site_domain": "string",
    "site_category": "string",
    "app_id": "string",
    "app_domain": "string",
    "app_category": "string",
    "device_id": "string",
    "device_ip": "string",
    "device_model": "string",
    "device_type": "int",
    "device_conn_type": "int",
    **{f"c{number}": "int" for number in range(14, 22)},
}
REQUESTS: TableSchema = {
    name: dtype for name, dtype in IMPRESSIONS.items() if name != "click"
}
CODE_COLUMNS = tuple(name for name, dtype in IMPRESSIONS.items() if dtype == "int")
TEXT_COLUMNS = tuple(name for name, dtype in IMPRESSIONS.items() if dtype == "string")

QUALITY_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
CONFUSION_COUNTS = (
    "true_negative",
    "false_positive",
    "false_negative",
    "true_positive",
)
TIMINGS = ("training_seconds", "prediction_seconds")

TABLES: Mapping[str, TableSchema] = {
    "impressions": IMPRESSIONS,
    "ad_requests": REQUESTS,
    "log_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "received_at": "timestamp_ntz",
        "raw_line": "string",
    },
    "stored_predictions": {
        "model_name": "string",
        "id": "string",
        "y_true": "int",
        "y_pred": "int",
        "y_score": "double",
    },
    "stored_explanations": {
        "model_name": "string",
        "id": "string",
        "feature": "string",
        "weight": "double",
    },
    "search_runs": {
        "run_id": "bigint",
        "search_id": "bigint",
        "hidden_width": "int",
        "step_size": "double",
        "max_iter": "int",
        **dict.fromkeys(QUALITY_METRICS, "double"),
        **dict.fromkeys(CONFUSION_COUNTS, "bigint"),
        **dict.fromkeys(TIMINGS, "double"),
    },
    "cv_scores": {
        "search_id": "bigint",
        "hidden_layers": "string",
        "alpha": "double",
        "max_iter": "int",
        "fold": "int",
        "test_score": "double",
    },
    "model_metrics": {
        "model_name": "string",
        **dict.fromkeys(QUALITY_METRICS + TIMINGS, "double"),
        "dataset_size": "bigint",
    },
    "saved_inputs": {
        "feature": "string",
        "source_column": "string",
        "divisor": "double",
        "fallback": "double",
    },
    "saved_codes": {"feature": "string", "category": "string", "code": "double"},
    "saved_weights": {
        "unit": "string",
        "origin": "string",
        "layer": "int",
        "weight": "double",
    },
}

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")


def is_numeric(dtype: str) -> bool:
    return dtype in INTEGER_TYPES + FLOAT_TYPES or dtype.startswith("decimal")


@dataclass(frozen=True)
class ColumnRoles:
    """The modeling role of each log column.

    There are two feature sets. The *indexed* set indexes the ``indexed`` categories by frequency. The
    *mixed* set replaces the ``target_encoded`` categories with click rates and one-hot encodes the ``one_hot``
    columns. Both append the ``numeric`` columns and exclude the ``identifiers``.
    """

    key: str = "id"
    label: str = "click"
    hour: str = "hour"
    identifiers: tuple[str, ...] = ("id", "device_id", "device_ip")
    target_encoded: tuple[str, ...] = ("c14", "c17", "c19", "c20", "c21")
    one_hot: tuple[str, ...] = (
        "c1",
        "banner_pos",
        "site_category",
        "app_category",
        "device_type",
        "device_conn_type",
        "c15",
        "c16",
        "c18",
        "time_bucket",
    )
    indexed: tuple[str, ...] = (
        "c1",
        "banner_pos",
        "site_id",
        "site_domain",
        "site_category",
        "app_id",
        "app_domain",
        "app_category",
        "device_model",
        "device_type",
        "device_conn_type",
        "c14",
        "c15",
        "c16",
        "c17",
        "c18",
        "c19",
        "c20",
        "c21",
        "time_bucket",
    )
    numeric: tuple[str, ...] = (
        "event_day",
        "event_hour",
        "day_of_week",
        "is_weekend",
        "is_business_hour",
    )


ROLES = ColumnRoles()
SEED = 42
