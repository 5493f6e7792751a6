"""Small tables of edge-case rows. All values, including the malformed log lines, are synthetic test data."""

import math
import random
from datetime import datetime, timedelta
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickwise.schema import CODE_COLUMNS, IMPRESSIONS, TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

HEADER = ",".join(IMPRESSIONS)

EDGE_CASE_STRINGS = [
    "",
    " ",
    "OTHER",
    "null",
    "AB",
    "ab",
    "ab ",
    'a,"b"',
    "it's",
    "a\\b",
    "${x}",
    "señal",
    "señal",
    "📱",
    "～",
]
EDGE_CASE_HOURS = [
    None,
    "",
    "0",
    "10100",
    "23022900",
    "24022923",
    "23032424",
    "230324001",
    " 2303240",
    "2303240\n",
    "2303241０",
]
MODEL_NAMES = ["wide", "Wide", "otoño v.2/a=b", "no scores", "one class", "unjudged"]


def make_impression(impression_id: int, **overrides) -> dict:
    """Build an impression row from default values and ``overrides``."""
    row = {
        column: "a" if dtype == "string" else 1 for column, dtype in IMPRESSIONS.items()
    }
    return row | {"id": str(impression_id), "click": 0, "hour": "23032410"} | overrides


def line(row: dict) -> str:
    return ",".join(
        "" if row[column] is None else str(row[column]) for column in IMPRESSIONS
    )


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in TABLES[table_name].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each standard table as a directory of three Parquet files; those missing from ``tables`` are empty."""
    for name, part in product(TABLES, range(3)):
        write_table(
            data_dir / f"{name}.parquet" / f"{part}.parquet",
            name,
            tables.get(name, [])[part::3],
        )
    return str(data_dir)


def _with_skewed_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows, then add skew by repeating the first row until it is a third of the table."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    rows += [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_log_row(rng: random.Random, impression_id: int) -> dict:
    row = make_impression(
        impression_id, click=rng.choices([0, 1, None, 2], [70, 25, 4, 1])[0]
    )
    for column, dtype in list(IMPRESSIONS.items())[3:]:
        cardinality = (
            400 if column in ("site_id", "device_ip", "device_model", "c14") else 12
        )
        value = int(cardinality * rng.random() ** 3)
        row[column] = f"{value:08x}" if dtype == "string" else value - 1
        if rng.random() < 0.04:
            row[column] = (
                rng.choice(EDGE_CASE_STRINGS)
                if dtype == "string"
                else rng.choice([-(2**31), 2**31 - 1, 0, 0, 0])
            )
        if rng.random() < 0.015:
            row[column] = None
    row["hour"] = (
        rng.choice(EDGE_CASE_HOURS)
        if rng.random() < 0.05
        else f"2303{rng.randint(24, 28)}{rng.randrange(24):02}"
    )
    if rng.random() < 0.03:
        row["site_id"] = "OTHER"
    return row | {"device_type": 4, "app_domain": None}


def _make_log_lines(rng: random.Random, rows: list[dict]) -> list[dict]:
    valid_line = line(make_impression(7))
    edge_case_lines = [
        *(
            "",
            "   ",
            "\t",
            "# note",
            HEADER,
            "id,",
            "id",
            ",",
            "," * 23,
            valid_line[:20],
            valid_line + ",x",
            valid_line + valid_line,
        ),
        *(
            line(make_impression(7, id=value))
            for value in ("", "1" * 21, "7 ", "７", "-7")
        ),
        *(line(make_impression(7, click=value)) for value in (None, 2, "01", " 1")),
        *(
            line(make_impression(7, c21=value))
            for value in ("-", "1.0", "+1", "1" * 10, " 1", "007", "-0")
        ),
        line(make_impression(7, id="007", site_id='"a')),
    ]
    log_lines = []
    for file_index, file_name in enumerate(
        ["b.csv", "a.csv.gz", "B.csv", "10", "9", "late+%20 name.csv"]
    ):
        records = [
            row | {"click": rng.choice([0, 0, 1])}
            for row in rng.choices(rows[:150], k=60)
        ]
        raw_lines = (
            [HEADER, *map(line, records), *[valid_line] * 40, *edge_case_lines]
            if file_index < 5
            else [HEADER]
        )
        received_at = datetime(2023, 3, 26, 2, 30) - timedelta(hours=file_index // 2)
        log_lines += [
            {
                "file_name": file_name,
                "line_no": 1 + 3000 * line_index,
                "received_at": received_at,
                "raw_line": raw_line,
            }
            for line_index, raw_line in enumerate(raw_lines)
        ]
    return rng.sample(log_lines, len(log_lines))


def _make_predictions(rng: random.Random, ids: list[str]) -> list[dict]:
    edge_case_scores = [
        None,
        math.nan,
        0.0,
        -0.0,
        1.0,
        0.07,
        0.29,
        0.3,
        0.57,
        -0.5,
        1.5,
        math.inf,
        -math.inf,
    ]
    score_generators = {
        "wide": lambda: (
            rng.choice(edge_case_scores) if rng.random() < 0.2 else rng.random()
        ),
        "Wide": lambda: 0.5 + 1e-13 * rng.randrange(200),
        "no scores": lambda: rng.choice([None, math.nan]),
    }
    labels_by_model = {"one class": [0], "unjudged": [None, 2]}
    return [
        {
            "model_name": model_name,
            "id": impression_id,
            "y_true": rng.choice(
                labels_by_model.get(model_name, [0, 0, 0, 0, 1, 1, None])
            ),
            "y_pred": rng.choices([0, 1, 2], [70, 28, 2])[0],
            "y_score": score_generators.get(
                model_name, lambda: round(rng.random(), 1)
            )(),
        }
        for model_name in MODEL_NAMES
        for impression_id in rng.sample([*ids[:400], "unknown"], 250)
    ]


def _random_metric(rng: random.Random, *common_values: float) -> float | None:
    return rng.choices(
        [None, math.nan, rng.choice(common_values), rng.random()], [1, 1, 10, 6]
    )[0]


def _make_search_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_metrics_row(table_name: str, *common_values: float) -> dict:
        return {
            column: (
                _random_metric(rng, *common_values)
                if dtype == "double"
                else rng.choice([None, 999, 2**53 + 1])
            )
            for column, dtype in TABLES[table_name].items()
        }

    search_runs = [
        make_metrics_row("search_runs", 0.6, 0.7, 0.8, 123456.789)
        | {
            "run_id": 2**60 + i,
            "search_id": max(0, rng.randint(-8, 16)),
            "true_positive": None,
        }
        | {
            "hidden_width": rng.choice([10, 200]),
            "step_size": rng.choice([1.0, 0.1, 1e-5]),
            "max_iter": 100,
        }
        for i in range(200)
    ]
    cv_scores = [
        dict(
            zip(
                TABLES["cv_scores"],
                (*key, _random_metric(rng, 0.1, 0.2, 0.3)),
                strict=True,
            )
        )
        for key in product(
            range(4),
            ["50", "100", "100,50"],
            [0.0001, 0.001, 0.01],
            [50, 100],
            range(3),
        )
        if rng.random() < 0.9
    ]
    model_metrics = [
        make_metrics_row(
            "model_metrics", 0.00005, 0.03125, 0.71005, 0.25, 0.05, 1250.45
        )
        | {"model_name": model_name}
        for model_name in [*MODEL_NAMES[1:], "filed only", "metric"]
    ]
    return {
        "search_runs": search_runs,
        "cv_scores": cv_scores,
        "model_metrics": model_metrics,
    }


def make_saved_model_tables() -> dict[str, list[dict]]:
    """Build the tables for a saved model with two hidden layers, omitting some weights and biases."""
    rng = random.Random(5)
    categorical_inputs = {
        "rate": ("c14", [str(value) for value in range(-1, 90)]),
        "padded": ("c14", ["01"]),
        "text": ("site_id", EDGE_CASE_STRINGS),
        "night": ("time_bucket", ["noche"]),
        "gone": ("device_type", ["9"]),
        "no codes": ("app_id", []),
        **{f"{column} is 0": (column, ["0"]) for column in CODE_COLUMNS[4:10]},
    }
    scaled_inputs = {
        "day": "event_day",
        "weekend": "is_weekend",
        "hour": "event_hour",
        "type": "device_type",
    }
    inputs = [
        (name, source, None, rng.random())
        for name, (source, _) in categorical_inputs.items()
    ]
    inputs += [
        (name, source, rng.uniform(2, 9), rng.random())
        for name, source in scaled_inputs.items()
    ]
    codes = [
        (name, category, rng.random())
        for name, (_, categories) in categorical_inputs.items()
        for category in categories
    ]
    layers = [
        [*categorical_inputs, *scaled_inputs],
        [f"h{n}" for n in range(7)],
        [f"g{n}" for n in range(4)],
        ["out"],
    ]
    weights = [
        (unit, source_unit, layer, rng.gauss(0, 0.5))
        for layer, (source_units, units) in enumerate(pairwise(layers), 1)
        for unit, source_unit in product(units, [*source_units, "bias"])
        if rng.random() < 0.85
    ]
    tables = {"saved_inputs": inputs, "saved_codes": codes, "saved_weights": weights}
    return {
        name: [dict(zip(TABLES[name], row, strict=True)) for row in rows]
        for name, rows in tables.items()
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    impressions = [
        make_impression(0, click=1, device_type=4, app_domain=None),
        *(_make_log_row(rng, n) for n in range(1, 1500)),
    ]
    predictions = _make_predictions(rng, [row["id"] for row in impressions])
    explanations = [
        {"model_name": row["model_name"], "id": row["id"], "feature": feature}
        | {
            "weight": rng.choice(
                [
                    None,
                    math.nan,
                    0.0,
                    -0.0,
                    math.inf,
                    0.1,
                    -0.1,
                    rng.random(),
                    rng.random(),
                ]
            )
        }
        for row in predictions[::9]
        for feature in EDGE_CASE_STRINGS
    ]
    return {
        "impressions": _with_skewed_duplicates(rng, impressions),
        "ad_requests": _with_skewed_duplicates(
            rng, [_make_log_row(rng, request_id) for request_id in range(5000, 5300)]
        ),
        "log_lines": _make_log_lines(
            rng, [row for row in impressions if "\n" not in (row["hour"] or "")]
        ),
        "stored_predictions": _with_skewed_duplicates(rng, predictions),
        "stored_explanations": _with_skewed_duplicates(rng, explanations),
        **_make_search_tables(rng),
        **make_saved_model_tables(),
    }
