import math
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickwise.functions.calendar import TIME_COLUMNS, add_time_features
from clickwise.functions.formatting import format_fixed_decimals, format_plain_decimal
from clickwise.functions.metrics import METRIC_EXPRS
from clickwise.functions.sql import with_column_exprs, literal, quoted
from clickwise.sources.tables import create_small_df


def collect_time_features(spark, hour_codes, dtype="string"):
    df = create_small_df(spark, [(code,) for code in hour_codes], f"hour {dtype}")
    return {row.hour: row for row in add_time_features(df, TIME_COLUMNS).collect()}


def test_extracts_calendar_features(spark):
    row = collect_time_features(spark, ["14102100"])["14102100"]
    assert (
        row.event_day,
        row.event_hour,
        row.day_of_week,
        row.day_of_week_sunday1,
    ) == (21, 0, 1, 3)
    assert (row.time_bucket, row.franja_horaria) == ("madrugada", "Madrugada (00-05h)")


def test_time_bucket_and_business_hour_boundaries(spark):
    rows = collect_time_features(
        spark, [f"141025{hour:02}" for hour in range(24)]
    ).values()
    sorted_rows = sorted(rows, key=lambda row: row.event_hour)
    assert [row.time_bucket for row in sorted_rows] == [
        *["madrugada"] * 6,
        *["manana"] * 6,
        *["tarde"] * 6,
        *["noche"] * 6,
    ]
    assert [row.event_hour for row in sorted_rows if row.is_business_hour] == list(
        range(8, 19)
    )
    assert all(row.is_weekend for row in sorted_rows)


def test_hour_in_dst_gap_is_preserved(spark):
    assert collect_time_features(spark, ["23032602"])[
        "23032602"
    ].event_timestamp == datetime(2023, 3, 26, 2)


def test_integer_hour_codes_are_zero_padded(spark):
    assert collect_time_features(spark, [9010100], "int")[
        9010100
    ].event_timestamp == datetime(2009, 1, 1)


def test_timestamp_parsing_matches_python_datetime(spark):
    def to_datetime_or_none(year, month, day, hour):
        try:
            return datetime(2000 + year, month, day, hour)
        except ValueError:
            return None

    cases = [
        *product(range(100), range(14), range(33), [5]),
        *product([23], [3], [4], range(100)),
    ]
    expected = {
        "".join(f"{part:02}" for part in parts): to_datetime_or_none(*parts)
        for parts in cases
    }
    assert {
        code: row.event_timestamp
        for code, row in collect_time_features(spark, expected).items()
    } == expected


def test_invalid_hour_codes_produce_nulls_and_zero_flags(spark):
    hour_codes = [
        "14139900",
        "14102124",
        "14022900",
        "141021001",
        "1410210\n",
        "+4102100",
        "1410210０",
        "",
        None,
    ]
    for row in collect_time_features(spark, hour_codes).values():
        assert (
            row.event_timestamp,
            row.event_day,
            row.time_bucket,
            row.franja_horaria,
        ) == (None,) * 4
        assert (row.is_weekend, row.is_business_hour) == (0, 0)


@settings(max_examples=15, deadline=None, database=None)
@given(
    values=st.lists(
        st.text() | st.floats(allow_nan=False) | st.integers(-(2**63), 2**63 - 1),
        max_size=20,
    )
)
def test_sql_literals_round_trip(spark, values):
    values = [*values, "${java.home}", "a\\'b", None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quoted_identifiers_support_special_characters(spark):
    assert (
        with_column_exprs(spark.range(1), {"a.b `c`": "7"})
        .selectExpr(f"{quoted('a.b `c`')} + 1")
        .first()[0]
        == 8
    )


@pytest.mark.parametrize("decimals", [1, 4])
def test_fixed_decimals_match_python_float_formatting(spark, decimals):
    values = [half_steps / (2 * 10**decimals) for half_steps in range(-30, 3000)] + [
        1250.45,
        0.03125,
        math.pi * 1e9,
    ]
    df = create_small_df(spark, [(value,) for value in values], "x double")
    formatted_df = df.selectExpr("x", format_fixed_decimals("x", decimals))
    assert [
        (value, text)
        for value, text in formatted_df.collect()
        if text != f"{value:.{decimals}f}"
    ] == []


def test_plain_decimal_has_no_exponent(spark):
    formatted = (
        spark.range(1)
        .selectExpr(
            *(format_plain_decimal(literal(value)) for value in (1e-7, 0.1, 2.0, 1e7))
        )
        .first()
    )
    assert list(formatted) == ["0.0000001", "0.1", "2", "10000000"]


def test_computes_metrics_from_confusion_matrix(spark):
    schema = "true_negative long, false_positive long, false_negative long, true_positive long"
    counts_df = create_small_df(
        spark, [(164945, 1094, 32397, 1563), (5, 0, 0, 0)], schema
    )
    typical_row, all_negative_row = with_column_exprs(counts_df, METRIC_EXPRS).collect()
    assert [round(typical_row[name], 4) for name in METRIC_EXPRS] == [
        0.8325,
        0.5883,
        0.046,
        0.0854,
    ]
    assert [all_negative_row[name] for name in METRIC_EXPRS] == [1, 0, 0, 0]
