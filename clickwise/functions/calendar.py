"""Time features derived from the log's ``YYMMDDHH`` hour code."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from clickwise.functions.sql import as_text, with_column_exprs, literals, quoted

# Six-hour time buckets, starting at midnight, mapped to their display labels.
DAY_PARTS = {
    "madrugada": "Madrugada (00-05h)",
    "manana": "Mañana (06-11h)",
    "tarde": "Tarde (12-17h)",
    "noche": "Noche (18-23h)",
}

_ANY_YEAR = "[0-9][0-9]"
_LEAP_YEAR = "(?:[02468][048]|[13579][26])"
_UP_TO_28TH = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])"
_29TH_OR_30TH = "(?:0[13-9]|1[0-2])(?:29|30)"
_31ST = "(?:0[13578]|1[02])31"
_VALID_DATE_PATTERN = (
    f"(?:{_ANY_YEAR}(?:{_UP_TO_28TH}|{_29TH_OR_30TH}|{_31ST})|{_LEAP_YEAR}0229)"
)

# Validate with a regex: Spark's lenient date functions throw and catch an exception for every invalid value.
_VALID_HOUR_PATTERN = f"^{_VALID_DATE_PATTERN}(?:[01][0-9]|2[0-3])"

_YEAR_MONTH_DAY = "2000 + _code DIV 1000000, _code DIV 10000 % 100, _code DIV 100 % 100"
_DATE_AND_HOUR = {"_date": f"make_date({_YEAR_MONTH_DAY})", "_hour": "_code % 100"}
_TIME_COLUMN_EXPRS = {
    "event_timestamp": f"make_timestamp_ntz({_YEAR_MONTH_DAY}, _hour, 0, 0)",
    "event_date": "_date",
    "event_day": "dayofmonth(_date)",
    "event_hour": "_hour",
    "day_of_week": "weekday(_date)",
    "day_of_week_sunday1": "dayofweek(_date)",
    "is_weekend": "IF(weekday(_date) >= 5, 1, 0)",
    "is_business_hour": "IF(_hour >= 8 AND _hour <= 18, 1, 0)",
    "time_bucket": f"get(array({literals(DAY_PARTS)}), INT(_hour DIV 6))",
    "franja_horaria": f"get(array({literals(DAY_PARTS.values())}), INT(_hour DIV 6))",
}

TIME_COLUMNS = tuple(_TIME_COLUMN_EXPRS)
TIME_FEATURES = (
    "event_day",
    "event_hour",
    "day_of_week",
    "is_weekend",
    "is_business_hour",
    "time_bucket",
)
LABELLED_TIME_FEATURES = (*TIME_FEATURES, "franja_horaria")


def has_valid_hour(column: str = "hour") -> str:
    """Build a predicate that the code has 1 to 8 digits and, left-padded with zeros, is a valid hour in 20YY."""
    text = as_text(column)
    return f"({text} IS NOT NULL AND octet_length({text}) <= 8 AND lpad({text}, 8, '0') RLIKE '{_VALID_HOUR_PATTERN}')"


def add_time_features(
    df: DataFrame, features: Iterable[str] = TIME_FEATURES, hour_col: str = "hour"
) -> DataFrame:
    """Add the requested time ``features``, ignoring names that are not derived from the hour code.

    ``day_of_week`` starts at Monday = 0 and ``day_of_week_sunday1`` at Sunday = 1. Business hours are 8
    to 18 inclusive on any day. For an invalid hour, both flags are 0 and all other features are null.
    ``event_timestamp`` has no time zone, so it is unaffected by daylight saving time.
    """
    feature_exprs = {
        name: _TIME_COLUMN_EXPRS[name]
        for name in features
        if name in _TIME_COLUMN_EXPRS
    }
    if not feature_exprs:
        return df
    parsed_df = with_column_exprs(
        df,
        {
            "_code": f"IF({has_valid_hour(hour_col)}, TRY_CAST({quoted(hour_col)} AS INT), NULL)"
        },
    )
    return with_column_exprs(
        with_column_exprs(parsed_df, _DATE_AND_HOUR), feature_exprs
    ).drop("_code", *_DATE_AND_HOUR)


def get_source_columns(columns: Iterable[str], hour_col: str = "hour") -> list[str]:
    """Return the log columns required to produce ``columns``. All time features map to ``hour_col``."""
    return list(
        dict.fromkeys(
            hour_col if name in _TIME_COLUMN_EXPRS else name for name in columns
        )
    )
