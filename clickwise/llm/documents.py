"""Shared helpers for corpus operators: text normalization, word splitting and document identity."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8("text"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER, _UPPER.lower())
    )


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, making Spark evaluate ``value`` once instead of once per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` items. Shorter inputs yield an empty array."""
    return let(
        items,
        lambda bound_items: transform(
            F.slice(bound_items, 1, greatest(size(bound_items) - width + 1, lit(0))),
            lambda _, start: combine(
                *(bound_items[start + offset] for offset in range(width))
            ),
        ),
    )


def identity() -> Column:
    """Build the composite document key from the id and text hash. Unlike ``doc_id``, it is a null-safe join key."""
    return struct(col("doc_id"), xxhash64(sanitized_text()).alias("text_hash"))


def identity_sort_key(doc_key: Column) -> Column:
    """Build a sort key that orders identities by id, nulls last, breaking ties by text hash."""
    return struct(
        doc_key["doc_id"].isNull().alias("unnumbered"), doc_key.alias("identity")
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name = "_working"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, fields: Column) -> DataFrame:
    """Add each struct field to ``docs`` as a top-level column, replacing any column with the same name."""
    temp_col = temp_column_name(docs)
    with_struct = docs.withColumn(temp_col, fields)
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
