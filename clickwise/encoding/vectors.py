"""Build Spark ML feature vectors with named slots, entirely in the JVM."""

import re
from collections.abc import Sequence
from itertools import groupby

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, unwrap_udt

from clickwise.encoding.slots import (
    EncodedSlots,
    OneHotSlots,
    NumericSlot,
    Slots,
    get_feature_names,
)
from clickwise.functions.sql import (
    as_text,
    with_column_exprs,
    literal,
    literals,
    quoted,
    without_codegen,
)
from clickwise.operators.counts import get_column_types
from clickwise.schema import INTEGER_TYPES
from clickwise.sources.tables import create_small_df

FEATURES = "features"

# Up to this many categories are looked up in an array literal; larger sets use a broadcast hash join.
MAX_SEARCHED_CATEGORIES = 128

_PLAIN_INTEGER = re.compile("0|-?[1-9][0-9]{0,18}")


def assemble(
    frame: DataFrame, layout: Sequence[Slots], output: str = FEATURES
) -> DataFrame:
    """Add a feature vector column with slot names in its metadata. Vectors are sparse when that is more compact."""
    layout, part_cols = [slots for slots in layout if slots.names], []
    for is_one_hot, group in groupby(
        layout, lambda slots: isinstance(slots, OneHotSlots)
    ):
        part_layout = list(group)
        part_col = f"_part{len(part_cols)}"
        frame = _add_vector_metadata(
            (_add_one_hot_vector if is_one_hot else _add_numeric_vector)(
                frame, part_layout, part_col
            ),
            part_col,
            part_layout,
        )
        part_cols.append(part_col)
    if len(part_cols) == 1:
        return frame.drop(output).withColumnRenamed(part_cols[0], output)
    assembler = VectorAssembler(
        inputCols=part_cols, outputCol=output, handleInvalid="keep"
    )
    return _add_vector_metadata(
        assembler.transform(frame.drop(output)).drop(*part_cols), output, layout
    )


def category_index_expr(
    frame: DataFrame, column: str, categories: Sequence[str | None]
) -> str:
    """Return SQL for the value's zero-based index in a short category list, or the list's length if not found."""
    category_literals = list(map(literal, categories))
    value_expr = as_text(column)
    if get_column_types(frame, [column])[column] in INTEGER_TYPES:
        category_literals = [
            category if _PLAIN_INTEGER.fullmatch(category or "") else "NULL"
            for category in categories
        ]
        value_expr = quoted(column)
    position_expr = f"array_position(array({', '.join([*category_literals, 'NULL'])}), {value_expr})"
    null_index = categories.index(None) if None in categories else len(categories)
    return (
        f"coalesce(INT(pmod({position_expr} - 1, {len(categories) + 1})), {null_index})"
    )


def _add_vector_metadata(
    frame: DataFrame, vector_col: str, layout: Sequence[Slots]
) -> DataFrame:
    attrs = [
        {"idx": idx, "name": name} for idx, name in enumerate(get_feature_names(layout))
    ]
    return frame.withMetadata(
        vector_col, {"ml_attr": {"attrs": {"numeric": attrs}, "num_attrs": len(attrs)}}
    )


def _add_numeric_vector(
    frame: DataFrame, layout: Sequence[NumericSlot | EncodedSlots], output: str
) -> DataFrame:
    value_exprs, lookup_cols = [], []
    for slots in layout:
        if isinstance(slots, NumericSlot):
            value_exprs.append(f"coalesce(DOUBLE({slots.sql}), DOUBLE('NaN'))")
        elif len(slots.categories) <= MAX_SEARCHED_CATEGORIES and not slots.fold:
            index_expr = category_index_expr(frame, slots.column, slots.categories)
            value_exprs += [
                f"get(array({literals(codes)}), {index_expr})"
                for codes in slots.codes.T
            ]
        else:
            lookup_cols.append(f"_codes{len(lookup_cols)}")
            frame = _join_codes(frame, slots, lookup_cols[-1])
            code_indices = (
                [quoted(slots.fold)] if slots.fold else range(len(slots.names))
            )
            value_exprs += [
                f"coalesce({lookup_cols[-1]}, array({literals(slots.codes[-1])}))[{idx}]"
                for idx in code_indices
            ]
    vector = array_to_vector(expr(without_codegen(f"array({', '.join(value_exprs)})")))
    return frame.withColumn(output, vector).drop(*lookup_cols)


def _join_codes(frame: DataFrame, slots: EncodedSlots, output: str) -> DataFrame:
    # Safe to broadcast: encoders only embed codes in a layout if they are small enough to serialize with tasks.
    rows = zip(slots.categories, slots.codes[:-1], strict=True)
    codes_df = broadcast(
        create_small_df(
            frame.sparkSession, rows, f"_category string, {output} array<double>"
        )
    )
    return frame.join(
        codes_df, expr(f"{as_text(slots.column)} <=> _category"), "left"
    ).drop("_category")


def _add_one_hot_vector(
    frame: DataFrame, layout: Sequence[OneHotSlots], output: str
) -> DataFrame:
    """One-hot encode all columns into a sparse vector in one pass by treating each row's active slots as tokens."""
    token_exprs, vocabulary, offset = [], [], 0
    for slots in layout:
        token_exprs.append(
            f"STRING({offset} + {category_index_expr(frame, slots.column, slots.categories)})"
        )
        vocabulary += map(str, range(offset, offset + len(slots.names)))
        offset += len(slots.categories) + 1
    tokens_df = with_column_exprs(
        frame, {"_bag": without_codegen(f"array({', '.join(token_exprs)})")}
    )
    one_hot_df = (
        CountVectorizerModel.from_vocabulary(vocabulary, "_bag", "_ones")
        .transform(tokens_df)
        .drop("_bag")
    )
    scales = np.concatenate(
        [np.broadcast_to(slots.heights, len(slots.names)) for slots in layout]
    )
    if (scales == 1).all():
        return one_hot_df.withColumnRenamed("_ones", output)
    return (
        ElementwiseProduct(scalingVec=scales, inputCol="_ones", outputCol=output)
        .transform(one_hot_df)
        .drop("_ones")
    )


def get_slot_names(frame: DataFrame, vector_col: str = FEATURES) -> list[str]:
    """Return the slot names from a vector column's metadata, in index order."""
    attr_groups = frame.schema[vector_col].metadata["ml_attr"]["attrs"].values()
    return [
        slot["name"]
        for slot in sorted(
            (slot for group in attr_groups for slot in group), key=lambda s: s["idx"]
        )
    ]


def vector_to_columns(
    frame: DataFrame, keep: Sequence[str], vector_col: str = FEATURES
) -> DataFrame:
    """Select the ``keep`` columns plus one column per vector slot, named after the slot."""
    slot_exprs = [
        f"_values[{idx}] AS {quoted(name)}"
        for idx, name in enumerate(get_slot_names(frame, vector_col))
    ]
    return frame.withColumn("_values", vector_to_array(vector_col)).selectExpr(
        *map(quoted, keep), *slot_exprs
    )


def explode_vector(
    frame: DataFrame, keep: Sequence[str], vector_col: str = FEATURES
) -> DataFrame:
    """Return one row per non-zero vector slot, with the ``keep`` columns, ``slot``, ``feature`` and ``encoded``."""
    unwrapped_df = frame.withColumn("_parts", unwrap_udt(vector_col))
    exploded_df = unwrapped_df.selectExpr(
        *map(quoted, keep),
        "_parts.indices",
        "posexplode(_parts.values) AS (_place, encoded)",
    )
    nonzero_df = with_column_exprs(
        exploded_df.filter("encoded != 0"),
        {"slot": "coalesce(get(indices, _place), _place)"},
    )
    feature_expr = (
        f"array({literals(get_slot_names(frame, vector_col))})[slot] AS feature"
    )
    return nonzero_df.selectExpr(*map(quoted, keep), "slot", feature_expr, "encoded")
