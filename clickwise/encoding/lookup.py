"""Category lookup tables of any size, with skew-aware joins."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from clickwise.execution import checkpoint_frame, get_parallelism, get_conf_bytes
from clickwise.functions.sql import (
    aggregate,
    as_text,
    with_column_exprs,
    literals,
    names,
    quoted,
)
from clickwise.operators.counts import filter_value_counts
from clickwise.operators.sketches import find_heavy_hitters

# Broadcast overhead per entry on top of the category string: key, numeric values and hash table slot.
ENTRY_OVERHEAD_BYTES = 96

# Maximum size of a lookup that may be collected to the driver and serialized with tasks.
MAX_FETCHED_BYTES = 8 * 2**20

# In a shuffle join, categories above this fraction of rows are salted across all tasks.
HOT_KEY_FRACTION = 0.002


@dataclass
class CategoryLookup:
    """A lookup table keyed by ``column_name`` and ``category``, with its estimated size in bytes per column."""

    table: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def build(
        cls, lookup_df: DataFrame, agg_exprs: Mapping[str, str]
    ) -> tuple["CategoryLookup", dict[str, Row]]:
        """Checkpoint ``lookup_df``, then compute its size and ``agg_exprs`` for each column."""
        lookup_df = checkpoint_frame(lookup_df)
        size_expr = (
            f"sum(coalesce(octet_length(category), 0) + {ENTRY_OVERHEAD_BYTES}L)"
        )
        stats = aggregate(
            lookup_df, ["column_name"], {"bytes": size_expr, **agg_exprs}
        ).collect()
        return cls(lookup_df, {row.column_name: row.bytes for row in stats}), {
            row[0]: row for row in stats
        }

    def fetch(self, value_expr: str) -> dict[str, dict[str | None, Any]] | None:
        """Collect ``value_expr`` by column and category, or return None if the table is too large to collect."""
        if sum(self.sizes.values()) > MAX_FETCHED_BYTES:
            return None
        values_by_column: dict[str, dict[str | None, Any]] = {
            name: {} for name in self.sizes
        }
        for name, category, value in self.table.selectExpr(
            "column_name", "category", value_expr
        ).collect():
            values_by_column[name][category] = value
        return values_by_column

    def attach(
        self, df: DataFrame, value_expr: str, output_cols: Mapping[str, str]
    ) -> DataFrame:
        """For each column in ``output_cols``, add ``value_expr`` for the row's category, or null if unmatched.

        Columns share a single broadcast, smallest first, up to the session's broadcast threshold.
        The remaining columns use a shuffle join with their hot keys salted. The joins are
        null-safe.
        """
        columns = list(output_cols)
        join_keys = {
            name: f"concat_ws(':', '{idx}', {as_text(name)})"
            for idx, name in enumerate(columns, 1)
        }
        lookup_key = f"concat_ws(':', STRING(array_position(array({literals(columns)}), column_name)), category)"

        def select_entries(column_names: Sequence[str]) -> DataFrame:
            return filter_value_counts(self.table, column_names).selectExpr(
                f"{lookup_key} AS _key", f"{value_expr} AS _entry"
            )

        broadcast_cols = self._fitting_broadcast(df.sparkSession, columns)
        shuffle_keys = {
            name: join_keys[name] for name in columns if name not in broadcast_cols
        }
        joined_df = df.drop(*output_cols.values())
        hot_keys_by_column = (
            self._once_hot_keys(lookup_key, shuffle_keys)
            if df.isStreaming
            else _find_hot_keys(df, shuffle_keys)
        )
        for name, hot_keys in hot_keys_by_column.items():
            joined_df = _salted_join(
                joined_df, select_entries([name]), join_keys[name], hot_keys
            ).withColumnRenamed("_entry", output_cols[name])
        broadcast_df = (
            broadcast(select_entries(broadcast_cols)) if broadcast_cols else None
        )
        for idx, name in enumerate(broadcast_cols):
            lookup_df = broadcast_df.toDF(f"_key{idx}", output_cols[name])
            joined_df = joined_df.join(
                lookup_df, expr(f"{join_keys[name]} = _key{idx}"), "left"
            )
        return joined_df.drop(*(f"_key{idx}" for idx in range(len(broadcast_cols))))

    def _once_hot_keys(
        self, key_expr: str, columns: Iterable[str]
    ) -> dict[str, list[str]]:
        """Estimate hot keys from the lookup's row counts, if any, since a stream cannot be profiled up front."""
        hot_keys: dict[str, list[str]] = {name: [] for name in columns}
        for name in hot_keys if "row_count" in self.table.columns else ():
            counts_df = filter_value_counts(self.table, [name])
            threshold = counts_df.selectExpr(
                f"{HOT_KEY_FRACTION} * sum(row_count)"
            ).scalar()
            hot_keys[name] = [
                value
                for (value,) in counts_df.filter(col("row_count") > threshold)
                .selectExpr(key_expr)
                .collect()
            ]
        return hot_keys

    def _fitting_broadcast(
        self, spark: SparkSession, columns: Sequence[str]
    ) -> list[str]:
        remaining_bytes = get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
        broadcast_cols = []
        for name in sorted(columns, key=lambda name: self.sizes.get(name, 0)):
            remaining_bytes -= self.sizes.get(name, 0)
            if remaining_bytes >= 0:
                broadcast_cols.append(name)
        return broadcast_cols


def _find_hot_keys(df: DataFrame, key_exprs: Mapping[str, str]) -> dict[str, list[str]]:
    """Return the hot keys in ``df`` for each join key expression, at most 1,000 per expression."""
    hot_keys: dict[str, list[str]] = {name: [] for name in key_exprs}
    if key_exprs:
        keys_df = df.selectExpr(
            *(f"{key_expr} AS {quoted(name)}" for name, key_expr in key_exprs.items())
        )
        for name, value, _ in find_heavy_hitters(
            keys_df, list(key_exprs), HOT_KEY_FRACTION, HOT_KEY_FRACTION / 2
        ).collect():
            hot_keys[name].append(value)
    return hot_keys


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key_expr: str, hot_keys: Sequence[str]
) -> DataFrame:
    num_salts = 4 * get_parallelism(df.sparkSession)
    is_hot = f"_key IN ({literals(hot_keys)})" if hot_keys else "FALSE"
    # The partition ID also spreads exact duplicates and, unlike a random salt, is stable across task retries.
    salt_expr = (
        f"pmod(hash({names(df.columns[:1])}, spark_partition_id()), {num_salts})"
    )
    salted_df = with_column_exprs(
        with_column_exprs(df, {"_key": key_expr}),
        {"_salt": f"IF({is_hot}, {salt_expr}, 0)"},
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted_df.join(replicated_df, ["_key", "_salt"], "left").drop(
        "_key", "_salt"
    )
