"""Frequency-based category indexing with no cardinality limit."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from clickwise.encoding.lookup import CategoryLookup
from clickwise.functions.sql import with_column_exprs, quoted
from clickwise.operators.counts import value_counts
from clickwise.operators.ordering import add_row_numbers
from clickwise.stages import FittedStage, Stage


@dataclass(eq=False)
class CategoryIndexer(Stage):
    """Indexes each column's non-null values from 0 by descending frequency, breaking ties by byte order.

    Unlike Spark's ``StringIndexer``, it stores the mapping in a distributed table instead of a single list.
    """

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> "CategoryIndexerModel":
        counts_df = value_counts(df, self.columns).selectExpr(
            "column_name", "category", "-row_count AS rarity"
        )
        lookup, column_stats = CategoryLookup.build(
            counts_df.filter("category IS NOT NULL"), {"n_unique": "count(*)"}
        )
        cardinalities = {
            name: column_stats[name].n_unique if name in column_stats else 0
            for name in self.columns
        }
        index_df = add_row_numbers(
            lookup.table,
            ["column_name"],
            ["rarity", "category"],
            "position",
            sum(cardinalities.values()),
        )
        return CategoryIndexerModel(
            replace(lookup, table=index_df.drop("rarity")), cardinalities
        )


@dataclass(eq=False)
class CategoryIndexerModel(FittedStage):
    """Adds ``<column>_idx``. Null and unseen values map to the last known index plus one."""

    lookup: CategoryLookup
    sizes: Mapping[str, int]

    def _transform(self, df: DataFrame) -> DataFrame:
        output_cols = {name: f"{name}_idx" for name in self.sizes}
        index_type = "INT" if max(self.sizes.values()) < 2**31 else "BIGINT"
        indexed_df = self.lookup.attach(df, f"{index_type}(position)", output_cols)
        return with_column_exprs(
            indexed_df,
            {
                out: f"coalesce({quoted(out)}, {self.sizes[name]})"
                for name, out in output_cols.items()
            },
        )
