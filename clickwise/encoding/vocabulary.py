"""Vocabularies of each column's most frequent values, bounded in size regardless of cardinality."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from clickwise.execution import cached, run_concurrently
from clickwise.functions.sql import aggregate, literals
from clickwise.operators.counts import value_counts
from clickwise.operators.ordering import top_n_per_group

# Sort by descending frequency, then byte order. Null sorts last so it never displaces a non-null value.
FREQUENCY_ORDER = "category IS NULL, row_count DESC, category"


@dataclass
class Vocabulary:
    """A column's top values and their row counts. ``distinct`` is its total number of distinct non-null values."""

    counts: dict[str | None, int]
    distinct: int
    rows: int


def leading_values(
    counts: DataFrame, limit: int, order: str
) -> dict[str, dict[str | None, int]]:
    """Return each column's top ``limit`` values by ``order``, with their row counts, from a value counts table."""
    top_rows = top_n_per_group(counts, ["column_name"], order, limit, "place").collect()
    top_values = defaultdict(dict)
    for row in sorted(top_rows, key=lambda row: row.place):
        top_values[row.column_name][row.category] = row.row_count
    return top_values


def fit_vocabularies(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, Vocabulary]:
    """Build a vocabulary of each column's ``limit`` most frequent values in one pass over ``df``."""
    if not columns:
        return {}
    with cached(value_counts(df, columns)) as counts:
        stats_df = aggregate(
            counts,
            ["column_name"],
            {"n_unique": "count(category)", "row_count": "sum(row_count)"},
        )
        actions = [
            partial(leading_values, counts, limit, FREQUENCY_ORDER),
            stats_df.collect,
        ]
        top_values, stats = run_concurrently(df.sparkSession, actions)
    totals = {
        name: (distinct_count, row_count) for name, distinct_count, row_count in stats
    }
    return {
        name: Vocabulary(top_values[name], *totals.get(name, (0, 0)))
        for name in columns
    }


def compute_coverage(
    train_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    vocab_size: int = 100,
) -> DataFrame:
    """Measure how well each column's ``vocab_size`` most frequent training values cover ``new_df``.

    Each new row is classified as null, kept, folded (seen in training but out of vocabulary) or unseen.
    Both inputs are aggregated to value counts first, so their raw rows are never joined.
    """
    train_counts_df = value_counts(train_df, columns)
    vocab_df = top_n_per_group(
        train_counts_df, ["column_name"], FREQUENCY_ORDER, vocab_size, "place"
    )
    column_names_df = train_df.sparkSession.range(1).selectExpr(
        f"explode(array({literals(columns)})) AS column_name"
    )
    part_dfs = [
        train_counts_df.withColumnRenamed("row_count", "known"),
        vocab_df.drop("row_count"),
        value_counts(new_df, columns).withColumnRenamed("row_count", "new"),
    ]
    union_df = column_names_df
    for part_df in part_dfs:
        union_df = union_df.unionByName(part_df, allowMissingColumns=True)
    status_expr = """CASE WHEN category IS NULL THEN 'null' WHEN count(place) > 0 THEN 'kept'
        WHEN sum(known) > 0 THEN 'folded' ELSE 'unseen' END"""
    status_df = aggregate(
        union_df,
        ["column_name", "category"],
        {"fate": status_expr, "new": "coalesce(sum(new), 0)"},
    )
    count_exprs = {
        f"{status}_rows": f"sum(IF(fate = '{status}', new, 0))"
        for status in ("null", "kept", "folded", "unseen")
    }
    agg_exprs = {
        "known_values": "count_if(fate IN ('kept', 'folded'))",
        **count_exprs,
        "unseen_values": "count_if(fate = 'unseen')",
        "kept_share": f"try_divide({count_exprs['kept_rows']}, sum(new))",
    }
    return aggregate(status_df, ["column_name"], agg_exprs)
