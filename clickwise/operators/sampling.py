"""Sampling, train/test splits and cross-validation folds.

Results depend only on the row keys and the seed, so they are deterministic regardless of input order or
partitioning. Rows sharing a key are treated as duplicates: they count once and always land in the same
split. The stratified variants use only rows whose label is 0 or 1.
"""

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clickwise.errors import InputError
from clickwise.execution import get_parallelism
from clickwise.functions.hashing import (
    SAMPLE_HASH_BITS,
    sample_hash_threshold,
    random_draw,
)
from clickwise.functions.sql import aggregate, with_column_exprs, over, quoted
from clickwise.operators.columns import filter_labelled
from clickwise.operators.ordering import BANDS_PER_TASK
from clickwise.operators.random_order import RandomOrder
from clickwise.schema import ROLES, SEED, ColumnRoles
from clickwise.sources.tables import create_small_df

MAX_RANK_BANDS = 500_000


def _ceil_fraction(total: int, fraction: float) -> int:
    """Return ``ceil(total * fraction)``, avoiding floating-point rounding error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie between 0 and 1, not {fraction}")
    return math.ceil(total * Fraction(fraction).limit_denominator(10**9))


def allocate_class_quotas(
    class_counts: Counter[int], size: int, represent_all: bool = False
) -> dict[int, int]:
    """Allocate ``size`` samples to classes 0 and 1 in proportion to ``class_counts``.

    With ``represent_all``, each non-empty class gets at least one sample, provided ``size`` is at least 2.
    """
    size = min(size, class_counts.total())
    positives = (
        round(Fraction(size * class_counts[1], class_counts.total())) if size else 0
    )
    if represent_all and size >= 2 and class_counts[0] and class_counts[1]:
        positives = min(max(positives, 1), size - 1)
    return {0: size - positives, 1: positives}


def allocate_fold_sizes(class_counts: Counter[int], folds: int) -> dict[int, list[int]]:
    """Allocate per-class fold sizes round-robin, starting each class where the previous one ended."""
    fold_sizes, offset = {}, 0
    for label, count in class_counts.items():
        fold_sizes[label] = [
            count // folds + ((fold - offset) % folds < count % folds)
            for fold in range(folds)
        ]
        offset += count
    return fold_sizes


def mark_stratified_sample(
    df: DataFrame,
    output_col: str,
    size: int | None = None,
    fraction: float | None = None,
    roles: ColumnRoles = ROLES,
    seed: int = SEED,
    distinct_keys: bool = False,
) -> DataFrame:
    """Add a boolean ``output_col`` that is true for exactly ``size`` keys, or ``fraction`` of them rounded up."""
    if (size is None) == (fraction is None) or (size is not None and size < 0):
        raise ValueError("Give either a fraction or a size that is not negative")
    order = RandomOrder(
        df, roles.key, roles.label, seed, "stratified sample", distinct_keys
    )
    if not order.sizes:
        raise InputError(f"Cannot sample: no row has {roles.label} 0 or 1")
    if size is None:
        size = _ceil_fraction(order.sizes.total(), fraction)
    quotas = allocate_class_quotas(order.sizes, size, represent_all=True)
    split_df = order.cut(
        {label: [quota] for label, quota in quotas.items()}, output_col
    )
    return with_column_exprs(split_df, {output_col: f"{quoted(output_col)} = 0"})


def stratified_sample(
    df: DataFrame,
    size: int | None = None,
    fraction: float | None = None,
    columns: Sequence[str] | None = None,
    roles: ColumnRoles = ROLES,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``size`` distinct rows, or ``fraction`` of them rounded up, preserving class proportions.

    If ``size`` exceeds the input size, all rows are returned. ``columns`` selects the output columns; the
    label is always included. Only the sampled rows are shuffled.
    """
    output_cols = (
        df.columns if columns is None else list(dict.fromkeys([*columns, roles.label]))
    )
    sampled_df = mark_stratified_sample(
        df, "_drawn", size, fraction, roles, seed
    ).filter("_drawn")
    return (
        sampled_df.select(*map(quoted, dict.fromkeys([roles.key, *output_cols])))
        .distinct()
        .select(*map(quoted, output_cols))
    )


def approx_stratified_sample(
    df: DataFrame, fraction: float, roles: ColumnRoles = ROLES, seed: int = SEED
) -> DataFrame:
    """Sample each distinct row with probability ``fraction``, keeping at least one row per non-empty class."""
    hashed_df = with_column_exprs(
        filter_labelled(df, roles.label),
        {"_draw": random_draw(roles.key, seed, "quick sample")},
    )
    min_hash_rows = aggregate(
        hashed_df, [roles.label], {"draw": "min(_draw)"}
    ).collect()
    predicates = [
        f"_draw < {sample_hash_threshold(fraction)}",
        *(f"_draw = {row.draw}" for row in min_hash_rows),
    ]
    return hashed_df.filter(" OR ".join(predicates)).drop("_draw").distinct()


def uniform_sample(
    df: DataFrame, size: int, key: str = ROLES.key, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` distinct rows uniformly at random, or all rows if the input is smaller.

    Selects the keys with the lowest hashes. Only a narrow hash range is examined, and it is widened if
    duplicates leave too few distinct keys in it.
    """
    salt = "uniform sample"
    fraction = (2 * size + 100) / max(df.count(), 1)
    while True:
        candidates_df = df.filter(
            f"{random_draw(key, seed, salt)} < {sample_hash_threshold(min(fraction, 1))}"
        )
        order = RandomOrder(candidates_df, key, None, seed, salt)
        if order.sizes.total() >= size or fraction >= 1:
            return (
                order.cut({0: [size]}, "_part")
                .filter("_part = 0")
                .drop("_part")
                .distinct()
            )
        fraction *= 8


def random_split(
    df: DataFrame,
    test_fraction: float = 0.2,
    key: str = ROLES.key,
    seed: int = SEED,
    output_col: str = "split",
) -> DataFrame:
    """Add ``output_col``, assigning each key to 'test' with probability ``test_fraction``, otherwise to 'train'."""
    is_test = f"{random_draw(key, seed, 'random ' + output_col)} < {sample_hash_threshold(test_fraction)}"
    return with_column_exprs(df, {output_col: f"IF({is_test}, 'test', 'train')"})


def stratified_split(
    df: DataFrame,
    test_fraction: float = 0.2,
    roles: ColumnRoles = ROLES,
    seed: int = SEED,
    distinct_keys: bool = False,
) -> DataFrame:
    """Add a stratified ``split``: 'test' for exactly ``test_fraction`` of the keys, rounded up, else 'train'."""
    order = RandomOrder(
        df, roles.key, roles.label, seed, "stratified split", distinct_keys
    )
    quotas = allocate_class_quotas(
        order.sizes, _ceil_fraction(order.sizes.total(), test_fraction)
    )
    split_df = order.cut({label: [quota] for label, quota in quotas.items()}, "split")
    return with_column_exprs(split_df, {"split": "IF(split = 0, 'test', 'train')"})


def three_way_split(
    df: DataFrame,
    fraction: float = 0.2,
    roles: ColumnRoles = ROLES,
    seed: int = SEED,
    distinct_keys: bool = False,
) -> DataFrame:
    """Add a stratified ``split``: 'test' and 'validation' for ``fraction`` of the keys each, rounded up, or 'train'."""
    order = RandomOrder(
        df, roles.key, roles.label, seed, "stratified split", distinct_keys
    )
    size = _ceil_fraction(order.sizes.total(), fraction)
    test_quotas = allocate_class_quotas(order.sizes, size)
    remaining = order.sizes - Counter(test_quotas)
    validation_quotas = (
        test_quotas
        if Counter(test_quotas) <= remaining
        else allocate_class_quotas(remaining, size)
    )
    split_df = order.cut(
        {
            label: [test_quotas[label], validation_quotas[label]]
            for label in test_quotas
        },
        "split",
    )
    return with_column_exprs(
        split_df, {"split": "array('test', 'validation', 'train')[split]"}
    )


def assign_random_ranks(
    df: DataFrame, key: str, seed: int, salt: str, output_col: str
) -> DataFrame:
    """Assign zero-based ranks in uniformly random order. Keys must be unique.

    Rows are ordered by key hash. The leading hash bits define equal-width bands, whose row counts are
    collected to the driver.
    """
    shift = (
        SAMPLE_HASH_BITS
        - min(
            BANDS_PER_TASK * get_parallelism(df.sparkSession), MAX_RANK_BANDS
        ).bit_length()
    )
    hash_expr = random_draw(key, seed, salt)
    banded_df = with_column_exprs(
        df, {"_draw": hash_expr, "_band": f"shiftright({hash_expr}, {shift})"}
    )
    band_sizes = dict(
        sorted(aggregate(banded_df, ["_band"], {"size": "count(*)"}).collect())
    )
    band_offsets = zip(
        band_sizes, accumulate(band_sizes.values(), initial=0), strict=False
    )
    offsets_df = create_small_df(
        df.sparkSession, band_offsets, "_band bigint, _start bigint"
    )
    rank_expr = f"_start + row_number() {over(['_band'], f'_draw, {quoted(key)}')} - 1"
    return with_column_exprs(
        banded_df.join(broadcast(offsets_df), "_band"), {output_col: rank_expr}
    ).drop("_band", "_draw", "_start")


def assign_stratified_folds(
    df: DataFrame,
    folds: int = 3,
    roles: ColumnRoles = ROLES,
    seed: int = SEED,
    distinct_keys: bool = False,
    output_col: str = "fold",
) -> DataFrame:
    """Add a zero-based fold index. Fold sizes differ by at most one, both per class and overall.

    Different ``output_col`` names produce independent fold assignments.
    """
    if folds < 2:
        raise ValueError(f"There must be at least two folds, not {folds}")
    order = RandomOrder(
        df, roles.key, roles.label, seed, f"stratified {output_col}", distinct_keys
    )
    return order.cut(allocate_fold_sizes(order.sizes, folds), output_col)


def compute_class_balance(
    df: DataFrame, by: Sequence[str] = ("split",), label: str = ROLES.label
) -> DataFrame:
    """Compute the row count, positive rate and negative-to-positive ratio of each split."""
    count_exprs = {
        "positives": f"count_if({quoted(label)} = 1)",
        "negatives": f"count_if({quoted(label)} = 0)",
    }
    return _add_balance_ratios(
        aggregate(df, by, {"row_count": "count(*)", **count_exprs})
    )


def _add_balance_ratios(counts_df: DataFrame) -> DataFrame:
    ratio_exprs = {
        "positive_rate": "try_divide(positives, positives + negatives)",
        "imbalance_ratio": "try_divide(negatives, positives)",
    }
    return with_column_exprs(counts_df, ratio_exprs)


def compute_holdout_balance(
    impressions_df: DataFrame, predictions_df: DataFrame, roles: ColumnRoles = ROLES
) -> DataFrame:
    """Compute, per model, the class balance of the impressions it scored ('test') and of the remainder ('rest').

    The 'rest' counts are the overall counts minus the test counts, which avoids replicating impressions per model.
    """
    labels_df = aggregate(
        filter_labelled(impressions_df, roles.label),
        [roles.key],
        {"_class": f"max({quoted(roles.label)})"},
    )
    test_keys_df = predictions_df.select("model_name", quoted(roles.key)).distinct()
    test_df = test_keys_df.join(labels_df.hint("merge"), roles.key, "left")
    counts_expr = (
        "struct(count_if(_class = 1) AS positives, count_if(_class = 0) AS negatives)"
    )
    test_counts_df = aggregate(test_df, ["model_name"], {"test": counts_expr})
    split_counts_df = test_counts_df.withColumn(
        "log", labels_df.selectExpr(counts_expr).scalar()
    ).selectExpr(
        "model_name",
        """stack(2,
            'test', test.positives, test.negatives,
            'rest', log.positives - test.positives, log.negatives - test.negatives
        ) AS (split, positives, negatives)""",
    )
    return _add_balance_ratios(
        split_counts_df.selectExpr(
            "model_name",
            "split",
            "positives + negatives AS row_count",
            "positives",
            "negatives",
        )
    )
