"""Mix sources to target weights by hash-based sampling, without sorting or shuffling documents.

Each source is repeated in full as many times as its target allows, and the remainder is sampled from documents whose
hash is below a threshold. A histogram of word counts by source and hash bucket locates the bucket containing that
threshold, and only that bucket is subdivided. A larger budget only raises thresholds, so for a given seed every
smaller mix is a subset of every larger one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from clickwise.errors import InputError
from clickwise.llm.documents import (
    sanitized_text,
    identity,
    temp_column_name,
    with_struct_fields,
    words,
)
from clickwise.llm.storage import stored
from clickwise.sources.tables import create_small_df

Source = str | None
Weights = Mapping[Source, float]

# One row per source is collected to the driver and broadcast.
MAX_SOURCES = 200_000
HASH_BITS = 60
BUCKET_BITS = 12


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    budget_share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, ``copies`` and ``taken`` (words sampled) to ``docs``.

    The budget is ``budget_share`` of the total word count, split by ``allocate_budget``. ``weights`` maps sources to
    weights, or is a callable that builds that mapping from the sources in byte order, nulls last. Each source is
    within half a document of its target. Pass a column as ``size`` to use a unit other than words, such as tokens.

    Null is treated as a separate source, and a null text or size counts as 0. Duplicate rows are all counted and are
    sampled together. Ids may be null or non-unique. Existing output columns are overwritten, and empty input returns
    an empty result. Raises ``InputError`` if there are more than ``MAX_SOURCES`` sources.
    """
    size = greatest(
        F.size(words(sanitized_text())) if size is None else size, lit(0)
    ).cast("long")
    source = col("source").cast("string")
    sample_hash = shiftrightunsigned(xxhash64(lit(seed), identity()), 64 - HASH_BITS)
    doc_sizes = stored(
        docs.select(
            source.alias("source"), sample_hash.alias("draw"), size.alias("size")
        ),
        "mixing-sizes",
    )

    sizes = _collect_source_sizes(doc_sizes)
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = allocate_budget(
        sizes, weights, budget_share * sum(sizes.values()), max_repeats
    )
    full_passes = {
        name: int(targets[name] // total) if total else 0
        for name, total in sizes.items()
    }
    thresholds = _find_hash_thresholds(
        doc_sizes,
        {
            name: targets[name] - full_passes[name] * total
            for name, total in sizes.items()
        },
    )

    rows = (
        (name, total, targets[name], full_passes[name], thresholds[name])
        for name, total in sizes.items()
    )
    plans = create_small_df(
        docs.sparkSession,
        rows,
        "source string, size long, target double, passes long, threshold long",
    )
    temp_col = temp_column_name(docs)
    plan = col(temp_col)
    joined = docs.join(
        broadcast(plans.select(struct("*").alias(temp_col))),
        source.eqNullSafe(plan["source"]),
    )
    fields = struct(
        size.alias("size"),
        plan["size"].alias("source_size"),
        plan["target"].alias("target"),
        (plan["passes"] + (sample_hash < plan["threshold"]).cast("long")).alias(
            "copies"
        ),
    )
    return (
        with_struct_fields(joined, fields)
        .drop(temp_col)
        .withColumn("taken", col("size") * col("copies"))
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times, with a one-based index in ``copy``."""
    return mixed_docs.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def allocate_budget(
    sizes: Mapping[Source, int], weights: Weights, budget: float, max_repeats: float
) -> dict:
    """Allocate ``budget`` across sources in proportion to their weights. Sources with no weight get 0.

    Each target is capped at ``max_repeats`` times the source's size. The excess is redistributed to the other sources
    by weight, or left unused if all of them have reached their cap.
    """
    if min(budget, max_repeats, *weights.values()) < 0:
        raise ValueError("The budget, the repeats and the weights must not be negative")
    weighted_sources = sorted(
        (name for name in sizes if weights.get(name)),
        key=lambda name: sizes[name] / weights[name],
    )
    targets = dict.fromkeys(sizes, 0.0)
    remaining_weight = sum(weights[name] for name in weighted_sources)
    # Sorting by size-to-weight ratio puts the sources that reach their cap first.
    for name in weighted_sources:
        share = weights[name] / max(remaining_weight, weights[name])
        targets[name] = float(min(budget * share, max_repeats * sizes[name]))
        budget = budget - targets[name]
        remaining_weight = remaining_weight - weights[name]
    return targets


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    sizes = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise InputError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(sorted(sizes, key=lambda row: (row.source is None, row.source)))


def _find_hash_thresholds(
    doc_sizes: DataFrame, targets: Mapping[Source, float]
) -> dict[Source, int]:
    """Find the hash threshold for each source that brings its sampled word count closest to its target."""
    thresholds = dict.fromkeys(targets, 0)
    searches = [(source, 0, target) for source, target in targets.items() if target > 0]
    shift = HASH_BITS
    while searches:
        shift -= BUCKET_BITS
        boundaries = _find_boundary_buckets(doc_sizes, searches, shift).collect()
        searches = []
        for boundary in boundaries:
            if boundary.lowest == boundary.highest:
                thresholds[boundary.source] = boundary.lowest + (
                    boundary.missing >= boundary.size / 2
                )
            else:
                searches.append((boundary.source, boundary.bucket, boundary.missing))
    return thresholds


def _find_boundary_buckets(
    doc_sizes: DataFrame, searches: Sequence[tuple[Source, int, float]], shift: int
) -> DataFrame:
    """Subdivide one bucket per source and find the sub-bucket where the running total reaches the remaining target."""
    parent_buckets = create_small_df(
        doc_sizes.sparkSession, searches, "searched string, parent long, missing double"
    )
    join_condition = expr(
        f"source <=> searched AND shiftright(draw, {shift + BUCKET_BITS}) = parent"
    )
    histogram = (
        doc_sizes.join(broadcast(parent_buckets), join_condition)
        .groupBy("source", "missing", shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - col("size")
    return histogram.withColumn("missing", col("missing") - preceding_size).filter(
        "missing > 0 AND missing <= size"
    )
