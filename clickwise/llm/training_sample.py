"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from clickwise.errors import InputError
from clickwise.llm.documents import sanitized_text
from clickwise.llm.storage import stored

MAX_CLASSES = 256

_HASH_RANGE = 1 << 62


def sample_by_class(
    docs: DataFrame, label: str, per_class: int, seed: int
) -> DataFrame:
    """Sample up to ``per_class`` distinct texts per class, returning ``label``, ``text`` and a random 1-based ``rank``.

    Rows with a missing label or text are dropped. Sampling is based on a hash of the text, so it is independent of
    IDs and row order, and duplicates do not make a text more likely to be selected.
    """
    texts_df = docs.select(
        col(label).alias("label"), sanitized_text().alias("text")
    ).filter("text != ''")
    return stored(
        _sample_by_hash_threshold(texts_df, "text", per_class, seed).repartition(
            "rank"
        ),
        "training-sample",
    )


def labelled_texts(
    docs: DataFrame, labels_df: DataFrame, label: str, per_class: int, seed: int = 0
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``per_class`` IDs randomly sampled from each class in ``labels_df``.

    Only the sampled IDs are broadcast, so the join does not shuffle any text.
    """
    ids_df = _sample_by_hash_threshold(
        labels_df.select(col(label).alias("label"), "doc_id"), "doc_id", per_class, seed
    )
    joined_df = docs.select("doc_id", "text").join(broadcast(ids_df), "doc_id")
    return stored(joined_df.select("text", col("label").alias(label)), "labelled-texts")


def _sample_by_hash_threshold(
    df: DataFrame, key_col: str, per_class: int, seed: int
) -> DataFrame:
    """Sample each class, pre-filtering by hash so only about ``2 * per_class`` of its keys are shuffled and ranked."""
    key_hash = pmod(xxhash64(lit(seed), key_col), lit(_HASH_RANGE))
    hashed_df = df.filter("label IS NOT NULL").withColumn("draw", key_hash)
    class_sizes = (
        hashed_df.groupBy("label")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_sizes) > MAX_CLASSES:
        raise InputError(f"The labels have more than {MAX_CLASSES} values")
    fractions = create_map(
        *(
            lit(item)
            for label, size in class_sizes
            for item in (label, (2 * per_class + 20) / size)
        )
    )
    candidates_df = hashed_df.filter(
        col("draw") / _HASH_RANGE <= fractions[col("label")]
        if class_sizes
        else lit(False)
    ).distinct()
    ranked_df = candidates_df.withColumn(
        "rank", row_number().over(Window.partitionBy("label").orderBy("draw", key_col))
    )
    return ranked_df.filter(col("rank") <= per_class).drop("draw")
