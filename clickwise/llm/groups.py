"""Skew-resistant joins that avoid shuffling most of the document text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from clickwise.functions.sql import quoted
from clickwise.llm.documents import identity, temp_column_name
from clickwise.llm.storage import stored

SALTS = 256
# The Bloom filter is broadcast as one row per 64-bit word, so it has at most about two million rows.
FILTER_BITS = 1 << 27


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Add ``aggregates`` to each row, like a window over ``keys`` but without sending a whole group to one task.

    Aggregates are partially computed in each task, then joined back with a salt derived from ``salt_cols``. Each
    group's result is replicated once per salt in that group. Keys must not be null. ``rows`` is read twice.
    """
    salted = rows.withColumn("salt", pmod(F.hash(*salt_cols), lit(SALTS)))
    aggregated = salted.groupBy(*keys).agg(
        *aggregates, collect_set("salt").alias("salt")
    )
    # Neither side is safe to broadcast: both grow with the input, and Spark's size estimate ignores the replication.
    replicated = aggregated.withColumn("salt", explode("salt")).hint("merge")
    return salted.join(replicated, [*keys, "salt"]).drop("salt")


def split_by_filter(
    rows: DataFrame, key: Column, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``key`` in the single-column ``lookup_keys``.

    Only the possible matches need to be shuffled for an exact join. The Bloom filter has a fixed size, so false
    positives increase once there are tens of millions of keys, but there are no false negatives.
    """

    def get_word_and_mask(value: Column) -> tuple[Column, Column]:
        bit = pmod(xxhash64(value), lit(FILTER_BITS))
        return shiftright(bit, 6), call_function(
            "shiftleft", lit(1).cast("long"), (bit % 64).cast("int")
        )

    word, mask = get_word_and_mask(lookup_keys[0])
    bitmap = lookup_keys.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits"))
    temp_col, (word, mask) = temp_column_name(rows), get_word_and_mask(key)
    is_bit_set = (col(temp_col)["word"] == word) & (
        col(temp_col)["bits"].bitwiseAND(mask) != 0
    )
    bloom = broadcast(bitmap.select(struct("*").alias(temp_col)))
    return rows.join(bloom, is_bit_set, "semi"), rows.join(bloom, is_bit_set, "anti")


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one full row per kept document. ``keep_flags`` has ``identity`` and ``kept`` for every row of ``docs``.

    Only rows that may be dropped or duplicated are shuffled, and they are partially deduplicated before the shuffle.
    If duplicates differ in their other columns, those columns act as the tiebreaker.
    """
    doc_flags = keep_flags.groupBy("identity").agg(
        F.max("kept").alias("kept"), count("*").alias("repeats")
    )
    affected = stored(doc_flags.filter("NOT kept OR repeats > 1"), "verdicts")
    candidates, unaffected = split_by_filter(
        docs, identity(), affected.select("identity")
    )

    tiebreaker = to_json(
        struct(*(quoted(name) for name in docs.columns if name.lower() != "text"))
    )
    rows = candidates.select(
        identity().alias("identity"),
        tiebreaker.alias("others"),
        struct("*").alias("row"),
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("others"))
    flagged = (
        rows.withColumn("place", row_number)
        .filter("place = 1")
        .join(affected.hint("merge"), "identity", "left")
    )
    return unaffected.union(flagged.filter("kept IS NOT FALSE").select("row.*"))
