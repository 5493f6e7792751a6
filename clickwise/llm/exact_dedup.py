"""Exact deduplication: group by a 128-bit content hash, then compare the bytes inside each group.

A unique hash implies a unique text, so only texts that share a hash need the byte comparison.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, sha2, substring, unhex

from clickwise.llm.documents import (
    sanitized_text,
    lower_ascii,
    identity_sort_key,
    identity,
)
from clickwise.llm.groups import (
    filter_kept_documents,
    split_by_filter,
    with_group_totals,
)
from clickwise.llm.storage import stored

KeepPolicy = Literal["smallest", "largest"]


def find_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    fold_case: bool = False,
    hash_bytes: int = 16,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the compared text's ``text_sha256`` for each row.

    ``keep`` selects the smallest or largest id in each duplicate group. ``fold_case`` ignores ASCII case.
    The result does not depend on ``hash_bytes``; a shorter hash only sends more texts to the byte comparison.

    Null text is treated as empty. A null id is kept only if its group has no other id. Repeated rows all count towards
    ``group_size`` and share the same ``kept`` flag. Other columns are ignored, and empty input gives an empty result.
    """
    return _flag_duplicates(docs, keep, fold_case, hash_bytes).drop("identity")


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    fold_case: bool = False,
    hash_bytes: int = 16,
) -> DataFrame:
    """Return exactly one row per distinct text, as selected by ``find_duplicates``, preserving all columns."""
    return filter_kept_documents(
        docs, _flag_duplicates(docs, keep, fold_case, hash_bytes)
    )


def _flag_duplicates(
    docs: DataFrame, keep: KeepPolicy, fold_case: bool, hash_bytes: int
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    canonical_key = (
        F.max("identity")
        if keep == "largest"
        else F.min(identity_sort_key(col("identity")))["identity"]
    )
    group_size = count("*").alias("group_size")

    def add_hashes(texts: DataFrame) -> DataFrame:
        normalized = (
            texts.withColumn("text", lower_ascii(col("text"))) if fold_case else texts
        )
        with_digest = normalized.withColumn("digest", unhex(sha2("text", 256)))
        return with_digest.withColumn("hash", substring("digest", 1, hash_bytes))

    texts = docs.select(identity().alias("identity"), sanitized_text().alias("text"))
    hashes = stored(add_hashes(texts).drop("text"), "content-hashes")
    hash_counts = with_group_totals(
        hashes.select("identity", "hash"), ["hash"], [group_size], ["identity"]
    )
    candidate_keys = stored(
        hash_counts.filter("group_size > 1").select("identity").distinct(),
        "suspected-copies",
    )

    prefiltered, _ = split_by_filter(texts, col("identity"), candidate_keys)
    candidates = stored(
        add_hashes(prefiltered.join(candidate_keys.hint("merge"), "identity")),
        "suspected-texts",
    )
    verified = with_group_totals(
        candidates,
        ["hash", "text"],
        [canonical_key.alias("keeper"), group_size],
        ["identity"],
    )
    singletons = hashes.join(candidate_keys, "identity", "anti").withColumns(
        {"keeper": col("identity"), "group_size": lit(1)}
    )
    return singletons.unionByName(verified.drop("text")).select(
        "identity",
        col("identity.doc_id").alias("doc_id"),
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("identity") == col("keeper")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
