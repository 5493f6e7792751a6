"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs in at most one
bit. Each fingerprint is therefore indexed under 64 signatures, one per bit: the segment containing that bit, with
the bit masked as a wildcard. Fingerprints within distance k share a signature, so an equi-join finds every such pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    format_string,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from clickwise.execution import get_parallelism
from clickwise.llm.components import EDGE_SCHEMA, connected_components
from clickwise.llm.documents import (
    sanitized_text,
    lower_ascii,
    identity_sort_key,
    identity,
    let,
    map_sliding_windows,
    words,
)
from clickwise.llm.groups import filter_kept_documents, with_group_totals
from clickwise.llm.hamming import FINGERPRINT_BITS, build_spanning_forest
from clickwise.llm.storage import limit_arrow_batch_bytes, stored

# Maximum number of skewed signatures to broadcast; above this, use a sort-merge join.
MAX_BROADCAST_SIGNATURES = 100_000

_SIGNATURE = ["wildcard", "variant"]
_HASHES_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class SimHashSpec:
    """SimHash settings. Documents match if their fingerprints are within Hamming distance ``max_distance``.

    The last two settings only affect how work is partitioned. A signature shared by more than ``max_joined``
    fingerprints is skewed: they are compared in tiles of about ``tile_size``, each tile pair emitting a spanning forest.
    """

    shingle_words: int = 4
    max_distance: int = 4
    max_joined: int = 24
    tile_size: int = 16_384

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.max_joined, self.tile_size) < 1
            or not 0 <= self.max_distance < FINGERPRINT_BITS
        ):
            raise ValueError(
                f"Sizes must be positive, and the distance from 0 to {FINGERPRINT_BITS - 1}"
            )


def find_near_duplicates(
    docs: DataFrame, spec: SimHashSpec = SimHashSpec()
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id``, ``component_size`` and ``kept`` for every row.

    Matching rows form connected components. Each is identified by its smallest id, and that document is kept.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. A component's id is null only if it
    has no non-null ids. Duplicate rows all count towards the size and share the same ``kept`` value. Other columns are
    ignored, and empty input produces an empty result.
    """
    return _flag_near_duplicates(docs, spec).drop("identity")


def drop_near_duplicates(
    docs: DataFrame, spec: SimHashSpec = SimHashSpec()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates`` with all their columns, exactly one row per component."""
    return filter_kept_documents(docs, _flag_near_duplicates(docs, spec))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``identity`` and ``fingerprint``, the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` is one shingle; a text with no words has none.
    """

    def hash_shingles(all_words: Column) -> Column:
        shingle_hashes = map_sliding_windows(
            all_words,
            shingle_words,
            lambda *shingle: xxhash64(concat_ws(" ", *shingle)),
        )
        whole_text_hash = array(xxhash64(concat_ws(" ", all_words)))
        return when(
            size(all_words).between(1, shingle_words - 1), whole_text_hash
        ).otherwise(shingle_hashes)

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "fingerprint": _majority_bits(batch["hashes"]),
                }
            )

    hashes = let(words(lower_ascii(sanitized_text())), hash_shingles)
    hashed = docs.select(identity().alias("identity"), hashes.alias("hashes"))
    return hashed.mapInArrow(
        compute_fingerprints,
        StructType([hashed.schema["identity"]]).add("fingerprint", "long"),
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    hashes = hash_lists.values.to_numpy()
    offsets = hash_lists.offsets.to_numpy()
    bit_counts = np.zeros((len(hash_lists), FINGERPRINT_BITS), np.int64)
    for row, (row_start, row_stop) in enumerate(pairwise(offsets.tolist())):
        for start in range(row_start, row_stop, _HASHES_AT_ONCE):
            bits = np.unpackbits(
                hashes[start : min(start + _HASHES_AT_ONCE, row_stop)].view(np.uint8)
            )
            bit_counts[row] += bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )


def close_links(
    fingerprints_df: DataFrame, spec: SimHashSpec = SimHashSpec()
) -> DataFrame:
    """Return edges between ``fingerprint`` values that yield the same connected components as all matching pairs."""
    n_segments = spec.max_distance // 2 + 1
    bounds = [
        FINGERPRINT_BITS * segment // n_segments for segment in range(n_segments + 1)
    ]
    masks = [
        (1 << stop) - (1 << start) - (1 << bit)
        for start, stop in pairwise(bounds)
        for bit in range(start, stop)
    ]
    variants = [
        col("fingerprint").bitwiseAND(mask)
        for mask in np.array(masks, np.uint64).view(np.int64).tolist()
    ]

    # Repartition explicitly: Spark would otherwise size tasks by their small input rather than the exploded output.
    distinct = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .repartition(get_parallelism(fingerprints_df.sparkSession))
    )
    index = distinct.select(
        "fingerprint", posexplode(array(*variants)).alias(*_SIGNATURE)
    )
    skewed_keys = stored(
        index.groupBy(*_SIGNATURE).count().filter(col("count") > spec.max_joined),
        "crowded-signatures",
    )
    # Spark estimates the index at its size before the explode, and would broadcast it in any join without a hint.
    skewed_keys = skewed_keys.hint(
        "broadcast" if skewed_keys.count() <= MAX_BROADCAST_SIGNATURES else "merge"
    )
    join_edges = _find_edges_by_join(
        index.join(skewed_keys, _SIGNATURE, "anti"), bounds, spec.max_distance
    )
    return join_edges.union(
        _find_edges_by_tiling(index.join(skewed_keys, _SIGNATURE), spec)
    )


def _find_edges_by_join(
    index: DataFrame, segment_starts: list[int], max_distance: int
) -> DataFrame:
    signatures = index.select(
        struct(*_SIGNATURE).alias("signature"), "fingerprint"
    ).hint("merge")
    pairs = signatures.toDF("signature", "node").join(
        signatures.toDF("signature", "root"), "signature"
    )
    diff_bits = col("node").bitwiseXOR(col("root"))
    wildcard = col("signature.wildcard")
    # Fingerprints with an identical segment share all of its signatures; emit the pair only for the first one.
    should_emit = (getbit(diff_bits, wildcard) == 1) | wildcard.isin(segment_starts)
    is_edge = (col("node") > col("root")) & (bit_count(diff_bits) <= max_distance)
    return pairs.filter(is_edge & should_emit).select("node", "root")


def _find_edges_by_tiling(index: DataFrame, spec: SimHashSpec) -> DataFrame:
    """Hash-partition each signature's fingerprints into tiles and compare every pair of tiles independently."""
    n_tiles = ceil(col("count") / spec.tile_size)
    tiled = index.select(
        struct(*_SIGNATURE).alias("signature"),
        "fingerprint",
        pmod(xxhash64("fingerprint"), n_tiles).alias("tile"),
        explode(sequence(lit(0), n_tiles - 1)).alias("partner"),
    )
    tile_pairs = tiled.groupBy(
        "signature", least("tile", "partner"), greatest("tile", "partner")
    ).agg(
        expr("collect_list(fingerprint) FILTER (WHERE tile <= partner)").alias("left"),
        expr("collect_list(fingerprint) FILTER (WHERE tile >= partner)").alias("right"),
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(batch["left"], batch["right"], strict=True)
            forests = [
                build_spanning_forest(
                    a.values.to_numpy(), b.values.to_numpy(), spec.max_distance
                )
                for a, b in tiles
            ]
            yield pa.record_batch(
                [np.concatenate(nodes) for nodes in zip(*forests, strict=True)],
                ["node", "root"],
            )

    return tile_pairs.select("left", "right").mapInArrow(compare_tiles, EDGE_SCHEMA)


def _flag_near_duplicates(docs: DataFrame, spec: SimHashSpec) -> DataFrame:
    with limit_arrow_batch_bytes(docs.sparkSession):
        fingerprints_df = stored(fingerprints(docs, spec.shingle_words), "fingerprints")
        edges = stored(close_links(fingerprints_df, spec), "close-links")
    roots = stored(
        connected_components(edges).toDF("fingerprint", "root"), "components"
    )
    # Both sides are materialised, so Spark can split the skewed partition of a very common fingerprint.
    with_roots = fingerprints_df.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    aggregates = [
        F.min(identity_sort_key(col("identity")))["identity"].alias("keeper"),
        count("*").alias("component_size"),
    ]
    return with_group_totals(with_roots, ["root"], aggregates, ["identity"]).select(
        "identity",
        col("identity.doc_id").alias("doc_id"),
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
        "component_size",
        (col("identity") == col("keeper")).alias("kept"),
    )
