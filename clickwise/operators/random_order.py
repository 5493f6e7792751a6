"""Seeded random ordering of keys within each class, supporting exact splits without a full sort.

Keys are ordered by hash. To find the hash at a given position, a histogram of hash prefixes identifies
the bucket containing it. That bucket is subdivided until a few thousand keys remain, and only those
are collected to the driver. Rows are then assigned to splits by comparing their hashes with constant
boundaries, so the rows themselves are never sorted or shuffled, regardless of class imbalance.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickwise.functions.hashing import SAMPLE_HASH_BITS, random_draw
from clickwise.functions.metrics import is_binary
from clickwise.functions.sql import aggregate, with_column_exprs, quoted

BITS_PER_PASS = 10
MAX_FETCHED_KEYS = 8192

# Lengths of consecutive segments, keyed by class.
SegmentLengths = Mapping[int, Sequence[int]]

# Key count per (class, hash prefix).
_Histogram = Mapping[tuple[int, int], int]


class _Slice(NamedTuple):
    """A bucket of keys with the same class and hash ``prefix``, and the offset of a target key within it."""

    label: int
    prefix: int
    offset: int

    def narrowed(self, histogram: _Histogram) -> "_Slice":
        prefix = self.prefix << BITS_PER_PASS
        offset = self.offset
        for prefix in range(prefix, prefix + 2**BITS_PER_PASS):
            key_count = histogram.get((self.label, prefix), 0)
            if offset < key_count:
                return _Slice(self.label, prefix, offset)
            offset -= key_count
        raise RuntimeError("The input changed between two passes over it")


class RandomOrder:
    """A seeded random ordering of the keys in ``df``, stratified by the binary ``label``.

    Rows whose label is not 0 or 1 are excluded. If ``label`` is None, all rows belong to class 0. Duplicate
    keys are counted once and assigned to the same segment. Set ``distinct_keys`` if the keys are known to
    be unique, to skip the shuffle that deduplicates their hashes.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        label: str | None,
        seed: int,
        purpose: str,
        distinct_keys: bool = False,
    ):
        # A second hash breaks ties when the first collides.
        self._point = {
            "_class": f"INT({quoted(label)})" if label else "0",
            "_draw": random_draw(key, seed, purpose),
            "_tie": random_draw(key, seed, f"{purpose} ties"),
        }
        self._rows = with_column_exprs(
            df.filter(is_binary(label)) if label else df, self._point
        )
        self._distinct_keys = distinct_keys
        self._first_histogram = self._histogram(
            "TRUE", SAMPLE_HASH_BITS - BITS_PER_PASS
        )
        self.sizes: Counter[int] = Counter()
        for (class_, _), key_count in sorted(self._first_histogram.items()):
            self.sizes[class_] += key_count

    def cut(self, lengths: SegmentLengths, output_column: str) -> DataFrame:
        """Split each class into consecutive segments of the given lengths.

        ``output_column`` holds each row's 0-based segment index. Any remaining keys form one extra segment.
        """
        return self.cut_several({output_column: lengths})

    def cut_several(self, lengths_by_column: Mapping[str, SegmentLengths]) -> DataFrame:
        """Apply ``cut`` for multiple output columns, sharing the same passes over the data."""
        boundaries = {
            (column, label): (
                list(accumulate(lengths[label])) if self.sizes[label] else []
            )
            for column, lengths in lengths_by_column.items()
            for label in (0, 1)
        }
        interior_boundaries = {
            (label, pos)
            for (_, label), positions in boundaries.items()
            for pos in positions
            if 0 < pos < self.sizes[label]
        }
        predicates = self._reaching(interior_boundaries)

        def build_segment_expr(column: str, label: int) -> str:
            indicators = [
                f"INT({predicates[label, pos]})"
                for pos in boundaries[column, label]
                if (label, pos) in predicates
            ]
            return " + ".join([str(boundaries[column, label].count(0)), *indicators])

        segment_exprs = {
            column: f"IF(_class = 0, {build_segment_expr(column, 0)}, {build_segment_expr(column, 1)})"
            for column in lengths_by_column
        }
        return with_column_exprs(self._rows, segment_exprs).drop(*self._point)

    def _points(self, condition: str) -> DataFrame:
        hashes_df = self._rows.select(*self._point).filter(condition)
        return hashes_df if self._distinct_keys else hashes_df.distinct()

    def _histogram(self, condition: str, shift: int) -> _Histogram:
        prefixes_df = with_column_exprs(
            self._points(condition), {"_prefix": f"shiftright(_draw, {shift})"}
        )
        counts_df = aggregate(prefixes_df, ["_class", "_prefix"], {"keys": "count(*)"})
        return {
            (label, prefix): key_count
            for label, prefix, key_count in counts_df.collect()
        }

    def _reaching(self, positions: set[tuple[int, int]]) -> dict[tuple[int, int], str]:
        """Map each (class, position) to a SQL predicate testing if a key of that class is at or after the position."""
        if not positions:
            return {}
        buckets = {
            (label, position): _Slice(label, 0, position)
            for label, position in positions
        }
        histogram, shift = self._first_histogram, SAMPLE_HASH_BITS - BITS_PER_PASS
        while True:
            buckets = {
                position: bucket.narrowed(histogram)
                for position, bucket in buckets.items()
            }
            bucket_ids = sorted(
                {(label, prefix) for label, prefix, _ in buckets.values()}
            )
            encoded_ids = ", ".join(
                f"{prefix * 2 + label}L" for label, prefix in bucket_ids
            )
            bucket_filter = (
                f"shiftright(_draw, {shift}) * 2 + _class IN ({encoded_ids})"
            )
            if (
                max(histogram[bucket_id] for bucket_id in bucket_ids)
                <= MAX_FETCHED_KEYS
                or shift < BITS_PER_PASS
            ):
                break
            shift -= BITS_PER_PASS
            histogram = self._histogram(bucket_filter, shift)
        hashes_by_bucket = defaultdict(list)
        for label, key_hash, tiebreaker in sorted(
            self._points(bucket_filter).collect()
        ):
            hashes_by_bucket[label, key_hash >> shift].append((key_hash, tiebreaker))
        return {
            position: _at_or_after_expr(hashes_by_bucket[label, prefix], offset)
            for position, (label, prefix, offset) in buckets.items()
        }


def _at_or_after_expr(sorted_hashes: Sequence[tuple[int, int]], offset: int) -> str:
    key_hash, tiebreaker = sorted_hashes[offset]
    if offset and sorted_hashes[offset - 1][0] == key_hash:
        return f"_draw > {key_hash} OR (_draw = {key_hash} AND _tie >= {tiebreaker})"
    return f"_draw >= {key_hash}"
