"""Line deduplication: keep only the first occurrence of each three-line window in the corpus.

Only hashes and line numbers are aggregated. Each text is shuffled at most once, to join it with the spans to remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickwise.llm.documents import (
    WHITE_SPACE,
    sanitized_text,
    identity_sort_key,
    identity,
    let,
    map_sliding_windows,
    temp_column_name,
    with_struct_fields,
)
from clickwise.llm.groups import split_by_filter, with_group_totals
from clickwise.llm.storage import stored

_NO_SPANS = "CAST(array() AS array<struct<first: int, last: int>>)"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate line windows from ``text`` and add ``n_lines``, ``n_removed_lines`` and ``removed_spans``.

    Lines are split on line feeds and compared after trimming whitespace. A window is ``window`` consecutive lines,
    ignoring blank ones. Occurrences are ordered by id (nulls last) and then by line number, so duplicates within a
    text are also detected. Each later occurrence is removed from its first line through its last. Removed spans are
    merged and reported as zero-based ``first`` and ``last`` line numbers in the original text.

    Every row is returned, with an empty text if all its lines were removed. Null texts stay null and, like empty
    texts, have no lines. Duplicate rows count as one document and are cleaned identically. Texts with the same id
    are ordered by hash. Existing output columns are overwritten, and empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one line")
    temp_col = temp_column_name(docs)
    duplicate_spans = _find_duplicate_spans(docs, window)
    affected_docs, unaffected_docs = split_by_filter(
        docs, identity(), duplicate_spans.select("identity")
    )
    span_structs = duplicate_spans.select(struct("*").alias(temp_col)).hint("merge")
    joined = affected_docs.join(
        span_structs, identity() == col(temp_col)["identity"], "left"
    )
    joined = joined.unionByName(unaffected_docs, allowMissingColumns=True)
    spans = coalesce(col(temp_col)["spans"], expr(_NO_SPANS))
    return with_struct_fields(
        joined, let(_split_lines(), lambda lines: _remove_spans(lines, spans))
    ).drop(temp_col)


def _split_lines() -> Column:
    return when(sanitized_text() != "", split(sanitized_text(), "\n")).otherwise(
        array()
    )


def _find_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the merged spans to remove for each document that contains a duplicate window."""
    numbered_lines = transform(
        _split_lines(),
        lambda line, index: struct(
            index.alias("number"), btrim(line, lit(WHITE_SPACE)).alias("line")
        ),
    )
    windows = map_sliding_windows(
        F.filter(numbered_lines, lambda entry: entry["line"] != ""),
        window,
        _hash_window,
    )
    keyed_docs = docs.select(identity().alias("identity"), "text")
    occurrences = stored(keyed_docs.select("identity", inline(windows)), "line-windows")

    position = struct(identity_sort_key(col("identity")).alias("document"), "first")
    aggregates = [F.min(position).alias("earliest"), count("*").alias("occurrences")]
    with_totals = with_group_totals(
        occurrences, ["high", "low"], aggregates, ["identity", "first"]
    )
    duplicates = with_totals.filter(
        (col("occurrences") > 1) & (position != col("earliest"))
    )
    doc_spans = duplicates.groupBy("identity").agg(
        sort_array(collect_set(struct("first", "last"))).alias("covered")
    )
    return stored(
        doc_spans.select("identity", _merge_spans(col("covered")).alias("spans")),
        "repeated-spans",
    )


def _hash_window(*entries: Column) -> Column:
    # Use two hashes because a single 64-bit hash would produce collisions on a large corpus.
    lines = [entry["line"] for entry in entries]
    return struct(
        xxhash64(*lines).alias("high"),
        xxhash64(lit(1), *lines).alias("low"),
        entries[0]["number"].alias("first"),
        entries[-1]["number"].alias("last"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Assumes they are sorted and none contains another."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(right["first"] > left["last"] + 1, lit(True))

    start_spans = F.filter(
        spans, lambda span, index: has_gap(get(spans, index - 1), span)
    )
    end_spans = F.filter(
        spans, lambda span, index: has_gap(span, get(spans, index + 1))
    )
    return zip_with(
        start_spans,
        end_spans,
        lambda a, b: struct(a["first"].alias("first"), b["last"].alias("last")),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    def slice_lines(start: Column, stop: Column) -> Column:
        # Avoid ``slice``: inside a lambda, it would scan the whole array on every call.
        return transform(
            array_repeat(start, stop - start), lambda base, offset: lines[base + offset]
        )

    starts = concat(array(lit(0)), transform(spans, lambda span: span["last"] + 1))
    stops = concat(spans["first"], array(size(lines)))
    remaining_lines = flatten(zip_with(starts, stops, slice_lines))
    n_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + span["last"] - span["first"] + 1
    )
    return struct(
        when(size(spans) > 0, array_join(remaining_lines, "\n"))
        .otherwise(col("text"))
        .alias("text"),
        size(lines).cast("long").alias("n_lines"),
        n_removed.cast("long").alias("n_removed_lines"),
        spans.alias("removed_spans"),
    )
