"""Text statistics that distinguish prose from low-quality text in any language with whitespace-delimited words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from clickwise.llm.documents import WORD_PATTERN, let, map_sliding_windows, words

REPEAT_WINDOW = 3


def signals(text: Column) -> Column:
    """Return a struct of counts computed over the full ``text``. All counts are 0 for empty text.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (total code points in words)
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence
    - ``n_letters``, ``n_capitals`` and ``n_sentence_ends``
    - ``n_short_words`` (up to three letters, a proxy for function words) and ``n_letterless_words``
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = struct(text.alias("text"), words(text).alias("words"), lines.alias("lines"))
    return let(
        parts,
        lambda fields: _build_counts_struct(
            fields["text"], fields["words"], fields["lines"]
        ),
    )


def _build_counts_struct(text: Column, all_words: Column, lines: Column) -> Column:
    counts = {
        "n_words": size(all_words),
        "word_chars": length(concat_ws("", all_words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(all_words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(all_words)),
        "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": length(regexp_replace(text, r"\P{Lu}+", "")),
        "n_sentence_ends": regexp_count(text, lit(r"[.!?](?!\S)")),
        "n_short_words": size(
            F.filter(
                all_words, lambda word: (length(word) <= 3) & word.rlike(r"^\p{L}+$")
            )
        ),
        "n_letterless_words": size(
            F.filter(all_words, lambda word: ~word.rlike(r"\p{L}"))
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting by hash makes duplicates adjacent, so this is O(n log n)."""
    hashes = map_sliding_windows(all_words, REPEAT_WINDOW, xxhash64)
    ngrams = transform(
        hashes, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
        )
        return size(array_distinct(flatten(positions)))

    return let(sort_array(ngrams), count_covered_words)
