import random
import re
from collections import Counter

import pytest

from clickwise.llm import plans
from clickwise.llm.quality import BAD, GOOD, Rule, fit_label_model, rate_quality
from clickwise.sources.tables import create_small_df
from tests.llm.corpus import read_table_rows, words
from tests.support import assert_rows_equal

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_base_counts(doc_id, text, *_):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_counts_are_exact_and_texts_without_words_are_rejected(odd, odd_docs):
    rated_df = rate_quality(odd_docs)
    assert_rows_equal(
        rated_df.select(BASE_COLUMNS), [compute_base_counts(*row) for row in odd]
    )
    assert rated_df.filter(
        "NOT quality BETWEEN 0 AND 1 OR quality IS NULL OR (n_words = 0 AND kept)"
    ).isEmpty()


def test_accuracies_are_recovered_without_labels(spark):
    rng = random.Random(0)
    accuracies = [0.95, 0.85, 0.75, 0.65, 0.5]
    rows = []
    for _ in range(20_000):
        label = GOOD if rng.random() < 0.7 else BAD
        rows.append(
            [
                [
                    rng.choices([0, label, -label], [0.4, accuracy, 1 - accuracy])[0]
                    for accuracy in accuracies
                ]
            ]
        )
    model = fit_label_model(
        create_small_df(spark, rows, "votes array<int>"), len(accuracies)
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    # The most accurate rule outweighs the two least accurate, but the next three together outweigh its BAD vote.
    assert (
        model.posterior([GOOD, 0, 0, BAD, BAD]) > 0.9
        and model.posterior([BAD, GOOD, GOOD, GOOD, 0]) > 0.5
    )


def test_quality_column_matches_model_posterior(odd_docs):
    rules = [
        Rule("short", "n_words < 5", "n_words > 20"),
        Rule("symbols", "n_symbols > 0"),
    ]
    rated_df = rate_quality(odd_docs, rules, min_quality=0.8)
    model = fit_label_model(rated_df, len(rules))
    for row in rated_df.collect():
        assert row.quality == pytest.approx(
            model.posterior(row.votes)
        ) and row.kept == (row.quality >= 0.8)


def test_quality_ratings_agree_with_unseen_labels(spark, medium_dir):
    labels = {
        doc_id: quality for doc_id, quality, _ in read_table_rows(medium_dir, "labels")
    }
    rated_rows = [
        row
        for row in plans.quality_ratings(spark, medium_dir).collect()
        if row.doc_id in labels
    ]
    confusion = Counter(
        (labels[row.doc_id], row.kept) for row in rated_rows if not row.base_failed
    )
    assert (
        confusion[1, True] > 50 * confusion[1, False]
        and confusion[0, False] > 20 * confusion[0, True]
    )
    assert not any(row.kept for row in rated_rows if row.base_failed)


def test_empty_input_returns_no_rows(no_docs):
    assert rate_quality(no_docs).collect() == []
