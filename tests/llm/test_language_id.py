import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
import regex

from clickwise.llm import plans
from clickwise.llm.crf import forward_backward, compute_marginals
from clickwise.llm.language_id import (
    LanguageSpec,
    identify_languages,
    filter_by_language,
    train_language_crf,
)
from clickwise.llm.storage import load_model, save_model
from clickwise.llm.training_sample import sample_by_class
from tests.llm.corpus import (
    LANGUAGES,
    documents,
    generate_text,
    hash_bucket,
    read_table_rows,
)
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def model(odd_docs):
    return train_language_crf(odd_docs)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    scores = rng.normal(0, 2, (lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(len(scores)), np.cumsum(lengths)):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    for actual, expected in zip(
        forward_backward(scores, lengths, transitions),
        (marginals, transition_counts),
        strict=True,
    ):
        np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize("piece_items", [1, 7, 256])
@pytest.mark.parametrize("n_labels", [1, 4, 40])
def test_chunking_sequences_preserves_marginals(piece_items, n_labels):
    rng = np.random.default_rng(0)
    lengths = np.array([7, 0, 1, 900, 256, 14, 257, 0])
    # Weak emission scores and strong transitions create label dependencies that span many chunks.
    scores = rng.normal(0, 0.1, (lengths.sum(), n_labels))
    scores[::400] *= 1000
    transitions = (
        rng.normal(size=(n_labels, n_labels)) / 100
        + 8 * np.eye(n_labels)
        + np.tri(n_labels)
    )
    expected, _ = forward_backward(scores, lengths, transitions)
    np.testing.assert_allclose(
        compute_marginals(scores, lengths, transitions, piece_items),
        expected,
        atol=1e-12,
    )


def test_code_switched_text_is_split_at_language_boundaries(spark, model):
    rng = random.Random(1)
    text = f"{generate_text(rng, 20, 'ol')} 123 {generate_text(rng, 8, 'ži')} {generate_text(rng, 50, 'ka')}"
    actual = identify_languages(documents(spark, [(1, text)]), model).first()
    assert [span[:3] for span in actual.lang_spans] == [
        ("ol", 0, 19),
        ("ži", 21, 28),
        ("ka", 29, 78),
    ]
    assert actual.lang_pred == "ka" and 0.5 < actual.score < 0.75


def test_learned_transitions_assign_surrounding_language_to_unknown_word(spark, model):
    assert (model.transitions.argmax(axis=1) == range(3)).all()
    rng = random.Random(2)
    rows = [
        (1, f"{generate_text(rng, 5, lang)} qxj {generate_text(rng, 5, lang)}", lang)
        for lang in LANGUAGES
    ]
    for row in identify_languages(documents(spark, rows), model).collect():
        assert [span.lang for span in row.lang_spans] == [row.lang]


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    docs = documents(
        spark,
        [(1, f"{generate_text(rng, 40_000, 'ol')} {generate_text(rng, 60_000, 'ka')}")],
    )
    assert identify_languages(docs, model).first().lang_pred == "ka"


def test_language_is_undetermined_iff_text_has_no_letters(odd, odd_docs, model):
    actual = identify_languages(odd_docs, model).collect()
    assert Counter(row[:4] for row in actual) == Counter(odd)
    for row in actual:
        if regex.search(r"\p{L}", row.text or ""):
            assert (
                row.lang_pred == (row.lang or row.lang_pred)
                and row.lang_pred in LANGUAGES
                and 0 < row.score <= 1
            )
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])
    filtered_df = filter_by_language(odd_docs, model, 0.9)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "SCORE"),
        [(row.doc_id, "mine") for row in actual if row.score >= 0.9],
    )


def test_save_and_load_preserves_predictions(spark, odd_docs, model, tmp_path):
    save_model(spark, model, str(tmp_path / "model.json"))
    loaded = load_model(spark, str(tmp_path / "model.json"))
    assert collect_sorted_rows(
        identify_languages(odd_docs, loaded)
    ) == collect_sorted_rows(identify_languages(odd_docs, model))


def test_training_is_independent_of_ids_and_row_order(spark, odd, model):
    retrained = train_language_crf(
        documents(spark, [(0, text, lang) for _, text, lang, _ in reversed(odd)])
    )
    np.testing.assert_array_equal(retrained.weights, model.weights)


def test_sample_is_capped_per_class_and_ignores_duplicates(spark):
    rows = [(n, f"text {n % 900}", "many") for n in range(3000)] + [
        (n, f"text {n % 3}", "few") for n in range(500)
    ]
    sample = sample_by_class(documents(spark, rows), "lang", 50, seed=0)
    assert collect_sorted_rows(
        sample.select("label", "text").distinct().groupBy("label").count()
    ) == [("few", 3), ("many", 50)]


def test_handles_single_language_and_empty_input(spark, no_docs, model):
    docs = documents(spark, [(1, "kati", "ka"), (2, "7", "ol")])
    for train_df, expected_first_row in (
        (docs, (1, "ka", 1.0)),
        (no_docs, (1, "und", 0.0)),
    ):
        actual = identify_languages(
            docs, train_language_crf(train_df, LanguageSpec(steps=2))
        )
        assert_rows_equal(
            actual.select("doc_id", "lang_pred", "score"),
            [expected_first_row, (2, "und", 0.0)],
        )
    assert identify_languages(no_docs, model).collect() == []


def test_query_is_accurate_on_held_out_texts(spark, medium_dir):
    true_labels = {doc_id: lang for doc_id, _, lang, _ in read_table_rows(medium_dir)}
    actual = plans.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: hash_bucket(doc_id, 3) == 1 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in actual if row.held_out]
        )
        > 0.99
    )
