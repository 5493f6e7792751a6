"""Tests for toxicity scoring. The insults in these texts are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clickwise.llm import plans
from clickwise.llm.linear import fit_svm
from clickwise.llm.storage import load_model, save_model
from clickwise.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from clickwise.llm.toxicity import score_toxicity, train_toxicity
from clickwise.llm.training_sample import labelled_texts
from clickwise.sources.tables import create_small_df
from tests.llm.corpus import (
    LANGUAGES,
    documents,
    generate_text,
    hash_bucket,
    read_table_rows,
)
from tests.support import auc

INSULTS = ["blockhead", "nitwit", "scoundrel", "dimwit"]


def insert_words(rng, text, extra_words):
    words = text.split(" ")
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [(None, 1), ("", 0), ("nitwit", None), ("nitwit", 2)]
    for i in range(400):
        insults = rng.choices(INSULTS, k=rng.randint(1, 3)) if i % 4 == 0 else []
        text = generate_text(rng, rng.randint(10, 300), LANGUAGES[i % 3])
        rows.append((insert_words(rng, text, insults), int(bool(insults))))
    return create_small_df(spark, rows, "text string, toxic int")


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(labelled)


def brute_force_kernel(kernel, left, right):
    def extract_features(word):
        features, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                features["".join(padded[i] for i in indices)] += kernel.decay**gaps
        return features

    def dot(a, b):
        return sum(weight * b[key] for key, weight in a.items())

    a = extract_features(left)
    b = extract_features(right)
    return (
        (dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5) ** kernel.degree if a and b else 0
    )


@pytest.mark.parametrize("settings", [(), (2, 9, 0.5, 1), (4, 0, 1, 2)])
def test_subsequence_kernel_matches_brute_force(settings):
    kernel = SubsequenceKernel(*settings)
    landmarks = ["nitwit", "banana", "ši", "a"]
    queries = ["nitwit", "nixtwixt", "", "ananas", "ši😀ši", "a", "aaaaaaa"]
    expected = [
        [brute_force_kernel(kernel, word, landmark) for landmark in landmarks]
        for word in queries
    ]
    actual = LandmarkIndex(kernel, landmarks).similarities(pa.array(queries))
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_nystrom_features_reproduce_kernel_for_every_landmark():
    index = LandmarkIndex(SubsequenceKernel(), INSULTS)
    queries = pa.array(["halfwit", "blockheads"])
    query_features, landmark_features = (
        index.similarities(words, index.nystrom_map())
        for words in (queries, pa.array(INSULTS))
    )
    np.testing.assert_allclose(
        query_features @ landmark_features.T, index.similarities(queries), atol=1e-5
    )


def test_svm_finds_maximum_margin_hyperplane():
    points = np.array([[1.0, 0], [3, 1], [9, -9], [-1, 0], [-4, 2], [5, 0]])
    weights, bias = fit_svm(points, np.arange(6) < 3, np.array([1e4] * 5 + [0]))
    np.testing.assert_allclose([*weights, bias], [1, 0, 0], atol=1e-3)


@pytest.mark.parametrize(
    "insults",
    [
        ["BLOCKHEAD!"],
        ["n.i.t.w.i.t"],
        ["s c o u n d r e l"],
        ["blockxhead", "scounndrel"],
        ["bl*ckhead", "dimwiit"],
    ],
    ids=["plain", "dotted", "spaced", "inserted letters", "masked"],
)
def test_detects_obfuscated_insults_and_reports_their_sentence(spark, model, insults):
    rng = random.Random(1)
    text = generate_text(rng, 80, "ol")
    docs_df = documents(spark, [(0, text), (1, insert_words(rng, text, insults))])
    clean, toxic = score_toxicity(docs_df, model).sort("doc_id").collect()
    assert (clean.predicted, clean.n_toxic_sentences, clean.worst_sentence) == (
        0,
        0,
        None,
    )
    assert toxic.predicted == 1 and any(
        insult.replace(" ", "") in toxic.worst_sentence for insult in insults
    )


def test_detects_insults_at_end_of_long_text(spark, model):
    text = generate_text(random.Random(2), 50_000)
    docs_df = documents(
        spark, [(0, text), (1, f"{text} You nitwit. You blockhead. You dimwit.")]
    )
    assert [
        row.predicted for row in score_toxicity(docs_df, model).sort("doc_id").collect()
    ] == [0, 1]


def test_repeated_benign_words_are_not_flagged_as_toxic(spark, model):
    assert (
        score_toxicity(documents(spark, [(1, "blockade outwit " * 500)]), model)
        .first()
        .predicted
        == 0
    )


def test_labelled_texts_joins_labels_and_caps_rows_per_class(spark):
    docs_df = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(500)])
    labels_df = docs_df.selectExpr(
        "doc_id", "IF(doc_id % 7 = 1, NULL, INT(doc_id % 100 = 0)) AS toxic"
    )
    sample = labelled_texts(
        docs_df, labels_df.union(labels_df), "toxic", per_class=20
    ).collect()
    assert {row.text for row in sample if row.toxic} == {
        "text 0",
        "text 100",
        "text 200",
        "text 300",
    }
    assert len(sample) == len(set(sample)) == 24


def test_edge_case_rows_are_scored_as_non_toxic(odd, odd_docs, no_docs, model):
    scored_rows = score_toxicity(odd_docs, model).collect()
    assert Counter(row[:4] for row in scored_rows) == Counter(odd)
    assert all(
        0 <= row.score < 0.5 and row.predicted == 0 and row.found == "mine"
        for row in scored_rows
    )
    assert score_toxicity(no_docs, model).collect() == []


def test_save_and_load_preserves_scores(spark, labelled, model, tmp_path):
    save_model(spark, model, str(tmp_path / "model.json"))
    loaded = load_model(spark, str(tmp_path / "model.json"))
    assert (
        score_toxicity(labelled, loaded).collect()
        == score_toxicity(labelled, model).collect()
    )


def test_training_is_invariant_to_partitioning_and_duplicates(labelled, model):
    retrained = train_toxicity(labelled.union(labelled).repartition(5))
    np.testing.assert_array_equal(retrained.weights, model.weights)
    assert retrained.calibration == pytest.approx(model.calibration, abs=1e-4)


@pytest.mark.parametrize(
    ("rows", "predicted"), [("false", 0), ("toxic = 0", 0), ("toxic = 1", 1)]
)
def test_scores_are_constant_when_training_data_lacks_a_class(
    labelled, odd_docs, rows, predicted
):
    scored_df = score_toxicity(odd_docs, train_toxicity(labelled.where(rows)))
    assert [
        row.predicted
        for row in scored_df.select("score", "predicted").distinct().collect()
    ] == [predicted]


def test_toxicity_scores_are_accurate_on_held_out_texts(spark, large_dir):
    labels = {
        doc_id: toxic for doc_id, _, toxic in read_table_rows(large_dir, "labels")
    }
    scored_pdf = plans.toxicity_scores(spark, large_dir).toPandas()
    assert list(scored_pdf.held_out) == [
        hash_bucket(doc_id, 5) == 0 for doc_id in scored_pdf.doc_id
    ]
    assert sorted(scored_pdf.doc_id) == sorted(
        row[0] for row in read_table_rows(large_dir)
    )
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.5)).all()
    test_pdf = (
        scored_pdf[scored_pdf.held_out]
        .assign(toxic=scored_pdf.doc_id.map(labels))
        .dropna()
    )
    assert (
        auc(test_pdf.toxic, test_pdf.score) > 0.95
        and (test_pdf.toxic == test_pdf.predicted).mean() > 0.98
    )
