"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and membership in each language's lexicon.
Labels exist only at document level, so code-switched training sequences are synthesised by concatenating word runs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substr,
)

from clickwise.llm.batches import (
    WordCache,
    to_list_array,
    padded_code_points,
    letters_only,
    combine_hashes,
    offsets,
    segment_ids,
    concat_ranges,
    slice_by_bytes,
    split_words,
)
from clickwise.llm.crf import forward_backward, compute_marginals
from clickwise.llm.documents import sanitized_text, with_struct_fields
from clickwise.llm.training_sample import sample_by_class

UNDETERMINED = "und"

N_FEATURES = 1 << 17
MAX_NGRAM_LENGTH = 4
MAX_AFFIX_LENGTH = 5

_CHAINS_PER_STEP, _CHAIN_WORDS = 64, 48
# Inference batch size limit, measured as bytes of text times the number of languages.
_WORK_PER_BATCH = 5 << 20
_RESULT_SCHEMA = """
    lang_pred string, score double,
    lang_spans array<struct<lang: string, first_word: long, last_word: long, probability: double>>
"""


@dataclass(frozen=True)
class LanguageSpec:
    """Training configuration. Up to ``texts_per_language`` texts each contribute a passage of ``passage_chars``."""

    texts_per_language: int = 1000
    passage_chars: int = 1200
    lexicon_words: int = 1000
    mean_run_words: float = 24.0
    steps: int = 120
    step_size: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class LanguageCrf:
    """CRF model with emission weights, transition weights and a lexicon of each language's most frequent words."""

    languages: Sequence[str]
    lexicons: Sequence[Sequence[str]]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and feature indices. Lexicon features have the lowest indices."""
        code_points, char_word_ids = padded_code_points(words)
        word_ids = []
        feature_ids = []
        hashes = np.ones(len(code_points), np.uint64)
        # Words are padded with spaces, so affixes are the n-grams that start or end with a space.
        for n in range(1, max(MAX_NGRAM_LENGTH, MAX_AFFIX_LENGTH + 1) + 1):
            last_chars = code_points[n - 1 :]
            hashes = combine_hashes(hashes[: len(last_chars)], last_chars)
            start_word_ids = char_word_ids[: len(last_chars)]
            is_affix = (code_points[: len(last_chars)] == ord(" ")) | (
                last_chars == ord(" ")
            )
            is_feature = (start_word_ids == char_word_ids[n - 1 :]) & (
                is_affix | (n <= MAX_NGRAM_LENGTH)
            )
            word_ids.append(start_word_ids[is_feature])
            feature_ids.append(
                (hashes[is_feature] % N_FEATURES).astype(np.intp) + len(self.lexicons)
            )
        for language_id, lexicon in enumerate(self.lexicons):
            word_ids.append(
                np.flatnonzero(pc.is_in(words, pa.array(lexicon, pa.string())))
            )
            feature_ids.append(np.full(len(word_ids[-1]), language_id))
        return np.concatenate(word_ids), np.concatenate(feature_ids)

    def scores(self, words: pa.Array) -> np.ndarray:
        """Return emission scores with shape ``(n_words, n_languages)``."""
        word_ids, feature_ids = self.features(words)
        return _scatter_add_rows(self.weights, feature_ids, word_ids, len(words))


def train_language_crf(
    docs: DataFrame, spec: LanguageSpec = LanguageSpec()
) -> LanguageCrf:
    """Train a CRF on the ``text`` and ``lang`` columns, ignoring rows with no language or no letters."""
    languages, passages, language_slices = _sample_training_passages(docs, spec)
    words = passages.values
    passage_offsets = passages.offsets.to_numpy()
    lexicons = [
        _most_frequent_words(passages[part].flatten(), spec.lexicon_words)
        for part in language_slices
    ]
    weights = np.zeros((len(languages) + N_FEATURES, len(languages)), np.float32)
    model = LanguageCrf(
        languages,
        lexicons,
        weights,
        np.zeros((len(languages), len(languages)), np.float32),
    )

    rng = np.random.default_rng(spec.seed)
    chain_lengths = np.full(_CHAINS_PER_STEP, _CHAIN_WORDS)
    n_words = _CHAINS_PER_STEP * _CHAIN_WORDS
    language_offsets = np.array([0, *(part.stop for part in language_slices)])
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for _ in range(spec.steps if len(languages) > 1 else 0):
        run_lengths = rng.geometric(1 / spec.mean_run_words, n_words)
        run_lengths = run_lengths[
            : np.searchsorted(np.cumsum(run_lengths), n_words) + 1
        ]
        language_ids = rng.integers(len(languages), size=len(run_lengths))
        passage_ids = rng.integers(
            language_offsets[language_ids], language_offsets[language_ids + 1]
        )
        starts = passage_offsets[passage_ids]
        sizes = np.diff(passage_offsets)[passage_ids]
        positions = starts.repeat(run_lengths) + concat_ranges(
            rng.integers(sizes), run_lengths
        ) % sizes.repeat(run_lengths)
        one_hot_labels = np.eye(len(languages), dtype=np.float32)[
            language_ids.repeat(run_lengths)[:n_words]
        ]

        word_ids, feature_ids = model.features(words.take(positions[:n_words]))
        scores = _scatter_add_rows(model.weights, feature_ids, word_ids, n_words)
        marginals, expected_transitions = forward_backward(
            scores, chain_lengths, model.transitions
        )
        chain_labels = one_hot_labels.reshape(len(chain_lengths), _CHAIN_WORDS, -1)
        observed_transitions = np.einsum(
            "cwa,cwb->ab", chain_labels[:, :-1], chain_labels[:, 1:]
        )
        gradient = _scatter_add_rows(
            one_hot_labels - marginals, word_ids, feature_ids, len(model.weights)
        )
        _adagrad_step(model.weights, weight_accumulator, gradient, spec.step_size)
        _adagrad_step(
            model.transitions,
            transition_accumulator,
            observed_transitions - expected_transitions,
            10 * spec.step_size,
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to ``docs``, using only the text.

    ``lang_pred`` is the language with the highest expected fraction of the text's letters, and ``score`` is that
    fraction. Ties are broken by byte order. Each span is a run of words with the same most likely language, along
    with their mean ``probability``. Word indices are zero-based, and words with no letters are skipped.

    Null texts and texts with no letters get ``und``, a score of 0 and no spans, as do all texts if the model has no
    languages. Rows are classified independently, regardless of id. Existing output columns are overwritten, and
    empty input returns an empty result.
    """
    n_languages = len(model.languages)

    def score_words(words: pa.Array) -> pa.Array:
        """Return each word's letter count followed by its score for each language."""
        letters = letters_only(words)
        letter_counts = pc.utf8_length(letters).to_numpy() * bool(n_languages)
        rows = np.column_stack([letter_counts, model.scores(letters)]).astype(
            np.float32
        )
        return pa.FixedSizeListArray.from_arrays(rows.ravel(), n_languages + 1)

    def label_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_cache = WordCache(score_words)
        for texts in batches:
            parts = slice_by_bytes(texts, _WORK_PER_BATCH // max(n_languages, 4))
            yield pa.concat_arrays(
                [_label_texts(texts[part], score_cache, model) for part in parts]
            )

    return with_struct_fields(
        docs, arrow_udf(label_batches, _RESULT_SCHEMA)(sanitized_text())
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageCrf,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, classified as one of ``languages`` (default: any) with at least ``min_score``."""
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    is_allowed = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.filter(is_allowed & (col("score") >= min_score)).select("row.*")


def _label_texts(
    texts: pa.Array, score_cache: WordCache, model: LanguageCrf
) -> pa.StructArray:
    words, words_per_text = split_words(texts)
    rows = (
        score_cache(words)
        .flatten()
        .to_numpy()
        .reshape(len(words), len(model.languages) + 1)
    )
    positions = np.flatnonzero(rows[:, 0])
    rows, text_ids = rows[positions], segment_ids(words_per_text)[positions]
    positions -= offsets(words_per_text)[text_ids]

    # The extra last column represents UNDETERMINED and is never assigned to a word.
    names = pa.array([*model.languages, UNDETERMINED])
    fractions = np.zeros((len(texts), len(model.languages) + 1))
    marginals, lengths = np.zeros((0, 1)), np.bincount(text_ids, minlength=len(texts))
    if len(rows):
        marginals = compute_marginals(rows[:, 1:], lengths, model.transitions)
        letter_counts = np.column_stack(
            [
                np.bincount(text_ids, marginal * rows[:, 0], len(texts))
                for marginal in marginals.T
            ]
        )
        fractions[:, :-1] = letter_counts / np.maximum(
            letter_counts.sum(axis=1, keepdims=True), 1e-9
        )

    labels = marginals.argmax(axis=1)
    span_starts = np.flatnonzero(
        np.diff(labels, prepend=-1) | np.diff(text_ids, prepend=-1)
    )
    span_lengths = np.diff(span_starts, append=len(labels))
    probability = (
        np.bincount(
            segment_ids(span_lengths), marginals[np.arange(len(labels)), labels]
        )
        / span_lengths
    )
    spans = pa.StructArray.from_arrays(
        [
            names.take(labels[span_starts]),
            positions[span_starts],
            positions[span_starts + span_lengths - 1],
            probability.clip(0, 1),
        ],
        ["lang", "first_word", "last_word", "probability"],
    )
    predicted = names.take(
        np.where(lengths > 0, fractions.argmax(axis=1), len(model.languages))
    )
    fields = [
        predicted,
        fractions.max(axis=1),
        to_list_array(spans, np.bincount(text_ids[span_starts], minlength=len(texts))),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "lang_spans"])


def _sample_training_passages(
    docs: DataFrame, spec: LanguageSpec
) -> tuple[list[str], pa.ListArray, list[slice]]:
    """Return the languages, the tokenized passages and the slice of passages for each language."""
    sample = sample_by_class(docs, "lang", spec.texts_per_language, spec.seed)
    start = (
        pmod(F.hash("text"), greatest(length("text") - spec.passage_chars + 1, lit(1)))
        + 1
    )
    passage = substr("text", start, lit(spec.passage_chars)).alias("text")
    table = sample.select(col("label").cast("string"), "rank", passage).toArrow()
    table = table.sort_by([("label", "ascending"), ("rank", "ascending")])

    words, words_per_text = split_words(table["text"].combine_chunks())
    letters = letters_only(words)
    has_letter = pc.binary_length(letters).to_numpy() > 0
    word_counts = np.bincount(
        segment_ids(words_per_text)[has_letter], minlength=len(table)
    )
    language_counts = table["label"].filter(word_counts > 0).value_counts()
    bounds = offsets(language_counts.field("counts").to_numpy()).tolist()
    passages = to_list_array(letters.filter(has_letter), word_counts[word_counts > 0])
    return (
        language_counts.field("values").to_pylist(),
        passages,
        list(map(slice, bounds, bounds[1:])),
    )


def _most_frequent_words(words: pa.Array, limit: int) -> list[str]:
    # Exclude words seen only once or twice to avoid overfitting the training sample.
    top_words = words.value_counts().sort("descending", "counts")[:limit]
    return (
        top_words.filter(pc.greater(top_words.field("counts"), 2))
        .field("values")
        .to_pylist()
    )


def _scatter_add_rows(
    matrix: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_targets: int
) -> np.ndarray:
    """Accumulate each row ``matrix[sources[i]]`` into row ``targets[i]`` of a new matrix."""
    sums = np.zeros((n_targets, matrix.shape[1]), np.float32)
    for column in range(matrix.shape[1]):
        sums[:, column] = np.bincount(targets, matrix[:, column][sources], n_targets)
    return sums


def _adagrad_step(
    params: np.ndarray, accumulator: np.ndarray, gradient: np.ndarray, step_size: float
) -> None:
    """Apply one AdaGrad update in place."""
    accumulator += gradient**2
    params += step_size * gradient / np.sqrt(accumulator)
