"""Sentence-level toxicity classification using an SVM with a subsequence string kernel and Nystrom approximation.

The kernel between two sentences is the sum of the string kernel over all pairs of their distinct words. A sentence's
margin therefore decomposes into a sum over its words, and each task evaluates a word only once. Punctuation inside a
word is ignored, space-separated single letters are joined, and the kernel tolerates inserted and missing letters.

Training uses multiple-instance learning (Andrews et al., 2002): sentences inherit their document's label. Most
sentences in a toxic document are non-toxic, so only the highest-scoring ones are treated as positive. They are
selected by word frequencies at first, and then by the margins of each successive fit.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    explode,
    length,
    lit,
    log1p,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from clickwise.llm.batches import (
    WordCache,
    to_list_array,
    letters_only,
    offsets,
    segment_ids,
    slice_by_bytes,
    split_words,
)
from clickwise.llm.documents import sanitized_text, with_struct_fields
from clickwise.llm.linear import fit_logistic, fit_svm
from clickwise.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from clickwise.llm.training_sample import sample_by_class

# A sentence ends at a newline or at terminal punctuation followed by whitespace. Runs of over 40 words are split.
_SENTENCE_PATTERN = r"\S++(?:(?<![.!?])[^\S\n]++\S++){0,39}"
_SPACE_BETWEEN_SINGLE_LETTERS = r" (?=\p{L}(?![\p{L}\p{N}']))(?<=(?<!\S)\p{L} )"

_MAX_TRAINING_SENTENCE_LENGTH = 1000
_SENTENCES_PER_BATCH = 1000
_BYTES_PER_BATCH = 4 << 20
# The toxic/non-toxic frequency ratio above which a word is associated with toxicity, and the log-likelihood ratio at
# which that association is considered significant.
_MIN_RATE_RATIO, _CLEAR_LEANING = 5, 9
# Sentences with a margin at or below this value contribute no evidence of toxicity.
_HARMLESS_MARGIN = -0.5
_FINDINGS_SCHEMA = (
    "evidence double, n_sentences long, n_toxic_sentences long, worst_sentence string"
)


@dataclass(frozen=True)
class ToxicitySpec:
    """Training hyperparameters and sample size limits.

    The SVM is trained on at most ``sentences_per_text`` sentences from each of ``texts_per_class`` documents per
    class. Its scores are calibrated on at most twice as many full documents.
    """

    texts_per_class: int = 1500
    sentences_per_text: int = 30
    n_landmarks: int = 320
    kernel: SubsequenceKernel = SubsequenceKernel()
    cost: float = 3.0
    fits: int = 3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Per-landmark weights, a bias, and the logistic calibration that maps a document's findings to its score."""

    landmarks: LandmarkIndex
    weights: np.ndarray
    bias: float
    calibration: tuple[float, float, float] = (0.0, 0.0, 0.0)


def train_toxicity(
    docs: DataFrame, spec: ToxicitySpec = ToxicitySpec()
) -> ToxicityModel:
    """Train a model on ``text`` and the 0/1 label ``toxic``, ignoring rows with any other label or without text.

    If a class is missing, every document gets the same score, which is below 0.5 unless all training data was toxic.
    """
    labelled_df = docs.select("text", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sample_df = sample_by_class(
        labelled_df, "toxic", 2 * spec.texts_per_class, spec.seed
    )
    # Hold out half of the non-toxic documents so that calibration reflects the false positive rate on unseen data.
    is_train = when(col("label") == 1, col("rank") <= spec.texts_per_class).otherwise(
        col("rank") % 2 == 1
    )
    model = _fit_sentence_svm(
        _sample_training_sentences(sample_df.filter(is_train), spec), spec
    )

    calibration_df = sample_df.filter((col("label") == 1) | ~is_train).select(
        "label", "rank", _compute_findings(model).alias("found")
    )
    rows = sorted(
        calibration_df.select("label", "rank", *_pool_evidence(col("found"))).collect()
    )
    matrix = np.array(rows, float).reshape(-1, 4)
    return replace(
        model,
        calibration=tuple(fit_logistic(matrix[:, 2:], matrix[:, 0] == 1).tolist()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted``, ``n_toxic_sentences`` and ``worst_sentence``, the most toxic of those.

    ``predicted`` is 1 when the score is at least 0.5. Every sentence is scored, and only the text affects the result.
    Null text is treated as empty text, which has no sentences. Rows are scored independently, regardless of their ID.
    Existing columns with the same names as the outputs are overwritten, and empty input produces empty output.
    """
    findings, (*coefs, intercept) = _compute_findings(model), model.calibration
    score = 1 / (
        1
        + exp(
            -intercept
            - sum(
                coef * x
                for coef, x in zip(coefs, _pool_evidence(findings), strict=True)
            )
        )
    )
    fields = struct(
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        *(
            findings[name].alias(name)
            for name in ("n_toxic_sentences", "worst_sentence")
        ),
    )
    return with_struct_fields(docs, fields)


def _split_sentences() -> Column:
    return regexp_extract_all(
        regexp_replace(sanitized_text(), _SPACE_BETWEEN_SINGLE_LETTERS, ""),
        lit(_SENTENCE_PATTERN),
        0,
    )


def _build_word_sets(
    sentences: pa.Array, normalise: Callable[[pa.Array], pa.Array] = letters_only
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the distinct word IDs of each sentence (flattened), and the number of IDs per sentence."""
    tokens, lengths = split_words(sentences)
    encoded_tokens = tokens.dictionary_encode()
    words = normalise(encoded_tokens.dictionary).dictionary_encode()
    word_ids = words.indices.to_numpy()[encoded_tokens.indices.to_numpy()]
    has_letter = (pc.binary_length(words.dictionary).to_numpy() > 0)[word_ids]
    pairs = np.sort(
        (segment_ids(lengths).astype(np.int64) << 32 | word_ids)[has_letter]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return (
        words.dictionary,
        pairs & 0xFFFFFFFF,
        np.bincount(pairs >> 32, minlength=len(lengths)),
    )


def _pool_evidence(findings: Column) -> list[Column]:
    """Return the total evidence and evidence density features. Both are 0 without evidence, regardless of length."""
    return [
        log1p(findings["evidence"]),
        sqrt(findings["evidence"] / (findings["n_sentences"] + 1)),
    ]


def _compute_findings(model: ToxicityModel) -> Column:
    """Return a struct of SVM results per row. ``evidence`` sums sentence margins in excess of ``_HARMLESS_MARGIN``."""

    def score_words(words: pa.Array) -> pa.Array:
        return pa.array(model.landmarks.similarities(words, model.weights))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalise_cached = WordCache(letters_only)
        score_cached = WordCache(score_words)
        for docs in batches:
            sentences = docs.flatten()
            n_sentences = docs.value_lengths().to_numpy().astype(np.int64)
            margins = np.full(len(sentences), model.bias)
            doc_idx = segment_ids(n_sentences)
            for chunk in slice_by_bytes(sentences, _BYTES_PER_BATCH):
                vocab, word_ids, lengths = _build_word_sets(
                    sentences[chunk], normalise_cached
                )
                margins[chunk] += np.bincount(
                    segment_ids(lengths),
                    score_cached(vocab).to_numpy()[word_ids],
                    len(lengths),
                )
            evidence = np.bincount(
                doc_idx, np.maximum(margins - _HARMLESS_MARGIN, 0), len(docs)
            ).astype(float)
            toxic_idx = np.flatnonzero(margins > 0)
            n_toxic = np.bincount(doc_idx[toxic_idx], minlength=len(docs))
            ranked_idx = np.append(
                toxic_idx[np.lexsort([-margins[toxic_idx], doc_idx[toxic_idx]])], 0
            )
            worst_sentences = sentences.take(
                pa.array(ranked_idx[offsets(n_toxic)[:-1]], mask=n_toxic == 0)
            )
            field_names = [
                "evidence",
                "n_sentences",
                "n_toxic_sentences",
                "worst_sentence",
            ]
            yield pa.StructArray.from_arrays(
                [evidence, n_sentences, n_toxic, worst_sentences], field_names
            )

    return arrow_udf(score_batches, _FINDINGS_SCHEMA)(_split_sentences())


def _sample_training_sentences(sample_df: DataFrame, spec: ToxicitySpec) -> pa.Table:
    """Collect a random sample of sentences from each document, along with its ``label`` and ``rank``."""
    eligible = F.filter(
        _split_sentences(),
        lambda sentence: length(sentence) <= _MAX_TRAINING_SENTENCE_LENGTH,
    )
    shuffled = sort_array(
        transform(
            eligible,
            lambda sentence: struct(xxhash64(sentence), sentence.alias("text")),
        )
    )
    sentence_col = explode(F.slice(shuffled["text"], 1, spec.sentences_per_text)).alias(
        "sentence"
    )
    return sample_df.select("label", "rank", sentence_col).toArrow()


def _deduplicate_and_tokenize(table: pa.Table) -> pa.Table:
    """Deduplicate sentences and add ``words``. A sentence found in any non-toxic document is labelled non-toxic."""
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    table = table.take(pc.index_in(table["sentence"].unique(), table["sentence"]))
    vocab, word_ids, lengths = _build_word_sets(table["sentence"].combine_chunks())
    return table.append_column(
        "words", to_list_array(vocab.take(word_ids), lengths)
    ).filter(lengths > 0)


def _fit_sentence_svm(table: pa.Table, spec: ToxicitySpec) -> ToxicityModel:
    table = _deduplicate_and_tokenize(table)
    sentences = table["words"].combine_chunks()
    doc_idx = table["rank"].to_numpy()
    in_toxic_doc = table["label"].to_numpy() == 1
    if in_toxic_doc.all() or not in_toxic_doc.any():
        return ToxicityModel(
            LandmarkIndex(spec.kernel, []), np.zeros(0, np.float32), -1.0
        )

    landmarks, sentence_llr = _choose_landmarks(
        table["sentence"].combine_chunks(), in_toxic_doc, spec
    )
    projection = landmarks.nystrom_map()
    features = np.empty((len(sentences), projection.shape[1]), np.float32)
    for start in range(0, len(sentences), _SENTENCES_PER_BATCH):
        batch = sentences.slice(start, _SENTENCES_PER_BATCH)
        words = batch.flatten().dictionary_encode()
        word_similarities = landmarks.similarities(words.dictionary)[
            words.indices.to_numpy()
        ]
        sentence_similarities = np.add.reduceat(
            word_similarities, offsets(batch.value_lengths().to_numpy())[:-1]
        )
        features[start : start + len(batch)] = sentence_similarities @ projection

    def select_positives(scores: np.ndarray, threshold: float) -> np.ndarray:
        """Flag the top-scoring sentence in each toxic document, plus any of its others that reach ``threshold``."""
        max_scores = np.full(doc_idx.max() + 1, -np.inf)
        np.maximum.at(max_scores, doc_idx[in_toxic_doc], scores[in_toxic_doc])
        return in_toxic_doc & (scores >= np.minimum(max_scores[doc_idx], threshold))

    is_toxic = select_positives(sentence_llr, _CLEAR_LEANING) & (sentence_llr > 0)
    for _ in range(spec.fits):
        weights, bias = fit_svm(
            features, is_toxic, spec.cost * (is_toxic | ~in_toxic_doc)
        )
        is_toxic = select_positives(features @ weights + bias, 0)
    return ToxicityModel(landmarks, projection @ weights, bias)


def _choose_landmarks(
    sentences: pa.Array, in_toxic_doc: np.ndarray, spec: ToxicitySpec
) -> tuple[LandmarkIndex, np.ndarray]:
    """Select as landmarks the words most associated with toxic documents and the words most confusable with them.

    Also returns the maximum word log-likelihood ratio (LLR) of each sentence. The null hypothesis is that the word
    is no more frequent in toxic documents than in non-toxic ones.
    """
    tokens, lengths = split_words(sentences)
    words = letters_only(tokens).dictionary_encode()
    word_ids = words.indices.to_numpy().astype(np.int64)
    vocab_size = len(words.dictionary)
    prev_word_ids = np.roll(word_ids, 1)
    prev_word_ids[offsets(lengths)[:-1]] = vocab_size
    # Count each word once per distinct bigram so that near-duplicate documents have little effect.
    bigrams = prev_word_ids * vocab_size + word_ids
    token_labels = in_toxic_doc.repeat(lengths)
    counts = np.stack(
        [
            np.bincount(
                np.unique(bigrams[token_labels == label]) % vocab_size,
                minlength=vocab_size,
            )
            for label in (0, 1)
        ]
    )
    expected = np.outer(counts.sum(axis=1) / counts.sum(), counts.sum(axis=0))
    lift = counts / expected
    word_llr = (counts * np.log(np.maximum(lift, 1e-9))).sum(axis=0) * (
        lift[1] > _MIN_RATE_RATIO * lift[0]
    )

    ranked_ids = np.argsort(-word_llr, kind="stable")
    toxic_ids, other_ids = np.split(
        ranked_ids, [min(np.count_nonzero(word_llr), spec.n_landmarks * 3 // 5)]
    )
    similarity = LandmarkIndex(
        spec.kernel, words.dictionary.take(toxic_ids).to_pylist()
    ).similarities(
        words.dictionary.take(other_ids), np.ones(len(toxic_ids), np.float32)
    )
    confusable_ids = other_ids[
        np.argsort(-similarity * np.sqrt(counts[0, other_ids]), kind="stable")
    ]
    landmarks = words.dictionary.take(
        np.concatenate([toxic_ids, confusable_ids])[: spec.n_landmarks]
    )
    return LandmarkIndex(spec.kernel, landmarks.to_pylist()), np.maximum.reduceat(
        word_llr[word_ids], offsets(lengths)[:-1]
    )
