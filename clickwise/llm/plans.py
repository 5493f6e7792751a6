"""Predefined queries that take ``(spark, data_dir)`` and apply each corpus operator to the full ``documents`` table.

Vocabulary files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, greatest, lit, sha2, size

from clickwise.execution import new_run_dir
from clickwise.llm import byte_bpe
from clickwise.llm.exact_dedup import find_duplicates
from clickwise.llm.language_id import identify_languages, train_language_crf
from clickwise.llm.language_model import score_documents
from clickwise.llm.line_dedup import remove_repeated_lines
from clickwise.llm.mixing import Source, Weights, mix_sources
from clickwise.llm.quality import rate_quality
from clickwise.llm.simhash import SimHashSpec, find_near_duplicates
from clickwise.llm.token_blocks import read_documents, write_token_blocks
from clickwise.llm.toxicity import score_toxicity, train_toxicity
from clickwise.llm.training_sample import labelled_texts
from clickwise.sources.tables import read_table, table_path

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS = {"doc_id": "bigint", "toxic": "int"}

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
NEAR_COPIES = SimHashSpec(shingle_words=4, max_distance=4)
SOURCE_WEIGHTS = (5, 2, 1)
MIN_WORDS = 50
# Maximum number of labelled ids per class from which the toxicity training sample is drawn.
LABELS_PER_CLASS = 4000


def load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and any additional ``columns`` from the ``documents`` table."""
    schema = {name: DOCUMENTS[name] for name in ("doc_id", "text", *columns)}
    return read_table(spark, table_path(data_dir, "documents"), schema)


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rotating_weights(sources: Sequence[Source]) -> Weights:
    """Assign ``SOURCE_WEIGHTS`` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def token_block_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token ids, then read back each document's offset, length and checksum."""
    path = new_run_dir(spark, "token-blocks")
    write_token_blocks(
        load_documents(spark, data_dir), path, vocabulary_path(TOKENIZER_FILE), end_id=0
    )
    tokenized = read_documents(spark, path, as_bytes=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line spans that already occur earlier in the corpus from each document."""
    return remove_repeated_lines(load_documents(spark, data_dir), window=3)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    return score_documents(load_documents(spark, data_dir), ~_in_fold(2, of=7), order=3)


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. Very short or mostly repetitive documents are rejected regardless of their score."""
    base_failed = (col("n_words") < MIN_WORDS) | (
        2 * col("n_repeat_words") > col("n_words")
    )
    return rate_quality(load_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        "quality",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and count its language switches, training on two of three folds."""
    docs = load_documents(spark, data_dir, "lang")
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, train_language_crf(docs.filter(~held_out)))
    n_switches = greatest(size("lang_spans") - 1, lit(0)).alias("n_switches")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_switches
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    return find_near_duplicates(load_documents(spark, data_dir), NEAR_COPIES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight the sources with a budget equal to the corpus size, repeating each document at most three times."""
    mixed = mix_sources(
        load_documents(spark, data_dir, "source"),
        rotating_weights,
        budget_share=1,
        max_repeats=3,
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels from four of five folds."""
    docs = load_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, table_path(data_dir, "labels"), LABELS).filter(~held_out)
    scored = score_toxicity(
        docs, train_toxicity(labelled_texts(docs, labels, "toxic", LABELS_PER_CLASS))
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_toxic_sentences"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    return encode_with_digests(load_documents(spark, data_dir)).drop("token_ids")


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``token_ids``, token count, and SHA-256 digests of the ids and the decoded bytes."""
    return byte_bpe.encode(
        docs, byte_bpe.read_ranks(vocabulary_path(RANKS_FILE)), round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    return find_duplicates(
        load_documents(spark, data_dir), keep="largest", fold_case=True
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` deterministic folds; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
