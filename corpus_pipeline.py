"""Corpus preprocessing pipeline: language filtering, exact and near deduplication, source mixing and tokenization.

Each stage maps ``(spark, docs, data_dir)`` to a DataFrame and fits any model or statistics on its own input. All but
the last return rows of ``docs`` unchanged. See each stage's operator for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from clickwise.execution import new_run_dir
from clickwise.llm import plans
from clickwise.llm.exact_dedup import drop_exact_duplicates
from clickwise.llm.language_id import filter_by_language, train_language_crf
from clickwise.llm.mixing import mix_sources, explode_copies
from clickwise.llm.simhash import drop_near_duplicates
from clickwise.sources.tables import write_parquet


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or in which no known language covers at least half of the letters.

    Rows without a ``lang`` label can be kept, but if no row is labelled, no language is learned and all are dropped.
    """
    return filter_by_language(docs, train_language_crf(docs), min_score=0.5)


def deduplicate_exactly(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Ignore ASCII case and treat null text as empty."""
    return drop_exact_duplicates(docs, keep="largest", fold_case=True)


def deduplicate_nearly(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, plans.NEAR_COPIES)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample by source weight, treating null as a source. Each row appears zero to three times and keeps its id."""
    packed_df = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    return explode_copies(
        mix_sources(packed_df, plans.rotating_weights, budget_share=1, max_repeats=3)
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` (empty for null text), with digests of the ids and of the decoded bytes."""
    return plans.encode_with_digests(docs)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = plans.load_documents(spark, data_dir, *plans.DOCUMENTS)
    run_dir = new_run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, data_dir), f"{run_dir}/{name}")
    return docs
