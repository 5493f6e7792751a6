import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from clickwise.llm import simhash
from clickwise.sources.tables import write_parquet
from tests.llm.corpus import fold, read_table_rows, words
from tests.llm.test_simhash import brute_force_near_dedup
from tests.support import assert_rows_equal, broadcast_plans


def test_each_stage_processes_previous_stage_output(
    spark, medium_dir, library_bpe, tmp_path
):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    results = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = write_parquet(stage(spark, docs, medium_dir), str(tmp_path / name))
        results.append(docs.collect())
    lang_filtered, exact_deduped, near_deduped, mixed, encoded = results

    assert len(lang_filtered) > 0.99 * len(read_table_rows(medium_dir))
    assert sorted(exact_deduped) == sorted(
        {fold(row.text): row for row in sorted(lang_filtered)}.values()
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        row[0] for row in brute_force_near_dedup(exact_deduped) if row[-1]
    )
    assert len(near_deduped) < len(exact_deduped) < len(lang_filtered)
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) in (2, 3)
    n_words_before, n_words_after = (
        sum(len(words(row.text)) for row in rows) for rows in (near_deduped, mixed)
    )
    assert n_words_after == pytest.approx(n_words_before, rel=0.02)
    assert sorted(
        (row.doc_id, row.token_ids, row.decoded_sha256) for row in encoded
    ) == sorted(
        (
            row.doc_id,
            library_bpe(row.text),
            hashlib.sha256(row.text.encode()).hexdigest(),
        )
        for row in mixed
    )
    assert_rows_equal(corpus_pipeline.run(spark, medium_dir), encoded)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, stage):
    assert stage(spark, no_docs, "").collect() == []
    result = stage(spark, odd_docs, "")
    if stage is corpus_pipeline.tokenize:
        assert len(result.collect()) == odd_docs.count()
    else:
        assert result.dtypes == odd_docs.dtypes and set() < set(result.collect()) < set(
            odd_docs.collect()
        )


def test_near_dedup_does_not_broadcast_signature_index(
    spark, odd_docs, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "10m")
    broadcasts, original_stored = [], simhash.stored

    def record_broadcasts(df, purpose):
        broadcasts.extend(broadcast_plans(df))
        return original_stored(df, purpose)

    monkeypatch.setattr(simhash, "stored", record_broadcasts)
    corpus_pipeline.deduplicate_nearly(spark, odd_docs, "")
    assert broadcasts and not any("posexplode" in plan for plan in broadcasts)
