import hashlib
import os

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from clickwise.llm import byte_bpe, plans
from clickwise.llm.byte_bpe import SPLIT_PATTERN, decode, encode, merge_bytes
from clickwise.llm.exchange import dictionary_encode_words
from clickwise.sources.tables import create_small_df
from tests.llm.corpus import documents, read_table_rows
from tests.support import assert_rows_equal, physical_plan


@settings(deadline=None, max_examples=300)
@given(st.text("aab et'", max_size=60) | st.text(st.characters(max_codepoint=0x52F)))
def test_merge_bytes_matches_tiktoken(ranks, library_bpe, text):
    ids = [
        token
        for word in regex.findall(SPLIT_PATTERN, text)
        for token in merge_bytes(word.encode(), ranks)
    ]
    assert ids == library_bpe(text)


@pytest.mark.parametrize(
    "block_bytes", [1, 1 << 20], ids=["a block for each text", "large blocks"]
)
def test_edge_cases_match_tiktoken_and_round_trip(
    odd, odd_docs, ranks, library_bpe, block_bytes
):
    actual = encode(odd_docs, ranks, block_bytes=block_bytes, round_trip=True).select(
        "*", decode("token_ids", ranks)
    )
    assert_rows_equal(
        actual,
        [
            (doc_id, library_bpe(text), *[(text or "").encode()] * 2)
            for doc_id, text, *_ in odd
        ],
    )


def test_each_distinct_word_is_merged_once_per_corpus(
    spark, odd, odd_docs, ranks, monkeypatch
):
    merge_count = spark.sparkContext.accumulator(0)

    def counting_merge(word, ranks):
        merge_count.add(1)
        return merge_bytes(word, ranks)

    monkeypatch.setattr(byte_bpe, "merge_bytes", counting_merge)
    encode(odd_docs, ranks, block_bytes=2000)
    assert merge_count.value == len(
        {word for row in odd for word in regex.findall(SPLIT_PATTERN, row[1] or "")}
    )


@given(st.lists(st.lists(st.text("ab", max_size=2)), min_size=1))
@settings(deadline=None)
def test_dictionary_encoding_orders_words_by_frequency_across_chunks(chunks):
    all_words = [word for chunk in chunks for word in chunk]
    dictionary, indices = dictionary_encode_words(
        pa.array(chunk, pa.string()) for chunk in chunks
    )
    assert dictionary.take(indices).to_pylist() == all_words
    assert dictionary.to_pylist() == sorted(
        dict.fromkeys(all_words), key=all_words.count, reverse=True
    )


def test_token_id_lookup_does_not_shuffle(odd_docs, ranks):
    assert "Exchange" not in physical_plan(encode(odd_docs, ranks))


def test_encode_recovers_from_worker_crashes(
    odd, odd_docs, ranks, library_bpe, monkeypatch
):
    def crashing_merge(word, ranks):
        if word == b" ka" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return merge_bytes(word, ranks)

    monkeypatch.setattr(byte_bpe, "merge_bytes", crashing_merge)
    assert_rows_equal(
        encode(odd_docs, ranks),
        [(doc_id, library_bpe(text)) for doc_id, text, *_ in odd],
    )


def test_round_trip_query_matches_tiktoken(spark, medium_dir, library_bpe):
    def build_expected_row(doc_id, text, *_):
        ids = library_bpe(text)
        hash_inputs = " ".join(map(str, ids)), text
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    assert_rows_equal(
        plans.byte_bpe_round_trip(spark, medium_dir),
        [build_expected_row(*row) for row in read_table_rows(medium_dir)],
    )


def test_decode_propagates_null_and_rejects_unknown_ids(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_AT_ONCE", 2)
    rows = [
        ([ranks[b"a"], ranks[b"\xff"], ranks[b" the"]],),
        (None,),
        ([],),
        ([ranks[b"z"]] * 2,),
    ]
    decoded = (
        create_small_df(spark, rows, "ids array<int>")
        .coalesce(1)
        .select(decode("ids", ranks))
    )
    assert [row[0] for row in decoded.collect()] == [b"a\xff the", None, b"", b"zz"]
    with pytest.raises(Exception, match="out of bounds"):
        create_small_df(spark, [([10**6],)], "ids array<int>").select(
            decode("ids", ranks)
        ).collect()


def test_invalid_utf8_bytes_become_replacement_characters(spark, ranks, library_bpe):
    # The text deliberately contains invalid UTF-8.
    docs = documents(spark, [(1, "")]).selectExpr(
        "doc_id", "CAST(X'61FF62' AS STRING) AS text"
    )
    assert_rows_equal(encode(docs, ranks), [(1, library_bpe("a\ufffdb"))])


def test_empty_input_returns_no_rows(no_docs, ranks):
    assert encode(no_docs, ranks).select(decode("token_ids", ranks)).collect() == []
