import zlib
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from clickwise.llm import pfor, plans
from clickwise.llm.batches import WordCache
from clickwise.llm.token_blocks import read_documents, read_range, write_token_blocks
from clickwise.llm.tokenizing import TextEncoder
from tests.llm.corpus import read_table_rows
from tests.support import assert_rows_equal

BOUNDARY_CHARS = "  \n\n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000'sld1.,é¢あ😀"


def load_tokenizer(file_name=plans.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(plans.vocabulary_path(file_name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def library():
    tokenizer = load_tokenizer()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(load_tokenizer().to_str())


@settings(deadline=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.floats(0.01, 1),
    st.integers(0, 2**32 - 1),
)
def test_pfor_round_trips_arbitrary_values(
    count, typical_bits, outlier_bits, percentile, base
):
    rng = np.random.default_rng(count)
    deltas = rng.integers(
        0, np.where(rng.random(count) < 0.1, 2**outlier_bits, 2**typical_bits)
    )
    values = ((base + deltas) % 2**32).astype(np.uint32)
    encoded, block_offsets = pfor.encode(values, percentile)
    np.testing.assert_array_equal(pfor.decode(encoded, block_offsets)[:count], values)


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 1000 + np.arange(128) % 8
    values[[5, 77]] = 1000 + (300 << 3) + 2, 1000 + (1 << 3)
    encoded, block_offsets = pfor.encode(values)
    assert list(block_offsets) == [0] and list(encoded[:7]) == [232, 3, 0, 0, 3, 2, 2]
    assert list(encoded[7 + 48 :]) == [5, 44, 1, 77, 1, 0]
    assert len(pfor.encode(values, percentile=1)[0]) == 7 + 16 * 12


def test_pfor_blocks_decode_independently():
    values = np.random.default_rng(0).zipf(1.3, 640) % 50_000
    encoded, block_offsets = pfor.encode(values)
    encoded[: block_offsets[2]] = encoded[block_offsets[3] :] = 0xFF
    np.testing.assert_array_equal(
        pfor.decode(encoded, block_offsets[2:3]), values[256:384]
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(BOUNDARY_CHARS, max_size=30) | st.text(), max_size=6))
def test_chunked_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == [
        library(text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer = load_tokenizer("word_bpe_49k.json")
    texts = ["Hello,  World", ""]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert TextEncoder(tokenizer.to_str())(pa.array(texts)).to_pylist() == expected


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.compute.binary_length(words)

    cache = WordCache(compute_lengths, capacity=25)
    actual = [
        cache(pa.array(text.split())).to_pylist()
        for text in ("a bb a", "bb ccc", "a ccc")
    ]
    assert actual == [[1, 2, 1], [2, 3], [1, 3]]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_edge_case_rows_form_contiguous_token_stream_in_id_order(
    spark, odd, odd_docs, library, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = str(tmp_path / "stream")
    tokenizer_file = plans.vocabulary_path(plans.TOKENIZER_FILE)
    write_token_blocks(odd_docs, path, tokenizer_file, end_id=50256, segment_bytes=2000)
    rows = read_documents(spark, path).orderBy("start").collect()
    assert Counter((row.doc_id, *row.token_ids) for row in rows) == Counter(
        (r[0], *library(r[1]), 50256) for r in odd
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    files = sorted((tmp_path / "stream" / "segments").glob("*.parquet"))
    written_ids = [
        doc_id
        for file in files
        for ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in ids
    ]
    assert len(files) > 3 and written_ids == sorted(
        written_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert written_ids == [row.doc_id for row in rows]

    stream = list(enumerate(chain.from_iterable(row.token_ids for row in rows)))
    for start, stop in (
        (0, 1),
        (127, 3000),
        (len(stream) - 130, len(stream) + 9),
        (5, 5),
    ):
        assert_rows_equal(read_range(spark, path, start, stop), stream[start:stop])
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_blocks(odd_docs, path, tokenizer_file)


def test_token_block_digests_match_reference_tokenizer(spark, medium_dir, library):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(read_table_rows(medium_dir)):
        token_ids = np.array([*library(text), 0], "<u4")
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        start += len(token_ids)
    assert_rows_equal(plans.token_block_digests(spark, medium_dir), expected)


def test_empty_input_produces_empty_stream(spark, no_docs, tmp_path):
    write_token_blocks(
        no_docs, str(tmp_path), plans.vocabulary_path(plans.TOKENIZER_FILE)
    )
    assert (
        read_documents(spark, str(tmp_path)).collect()
        == read_range(spark, str(tmp_path), 0, 9).collect()
        == []
    )
