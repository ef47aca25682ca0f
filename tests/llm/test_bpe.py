"""Test that BPE encoding matches tiktoken and decoding restores the original text."""

import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from gustline.llm import bpe, queries
from tests.llm.texts import documents, make_edge_case_rows, read, normalize_rows


@pytest.fixture(scope="module")
def vocabulary():
    return queries.read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.mark.parametrize("block_words", [1, bpe.BLOCK_WORDS])
def test_token_ids_match_tiktoken_and_round_trip(
    spark, vocabulary, library, block_words
):
    rows = [
        *make_edge_case_rows(),
        (1, "It's  <|endoftext|> they'LL  12345 ½ ²\n\n\n x 　  \x1f!  "),
        (2, "".join(f"a{chr(code)}1{chr(code)} " for code in range(0, 0x3400, 3))),
    ]
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, block_words)
    actual = encoded_df.withColumn(
        "bytes", bpe.decode(spark, "token_ids", vocabulary)
    ).collect()
    expected = [
        (n, library.encode_ordinary(text or ""), (text or "").encode())
        for n, text in rows
    ]
    assert normalize_rows(actual) == normalize_rows(expected)


@settings(deadline=None)
@given(st.text("aabenté", min_size=1, max_size=200))
def test_merge_pairs_prefers_lowest_rank_then_leftmost(vocabulary, library, word):
    assert bpe.merge_pairs(word.encode(), vocabulary.ranks) == library.encode_ordinary(
        word
    )


def test_decode_preserves_null_and_raises_on_unknown_ids(spark, vocabulary):
    def decode_ids(ids):
        df = spark.createDataFrame([(ids,)], "ids array<int>")
        return df.select(bpe.decode(spark, "ids", vocabulary)).first()[0]

    assert decode_ids(None) is None
    with pytest.raises(PythonException):
        decode_ids([len(vocabulary.ranks)])


def test_empty_input(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_report_hashes_token_ids_and_decoded_bytes(spark, sample, library):
    expected = []
    for doc_id, text in read(sample, "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert normalize_rows(
        queries.token_round_trip(spark, sample).collect()
    ) == normalize_rows(expected)
