"""Chunked encoding against the tiktoken library, and the round trip of decoding."""

from __future__ import annotations

import os
import random

import pytest

from reelrank.llm import byte_encoding
from reelrank.llm.bpe import PIECES

PARTS = [*"ab eZ\n\t!é'", "the", "  ", "\n\n", " \n", "'re", "'v", "'s", "ll", "...", "12", "你好", "\x1c", "\xa0", "<|endoftext|>", "🙂", "'rea", "\r\n"]


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(ranks):
    tiktoken = pytest.importorskip("tiktoken")
    return tiktoken.Encoding("test", pat_str=PIECES, mergeable_ranks=byte_encoding.read_ranks(ranks), special_tokens={})


def _texts():
    pick = random.Random(8)
    mixed = ["".join(pick.choices(PARTS, k=pick.randint(0, 60))) for _ in range(600)]
    endless = ["x" * 300, " " * 301 + "x", "é" * 99, "1" * 50 + "a" * 70 + " " * 40, "'re" * 60, "!'" * 50 + "s" * 50]
    return [None, "", " ", "word", "word", *endless, *mixed]


@pytest.mark.parametrize(("chunk", "overlap"), [(11, 5), (40, 8), (1 << 16, 256)])
def test_ids_are_the_librarys_and_decode_to_the_text(spark, ranks, library, chunk, overlap):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id long, text string, ids string")
    encoded = byte_encoding.encode_documents(docs, ranks, chunk=chunk, overlap=overlap)
    got = {r.doc_id: r for r in byte_encoding.decode_documents(encoded, ranks).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode_ordinary(text or ""), repr(text)
        assert bytes(got[i].decoded).decode() == (text or "")


def test_equal_long_rows_each_give_a_row(spark, ranks, library):
    docs = spark.createDataFrame([(1, "so it goes " * 20)] * 3 + [(None, "so it goes " * 20)], "doc_id long, text string")
    rows = byte_encoding.encode_documents(docs, ranks, chunk=50, overlap=10).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "1", "None"]
    assert all(r.ids == library.encode_ordinary("so it goes " * 20) for r in rows)


def test_a_million_blanks(spark, ranks):
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "x")], "doc_id long, text string")
    decoded = byte_encoding.decode_documents(byte_encoding.encode_documents(docs, ranks), ranks)
    assert decoded.selectExpr("decode(decoded, 'UTF-8') = repeat(' ', 1000000) || 'x' as same").first().same


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_encoding.decode_documents(byte_encoding.encode_documents(docs, ranks), ranks).count() == 0
