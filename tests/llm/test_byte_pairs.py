"""Tokens against the library's own encoding of each whole text."""

import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from contrail.llm.byte_pairs import PATTERN, _encoding, _ranks, decode_byte_pairs, encode_byte_pairs, parts
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    return _encoding(_ranks(None), PATTERN)


ODD = [
    None, "", " ", "   ", "a  b   c", "it's we'll I'd 'sa x's", "tab\t\tand\r\n\n  lines \n", "日本語 。とても", "½ 😀😀 é", "\x1c a\x85 b\xa0\xa0 c 　d",
    "<|endoftext|> is text", "x" * 5000, " " * 5000, "1234567890 " * 700, "\0\x01", "word​ next", "a  b",
]


@pytest.mark.parametrize("part_chars", [1, 7, 1 << 16])
def test_tokens_equal_the_library_and_decode_exactly(spark, library, part_chars):
    rows = [*enumerate(ODD), (None, "no id"), (3, " "), (3, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("tokens", F.lit("taken")).withColumn("id", F.lit(0))
    documents = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text", F.lit("").alias("tokens"), F.lit(0).alias("id"))
    docs = docs.unionByName(documents)
    got = sorted(((r.doc_id, r.tokens, bytes(r.bytes)) for r in decode_byte_pairs(encode_byte_pairs(docs, part_chars=part_chars)).collect()), key=repr)
    assert got == sorted(((r.doc_id, library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect()), key=repr)


def test_parts_of_a_long_text():
    text = "Some words, 12 of them;  and\nlines. " * 5000
    cut = list(parts(text, 1000))
    assert "".join(cut) == text and max(map(len, cut)) < 1100


def test_part_of_a_character(spark):
    tokens = encode_byte_pairs(spark.createDataFrame([(1, "😀")], "doc_id long, text string"))
    first = decode_byte_pairs(tokens.withColumn("tokens", F.slice("tokens", 1, 1))).first()
    assert "😀".encode().startswith(bytes(first.bytes)) and len(first.bytes) < 4


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_byte_pairs(encode_byte_pairs(empty)).collect() == []
    assert bytes(decode_byte_pairs(spark.createDataFrame([(1, None)], "doc_id long, tokens array<int>")).first().bytes) == b""


def test_rank_file_of_choice(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.createDataFrame([(1, "Größe and größer")], "doc_id long, text string")
    other = encode_byte_pairs(docs, path)
    assert other.first().tokens != encode_byte_pairs(docs).first().tokens
    assert bytes(decode_byte_pairs(other, path).first().bytes).decode() == "Größe and größer"
