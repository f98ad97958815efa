"""Rearranged texts against a plain reading of their rules."""

import hashlib

import pytest
from pyspark.sql import functions as F

from contrail.llm.fill_in_middle import fill_in_middle, restored_text
from tests.conftest import data_dir


def expected(doc_id, text):
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    i, j = sorted((a % (n + 1), b % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return n, "plain", None, None, text
    if d % 100 < 20:
        return n, "spm", i, j - i, f"<S>{text[j:]}<P>{text[:i]}<M>{text[i:j]}"
    return n, "psm", i, j - i, f"<P>{text[:i]}<S>{text[j:]}<M>{text[i:j]}"


def check(docs):
    rows = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    got = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in rows), key=repr)
    want = sorted(((i, *expected(i, t or ""), t or "") for i, t in docs.select("doc_id", "text").collect()), key=repr)
    assert got == want
    return {r.form for r in rows}


def test_forms_and_round_trip(spark):
    # Made up: half marks at every place that a cut may fall on.
    texts = [None, "", "a", "ab", "<P", "<S<M<P", "S>M>P>", "a<P>b", "x<S>", "<M>", "\0\n\r  é😀" * 9, "😀", "<<<>>>" * 50, "long " * 60_000]
    rows = [(i * len(texts) + j, t, "en") for i in range(12) for j, t in enumerate(texts)] + [(None, "no id", "en"), (5, "again", "en"), (5, "again", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n", F.lit("taken")).withColumn("_text", F.lit(1))
    assert check(docs) == {"plain", "psm", "spm"}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_documents(spark, scale):
    check(spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text"))


def test_other_units(spark):
    docs = spark.createDataFrame([(i, "one\ntwo\nthree\n") for i in range(40)] + [(99, "no end")], "doc_id long, text string")
    for r in fill_in_middle(docs, unit=r"[^\n]*\n", rearranged_percent=100).collect():
        assert (r.n, r.form) == (0, "plain") if r.doc_id == 99 else r.n == 3 and r.prefix_chars in (0, 4, 8, 14)


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
