"""Word differences of sources against sums over all terms in plain Python."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from contrail.llm import source_divergence as sd
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least_docs, top_terms):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        words = TERM.findall((text or "").translate(LOWER))
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    out = []
    for lang in docs:
        terms = [t for t, n in docs[lang].items() if n >= least_docs]
        own = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(c):
            total = sum(c[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in terms}

        whole = shares(sum(own.values(), Counter()))
        priced = {s: shares(c) for s, c in own.items()}
        for s, p in priced.items():
            pairs = [("pair", o, sum(abs(p[t] - q[t]) for t in terms)) for o, q in priced.items() if o != s]
            gains = [("term", t, p[t] - whole[t]) for t in terms if own[s][t] and p[t] > whole[t]]
            for part in (pairs, sorted(gains, key=lambda x: (-x[2], x[1].encode()))[:top_terms]):
                part.sort(key=lambda x: (-x[2], x[1].encode()))
                out += [(lang, s, *x, rank) for rank, x in enumerate(part, 1)]
    return sorted(out)


def check(docs, least_docs=30, top_terms=50):
    got = sorted(map(tuple, sd.source_divergence(docs, least_docs, top_terms).collect()))
    want = expected(docs.select("lang", "source", "text").collect(), least_docs, top_terms)
    assert got == want
    return got


ODD = [
    ("en", "a", "The cat. THE dog's é É ß"), ("en", "a", "the cat"), ("en", "b", "cat cat cat\0dog x1y2"), ("en", "b", None),
    ("en", None, "the " * 3000), (None, "a", "alone"), (None, None, ""), ("fr", "a", ""), ("fr", "b", None), ("de", "solo", "wort wort"),
    ("en", "a", "the cat"), ("en", "c", "  \t 123 "), ("ja", "x", "日本語 日本語"), ("ja", "y", "日本語 中文 😀"),
]


@pytest.mark.parametrize("least_docs, top_terms", [(1, 50), (2, 2), (99, 5)])
def test_odd_rows(spark, least_docs, top_terms):
    docs = spark.createDataFrame(ODD, "lang string, source string, text string").withColumn("term", F.lit(1)).withColumn("n", F.lit(2))
    assert check(docs, least_docs, top_terms)


def test_many_groups_and_blocks(spark, monkeypatch):
    # Small blocks, so that terms and groups are dealt to many of them.
    monkeypatch.setattr(sd, "BLOCK_TERMS", 8)
    monkeypatch.setattr(sd, "BLOCK_GROUPS", 3)
    rows = [("en", f"s{i % 11}", " ".join("t" + "abcdefgh"[j % 8] * (j % 13) for j in range(i, i * 3))) for i in range(90)]
    assert len(check(spark.createDataFrame(rows, "lang string, source string, text string"), 1, 7)) > 11 * 10


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_documents(spark, scale):
    assert check(spark.read.parquet(f"{data_dir(scale)}/documents.parquet"))


def test_large_counts_stay_exact(spark):
    share = lambda n, total, size: spark.sql(f"select {n}L n, {total}L total, {size}L size").select(sd._share("n", "total", "size")).first()[0]
    for n, total, size in ((10**15, 3 * 10**15 + 7, 10**7), (0, 0, 0), (7, 7, 1)):
        assert share(n, total, size) == 1 + (10**9 * (n + 5) // (total + 5 * size) if size else 0)


def test_no_documents(spark):
    assert sd.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
