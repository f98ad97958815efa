"""Quality rules for texts: fixed rules, and robust outliers among the rest.

Each text becomes a vector of transformed statistics.  For every language and
source a minimum-covariance-determinant estimate finds the centre and shape of
the most concentrated three quarters of the texts; texts at a large
Mahalanobis distance from it are rejected.  The estimate covers all texts: its
concentration steps are grouped sums over the table of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement as pairs
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import stored
from contrail.llm.words import sequence_hash, spans_hash, words_of

REPEAT_WORDS = 5
_SYMBOL = np.zeros(256, bool)
_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines"]

#: Share of texts that an estimate rests on, its concentration steps, and the
#: fewest texts of a source or language with an estimate of its own.
CORE, STEPS, LEAST_TEXTS = 0.75, 3, 100


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in words_of(batch["text"]):
            n, size = w.hi - w.lo, len(w.data)
            per_text = lambda at: np.diff(np.searchsorted(at, w.text_start))
            in_word = np.zeros(size + 1, np.int8)
            in_word[w.start] += 1
            in_word[w.end] -= 1
            in_word = np.cumsum(in_word[:-1], dtype=np.int8) > 0
            # Lines with a word, and whether an equal one stands earlier in the text.
            breaks = np.flatnonzero(w.data == 0x0A)
            begin = np.union1d(w.text_start[:-1], breaks + 1)
            begin = begin[begin < size]
            text = np.searchsorted(w.text_start, begin, "right") - 1
            stop = np.minimum(np.append(breaks, size)[np.searchsorted(breaks, begin)], w.text_start[text + 1])
            filled = np.searchsorted(w.start, stop) > np.searchsorted(w.start, begin)
            begin, stop, text = begin[filled], stop[filled], text[filled]
            lines = spans_hash(w.data, begin, stop)
            order = np.lexsort((lines, text))
            same = (text[order][1:] == text[order][:-1]) & (lines[order][1:] == lines[order][:-1])
            repeated_lines = np.bincount(text[order][1:][same], minlength=n)
            # Words in five-word windows that the text has twice or more.
            full = w.full(REPEAT_WORDS)
            start = np.flatnonzero(full)
            windows, owner = sequence_hash(w.hashes(), REPEAT_WORDS)[full], w.text[start]
            order = np.lexsort((windows, owner))
            same = (owner[order][1:] == owner[order][:-1]) & (windows[order][1:] == windows[order][:-1])
            twice = np.zeros(len(start), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            cover = np.zeros(len(w.start) + 1, np.int64)
            cover[start[twice]] += 1
            cover[start[twice] + REPEAT_WORDS] -= 1
            repeated = w.text[np.cumsum(cover[:-1]) > 0]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c][w.lo : w.hi] for c in ("id", "lang", "source")),
                    pa.array(np.diff(w.first), pa.int64()),
                    pa.array(per_text(np.flatnonzero(in_word & (w.data & 0xC0 != 0x80))), pa.int64()),
                    pa.array(per_text(np.flatnonzero(_SYMBOL[w.data])), pa.int64()),
                    pa.array(repeated_lines, pa.int64()),
                    pa.array(np.bincount(repeated, minlength=n), pa.int64()),
                    pa.array(per_text(np.flatnonzero(_UPPER[w.data])), pa.int64()),
                    pa.array(np.bincount(text, minlength=n), pa.int64()),
                ],
                ["id", "lang", "source", *COUNTS],
            )


#: The vector: name to (transformed statistic, the least standard deviation to
#: assume).  The latter keeps a group of nearly equal texts from rejecting all
#: others, and leaves room for a few symbols in an ordinary text.
VECTOR = {
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "symbols": ("ln(1 + 10 * n_symbols / n_words)", 0.2),
    "capitals": ("ln(1 + 10 * n_upper / word_chars)", 0.15),
    "repeats": ("ln(1 + 10 * n_repeat_words / n_words)", 0.25),
    "line_length": ("ln(n_words / n_lines)", 0.7),
}
DIMENSIONS = len(VECTOR)


def chi_square(p: float, k: int = DIMENSIONS) -> float:
    """The p-quantile of a chi-square variable (Wilson and Hilferty)."""
    return k * (1 - 2 / (9 * k) + NormalDist().inv_cdf(p) * (2 / (9 * k)) ** 0.5) ** 3


def _invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Moments of each group's core to its centre and inverse covariance."""
    floor = np.diag([least**2 for _, least in VECTOR.values()])
    for f in frames:
        rows = []
        for group, n, sums, products in zip(f["group"], f["n"], f["sums"], f["products"]):
            centre = np.asarray(sums) / n
            cov = np.zeros((DIMENSIONS, DIMENSIONS))
            for (i, j), v in zip(pairs(range(DIMENSIONS), 2), products):
                cov[i, j] = cov[j, i] = v / n - centre[i] * centre[j]
            rows.append((group, centre.tolist(), np.linalg.inv(cov + floor).ravel().tolist()))
        yield pd.DataFrame(rows, columns=["group", "centre", "inverse"])


def _distance() -> Column:
    """The squared Mahalanobis distance of x from centre."""
    z = [F.col("x")[i] - F.col("centre")[i] for i in range(DIMENSIONS)]
    terms = [
        z[i] * z[j] * F.col("inverse")[i * DIMENSIONS + j] * (1 if i == j else 2) for i, j in pairs(range(DIMENSIONS), 2)
    ]
    return sum(terms[1:], terms[0])


def _estimates(vectors: DataFrame) -> DataFrame:
    """(group, centre, inverse, scale) from all rows of (group, x)."""
    x = [F.col("x")[i] for i in range(DIMENSIONS)]
    middle = vectors.groupBy("group").agg(F.array(*[F.percentile_approx(c, 0.5, 1000) for c in x]).alias("centre"))
    start = [float(i == j) / least**2 for i, (_, least) in enumerate(VECTOR.values()) for j in range(DIMENSIONS)]
    model = middle.withColumn("inverse", F.array(*map(F.lit, start)))
    for _ in range(STEPS):
        far = vectors.join(model, "group").select("group", "x", _distance().alias("d"))
        core = far.groupBy("group").agg(F.percentile_approx("d", CORE, 1000).alias("most"))
        moments = far.join(core, "group").where("d <= most").groupBy("group").agg(
            F.count("*").alias("n"),
            F.array(*map(F.sum, x)).alias("sums"),
            F.array(*[F.sum(x[i] * x[j]) for i, j in pairs(range(DIMENSIONS), 2)]).alias("products"),
        )
        model = stored(
            moments.mapInPandas(_invert, "group string, centre array<double>, inverse array<double>"), "estimates"
        )
    # The core is narrower than the whole: scale the median distance to its expected value.
    scale = vectors.join(model, "group").groupBy("group").agg(
        F.greatest(F.percentile_approx(_distance(), 0.5, 1000) / chi_square(0.5), F.lit(1.0)).alias("scale")
    )
    return model.join(scale, "group")


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    outliers: float = 1e-9,
) -> DataFrame:
    """Counts, verdict of the fixed rules and of the outlier test per text.

    A text fails the fixed rules with fewer than 10 words, or with over 20 % of
    its words in five-word windows that it has twice or more.  ``outliers`` is
    the share of ordinary texts that the outlier test may reject if the vectors
    were normal.  Sources with under 100 texts are judged with the rest of their
    language, and small languages together; null is a language and a source of
    its own.  A null text has no words and fails.

    Returns a row per input row: the id, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``
    and ``distance``, null for texts that failed.
    """
    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias
    source = docs.select(
        F.col(id_col).alias("id"), named(lang_col)("lang"), named(source_col)("source"), F.col(text_col).cast("string").alias("text")
    )
    kind = source.schema["id"].dataType.simpleString()
    counts = stored(
        source.mapInArrow(_count, f"id {kind}, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)), "counts"
    )
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    counts = counts.withColumn("base_failed", failed)
    passed = counts.where("not base_failed")
    sizes = passed.groupBy("lang", "source").agg(F.count("*").alias("texts"))
    own = sizes.withColumn("own", F.col("texts") >= LEAST_TEXTS)
    rest = own.where("not own").groupBy("lang").agg(F.sum("texts").alias("rest"))
    groups = own.join(rest, "lang", "left").select(
        "lang",
        "source",
        F.when(F.col("own"), F.to_json(F.struct("lang", "source")))
        .when(F.col("rest") >= LEAST_TEXTS, F.to_json(F.struct("lang")))
        .otherwise("{}")
        .alias("group"),
    )
    x = F.when(~F.col("base_failed"), F.array(*[F.expr(e) for e, _ in VECTOR.values()])).alias("x")
    vectors = stored(counts.join(groups, ["lang", "source"], "left").select("*", x), "vectors")
    model = _estimates(vectors.where("not base_failed").select("group", "x"))
    judged = vectors.join(model, "group", "left").withColumn("distance", F.sqrt(_distance() / F.col("scale")))
    limit = chi_square(1 - outliers) ** 0.5
    return judged.select(
        F.col("id").alias(id_col),
        *COUNTS[:5],
        "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(False))).alias("kept"),
        "distance",
    )
