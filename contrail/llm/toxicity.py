"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained on labelled texts: one holds how words
begin that toxic texts use far more often than others, the other holds the most
frequent ordinary words.  A window is one word.  Where the toxic dictionary
compresses it better, by bytes, the word counts towards its text; a logistic
curve, calibrated on labelled texts that the dictionaries haven't seen, turns
the largest gains into a score.

Before compression each letter becomes a code of 12 bytes, which also depends on
the letters before it in the word: lengths then tell short matches apart, and
words only match where they begin alike.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import stored

LETTERS = re.compile(r"[^\W\d_]+")
CODE_BYTES = 12
#: Letters of the shortest and longest beginning of a word.
SHORTEST, LONGEST = 3, 12
#: Ordinary words in their dictionary, and the most beginnings in the toxic one.
ORDINARY_WORDS, TOXIC_ENTRIES = 600, 2000
#: Toxic texts use an entry at least so many times as often as others.
LEAST_RATIO = 12
#: Gains of a text that its score rests on.
TOP = 3
#: Words whose gain a task remembers.
MEMORY = 300_000


@dataclass
class Model:
    """Dictionary entries, toxic ones from the weakest to the strongest, and
    the weights of the logistic curve: constant, then one per feature."""

    toxic: list[str]
    ordinary: list[str]
    weights: list[float]


class Gains:
    """How many bytes the toxic dictionary saves on a word, over the ordinary."""

    def __init__(self, model: Model):
        self.known: dict[str, int] = {}
        self.starts = {x[: SHORTEST - 1] for x in model.toxic}
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2, min_match=4, window_log=18, hash_log=15, chain_log=16, search_log=10,
            target_length=64, write_content_size=0, write_dict_id=0, write_checksum=0,
        )
        self.compressors = []
        # Toxic texts have ordinary words as well.
        for entries in (model.ordinary, model.ordinary + model.toxic):
            content = b"".join(map(self.spell, entries))
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=parameters)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=words, compression_params=parameters))

    @staticmethod
    def spell(word: str) -> bytes:
        """The codes of a word's letters."""
        letters = (word[:n].encode() for n in range(1, len(word) + 1))
        return b"".join(hashlib.blake2b(x, digest_size=CODE_BYTES).digest() for x in letters)

    def __call__(self, word: str) -> int:
        # A word that begins like no toxic entry can't gain.
        if word[: SHORTEST - 1] not in self.starts:
            return 0
        gain = self.known.get(word)
        if gain is None:
            if len(self.known) > MEMORY:
                self.known.clear()
            spelled = self.spell(f"{word} ")
            ordinary, toxic = (len(c.compress(spelled)) for c in self.compressors)
            gain = self.known[word] = max(0, ordinary - toxic)
        return gain

    def features(self, text: str) -> list[float]:
        """The largest gain, and the mean of the largest few, over ten bytes."""
        gains = sorted((g for w in LETTERS.findall(text.lower()) if (g := self(w))), reverse=True)[:TOP]
        return [(gains or [0])[0] / 10, sum(gains) / TOP / 10]


def _measure(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = Gains(model)
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                features = pa.array([gains.features(x or "") for x in part["text"].to_pylist()], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part["id"], features], ["id", "features"])

    return run


def _ratio(a: Column, b: Column, all_a: float, all_b: float) -> Column:
    """How much better two rates explain a of all_a and b of all_b than one:
    the log-likelihood ratio, without the terms that hardly matter for rare things."""
    rate = (a + b) / (all_a + all_b)
    term = lambda k, n: F.when(k > 0, k * F.ln(k / (n * rate))).otherwise(0.0)
    return term(a, all_a) + term(b, all_b)


def _entries(texts: DataFrame) -> tuple[list[str], list[str]]:
    """What the dictionaries hold, from (text, toxic).

    Every distinct pair of neighbouring words counts once for either label, so
    copies of a text don't weigh more than the text.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    listed = texts.select("toxic", words.alias("w")).where("size(w) > 0")
    pairs = F.arrays_zip(F.col("w").alias("word"), F.slice("w", F.lit(2), F.size("w")).alias("next"))
    counts = stored(
        listed.select("toxic", F.explode(pairs).alias("p")).select("toxic", "p.*").distinct()
        .groupBy("word").agg(F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b")),
        "word-counts",
    )
    all_a, all_b = (float(x or 0) for x in counts.agg(F.sum("a"), F.sum("b")).first())
    ordinary = [r["word"] for r in counts.orderBy(F.desc("b"), "word").limit(ORDINARY_WORDS).collect()][::-1]
    if not all_a or not all_b:
        return [], ordinary
    length = F.least(F.length("word"), F.lit(LONGEST))
    begin = F.transform(F.sequence(F.lit(SHORTEST), length), lambda n: F.substring(F.col("word"), F.lit(1), n))
    entries = counts.where(F.length("word") >= SHORTEST).select(
        F.explode(F.concat(begin, F.array(F.concat("word", F.lit(" "))))).alias("entry"), "a", "b"
    ).groupBy("entry").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    entries = entries.where((F.col("a") >= 5) & (F.col("b") * all_a * LEAST_RATIO < F.col("a") * all_b))
    strength = _ratio(F.col("a"), F.col("b"), all_a, all_b)
    # So strong that chance wouldn't bring it about among all words.
    best = entries.withColumn("strength", strength).where(F.col("strength") > math.log(all_a) + 3)
    best = best.orderBy(F.desc("strength"), F.desc(F.length("entry")), "entry").limit(TOXIC_ENTRIES).collect()
    toxic: list[str] = []
    for r in best:
        if not any(x.startswith(r["entry"]) or r["entry"].startswith(x) for x in toxic):
            toxic.append(r["entry"])
    return toxic[::-1], ordinary


def _calibrate(rows: list, prior: float) -> list[float]:
    """Weights of a logistic curve for (features, toxic), by Newton's method."""
    x = np.array([[1.0, *r["features"]] for r in rows]).reshape(len(rows), 3)
    y = np.array([r["toxic"] for r in rows], float)
    weights = np.array([math.log(prior / (1 - prior)), 0.0, 0.0])
    hold = np.diag([1e-3, 0.05, 0.05])  # keeps separable data from infinite weights
    for _ in range(50 if len(rows) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (y - p) - hold @ weights)
        weights = weights + np.clip(step, -5, 5)
    return weights.tolist()


def train(labelled: DataFrame, sample_rows: int = 12_000) -> Model:
    """Fits a model to about ``sample_rows`` rows of (text: string, toxic:
    boolean), chosen by a hash of the text.  A quarter of them calibrates."""
    labelled = labelled.where("text is not null and toxic is not null")
    every = max(1, math.ceil(labelled.count() / sample_rows))
    hashed = F.xxhash64("text")
    sample = stored(labelled.where(F.pmod(hashed, F.lit(every)) == 0).withColumn("part", F.pmod(F.xxhash64(hashed), F.lit(4))), "sample")
    model = Model(*_entries(sample.where("part > 0")), [0.0, 0.0, 0.0])
    held = sample.where("part = 0").select(F.col("toxic").alias("id"), "text")
    rows = held.mapInArrow(_measure(model), "id boolean, features array<double>").withColumnRenamed("id", "toxic").collect()
    prior = (sum(r["toxic"] for r in rows) + 0.5) / (len(rows) + 10)
    model.weights = _calibrate(rows, prior)
    return model


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` of each text, from 0 to 1, higher where it is
    likelier to be toxic.  A row comes out for every row in; a null or empty
    text has the score of a text without a single suspicious word."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    a, b, c = (F.lit(w) for w in model.weights)
    features = F.col("features")
    score = 1 / (1 + F.exp(-(a + b * features[0] + c * features[1])))
    return source.mapInArrow(_measure(model), f"id {kind}, features array<double>").select(F.col("id").alias(id_col), score.alias("score"))
