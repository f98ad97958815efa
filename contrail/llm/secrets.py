"""Secrets in texts: fixed patterns, and strings that look random.

Two Markov models of characters, one of random strings and one of ordinary
identifiers, judge long runs of token characters by their log-likelihood ratio.
They learn from a labelled sample that is the same for every table, so a string
is judged alike wherever it stands: digests in base 64 are random; names joined
from common words, paths, numbers, dates and ruled lines are ordinary.  Strings of the
sample that the models haven't seen set the limit between the two.  All steps are
SQL functions on columns.
"""

from __future__ import annotations

import math
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kind: (what comes before the value, the value, its least length).
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]+", 6),
    "access": ("", "AKIA[A-Z0-9]+", 20),
    # Shorter runs can't overlap longer ones, so they need not be found first.
    "hex": ("(?<![0-9a-f])", "[0-9a-f]{24,}", 24),
}
KINDS = [*PATTERNS, "random"]
#: What the models judge.
CANDIDATE = ("(?<![A-Za-z0-9+/_=-])", "[A-Za-z0-9+/_=-]{16,}")
#: Common words of English, German, French and Spanish, and of identifiers.
WORDS = """
    about after again because before between country different example government important information international
    large little management never number other people please program public question report should simple something
    system their there thing thought through together understand water where which without world would year
    aber allgemein arbeit auch bereich dieser durch einfach entwicklung gesellschaft haben immer kinder leben menschen
    mehr nicht oder schule sprechen verschieden verwaltung welche werden wirtschaft wissenschaft zeit zwischen
    ainsi alors avec beaucoup chaque comme dans depuis encore entreprise exemple gouvernement jour leur
    maison mais monde nouveau parce personne petit pour pouvoir premier quelque sans toujours travail
    ahora algunos antes aunque cuando desde donde ejemplo entonces gobierno grande hacer hombre
    mismo mujer mundo nunca otro porque primero siempre sobre tiempo trabajo
    client config count create default delete error file handler index item key list map message name object option
    page path query request response result server service session size status string table test text time type update
    url user value version view
""".split()
#: Strings that the models learn from; a quarter as many set the limit.
SAMPLE_STRINGS = 8000

#: Marks around matches.  Where a text holds them itself it is read with OTHER
#: instead, which no pattern matches either.
MARKS, OTHER = "\u0001\u0002\u0003", "\u0004"
CODES = 128


def spans(text: Column, before: str, value: str) -> Column:
    """Leftmost matches of ``before`` and ``value`` that don't overlap:
    array<struct<start, stop, value>> in code points, ``stop`` exclusive."""
    marked = F.regexp_replace(text, f"({before})({value})", f"{MARKS[0]}$1{MARKS[1]}$2{MARKS[2]}")
    parts = F.split(marked, f"[{MARKS}]", -1)  # text, before, value, text, ...
    none = F.expr("cast(array() as array<struct<start: int, stop: int, value: string>>)")

    def locate(parts: Column) -> Column:
        def add(done: Column, i: Column) -> Column:
            start = done["at"] + F.length(parts[3 * i])
            stop = start + F.length(parts[3 * i + 1]) + F.length(parts[3 * i + 2])
            found = F.struct(start.alias("start"), stop.alias("stop"), parts[3 * i + 2].alias("value"))
            return F.struct(stop.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

        last = (F.floor((F.size(parts) - 1) / 3) - 1).cast("int")
        start = F.struct(F.lit(0).alias("at"), none.alias("found"))
        return F.aggregate(F.sequence(F.lit(0), last), start, add, lambda done: done["found"])

    # The array of one element binds ``parts``, which is then made only once.
    return F.when(text.rlike(before + value), F.transform(F.array(parts), locate)[0]).otherwise(none)


def _pairs(value: Column) -> Column:
    """Codes of neighbouring characters, as one number each."""
    code = lambda i: F.ascii(F.substring(value, i, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: code(i) * CODES + code(i + 1))


def _ratio(value: Column, table: Column) -> Column:
    """Mean log-likelihood ratio per character."""
    return F.aggregate(_pairs(value), F.lit(0.0), lambda total, p: total + F.element_at(table, p + 1)) / F.length(value)


def labelled_sample(spark: SparkSession, first: int, end: int) -> DataFrame:
    """Strings ``first`` to ``end`` of the endless sample: (random: boolean, value),
    one random and one ordinary string each, of 16 to 43 characters or about that."""
    draw = lambda k, n: F.pmod(F.xxhash64("id", F.lit(k)), F.lit(n)).cast("int")
    words = F.array(*map(F.lit, WORDS))
    a, b, c = (F.element_at(words, draw(k, len(WORDS)) + 1) for k in range(3))
    number = F.conv(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 15), 16, 10)
    line = F.repeat(F.substring(F.lit("-=_/+.*aAxX0"), draw(3, 12) + 1, F.lit(1)), F.lit(20))
    ordinary = F.array(
        F.concat(a, b, c), F.concat_ws("_", a, b, c), F.concat_ws("-", a, b, c), F.concat_ws("/", a, b, c), F.concat(a, F.initcap(b), F.initcap(c)),
        F.upper(F.concat_ws("_", a, b, c)), F.concat_ws("_", a, b, F.substring(number, 1, 4)), number, line,
        F.concat_ws("-", F.date_add(F.lit("2000-01-01").cast("date"), draw(7, 12000)).cast("string"), F.substring(number, 1, 6)),
    )
    digest = F.base64(F.unhex(F.sha2(F.concat(F.lit("random "), F.col("id")), 256)))
    digest = F.when(draw(4, 2) == 0, F.translate(digest, "+/", "-_")).otherwise(digest)
    rows = F.array(
        F.struct(F.lit(True).alias("random"), F.substring(digest, F.lit(1), 16 + draw(5, 28)).alias("value")),
        F.struct(F.lit(False).alias("random"), F.element_at(ordinary, draw(6, 10) + 1).alias("value")),
    )
    return spark.range(first, end, 1, 4).select(F.inline(rows))


def train(sample: DataFrame) -> list[float]:
    """The log-likelihood ratio of each pair of ASCII characters, random over
    ordinary, in the order of their codes, from (random: boolean, value: string)."""
    counts = sample.select("random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("random", "pair").count()
    seen = {(r["random"], r["pair"]): r["count"] for r in counts.collect()}  # at most 2 * 128 * 128 rows
    symbols = [c for c in range(CODES) if chr(c).isalnum() or chr(c) in "+/_=-."]
    table = [0.0] * (CODES * CODES)
    for a in symbols:
        totals = [sum(seen.get((label, a * CODES + b), 0) for b in symbols) for label in (False, True)]
        for b in symbols:
            ordinary_p, random_p = (
                (seen.get((label, a * CODES + b), 0) + 0.5) / (totals[label] + 0.5 * len(symbols)) for label in (False, True)
            )
            table[a * CODES + b] = round(math.log(random_p / ordinary_p), 3)
    return table


def _as_column(table: list[float]) -> Column:
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<double>")


@lru_cache(maxsize=1)
def _models(spark: SparkSession) -> tuple[list[float], float]:
    """The table of ratios and the least mean ratio of a random string: halfway
    between what nearly all unseen ordinary and random strings keep to."""
    table = train(labelled_sample(spark, 0, SAMPLE_STRINGS))
    unseen = labelled_sample(spark, SAMPLE_STRINGS, SAMPLE_STRINGS * 5 // 4)
    ratio = _ratio(F.col("value"), _as_column(table))
    edge = lambda label, q: F.percentile(F.when(F.col("random") == label, ratio), F.lit(q))
    return table, sum(unseen.agg(edge(False, 0.995), edge(True, 0.005)).first()) / 2


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_ratio: float | None = None
) -> DataFrame:
    """Where each text holds secrets: the id and ``secrets``, an array of
    (start, stop, kind) by start, in code points, ``stop`` exclusive.

    Kinds are those of ``PATTERNS`` and ``random``: runs of 16 or more token
    characters, outside all other spans, whose mean log-likelihood ratio per
    character is ``least_ratio`` or more, by default the limit that the sample
    sets.  A row comes out for every row in; a
    null or empty text has no secrets.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    text = F.when(text.rlike(f"[{MARKS}]"), F.translate(text, MARKS, OTHER * 3)).otherwise(text)
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    base = lambda k: F.filter(spans(F.col("text"), *PATTERNS[k][:2]), lambda x: F.length(x["value"]) >= PATTERNS[k][2]).alias(k)
    found = texts.select("*", *map(base, PATTERNS))
    table, limit = _models(docs.sparkSession)
    ratios, least = _as_column(table), limit if least_ratio is None else least_ratio
    known = F.concat(*PATTERNS)
    random = F.filter(
        spans(F.col("text"), *CANDIDATE),
        lambda x: ~F.exists(known, lambda y: (y["start"] < x["stop"]) & (x["start"] < y["stop"])) & (_ratio(x["value"], ratios) >= least),
    )
    of_kind = lambda k, column: F.transform(
        column, lambda x: F.struct(x["start"].alias("start"), F.lit(KINDS.index(k)).alias("order"), x["stop"].alias("stop"))
    )
    every = F.array_sort(F.concat(*[of_kind(k, F.col(k)) for k in PATTERNS], of_kind("random", random)))
    kinds = F.array(*map(F.lit, KINDS))
    secrets = F.transform(every, lambda x: F.struct(x["start"], x["stop"], kinds[x["order"]].alias("kind")))
    return found.select(F.col("id").alias(id_col), secrets.alias("secrets"))
