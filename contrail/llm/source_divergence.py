"""How far the sources of a language differ in their words.

Two groups with the same count of a term always differ by the same share there,
so it's enough to know how many terms have each pair of counts.  For a block of terms,
an indicator matrix has a row for each term and a column for each group and count
level.  The product of its transpose with itself holds these numbers for every
pair of groups at once, and pricing each pair of levels gives the distances.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import stored

SCALE = 1_000_000_000
#: Added to every count, so that no term has a share of 0.
SMOOTHING = 5

#: Of an indicator matrix: its terms, and the groups on either side of a product.
#: They bound a product's memory whatever the counts are.
BLOCK_TERMS = 256
BLOCK_GROUPS = 32

#: A task writes out its counts at this many distinct terms or bytes of text.
KEPT_TERMS = 400_000
KEPT_BYTES = 64 << 20

#: Every byte that can't be in a term becomes a space, and A-Z lower case.
_LETTERS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)

_COUNTS = "lang string, source string, term string, n long, docs long"


def terms(text: str) -> list[bytes]:
    """The runs of ASCII letters and characters beyond ASCII, A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_LETTERS).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term of a group, added up over many
    documents; and a row without a term for each group."""

    def new() -> defaultdict:
        return defaultdict(lambda: (Counter(), Counter()))

    def rows(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in groups.items():
            words = pa.array([None, *n], pa.binary()).cast(pa.string())
            size = len(words)
            columns = [pa.repeat(lang, size), pa.repeat(source, size), words, pa.array([0, *n.values()], pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([0, *map(docs.__getitem__, n)], pa.int64())], ["lang", "source", "term", "n", "docs"]
            )

    groups, kept, read = new(), 0, 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            n, docs = groups[lang, source]
            before = len(n)
            text = text.as_py()
            found = terms(text)
            n.update(found)
            docs.update(set(found))
            kept += len(n) - before
            read += len(text)
            if kept > KEPT_TERMS or read > KEPT_BYTES:
                yield from rows(groups)
                groups, kept, read = new(), 0, 0
    yield from rows(groups)


def _share(n: str, total: str, size: str) -> Column:
    """1 + floor(SCALE * (n + SMOOTHING) / (total + SMOOTHING * size)), in exact
    arithmetic; 1 where there is no term at all."""
    whole = f"nullif(cast({total} as decimal(20,0)) + {SMOOTHING} * cast({size} as decimal(16,0)), 0)"
    part = f"cast({SCALE} as decimal(10,0)) * (cast({n} as decimal(20,0)) + {SMOOTHING})"
    return F.expr(f"1 + coalesce(cast({part} div {whole} as bigint), 0)")


def _pair_distances(table: pa.Table) -> pa.Table:
    """Summed share differences of each pair of groups over one block of terms.

    The rows without a term give each group's share for a count of 0.
    """
    lang = table["lang"][0].as_py()
    lo, hi = table["lo"][0].as_py(), table["hi"][0].as_py()
    source = table["source"].combine_chunks().dictionary_encode()
    term = table["term"].combine_chunks().dictionary_encode()
    group, known = source.indices.to_numpy(), term.is_valid().to_numpy(zero_copy_only=False)
    row = term.indices.fill_null(0).to_numpy()
    n, share, part = (table[c].to_numpy() for c in ("n", "share", "part"))
    names, size = source.dictionary.to_pylist(), len(term.dictionary)

    none, side = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    none[group[~known]], side[group] = share[~known], part
    counts, shares = np.zeros((len(names), size), np.int64), np.repeat(none[:, None], size, axis=1)
    counts[group[known], row[known]], shares[group[known], row[known]] = n[known], share[known]

    # One column of the indicator matrix for each group and level.
    first, columns, price = [0], [], []
    for of_group, priced in zip(counts, shares):
        _, example, level = np.unique(of_group, return_index=True, return_inverse=True)
        columns.append(first[-1] + level)
        price.append(priced[example])
        first.append(first[-1] + len(example))
    prices = np.concatenate(price)
    # Entries of the product are at most the number of terms, which float32 holds exactly.
    indicator = np.zeros((size, first[-1]), np.float32)
    for column in columns:
        indicator[np.arange(size), column] = 1

    a, b, value = [], [], []
    for g in range(len(names) - 1):
        rest = slice(first[g + 1], None)
        joint = (indicator[:, first[g] : first[g + 1]].T @ indicator[:, rest]).astype(np.int64)
        cost = (joint * np.abs(price[g][:, None] - prices[None, rest])).sum(axis=0)
        # A block without terms has no levels, and every distance in it is 0.
        sums = np.add.reduceat(cost, np.array(first[g + 1 : -1]) - first[g + 1]) if size else np.zeros(len(names) - g - 1, np.int64)
        for h, distance in enumerate(sums.tolist(), g + 1):
            if lo == hi or side[g] != side[h]:
                a += [names[g], names[h]]
                b += [names[h], names[g]]
                value += [distance, distance]
    return pa.table([pa.repeat(lang, len(a)), pa.array(a, pa.string()), pa.array(b, pa.string()), pa.array(value, pa.int64())],
                    names=["lang", "source", "item", "value"])


def _distances(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance of every ordered pair of a language's groups over all its terms.

    Terms are dealt to blocks, and the groups of a language with many of them to parts;
    each pair of parts is a product of its own.
    """
    blocks = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1))
    sides = F.ceil(F.col("groups") / BLOCK_GROUPS)
    part = F.pmod(F.xxhash64("source"), sides)
    columns = ["lang", "source", "term", "n", "share", "part", "sides", "block"]
    present = cells.withColumns({"part": part, "sides": sides, "block": F.pmod(F.xxhash64("term"), blocks)})
    absent = groups.withColumns({"part": part, "sides": sides, "term": F.lit(None).cast("string"), "n": F.lit(0).cast("long")})
    absent = absent.withColumn("share", F.col("share_of_none")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    both = present.select(columns).unionByName(absent.select(columns))
    paired = both.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1))).withColumns(
        {"lo": F.least("part", "other"), "hi": F.greatest("part", "other")}
    )
    sums = paired.groupBy("lang", "block", "lo", "hi").applyInArrow(
        _pair_distances, "lang string, source string, item string, value long"
    )
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame,
    least_docs: int = 30,
    top_terms: int = 50,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """What sets the sources of each language apart: ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``.

    Only terms in at least ``least_docs`` documents of their language count.  A group
    (a source within a language) gives each of them the share
    1 + floor(10**9 * (n + 5) / (N + 5 * V)), for n occurrences in the group, N of all
    terms there and V terms of the language.

    * Part ``pair`` has every other source of the language, with the sum of absolute
      share differences over all terms.
    * Part ``term`` has the ``top_terms`` terms that the group uses most beyond the
      share in the whole language, with the difference.

    Ranks go from the largest value, ties by the item's UTF-8 bytes.  Null texts,
    languages and sources count as empty ones.  A group without terms still has its
    pairs, of value 0 if the language keeps no term; repeated rows count each time.
    """
    named = {"lang": lang_col, "source": source_col, "text": text_col}
    source = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in named.items()])
    counted = source.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    counted = counted.withColumns({
        "lang_docs": F.sum("docs").over(of_term),
        "lang_n": F.sum("n").over(of_term),
        "leads": F.col("source") == F.min("source").over(of_term),
    })
    kept = stored(
        counted.where(F.col("term").isNull() | (F.col("lang_docs") >= least_docs)).select("lang", "source", "term", "n", "lang_n", "leads"),
        "term-counts",
    )
    groups = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(F.col("leads") & F.col("term").isNotNull()).alias("led"))
    langs = groups.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.sum("led").alias("terms"), F.count(F.lit(1)).alias("groups")
    )
    groups = groups.drop("led").join(langs, "lang").withColumn("share_of_none", _share("0", "total", "terms"))
    cells = kept.where(F.col("term").isNotNull()).join(groups, ["lang", "source"])
    cells = cells.withColumn("share", _share("n", "total", "terms"))

    pairs = _distances(cells, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    gain = F.col("share") - _share("lang_n", "lang_total", "terms")
    own = cells.withColumn("value", gain).where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return pairs.withColumn("rank", rank).unionByName(own.withColumn("rank", rank).where(F.col("rank") <= top_terms))
