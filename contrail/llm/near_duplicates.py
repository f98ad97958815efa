"""Near-duplicate texts by an LSH forest of MinHash signatures.

Each text becomes its set of distinct word shingles and a signature of 64
minima.  The forest holds 16 sorted orders of the signatures; order *t* starts
at minimum ``4 * t`` and wraps around.  Texts that share the first four minima
of an order form a region of it.  There, signatures that agree often enough are
linked into rough clusters; a region too large for one step is sorted by longer
prefixes and dealt to parts, each of which overlaps the next by half.
A pair at a similarity of 0.85 misses all 16 regions about once in 100,000.

Rough clusters only narrow the search.  Inside each, full shingle sets decide
every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.storage import stored
from contrail.llm.words import mix, sequence_hash, words_of
from contrail.operators.ranking import global_rank

MINIMA, DEPTH = 64, 4
ORDERS = MINIMA // DEPTH
#: Signature rows of the largest region that is compared as a whole.  In a larger
#: one, each row is compared with so many neighbours on either side at least.
REGION_ROWS = 2048
#: Standard errors that a signature's estimate may lie below the threshold.
MARGIN = 4.5
#: Shingles held at once for the comparison of full sets.
GROUP_SHINGLES = 2_000_000

_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (lo, hi, shingles, offsets): the ascending distinct shingle hashes
    of texts lo to hi, with offsets by text.  A text of fewer words has its
    whole word sequence as one shingle, a text without words none."""
    for w in words_of(texts):
        h = w.hashes(lower=True)
        full = w.full(length)
        text, shingle = w.text[: len(full)][full], sequence_hash(h, length)[full]
        counts = np.diff(w.first)
        for n in range(1, length):
            if len(few := np.flatnonzero(counts == n)):
                parts = h[w.first[few][:, None] + np.arange(n)].ravel()
                text = np.concatenate([text, few])
                shingle = np.concatenate([shingle, sequence_hash(parts, n)[::n]])
        order = np.lexsort((shingle, text))
        text, shingle = text[order], shingle[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
        text, shingle = text[new], shingle[new]
        yield w.lo, w.hi, shingle, np.searchsorted(text, np.arange(w.hi - w.lo + 1))


def _signatures(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, shingles, offsets in shingle_sets(batch["text"], length):
                sizes = np.diff(offsets)
                some = np.flatnonzero(sizes)
                minima = np.zeros((hi - lo, MINIMA), ">u4")
                key = np.zeros((hi - lo, 2), np.uint64)
                if len(some):
                    at = offsets[:-1][some]
                    for j, factor in enumerate(_FACTORS):
                        minima[some, j] = np.minimum.reduceat((shingles * factor) >> np.uint64(32), at)
                    for j in range(2):
                        key[some, j] = np.add.reduceat(mix(shingles + np.uint64(j)), at)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"][lo:hi],
                        pa.array(sizes, pa.int64()),
                        pa.array([x.tobytes() for x in key], pa.binary()),
                        pa.array([x.tobytes() for x in minima], pa.binary()),
                    ],
                    ["id", "n_shingles", "set_key", "signature"],
                )

    return run


def _link_region(ids: np.ndarray, signatures: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that connect what agrees in at least ``least`` of the minima."""
    left, links = np.arange(len(ids)), []
    while len(left) > 1:
        reach, left = [left[0]], left[1:]
        while reach and len(left):
            x = reach.pop()
            near = (signatures[left] == signatures[x]).mean(1) >= least
            links += [(int(ids[x]), int(ids[y])) for y in left[near]]
            reach += left[near].tolist()
            left = left[~near]
    return links


def _region_links(least: float):
    """Over rows sorted by region and part: rough links of each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, sig = np.empty((0, 2), np.int64), np.empty(0, np.int64), np.empty((0, MINIMA), ">u4")

        def closed(last: bool):
            """Links of all parts that are complete."""
            nonlocal part, ids, sig
            cuts = np.flatnonzero((part[1:] != part[:-1]).any(1)) + 1
            edges = [0, *cuts.tolist(), *([len(part)] if last else [])]
            links = [x for at, to in zip(edges, edges[1:]) for x in _link_region(ids[at:to], sig[at:to], least)]
            part, ids, sig = part[edges[-1] :], ids[edges[-1] :], sig[edges[-1] :]
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"]
            )

        for batch in batches:
            part = np.concatenate([part, np.stack([batch["region"].to_numpy(), batch["part"].to_numpy()], 1)])
            ids = np.concatenate([ids, batch["id"].to_numpy()])
            new = np.array([np.frombuffer(x, ">u4") for x in batch["signature"].to_pylist()])
            sig = np.concatenate([sig, new.reshape(len(batch), -1)])
            yield closed(False)
        yield closed(True)

    return run


def _parts(members: DataFrame) -> DataFrame:
    """(region, part, id, signature): what is compared with each other.

    A region of up to ``REGION_ROWS`` rows is one part.  The rows of larger ones
    are numbered by region and prefix, and each goes into two parts in a row.
    """
    columns = ["region", "part", "id", "signature"]
    whole = members.where(F.col("size") <= REGION_ROWS).withColumn("part", F.lit(-1).cast("long"))
    prefix = F.expr("substring(concat(signature, signature), start * 4 + 1, 64)")
    large = global_rank(members.where(F.col("size") > REGION_ROWS), ["region", prefix, "id"])
    step = F.floor((F.col("rank") - 1) / REGION_ROWS)
    return whole.select(columns).unionAll(
        large.withColumn("part", F.explode(F.sequence(F.greatest(step - 1, F.lit(0)), step))).select(columns)
    )


def _shingles(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, shingles, offsets in shingle_sets(batch["text"], length):
                sets = pa.array([shingles[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["component"][lo:hi], batch["id"][lo:hi], sets], ["component", "id", "shingles"]
                )

    return run


def _exact_links(percent: int):
    """Links that connect the texts of one group at the exact threshold."""

    def run(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        values, flat = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(ids)), sizes)
        left, links = np.ones(len(ids), bool), []
        mark = np.zeros(len(values), bool)
        own = np.split(flat, np.cumsum(sizes)[:-1])
        while left.any():
            first = int(left.argmax())
            left[first], reach = False, [first]
            while reach and left.any():
                x = reach.pop()
                mark[own[x]] = True
                shared = np.bincount(owner[mark[flat]], minlength=len(ids))
                mark[own[x]] = False
                near = np.flatnonzero(left & (100 * shared >= percent * (sizes + sizes[x] - shared)))
                links += [(ids[x], ids[y]) for y in near]
                reach += near.tolist()
                left[near] = False
                if len(near):
                    keep = left[owner]
                    owner, flat = owner[keep], flat[keep]
            if not reach:
                keep = left[owner]
                owner, flat = owner[keep], flat[keep]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Groups texts whose shingle sets have ``100 * shared >= percent * union``.

    Words are lower-cased in A-Z.  Returns a row per input row: the id,
    ``n_shingles``, ``component_id`` (the smallest id that links lead to, the
    own one included) and ``kept`` (the id is that smallest one).  A text
    without words, or null, has no shingles and no links.  Ids should be
    unique longs; rows that repeat an id share its component, and a row with a
    null id is its own component, null, and is kept.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, n_shingles long, set_key binary, signature binary"
    table = stored(source.mapInArrow(_signatures(shingle_words), schema), "signatures")

    # Equal sets count as one text from here on.
    same = table.where("n_shingles > 0 and id is not null").groupBy("set_key", "n_shingles")
    sets = stored(same.agg(F.min("id").alias("id")), "sets")
    forest = table.join(sets.select("id"), "id", "leftsemi").select(
        "id", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("t"), "signature"
    ).select("id", (F.col("t") * DEPTH).alias("start"),
             F.xxhash64("t", F.expr(f"substring(signature, t * {4 * DEPTH} + 1, {4 * DEPTH})")).alias("region"))
    forest = stored(forest, "forest")
    shared = forest.groupBy("region").agg(F.min("id").alias("x"), F.max("id").alias("y"), F.count("*").alias("size"))
    members = forest.join(shared.where("x != y").select("region", "size"), "region")
    members = stored(members.join(table.select("id", "signature").dropDuplicates(["id"]), "id"), "regions")
    p = percent / 100
    least = p - MARGIN * (p * (1 - p) / MINIMA) ** 0.5
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rough = (
        _parts(members)
        .repartition(partitions, "region", "part")
        .sortWithinPartitions("region", "part")
        .mapInArrow(_region_links(least), "a long, b long")
    )
    clusters = connected_components(rough)

    # Full sets of what is in a cluster; a large cluster is compared in pairs of blocks.
    clustered = source.join(clusters.withColumnRenamed("node", "id"), "id").select("component", "id", "text")
    full = stored(clustered.mapInArrow(_shingles(shingle_words), "component long, id long, shingles binary"), "shingles")
    blocks = full.groupBy("component").agg(
        F.ceil(F.sum(F.length("shingles")) / (8 * GROUP_SHINGLES)).cast("int").alias("blocks")
    )
    own = F.expr("pmod(xxhash64(id), blocks)")
    groups = (
        full.join(blocks, "component")
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "shingles")
    )
    links = groups.groupBy("component", "i", "j").applyInArrow(_exact_links(percent), "a long, b long")
    linked = connected_components(links)

    found = sets.join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "set_key", "n_shingles", F.coalesce("component", "id").alias("component")
    )
    return table.join(found, ["set_key", "n_shingles"], "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )
