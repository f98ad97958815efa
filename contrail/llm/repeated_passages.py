"""Removal of word passages that occur earlier in the corpus.

Every window of 20 words has an anchor: the 6-word sequence in it with the
smallest hash.  Equal windows have equal anchors, so only windows whose anchor
occurs at least twice can repeat, and equal windows always meet in the same
shard.  Copies of a whole passage around an anchor are found by its digest.
Anchors with different passages are dealt to shards.  Each shard holds their
passages in a compressed FM-index and streams them through it in corpus order; a
backward search that matches a whole window at an earlier place marks that window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.fm_index import FMIndex
from contrail.llm.storage import stored
from contrail.llm.words import SPACE, Words, sequence_hash, spans_hash, words_of

ANCHOR_WORDS = 6
#: Bytes of a word's hash that tell passages with the same anchor apart.
WORD_BYTES = 5
#: Words of a shard that one index holds; a larger shard has several.
INDEX_WORDS = 1 << 19


def _anchors(w: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes of words, window starts, anchor positions, anchors) of a run."""
    h = w.hashes()
    starts = np.flatnonzero(w.full(window))
    grams = sequence_hash(h, ANCHOR_WORDS)
    if not len(starts):
        return h, starts, starts, grams[:0]
    # The leftmost minimum of each stretch, by doubling its length.
    width = window - ANCHOR_WORDS + 1
    best, have = np.arange(len(grams)), 1
    while have < width:
        step = min(have, width - have)
        a, b = best[: len(best) - step], best[step:]
        best, have = np.where(grams[b] < grams[a], b, a), have + step
    at = best[starts]
    return h, starts, at, grams[at]


def _passages_of(w: Words, window: int) -> tuple[np.ndarray, ...]:
    """The passages of a run, one per anchor: (hashes of words, text, first word,
    number of windows, anchor, digest)."""
    h, starts, at, anchor = _anchors(w, window)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else at
    n = np.diff(np.append(first, len(at)))
    begin = starts[first]
    digest = spans_hash(h, begin, begin + n + window - 1)
    return h, w.text[begin], begin, n, anchor[first], digest


def _anchor_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch["key"].to_numpy()
            for w in words_of(batch["text"]):
                _, text, _, _, anchor, digest = _passages_of(w, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64)), pa.array(key[w.lo + text])],
                    ["anchor", "digest", "key"],
                )

    return run


def _passages(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch["id"].to_numpy(), batch["key"].to_numpy()
            wanted, mixed = batch["anchors"], batch["mixed"]
            for w in words_of(batch["text"]):
                h, text, begin, n, anchor, digest = _passages_of(w, window)
                anchor = anchor.view(np.int64)
                bounds = np.searchsorted(text, np.arange(w.hi - w.lo + 1))
                repeated, searched = np.zeros(len(text), bool), np.zeros(len(text), bool)
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    repeated[a:b] = np.isin(anchor[a:b], wanted[w.lo + i].values.to_numpy())
                    searched[a:b] = np.isin(anchor[a:b], mixed[w.lo + i].values.to_numpy())
                raw = np.ascontiguousarray(h.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]).tobytes()
                words = [
                    raw[WORD_BYTES * a : WORD_BYTES * b] if s else None
                    for a, b, s in zip(begin[repeated].tolist(), (begin + n + window - 1)[repeated].tolist(), searched[repeated])
                ]
                text, begin, n = text[repeated], begin[repeated], n[repeated]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor[repeated]),
                        pa.array(digest[repeated].view(np.int64)),
                        pa.array(ids[w.lo + text]),
                        pa.array(keys[w.lo + text]),
                        pa.array(begin - w.first[text], pa.int32()),
                        pa.array(n, pa.int32()),
                        pa.array(words, pa.binary()),
                    ],
                    ["anchor", "digest", "id", "key", "start", "windows", "words"],
                )

    return run


def _search(window: int):
    """Over the passages of a shard in corpus order: which windows of each
    start earlier, as bits."""

    def marks(passages: list[bytes], before: list[tuple[np.ndarray, FMIndex]]) -> tuple[np.ndarray, np.ndarray, FMIndex]:
        sizes = np.array([len(x) // WORD_BYTES for x in passages])
        words = np.zeros((sizes.sum(), 8), np.uint8)
        words[:, :WORD_BYTES] = np.frombuffer(b"".join(passages), np.uint8).reshape(-1, WORD_BYTES)
        words = words.view(np.uint64).ravel()
        vocabulary, symbols = np.unique(words, return_inverse=True)
        ends = np.cumsum(sizes)
        text = np.insert(symbols + 1, ends, 0)  # 0 parts the passages
        begin = ends - sizes + np.arange(len(sizes))
        n = sizes - window + 1
        passage = np.repeat(np.arange(len(sizes)), n)
        offset = np.arange(len(passage)) - np.repeat(np.cumsum(n) - n, n)
        at = begin[passage] + offset
        index = FMIndex(text)
        low = np.zeros(len(at), np.int64)
        for column in reversed(range(window)):
            low = index.extend(text[at + column], low)  # each window is in the index, so its lower bound tells it
        earlier = np.ones(len(at), bool)
        earlier[np.unique(low, return_index=True)[1]] = False
        for known, other in before:
            place = np.minimum(np.searchsorted(known, vocabulary), len(known) - 1)
            own = np.concatenate([[0], np.where(known[place] == vocabulary, place + 1, 0)])
            rest = np.flatnonzero(~earlier)
            pattern = own[text[at[rest][:, None] + np.arange(window)]]
            rest, pattern = rest[pattern.all(1)], pattern[pattern.all(1)]
            a, b = other.find(pattern)
            earlier[rest[b > a]] = True
        bits = np.zeros(len(sizes), np.int64)
        np.bitwise_or.at(bits, passage[earlier], np.int64(1) << offset[earlier])
        return bits, vocabulary, index

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: list[tuple[np.ndarray, FMIndex]] = []
        held: list[pa.RecordBatch] = []
        words = 0

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            bits, vocabulary, index = marks(table["words"].to_pylist(), before)
            before.append((vocabulary, index))
            return pa.RecordBatch.from_arrays(
                [table[c].combine_chunks() for c in ("anchor", "digest")] + [pa.array(bits)], ["anchor", "digest", "bits"]
            )

        for batch in batches:
            for lo in range(0, len(batch), 4096):
                part = batch.slice(lo, 4096)
                held.append(part)
                words += sum(len(x) for x in part["words"].to_pylist()) // WORD_BYTES
                if words >= INDEX_WORDS:
                    yield flush()
                    held, words = [], 0
        if words:
            yield flush()

    return run


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["found"]
            passage_at = np.cumsum([0, *(n or 0 for n in found.value_lengths().to_pylist())])
            start, bits = (found.flatten().field(i).to_numpy() for i in (0, 1))
            for w in words_of(batch["text"]):
                mine = slice(passage_at[w.lo], passage_at[w.hi])
                text = np.repeat(np.arange(w.hi - w.lo), np.diff(passage_at[w.lo : w.hi + 1]))
                passage, offset = np.nonzero(bits[mine, None] >> np.arange(window) & 1)
                begin = w.first[text[passage]] + start[mine][passage] + offset
                n = len(w.start)
                cover = np.bincount(begin, minlength=n + 1) - np.bincount(begin + window, minlength=n + 1)
                kept = np.cumsum(cover[:n]) == 0
                # A kept word's bytes, and the white space after it as one space.
                stop = w.end + ~np.isin(w.end, w.text_start)
                edges = np.zeros(len(w.data) + 1, np.int8)
                edges[w.start[kept]] += 1
                edges[stop[kept]] -= 1
                chosen = np.cumsum(edges[:-1], dtype=np.int8) > 0
                data = np.where(SPACE[w.data], np.uint8(0x20), w.data)
                ends = w.text_start.tolist()
                texts = [data[a:b][chosen[a:b]].tobytes().removesuffix(b" ") for a, b in zip(ends, ends[1:])]
                removed = np.bincount(w.text[~kept], minlength=w.hi - w.lo)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"][w.lo : w.hi],
                        pa.array(np.diff(w.first), pa.int64()),
                        pa.array(removed, pa.int64()),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                    ],
                    ["id", "n_words", "n_removed", "text"],
                )

    return run


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20
) -> DataFrame:
    """Removes each word that lies in a run of ``window`` words which also
    starts earlier: in a text with a smaller id, or earlier in the same text.

    Runs are judged on the input, not on what other removals leave.  Returns a
    row per input row: the id, ``n_words``, ``n_removed`` and ``text``, the kept
    words joined by one space.  A null text has no words.  Texts shorter than
    the window stay whole.  Ids should be unique longs; a null id counts as the
    largest, and rows that repeat an id and a text are one place in the corpus.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"), F.xxhash64(text).alias("key"), text.alias("text")
    )
    anchors = source.select("key", "text").mapInArrow(_anchor_rows(window), "anchor long, digest long, key long")
    repeated = anchors.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("mixed")
    ).where("n > 1").select("anchor", "mixed")
    places = anchors.select("anchor", "key").join(repeated, "anchor").groupBy("key").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("mixed"), F.col("anchor"))).alias("mixed")
    )
    places = stored(places, "anchors")
    passages = stored(
        source.join(places, "key").mapInArrow(
            _passages(window), "anchor long, digest long, id long, key long, start int, windows int, words binary"
        ),
        "passages",
    )

    # Only the earliest of equal passages is searched for; later ones repeat it whole.
    place = F.struct("id", "start", "key")
    first = passages.groupBy("anchor", "digest").agg(F.min(place).alias("first"))
    mixed = passages.where("words is not null").groupBy("anchor", "digest").agg(F.min(F.struct("id", "start", "words")).alias("p"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    searched = stored(
        mixed.select("anchor", "digest", "p.*")
        .repartition(partitions, "anchor")
        .sortWithinPartitions("id", "start")
        .select("anchor", "digest", "words")
        .mapInArrow(_search(window), "anchor long, digest long, bits long"),
        "searched",
    )
    marks = first.join(searched, ["anchor", "digest"], "left")
    whole = F.expr("shiftleft(1L, windows) - 1")
    found = (
        passages.drop("words").join(marks, ["anchor", "digest"])
        .withColumn("bits", F.when(place == F.col("first"), F.coalesce("bits", F.lit(0))).otherwise(whole))
        .where("bits != 0")
        .groupBy("id", "key").agg(F.collect_set(F.struct("start", "bits")).alias("found"))
    )
    found = stored(found, "found")
    result = source.join(found, ["id", "key"], "left").select("id", "text", "found").mapInArrow(
        _remove(window), "id long, n_words long, n_removed long, text string"
    )
    return result.select(F.expr(f"nullif(id, {2**63 - 1})").alias(id_col), "n_words", "n_removed", "text")
