"""Exact duplicates by lookups in a minimal perfect hash of known digests.

The digests of the history are dealt to shards.  In each shard a minimal
perfect hash gives every known digest a slot of its own, which holds the full
digest and the id of the text that stays.  A digest that is looked up also
lands in some slot; only if all its bytes equal the slot's is it a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.bits import PackedBits
from contrail.llm.storage import stored
from contrail.llm.words import mix

#: Digests that one shard should hold at most, on average.
SHARD_DIGESTS = 500_000

_FOUND = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("n", pa.int64())])


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1.

    Each level gives its keys random places.  Keys alone in their place stay,
    the others move on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, int, PackedBits]] = []
        first = 0
        while len(keys):
            size = 2 * len(keys) + 1
            place = self._place(keys, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            bits = PackedBits(alone)
            self.levels.append((size, first, bits))
            first += bits.total
            keys = keys[~alone[place]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = mix(np.array([level + 1], np.uint64))
        return (mix(keys[:, 0] ^ salt) + mix(keys[:, 1] + salt)) % np.uint64(size)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each known key, some number or -1 for others."""
        slot = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (size, first, bits) in enumerate(self.levels):
            place = self._place(keys[left], level, size).astype(np.int64)
            here = bits[place]
            slot[left[here]] = first + bits.ones(place[here])
            left = left[~here]
        return slot


def _digests(table: pa.Table, column: str) -> np.ndarray:
    """The digests as rows of four numbers; a side without rows has no columns."""
    digests = table[column].to_pylist() if table.num_columns else []
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _look_up(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Each asked digest with the id that stays: its slot's if all bytes are equal,
    else its own smallest one."""
    keys, wanted = _digests(known, "known"), _digests(asked, "digest")
    winners = np.zeros(len(keys), np.int64)
    slots = np.zeros_like(keys)
    number = PerfectHash(keys)
    at = number(keys)
    if len(keys):
        slots[at], winners[at] = keys, known["winner"].to_numpy()
    if not len(wanted):
        return _FOUND.empty_table()
    found = number(wanted)
    member = found >= 0
    member[member] = (slots[found[member]] == wanted[member]).all(1)
    winner = np.zeros(len(wanted), np.int64)
    winner[member] = winners[found[member]]
    keep = pc.if_else(pa.array(member), pa.array(winner), asked["least"])
    return pa.table([asked["digest"], keep, asked["n"]], schema=_FOUND)


def normal_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(
    docs: DataFrame, history: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Which text stands for each text, comparing them with white space
    normalised.

    ``history`` is an earlier table with the same columns; without it, the lower half
    of the ids in ``docs`` is the history of the rest.  Texts that the history lacks are
    grouped among themselves.  Returns a row per row of ``docs``: the id, ``keep_id``
    (the smallest id in the history with this text, else the smallest one in
    ``docs``), ``group_size`` (rows of ``docs`` with this text), ``kept`` (the
    id is ``keep_id``) and ``text_sha256``.  A null text is an empty one.
    Ids should be unique longs: all rows that repeat a kept id are kept, and a
    null id only stays where its text has no other.
    """

    def digests(table: DataFrame) -> DataFrame:
        return table.select(
            F.col(id_col).cast("long").alias("id"), F.unhex(F.sha2(normal_text(F.col(text_col)), 256)).alias("digest")
        )

    own = stored(digests(docs), "digests")
    if history is None:
        half = own.agg(F.percentile_approx("id", 0.5, 100)).first()[0]
        lower = F.coalesce(F.col("id") <= half, F.lit(False))
        rest, past = own.where(~lower), own.where(lower)
    else:
        rest, past = own, digests(history).where("id is not null")
    known = past.groupBy("digest").agg(F.min("id").alias("winner"), F.count("*").alias("n"))
    asked = rest.groupBy("digest").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    shards = 1 + past.count() // SHARD_DIGESTS
    shards = max(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")
    # Under a name of its own, since both sides can come from one table.
    slots = known.select(F.col("digest").alias("known"), F.col("winner").alias("winner"), shard)
    groups = (
        asked.select("*", shard).groupBy("shard")
        .cogroup(slots.groupBy("shard"))
        .applyInArrow(_look_up, "digest binary, keep_id long, n long")
    )
    if history is None:
        groups = groups.unionByName(known.withColumnRenamed("winner", "keep_id"))
    keep = groups.groupBy("digest").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    return own.join(keep, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
