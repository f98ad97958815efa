"""Byte-level BPE encoding and decoding with the tiktoken library.

The library splits a text by a pattern and merges the bytes of each match by
rank.  Long texts go to it in parts, cut where the pattern always ends a match.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files: contractions, words, numbers
#: and other signs, each with the space before it, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No match of ``PATTERN`` goes on from another character to white space, and none
#: that ends there looks at what follows.  Control characters that only some regular
#: expressions count as white space don't stand on the left.
SAFE_EDGE = regex.compile(r"(?<=[^\s\x00-\x1F\x7F-\xA0])(?=[ \n])")
#: Characters that a part of a long text has at least.
PART_CHARS = 1 << 16
#: Rows whose tokens are held at once.
ROWS = 256


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    """One for each Python worker and rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte_pairs", pat_str=pattern, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={}
    )


def parts(text: str, part_chars: int = PART_CHARS, edge: regex.Pattern = SAFE_EDGE) -> Iterator[str]:
    """``text`` in parts of ``part_chars`` or more characters, cut at safe edges only."""
    start = 0
    while len(text) - start > part_chars and (cut := edge.search(text, start + part_chars)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _encoder(ranks: bytes, pattern: str, edge: regex.Pattern, part_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks, pattern).encode_ordinary
        for batch in batches:
            for lo in range(0, len(batch), ROWS):
                rows = batch.slice(lo, ROWS)
                offsets, ids = [0], []
                for text in rows["text"]:
                    own = [np.array(encode(part), np.int32) for part in parts(text.as_py() or "", part_chars, edge)]
                    ids += own
                    offsets.append(offsets[-1] + sum(map(len, own)))
                tokens = pa.ListArray.from_arrays(np.array(offsets, np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([rows["id"], tokens], ["id", "tokens"])

    return run


def _decoder(ranks: bytes, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _encoding(ranks, pattern).decode_bytes
        for batch in batches:
            for lo in range(0, len(batch), ROWS):
                rows = batch.slice(lo, ROWS)
                texts = [decode(x.values.to_pylist()) if x.is_valid else b"" for x in rows["tokens"]]
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], rows["tokens"], pa.array(texts, pa.binary())], ["id", "tokens", "bytes"]
                )

    return run


def _ranks(path: str | None) -> bytes:
    """The rank file, read once by the driver and sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_byte_pairs(
    docs: DataFrame,
    ranks_path: str | None = None,
    pattern: str = PATTERN,
    edge: regex.Pattern = SAFE_EDGE,
    part_chars: int = PART_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id and ``tokens`` (array<int>) of each text by the ranks at
    ``ranks_path``, by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.

    There are no special tokens: their names in a text are ordinary text.  Another
    ``pattern`` needs an ``edge`` that matches where its matches always end.  A row
    comes out for every row in, repeated ones too; a null or empty text has no tokens.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    run = _encoder(_ranks(ranks_path), pattern, edge, part_chars)
    return source.mapInArrow(run, f"id {kind}, tokens array<int>").withColumnRenamed("id", id_col)


def decode_byte_pairs(
    encoded: DataFrame,
    ranks_path: str | None = None,
    pattern: str = PATTERN,
    id_col: str = "doc_id",
    tokens_col: str = "tokens",
) -> DataFrame:
    """The id, tokens and ``bytes`` (binary) of each row of tokens.

    A token can end inside a character, so a part of a text's tokens needn't give valid
    UTF-8; all of them give the text's exact bytes.  Null tokens give no bytes.
    """
    source = encoded.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"))
    kind = source.schema["id"].dataType.simpleString()
    decoded = source.mapInArrow(_decoder(_ranks(ranks_path), pattern), f"id {kind}, tokens array<int>, bytes binary")
    return decoded.withColumnsRenamed({"id": id_col, "tokens": tokens_col})
