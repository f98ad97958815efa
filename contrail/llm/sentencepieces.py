"""SentencePiece encoding and decoding by a forward pass over a trie of words.

A text is cut into marked words: each with the mark that stands for the space
before it.  The distinct words of a batch, sorted, are the depth-first order of
their trie.  The forward table of a word, which has the last piece of the best
encoding of every prefix, is kept up to the prefix that the next word shares, so
each node of the trie is worked out once.

Best is what merging by the pieces' scores leaves, as BPE models have it.  Two
neighbouring pieces can stand in it if merging their joined text gives them
back, and exactly one sequence of such neighbours covers a text; so the table
needs one entry per prefix.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from posixpath import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Stands among the words for a mark that the text itself holds; no word ends in
#: a mark after another character.
OWN_MARK = "own" + MARK
#: Encoded words that a Python worker remembers.
MEMORY = 400_000


class Pieces:
    """The pieces of a model, and the encoding of words with them."""

    def __init__(self, model: bytes):
        p = SentencePieceProcessor(model_proto=model)
        size = p.get_piece_size()
        names = [p.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (p.is_control(i) or p.is_byte(i) or p.is_unknown(i) or p.is_unused(i))]
        self.spelled = {names[i]: np.int32(i).tobytes() for i in plain}
        self.scores = {names[i]: p.get_score(i) for i in plain}
        self.byte_ids = {int(names[i][1:-1], 16): i for i in range(size) if p.is_byte(i)}
        self.unknown = p.unk_id()
        #: The longest piece by its last three characters; others have up to two.
        self.reach: dict[str, int] = {}
        for name in self.scores:
            if len(name) > 2:
                self.reach[name[-3:]] = max(len(name), self.reach.get(name[-3:], 0))
        self.texts = [b""] * size
        for i in plain:
            self.texts[i] = names[i].replace(MARK, " ").encode()
        for b, i in self.byte_ids.items():
            self.texts[i] = bytes([b])
        self.allowed: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {OWN_MARK: self.spell(MARK)}

    def merged(self, text: str) -> list[str]:
        """What merging leaves of ``text``: always the best-scored pair first,
        the leftmost of equals."""
        parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (joined := parts[i] + parts[after[i]]) in self.scores:
                heapq.heappush(heap, (-self.scores[joined], i, joined))

        for i in range(len(parts) - 1):
            offer(i)
        while heap:
            _, i, joined = heapq.heappop(heap)
            if not parts[i] or after[i] >= len(parts) or parts[i] + parts[after[i]] != joined:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = joined, "", after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [x for x in parts if x]

    def allows(self, left: str, right: str) -> bool:
        pair = left, right
        known = self.allowed.get(pair)
        if known is None:
            if len(self.allowed) > 2 * MEMORY:
                self.allowed.clear()
            known = self.allowed[pair] = self.merged(left + right) == [x for x in pair if x]
        return known

    def spell(self, char: str) -> bytes:
        """The ids of a character without a piece: its bytes, if the model has them."""
        ids = [self.byte_ids[b] for b in char.encode()] if self.byte_ids else [self.unknown]
        return np.array(ids, np.int32).tobytes()

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each distinct word with its ids, as 32-bit integers, in the order of the trie."""
        last, prior = "", [""]  # prior[n]: the last piece of the best encoding of n characters
        scores, allowed, reach = self.scores, self.allowed, self.reach
        for word in sorted(words):
            if word.startswith(MARK * 2):
                # A run of spaces has many pieces of equal score, so it is merged as it is.
                yield word, self._ids(self.merged(word))
                continue
            shared = len(commonprefix((last, word)))
            del prior[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                best = word[end - 1]
                length = reach.get(word[end - 3 : end], 2) if end > 2 else end
                for begin in range(end - length if end > length else 0, end - 1):
                    piece = word[begin:end]
                    if piece in scores:
                        pair = prior[begin], piece
                        fits = allowed.get(pair)
                        if fits if fits is not None else self.allows(*pair):
                            best = piece
                            break
                prior.append(best)
            pieces, at = [], len(word)
            while at:
                pieces.append(prior[at])
                at -= len(pieces[-1])
            last = word
            yield word, self._ids(reversed(pieces))

    def _ids(self, pieces: Iterable[str]) -> bytes:
        return b"".join([self.spelled.get(x) or self.spell(x) for x in pieces])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    """One for each Python worker, so that its tasks share what is known."""
    return Pieces(model)


def _marked(text: str) -> list[str]:
    """Words with their marks.  A mark that the text itself holds is OWN_MARK."""
    if MARK not in text:
        return _WORD.findall(MARK + text.replace(" ", MARK)) if text else []
    first, *rest = text.split(MARK)
    words = _WORD.findall(MARK + first.replace(" ", MARK))
    for part in rest:
        words += [OWN_MARK, *_WORD.findall(part.replace(" ", MARK))]
    return words


def _encoder(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        known = pieces.known
        for batch in batches:
            for lo in range(0, len(batch), 128):
                part = batch.slice(lo, 128)
                texts = [_marked(x or "") for x in part["text"].to_pylist()]
                if len(known) > MEMORY:
                    known.clear()
                    known[OWN_MARK] = pieces.spell(MARK)
                known.update(pieces.encode_words(set(chain.from_iterable(texts)) - known.keys()))
                ids = [b"".join(map(known.__getitem__, words)) for words in texts]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32) // 4
                tokens = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays([part["id"], tokens], ["id", "tokens"])

    return run


def _decoder(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for lo in range(0, len(batch), 128):
                part = batch.slice(lo, 128)
                texts = [pieces.decode(x.values.to_numpy()) if x.is_valid else "" for x in part["tokens"]]
                yield pa.RecordBatch.from_arrays([part["id"], part["tokens"], pa.array(texts, pa.string())], ["id", "tokens", "text"])

    return run


def _model(path: str | None) -> bytes:
    """The model file, read once by the driver and sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_texts(
    docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id and ``tokens`` (array<int>) of each text, as the model at
    ``model_path`` encodes it, by default ``piece_bpe_32k.model`` in the folder
    ``TOKENIZER_DIR``.

    It should be a BPE model that marks words and doesn't change texts
    otherwise; the ids are then those that it gives itself, except that a mark
    which a text itself holds is spelled in bytes, so that it comes back.  A row
    comes out for every row in; a null or empty text has no tokens.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    encoded = source.mapInArrow(_encoder(_model(model_path)), f"id {kind}, tokens array<int>")
    return encoded.withColumnRenamed("id", id_col)


def decode_tokens(
    encoded: DataFrame, model_path: str | None = None, id_col: str = "doc_id", tokens_col: str = "tokens"
) -> DataFrame:
    """The id, tokens and ``text`` of each row of tokens; of :func:`encode_texts`' output,
    the exact texts, with null ones empty."""
    source = encoded.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_decoder(_model(model_path)), f"id {kind}, tokens array<int>, text string").withColumnsRenamed(
        {"id": id_col, "tokens": tokens_col}
    )
