"""SentencePiece encoding and decoding from a model file's pieces.

An Aho-Corasick automaton over all pieces reads a text once. At every position
its output links give the pieces that end there, and each one relaxes the best
segmentation up to that position:

* unigram models keep the highest sum of scores (Viterbi);
* byte-pair models keep the longest piece that the merge order would leave next
  to the piece before it. A segmentation is what merging produces exactly when
  that holds for all its neighbours, so one pass finds it without any merging.

Characters outside the vocabulary become byte pieces. White space starts a
piece and never ends up inside one, so texts are encoded word by word and each
task remembers the words it has met.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import blocks

SPACE = "▁"
UNIGRAM, BYTE_PAIR = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
LONGEST_REMEMBERED = 32  # characters; longer words seldom come again, and text without spaces is one word
REMEMBERED = 10_000_000  # characters and ids of all remembered words, about 200 MB in each worker process
REMEMBERED_PAIRS = 500_000
_UNKNOWN_PENALTY = 10.0


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, data[at : at + size]
            at += size


class _Words(dict):
    """Segmented words, computed when first met and forgotten together when they take too much room."""

    def __init__(self, segment):
        super().__init__()
        self.segment = segment
        self.held = 0

    def __missing__(self, word: str) -> tuple[int, ...]:
        pieces = self.segment(word)
        if len(word) <= LONGEST_REMEMBERED:
            if self.held >= REMEMBERED:
                self.clear()
                self.held = 0
            self[word] = pieces
            self.held += len(word) + len(pieces) + 8
        return pieces


class PieceEncoder:
    """Encodes texts to piece ids and decodes them, for one SentencePiece model file's bytes."""

    def __init__(self, model: bytes):
        self.pieces: list[str] = []
        self.scores: list[float] = []
        kinds: list[int] = []
        self.kind, normalizer = UNIGRAM, {}
        for number, value in _fields(model):
            if number == 1:
                piece = dict(_fields(value))
                self.pieces.append(piece[1].decode())
                self.scores.append(memoryview(piece.get(2, b"\0" * 4)).cast("f")[0])
                kinds.append(piece.get(3, NORMAL))
            elif number == 2:
                self.kind = dict(_fields(value)).get(3, self.kind)
            elif number == 3:
                normalizer = dict(_fields(value))
        if self.kind not in (UNIGRAM, BYTE_PAIR) or normalizer.get(2) or normalizer.get(4, 1) or USER_DEFINED in kinds:
            raise ValueError("only unigram and byte-pair models without normalisation rules or user-defined pieces are supported")
        self.prefix = SPACE if normalizer.get(3, 1) else ""
        self.unknown = kinds.index(UNKNOWN)
        self.bytes = {int(p[1:-1], 16): i for i, p in enumerate(self.pieces) if kinds[i] == BYTE}
        self.byte_values = {i: bytes([b]) for b, i in self.bytes.items()}
        self.ids = {p: i for i, p in enumerate(self.pieces) if kinds[i] == NORMAL}
        self.hidden = {i for i, k in enumerate(kinds) if k not in (NORMAL, BYTE, UNKNOWN)}
        self.least = min((self.scores[i] for i in self.ids.values()), default=0.0)
        reachable = self.ids
        if self.kind == BYTE_PAIR:
            self.halves = {p: h for p in self.ids if len(p) > 1 and (h := self._halves(p))}
            reachable = {p: i for p, i in self.ids.items() if len(p) == 1 or p in self.halves}
            self.ends, self.starts = ({i: self._edge(p, side) for p, i in reachable.items()} for side in (1, 0))
        self.automaton = ahocorasick.Automaton()
        for piece, i in reachable.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.adjacent: dict[tuple[int, int], bool] = {}
        inner = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in self.ids))
        self.words = re.compile(".+" if inner else f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|.", re.DOTALL)
        self.known = _Words(self._segment)

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge completes a piece, or None where merging its characters never gives it."""
        parts = list(piece)
        while len(parts) > 2:
            joins = [(-self.scores[i], k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not joins:
                return None
            _, at = min(joins)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts)

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """The parts that stand at one end of a piece while it is merged: text, time made and time absorbed."""
        found, absorbed = [], float("inf")
        while True:
            made = -self.scores[self.ids[piece]] if len(piece) > 1 else float("-inf")
            found.append((piece, made, absorbed))
            if len(piece) == 1:
                return found
            piece, absorbed = self.halves[piece][side], made

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces gives these two pieces.

        It does unless some part at the end of the first and some part at the
        start of the second make a piece before both are absorbed; of equal
        merges the one further left comes first.
        """
        apart = True
        for a, made_a, gone_a in self.ends[left]:
            for b, made_b, gone_b in self.starts[right]:
                joined = self.ids.get(a + b)
                if joined is not None:
                    time = max(-self.scores[joined], made_a, made_b)
                    apart = apart and not (time < gone_a and time <= gone_b)
        if len(self.adjacent) >= REMEMBERED_PAIRS:
            self.adjacent.clear()
        self.adjacent[left, right] = apart
        return apart

    def _segment(self, word: str) -> tuple[int, ...]:
        """One pass over a word; ``last[i]`` is the piece that ends the best segmentation of its first ``i`` characters."""
        last: list[int | None] = [None] * (len(word) + 1)
        before = list(range(-1, len(word)))
        if self.kind == UNIGRAM:
            missing = self.least - _UNKNOWN_PENALTY
            best = [0.0] + [float("-inf")] * len(word)
            ends: list[list[tuple[int, int]]] = [[] for _ in word]
            for end, found in self.automaton.iter(word):
                ends[end].append(found)
            for end, pieces in enumerate(ends, 1):
                for i, size in pieces:
                    if (total := best[end - size] + self.scores[i]) > best[end]:
                        best[end], last[end], before[end] = total, i, end - size
                if not any(size == 1 for _, size in pieces) and (total := best[end - 1] + missing) > best[end]:
                    best[end], last[end], before[end] = total, None, end - 1
        else:
            known = self.adjacent.get
            for end, (i, size) in self.automaton.iter(word):
                if last[end + 1] is None:
                    start = end + 1 - size
                    left = last[start]
                    apart = left is None or known((left, i))
                    if apart or (apart is None and self._stay_apart(left, i)):
                        last[end + 1], before[end + 1] = i, start
        ids: list[int] = []
        at = len(word)
        while at:
            if last[at] is not None:
                ids.append(last[at])
            elif self.bytes:
                ids.extend(self.bytes[b] for b in reversed(word[before[at] : at].encode()))
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
            at = before[at]
        return tuple(reversed(ids))

    def encode(self, text: str) -> array:
        """Piece ids of a whole text; an empty text has none."""
        words = self.words.findall(self.prefix + text.replace(" ", SPACE)) if text else []
        return array("i", chain.from_iterable(map(self.known.__getitem__, words)))

    def decode(self, ids: array | list[int]) -> str:
        """The text of piece ids. Control pieces are silent; broken byte sequences become replacement characters."""
        pieces, values = self.pieces, self.byte_values
        if values.keys().isdisjoint(ids) and self.hidden.isdisjoint(ids):
            text = "".join([pieces[i] for i in ids])
        else:
            text = b"".join([values.get(i) or (b"" if i in self.hidden else pieces[i].encode()) for i in ids]).decode("utf-8", "replace")
        return text.replace(SPACE, " ")[len(self.prefix) :]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process, so its automaton and known words serve all its tasks."""
    return PieceEncoder(model)


def _encode_batches(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    pieces = encoder(model)
    for batch in batches:
        for first, texts in blocks(batch.column(1)):
            ids, exact = [], []
            for text in texts.to_pylist():
                coded = None if text is None else pieces.encode(text)
                ids.append(coded)
                exact.append(None if coded is None else pieces.decode(coded) == text)
            offsets = [0, *chain.from_iterable([[len(x or ())] for x in ids])]
            values = array("i")
            for i, coded in enumerate(ids):
                values.extend(coded or ())
                offsets[i + 1] += offsets[i]
            missing = pa.array([x is None for x in ids], pa.bool_())
            tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.array(values, np.int32)), mask=missing)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(texts)), pa.array([x if x is None else len(x) for x in ids], pa.int32()), tokens, pa.array(exact, pa.bool_())],
                ["doc_id", "n_tokens", "tokens", "exact"],
            )


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole text and decode it again.

    ``model`` holds the bytes of a SentencePiece model file. Reads ``doc_id``
    and ``text``. Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``,
    ``tokens`` (piece ids) and ``exact``, whether decoding gives the text back;
    it does unless the text holds the piece alphabet's own space sign. An empty
    text has no tokens, a null text null in all three.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _encode_batches(batches, model), "doc_id long, n_tokens int, tokens array<int>, exact boolean"
    )


def decode_tokens(rows: DataFrame, model: bytes) -> DataFrame:
    """Texts of ``doc_id, tokens``; null tokens give a null text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for batch in batches:
            texts = [None if ids is None else pieces.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.select(F.col("doc_id").cast("long").alias("doc_id"), "tokens").mapInArrow(decoded, "doc_id long, text string")
