"""Removing repeated phrases: runs of words that also stand in an earlier document.

Every window of 13 words is filed under its anchor, the five words in a row
with the smallest hash in it. Equal windows have equal anchors, so a window can
recur only where its anchor does. Neighbouring windows mostly share an anchor
and form one passage; passages whose anchor stands in several documents are
confirmed as recurring, and equal ones are taken together.

Their windows are then compiled into Aho-Corasick automata, sharded by anchor
so that each has a bounded size. All recurring passages of all documents stream
through the automaton of their anchor, which finds every occurrence of every
window, wherever the passages around it begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from fleetlens.llm.storage import stored
from fleetlens.llm.words import WHITE_SPACE, blocks, mix, word_hashes
from fleetlens.session import scratch_dir

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
# Longer passages are cut; a window is found wherever its passage begins.
PASSAGE_WINDOWS = 40
# Passages compiled into one automaton: small ones stay in the processor's cache.
SHARD_PASSAGES = 1_000
# Passages of one anchor that go into the same automaton, which then takes about 100 MB.
ANCHOR_PASSAGES = 10_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def anchored_passages(texts: pa.Array, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: ``(row, anchor hash, first word, words)`` of each."""
    words, first = word_hashes(texts, WHITE_SPACE)
    n = len(words) - window + 1
    if n < 1:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.uint64, np.int64, np.int64))
    grams = np.zeros(len(words) - anchor + 1, np.uint64)
    for j in range(anchor):
        grams = grams * _STEP + words[j : j + len(grams)]
    grams = mix(grams)
    least = grams[:n].copy()
    for j in range(1, window - anchor + 1):
        np.minimum(least, grams[j : j + n], out=least)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Windows that reach into the next row are none.
    start = np.flatnonzero(row[:n] == row[window - 1 :])
    least, row = least[start], row[start]
    changed = np.ones(len(start), bool)
    changed[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    place = np.arange(len(start))
    place -= np.maximum.accumulate(np.where(changed, place, 0))
    new = np.flatnonzero(place % PASSAGE_WINDOWS == 0)
    length = np.diff(np.append(new, len(start))) + window - 1
    return row[new], least[new], start[new] - first[row[new]], length


def _anchor_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, texts in blocks(batch.column(1)):
            row, anchor, _, _ = anchored_passages(texts, window)
            ends = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32))
            anchors = pa.ListArray.from_arrays(ends, pa.array(anchor.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), anchors], ["doc_id", "anchors"])


def _cut_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The passages of every document whose anchor is among its ``shared`` ones, one row each."""
    for batch in batches:
        for begin, texts in blocks(batch.column(2)):
            row, anchor, start, length = anchored_passages(texts, window)
            shared = batch.column(3).slice(begin, len(texts))
            owner = np.repeat(np.arange(len(texts)), pc.list_value_length(shared).to_numpy())
            # Row and anchor together as one value, so that a document keeps to its own anchors.
            of_row = lambda rows, anchors: mix(anchors.view(np.uint64) + mix(rows.astype(np.uint64) + _STEP))
            chosen = np.isin(of_row(row, anchor), of_row(owner, shared.flatten().to_numpy()))
            row, anchor, start, length = row[chosen], anchor[chosen], start[chosen], length[chosen]
            # Splitting bytes cuts at ASCII white space alone.
            words = [text.encode().split() for text in texts.to_pylist()]
            cut = [b" ".join(words[r][s : s + n]).decode() for r, s, n in zip(row.tolist(), start.tolist(), length.tolist())]
            ids = [batch.column(i).slice(begin, len(texts)).take(pa.array(row)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*ids, pa.array(anchor.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(cut, pa.string())],
                ["doc_id", "text_hash", "anchor", "start", "words"],
            )


def _keep_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Every row with the words that no repeated window covers."""
    for batch in batches:
        kept, counts = [], []
        for text, starts in zip(batch.column(0).field("text").to_pylist(), batch.column(1).to_pylist()):
            words = (text or "").encode().split()
            covered = np.zeros(len(words) + 1, np.int64)
            if starts:
                covered[starts] += 1
                covered[np.array(starts) + window] -= 1
            covered = np.cumsum(covered)[:-1] > 0
            kept.append(b" ".join([word for word, gone in zip(words, covered.tolist()) if not gone]).decode())
            counts.append((len(words), int(covered.sum())))
        yield pa.RecordBatch.from_arrays(
            [*batch.column(0).flatten(), pa.array(kept, pa.string()), *(pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1))],
            [*[f.name for f in batch.column(0).type], "kept_text", "n_words", "n_removed"],
        )


class _Shard:
    """The windows of some passages, each with the smallest document it stands in."""

    def __init__(self, number: int, window: int):
        self.number, self.window, self.codes, self.passages = number, window, {}, []
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)

    def add(self, key: tuple[int, int], words: str, first_id: int) -> None:
        """Passages come by falling ``first_id``, so the smallest is written last."""
        codes = self.codes
        for word in (split := words.split(" ")):
            if word not in codes:
                # Two characters of separate ranges name a word, so no match begins inside one, and no state has many followers.
                codes[word] = chr(0x100 + len(codes) % 256) + chr(0x200 + len(codes) // 256)
        text = "".join([codes[word] for word in split])
        for i in range(0, len(text) - 2 * self.window + 1, 2):
            self.automaton.add_word(text[i : i + 2 * self.window], len(self.passages))
        self.passages.append((key, text, first_id))

    def _find(self, text: str) -> list[int | None]:
        found = [None] * (len(text) // 2 - self.window + 1)
        if self.passages:
            if self.automaton.kind != ahocorasick.AHOCORASICK:
                self.automaton.make_automaton()
            for last, number in self.automaton.iter(text):
                found[last // 2 - self.window + 1] = self.passages[number][2]
        return found

    def find(self, words: str) -> list[int | None]:
        """For every window of a passage, the smallest document it stands in, if the shard knows it."""
        return self._find("".join([self.codes.get(word, "\0\0") for word in words.split(" ")]))

    def find_own(self) -> list[tuple]:
        """The same for all compiled passages: ``(anchor, passage, documents)``."""
        return [(*key, self._find(text)) for key, text, _ in self.passages]


def _locate(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Rows come by shard: first those to compile, then passages of other shards to stream through the automaton."""

    def packed(found: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], ["anchor", "passage", "first_ids"])

    shard = None
    for batch in batches:
        found = []
        for number, compiled, first_id, anchor, passage, words in zip(*(c.to_pylist() for c in batch.columns)):
            if shard is None or number != shard.number:
                found += shard.find_own() if shard else []
                shard = _Shard(number, window)
            if compiled:
                shard.add((anchor, passage), words, first_id)
            else:
                found.append((anchor, passage, shard.find(words)))
        yield packed(found)
    if shard:
        yield packed(shard.find_own())


_DOC = ["doc_id", "text_hash"]


def shared_passages(texts: DataFrame, window: int, folder: str) -> DataFrame:
    """The passages whose anchor stands in several documents: ``doc_id``, ``text_hash``, ``start``, ``anchor``, ``words``, ``passage``."""
    with scratch_dir(texts.sparkSession, "anchors") as early:
        anchored = stored(
            texts.select("doc_id", "text").mapInArrow(lambda batches: _anchor_batches(batches, window), "doc_id long, anchors array<long>"),
            "anchors", early,
        )
        each = anchored.select("doc_id", F.explode("anchors").alias("anchor"))
        ends = each.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        shared = stored(ends.filter("low < high").select("anchor"), "shared-anchors", early)
        marked = each.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
        found = texts.join(marked, "doc_id").select(*_DOC, "text", "shared").mapInArrow(
            lambda batches: _cut_batches(batches, window), "doc_id long, text_hash long, anchor long, start int, words string"
        )
        return stored(found.withColumn("passage", F.xxhash64("words")), "passages", folder)


def repeated_windows(texts: DataFrame, window: int, folder: str) -> DataFrame:
    """Where each document has windows that also stand in a document with a smaller ``doc_id``.

    ``texts`` has ``doc_id``, ``text_hash`` and ``text``; repeated rows change nothing.
    Returns ``doc_id``, ``text_hash`` and ``starts``, the numbers of the
    windows' first words in order, for the documents that have any.
    Intermediate tables go to ``folder``.
    """
    passages = shared_passages(texts, window, folder)
    recurring = stored(passages.groupBy("anchor", "passage", "words").agg(F.min("doc_id").alias("first_id")), "recurring", folder)
    # An anchor with more passages than one automaton takes is spread over several; its passages stream through the others too.
    parts = recurring.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / ANCHOR_PASSAGES).alias("parts")).filter("parts > 1")
    parts = stored(parts, "crowded-anchors", folder)
    shards = recurring.count() // SHARD_PASSAGES + 1

    def dealt(passages: DataFrame, part: Column, compiled: bool) -> DataFrame:
        return passages.withColumn("part", part).select(
            F.pmod(F.xxhash64("anchor", "part"), F.lit(shards)).alias("shard"), F.lit(compiled).alias("compiled"),
            "first_id", "anchor", "passage", "words",
        )

    own = F.pmod("passage", F.coalesce("parts", F.lit(1)))
    others = F.explode(F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), own))
    both = dealt(recurring.join(parts, "anchor", "left"), own, True).union(dealt(recurring.join(parts, "anchor"), others, False))
    located = stored(
        both.repartition("shard").sortWithinPartitions("shard", F.desc("compiled"), F.desc("first_id"))
        .mapInArrow(lambda batches: _locate(batches, window), "anchor long, passage long, first_ids array<long>"),
        "located", folder,
    )
    repeated = F.filter(
        F.transform("first_ids", lambda first, i: F.when(first < F.col("doc_id"), F.col("start") + i)), lambda start: start.isNotNull()
    )
    return (
        passages.select(*_DOC, "start", "anchor", "passage").join(located, ["anchor", "passage"])
        .select(*_DOC, repeated.alias("starts")).filter(F.size("starts") > 0)
        .groupBy(*_DOC).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("starts")))).alias("starts"))
    )


def remove_repeated_phrases(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also stands in a document with a smaller ``doc_id``.

    Words are what stands between white space, unchanged. Runs are judged on
    the texts as they came, so a passage stays in the first document that has
    it, also where that one loses words to an even earlier document. Returns
    the rows of ``docs`` with all their columns and three more, which replace
    columns of their names: ``kept_text``, the words left, joined by one space,
    ``n_words`` and ``n_removed``. Null texts have no words. A document
    without ``doc_id`` comes neither before nor after others and keeps its
    words. Rows equal in ``doc_id`` and ``text`` are one document and get the
    same result. An empty table gives an empty result.
    """
    text = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").filter("doc_id is not null and text is not null")
    with scratch_dir(docs.sparkSession, "repeated-phrases") as folder:
        starts = stored(repeated_windows(text, window, folder), "repeated-windows")

    others = [c for c in docs.columns if c not in ("kept_text", "n_words", "n_removed")]
    row = F.struct(*[F.col(f"`{c}`") for c in others]).alias("row")
    packed = docs.select(row, F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    columns = docs.select(*[f"`{c}`" for c in others]).schema
    for name, kind in (("kept_text", StringType()), ("n_words", LongType()), ("n_removed", LongType())):
        columns = columns.add(name, kind)
    return packed.join(starts, _DOC, "left").select("row", "starts").mapInArrow(
        lambda batches: _keep_batches(batches, window), columns
    )
