"""Near-duplicate documents by weighted MinHash over word shingles.

Every document is a weighted set: its runs of five words, weighted by how often
they occur. Signatures follow DartMinHash (Christiani, 2020): each shingle
throws hashed darts into the region its weight covers; a document keeps, for
every coordinate of its signature, the dart that lands earliest. Two documents
agree in a coordinate with a chance equal to their weighted Jaccard similarity,
and the work per document grows with its shingles plus the darts it needs, not
with their product.

Signatures only propose pairs. Whether two documents are near-duplicates is
decided by the exact weighted Jaccard similarity of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.grouping import gathered
from fleetlens.llm.storage import stored
from fleetlens.llm.words import blocks, mix, word_hashes
from fleetlens.operators.graph import connected_components
from fleetlens.session import scratch_dir

SHINGLE_WORDS = 5
BANDS, ROWS = 25, 5  # a pair of similarity 0.8 shares no band with a chance of 5e-5
SIMILARITY = 0.8
PICKED = 2  # documents that all others of a bucket are compared with at a time
BLOCK = 384  # documents of a bucket that one block of comparisons takes from each side

_HASH_BITS = np.uint64(44)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every row, sorted by row: ``(row, 44-bit hash, occurrences)``.

    A row with fewer words than ``width`` has one shingle, of all its words; a
    row without words has none.
    """
    words, first = word_hashes(texts)
    count = np.diff(first)
    row = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    place = np.arange(len(words)) - np.repeat(first[:-1], count)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    left = np.repeat(count, count) - place
    for j in range(width):
        total = total * _STEP + np.where(left > j, padded[j : j + len(words)], np.uint64(0))
    keep = (left >= width) | (place == 0)
    keys = np.sort((row[keep] << _HASH_BITS) | (mix(total[keep]) >> np.uint64(20)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    occurrences = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return (keys >> _HASH_BITS).astype(np.int64), keys & np.uint64(2**44 - 1), occurrences


def _throw(shingle: np.ndarray, weight: np.ndarray, row: np.ndarray, latest: np.ndarray, size: int) -> np.ndarray:
    """All darts earlier than ``latest`` of their row, as sortable keys ``row * size + coordinate, time``.

    A shingle's weight axis is cut into strips [0, 1), [1, 2), [2, 4), ... Darts
    fall into a strip as a Poisson process whose rate is the strip's width, and
    depend on the shingle and strip alone; a document receives those that fall
    below its weight.
    """
    found = [np.empty(0, np.uint64)]
    low, width = 0, 1
    strip = 0
    live = np.arange(len(shingle))
    while len(live):
        seed = mix(shingle[live] + np.uint64((strip + 1) * int(_STEP) % 2**64))
        who, time = live, np.zeros(len(live))
        while len(who):
            seed = mix(seed + _STEP)
            time = time - np.log((seed >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / width
            early = time < latest[row[who]]
            who, seed, time = who[early], seed[early], time[early]
            other = mix(seed ^ np.uint64(0xD6E8FEB86659FD93))
            below = low + (other >> np.uint64(40)).astype(np.float64) * 2.0**-24 * width < weight[who]
            slot = row[who[below]].astype(np.uint64) * np.uint64(size) + other[below] % np.uint64(size)
            found.append((slot << np.uint64(32)) | time[below].astype(np.float32).view(np.uint32))
        low, width, strip = low + width, max(1, low + width), strip + 1
        live = live[weight[live] > low]
    return np.concatenate(found)


def signatures(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, rows: int, size: int) -> np.ndarray:
    """Weighted MinHash signatures, one line per row; rows without shingles keep zeros."""
    result = np.zeros(rows * size, np.uint32)
    mass = np.bincount(row, weight, rows)
    # Darts arrive at rate `mass`; this many fill all coordinates of nearly every row in the first pass.
    latest = size * (np.log(size) + 4) / np.maximum(mass, 1e-12)
    open_rows = mass > 0
    while open_rows.any():
        chosen = open_rows[row]
        darts = np.sort(_throw(shingle[chosen], weight[chosen], row[chosen], latest, size))
        slots = darts >> np.uint64(32)
        earliest = np.flatnonzero(np.concatenate([[True], slots[1:] != slots[:-1]])) if len(slots) else []
        result[slots[earliest].astype(np.int64)] = (darts[earliest] & np.uint64(2**32 - 1)).astype(np.uint32)
        filled = np.bincount((slots[earliest] // np.uint64(size)).astype(np.int64), minlength=rows)
        open_rows = open_rows & (filled < size)
        latest = latest * 2
    return result.reshape(rows, size)


def _sign_batches(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(batch.column(1)):
            row, shingle, weight = weighted_shingles(texts)
            signature = signatures(row, shingle, weight.astype(float), len(texts), bands * rows).astype(np.uint64)
            keys = np.zeros((len(texts), bands), np.uint64)
            for j in range(rows):
                keys = mix(keys * _STEP + signature.reshape(-1, bands, rows)[:, :, j] + np.uint64(1))
            keys = mix(keys + np.arange(1, bands + 1, dtype=np.uint64) * _STEP)
            words, start = word_hashes(texts)
            order = np.arange(len(words), dtype=np.uint64) - np.repeat(start[:-1], np.diff(start)).astype(np.uint64)
            content = []
            for salt in (1, 2):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(words + mix(order * _STEP + np.uint64(salt))))])
                content.append(pa.array((total[start[1:]] - total[start[:-1]]).view(np.int64)))
            used = np.diff(start) > 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(texts)), *content,
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.ravel().view(np.int64)),
                ],
                ["doc_id", "content_a", "content_b", "bands"],
            ).filter(pa.array(used))


def _similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of the texts in each row."""
    sides = [weighted_shingles(x) for x in (left, right)]
    keys = np.concatenate([(row.astype(np.uint64) << _HASH_BITS) | shingle for row, shingle, _ in sides])
    counts = np.concatenate([count for _, _, count in sides])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    shared = np.flatnonzero(keys[1:] == keys[:-1])
    both = np.bincount((keys[shared] >> _HASH_BITS).astype(np.int64), np.minimum(counts[shared], counts[shared + 1]), len(left))
    total = np.bincount((keys >> _HASH_BITS).astype(np.int64), counts, len(left))
    return both / np.maximum(total - both, 1)


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, left in blocks(batch.column(2)):
            # A short text can face long ones, so the right side is cut by its own size as well.
            for inner, right in blocks(batch.column(3).slice(first, len(left))):
                same = _similarities(left.slice(inner, len(right)), right)
                ids = [batch.column(i).slice(first + inner, len(right)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(same)], ["src", "dst", "similarity"])


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``(src, dst, similarity)`` for pairs of documents, from their whole texts."""
    return (
        pairs.join(texts.select(F.col("doc_id").alias("src"), F.col("text").alias("left_text")), "src")
        .join(texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("right_text")), "dst")
        .select("src", "dst", "left_text", "right_text")
        .mapInArrow(_compare_batches, "src long, dst long, similarity double")
    )


def _links_in_block(rows: pa.Table, similarity: float) -> pa.RecordBatch:
    """One link for every two components that similar documents of a bucket connect."""
    bucket, ids, component = (rows[name].to_numpy() for name in ("part", "doc_id", "component"))
    texts = rows["text"].combine_chunks()
    parts = [(first, weighted_shingles(some)) for first, some in blocks(texts)]
    row = np.concatenate([r + first for first, (r, _, _) in parts])
    shingle, count = (np.concatenate([p[i] for _, p in parts]) for i in (1, 2))
    size = np.bincount(row, count, len(ids)).astype(np.float32)
    # The n-th occurrence of a shingle counts as an element of its own, so shared weights are shared elements.
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    row, element = np.repeat(row, count), mix(np.repeat(shingle, count) + nth.astype(np.uint64) * _STEP)
    order = np.argsort(element)
    row, element = row[order], element[order]
    first = np.flatnonzero(np.concatenate([[True], element[1:] != element[:-1]]))
    spread = np.diff(np.append(first, len(element)))
    common = np.repeat(spread > 1, spread)
    column = np.repeat(np.cumsum(spread > 1) - 1, spread)[common]
    row = row[common]
    shared = np.zeros((len(ids), len(ids)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        begin, end = np.searchsorted(column, (low, low + 4096))
        held = np.zeros((len(ids), 4096), np.float32)
        held[row[begin:end], column[begin:end] - low] = 1
        shared += held @ held.T
    similar = shared >= np.float32(similarity) * (size[:, None] + size - shared) - 1e-3
    left, right = np.nonzero(similar & (bucket[:, None] == bucket) & (component[:, None] < component))
    _, one = np.unique(np.stack([component[left], component[right]]), axis=1, return_index=True)
    return pa.RecordBatch.from_arrays([pa.array(ids[left[one]]), pa.array(ids[right[one]])], ["src", "dst"])


def _all_links(open_buckets: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Compare all documents of a bucket that are in different components, block by block."""
    sizes = open_buckets.groupBy("band").agg(F.ceil(F.count("doc_id") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = open_buckets.join(sizes, "band").select("band", "doc_id", "component", own.alias("own"), other.alias("other"))
    part = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other"))
    rows = placed.select(part.alias("part"), "doc_id", "component").join(texts, "doc_id").select("part", "doc_id", "component", "text")
    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(
        lambda batches: gathered(batches, BLOCK // 2, lambda part: _links_in_block(part, similarity)), "src long, dst long"
    )


def _links_in_buckets(members: DataFrame, texts: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Links ``(src, dst)`` that connect all similar documents which share a bucket of ``(band, doc_id)``."""
    ids = members.select("doc_id").distinct()
    texts = stored(texts.join(ids, "doc_id", "left_semi"), "candidate-texts", folder)
    links = texts.select(F.col("doc_id").alias("src"), F.col("doc_id").alias("dst")).limit(0)
    groups = ids.select("doc_id", F.col("doc_id").alias("component"))
    rows, before, turn = members.count(), float("inf"), 0
    while True:
        grouped = stored(members.join(groups, "doc_id"), "grouped-buckets", folder)
        parts = grouped.groupBy("band", "component").agg(F.count("doc_id").cast("double").alias("n"))
        apart = parts.groupBy("band").agg((F.sum("n") ** 2 - F.sum(F.col("n") ** 2)).alias("pairs")).filter("pairs > 0")
        left = (apart.agg(F.sum("pairs")).first()[0] or 0) / 2
        if not left:
            return links
        open_buckets = grouped.join(apart.select("band"), "band")
        if turn and (left <= rows or left > before / 2):
            return links.union(_all_links(open_buckets, texts, similarity))
        picked = F.array(*[F.min_by(F.struct("doc_id", "component"), F.xxhash64("doc_id", F.lit(turn * PICKED + i))) for i in range(PICKED)])
        picked = open_buckets.groupBy("band").agg(F.array_distinct(picked).alias("picked"))
        pairs = open_buckets.join(picked, "band").select("doc_id", "component", F.explode("picked").alias("p"))
        pairs = pairs.filter("component != p.component").select("doc_id", F.col("p.doc_id").alias("other"))
        pairs = stored(pairs.select(F.greatest("doc_id", "other").alias("src"), F.least("doc_id", "other").alias("dst")).distinct(), "pairs", folder)
        links = stored(links.union(_compared(pairs, texts).filter(F.col("similarity") >= similarity).select("src", "dst")), "links", folder)
        groups = connected_components(ids.select(F.col("doc_id").alias("id")), links).withColumnRenamed("id", "doc_id")
        before, turn = left, turn + 1


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents whose texts are near-duplicates.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per distinct ``doc_id``: ``component_id``, the smallest ``doc_id``
    reachable by links of at least ``similarity``, and ``kept``, true for that
    document. Rows that repeat a ``doc_id`` count as one document. Texts that
    are null or without words link with nothing. Texts of under five words are
    near-duplicates only when their words are equal. Rows without ``doc_id``
    are left out. An empty table gives an empty result.

    Documents with equal words are joined first, so a group of copies costs one
    signature in the search. In every band bucket the others are then compared
    with a few documents picked at random. Most of a large group hangs together
    after that, and only documents of one bucket that are still apart are
    compared with each other, in blocks; no group is ever written out as all
    its pairs.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    with scratch_dir(docs.sparkSession, "near-duplicates") as folder:
        return stored(_groups(texts, similarity, bands, rows, folder), "near-duplicates")


def _groups(texts: DataFrame, similarity: float, bands: int, rows: int, folder: str) -> DataFrame:
    """The result of :func:`near_duplicates`; intermediate tables go to ``folder``."""
    signed = stored(
        texts.mapInArrow(
            lambda batches: _sign_batches(batches, bands, rows),
            "doc_id long, content_a long, content_b long, bands array<long>",
        ),
        "signatures", folder,
    )
    content = ["content_a", "content_b"]
    copies = signed.groupBy(*content).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copies = copies.filter("first_id < last_id").drop("last_id")
    equal = stored(signed.select("doc_id", *content).join(copies, content).filter("doc_id > first_id").select(F.col("doc_id").alias("src"), F.col("first_id").alias("dst")), "equal-texts", folder)
    singles = signed.join(equal.select(F.col("src").alias("doc_id")), "doc_id", "left_anti")
    buckets = singles.select("doc_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").select("band")
    members = stored(buckets.join(shared, "band"), "buckets", folder)
    links = stored(_links_in_buckets(members, texts, similarity, folder), "links", folder)
    found = connected_components(texts.select(F.col("doc_id").alias("id")), equal.union(links))
    return found.select(F.col("id").alias("doc_id"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
