"""Text quality with a factorisation machine.

Inputs are hashed words, statistics of a text's structure, and its recorded
length. Beside a weight of its own, every input has a short vector; the product
of two inputs' vectors weighs their joint occurrence. The sum over all pairs is
half the square of the vectors' sum less the sum of their squares, so a text is
scored in time linear in its inputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import blocks, text_bytes, word_hashes

WORD_BITS, FACTORS, LEVELS = 16, 8, 12
THRESHOLD = 0.3
LEAST_STEPS = 1000  # of training, however few labels there are
_KINDS = {
    "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": (32,), "line": (10,),
    "stop": b".,;:'\"()-", "symbol": b"!#$%&*+/<=>?@[\\]^_`{|}~", "beyond": range(128, 256),
}
_KIND = np.full(256, len(_KINDS), np.uint8)
for _i, _members in enumerate(_KINDS.values()):
    _KIND[list(_members)] = _i
_STATISTICS = len(_KINDS) + 5
SIZE = (1 << WORD_BITS) + _STATISTICS * LEVELS


@dataclass(frozen=True)
class QualityModel:
    """Weights of a factorisation machine; ``vectors`` has one line per input."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, inputs: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Chance of good quality for rows whose inputs start at ``first``; every row has some."""
        parts = self.vectors[inputs] * values[:, None]
        total = np.add.reduceat(parts, first[:-1], axis=0)
        squares = np.add.reduceat((parts**2).sum(axis=1), first[:-1])
        raw = self.bias + np.add.reduceat(self.weights[inputs] * values, first[:-1]) + 0.5 * ((total**2).sum(axis=1) - squares)
        return 1 / (1 + np.exp(-np.clip(raw.astype(np.float64), -30, 30)))


def text_inputs(texts: pa.Array, n_chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs of every row: their numbers, values, and where each row's begin (one more at the end).

    Word inputs share a length of 1 in a text; each statistic is the level it reaches.
    """
    rows = len(texts)
    data, offsets = text_bytes(texts)
    length = np.diff(offsets)
    row = np.repeat(np.arange(rows), length)
    kinds = np.bincount(row * (len(_KINDS) + 1) + _KIND[data], minlength=rows * (len(_KINDS) + 1)).reshape(rows, -1)[:, :-1]
    words, start = word_hashes(texts)
    count = np.diff(start)
    word_row = np.repeat(np.arange(rows, dtype=np.uint64), count)
    keys = np.sort((word_row << np.uint64(32)) | (words & np.uint64(2**32 - 1)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    often = np.diff(np.append(new, len(keys)))
    owner = (keys[new] >> np.uint64(32)).astype(np.int64)
    repeated = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else np.empty(0, bool)
    most = np.zeros(rows)
    np.maximum.at(most, owner, often)
    some = np.maximum(count, 1)
    shares = np.column_stack([
        np.sqrt(kinds / np.maximum(length, 1)[:, None]), np.bincount(owner, minlength=rows) / some, most / some,
        np.bincount(word_row.astype(np.int64), repeated, rows) / some,
        np.minimum(np.log1p(length) / 16, 1), np.where(n_chars < 0, 1, np.minimum(np.log1p(np.maximum(n_chars, 0)) / 16, 0.999)),
    ])
    levels = np.minimum((shares * LEVELS).astype(np.int64), LEVELS - 1) + np.arange(_STATISTICS) * LEVELS + (1 << WORD_BITS)
    value = 1 + np.log(often)
    value /= np.sqrt(np.bincount(owner, value**2, rows))[owner]
    inputs = np.concatenate([(keys[new] & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64), levels.ravel()])
    values = np.concatenate([value, np.full(levels.size, 0.5)]).astype(np.float32)
    owners = np.concatenate([owner, np.repeat(np.arange(rows), _STATISTICS)])
    order = np.argsort(owners, kind="stable")
    return inputs[order].astype(np.int32), values[order], np.searchsorted(owners[order], np.arange(rows + 1))


def _columns(docs: DataFrame, *more: str) -> DataFrame:
    n_chars = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")
    return docs.select(*more, F.col("text").cast("string").alias("text"), F.coalesce(n_chars, F.lit(-1.0)).alias("n_chars"))


def _input_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(batch.column(1)):
            inputs, values, start = text_inputs(texts, batch.column(2).slice(first, len(texts)).to_numpy())
            start = pa.array(start.astype(np.int32))
            lists = [pa.ListArray.from_arrays(start, pa.array(x)) for x in (inputs, values)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *lists], ["quality", "inputs", "values"])


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = 6000, epochs: int = 6) -> QualityModel | None:
    """Fit the machine on at most ``rows`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Returns None without labelled documents.
    """
    usable = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    # No more than `rows` ids are sent to the tasks.
    labelled = _columns(docs, "doc_id").join(F.broadcast(picked), "doc_id").select("quality", "text", "n_chars")
    sample = labelled.mapInArrow(_input_batches, "quality int, inputs array<int>, values array<float>").toArrow()
    if not sample.num_rows:
        return None
    sample = sample.combine_chunks()
    label = sample["quality"].to_numpy().astype(np.float32)
    lists = sample["inputs"].combine_chunks(), sample["values"].combine_chunks()
    start = np.concatenate([[0], np.cumsum(lists[0].value_lengths().to_numpy())])
    return _fit(lists[0].flatten().to_numpy(), lists[1].flatten().to_numpy(), start, label, epochs)


def _fit(inputs: np.ndarray, values: np.ndarray, start: np.ndarray, label: np.ndarray, epochs: int, batch: int = 32, rate: float = 0.05) -> QualityModel:
    random = np.random.default_rng(5)
    # Rows come in any order from the tasks; this one depends on the rows alone.
    order = np.lexsort((np.add.reduceat(inputs.astype(np.int64) ** 2 % 1000003, start[:-1]), label))
    weights = np.zeros(SIZE, np.float32)
    vectors = (random.standard_normal((SIZE, FACTORS)) * 0.05).astype(np.float32)
    seen_w, seen_v = np.full(SIZE, 1e-4, np.float32), np.full((SIZE, FACTORS), 1e-4, np.float32)
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    batches = max(1, len(order) // batch)
    for _ in range(max(epochs, LEAST_STEPS // batches)):
        for rows in np.array_split(random.permutation(order), batches):
            size = start[rows + 1] - start[rows]
            first = np.concatenate([[0], np.cumsum(size)])
            at = np.arange(first[-1]) + np.repeat(start[rows] - first[:-1], size)
            x, v = inputs[at], values[at]
            error = (QualityModel(bias, weights, vectors).score(x, v, first) - label[rows]).astype(np.float32) / len(rows)
            parts = vectors[x] * v[:, None]
            others = np.repeat(np.add.reduceat(parts, first[:-1], axis=0), size, axis=0) - parts
            slope = np.repeat(error, size) * v
            used, where = np.unique(x, return_inverse=True)
            to_w = np.bincount(where, slope, len(used)) + 1e-5 * weights[used]
            to_v = np.stack([np.bincount(where, slope * others[:, f], len(used)) for f in range(FACTORS)], axis=1) + 1e-5 * vectors[used]
            seen_w[used] += to_w**2
            seen_v[used] += to_v**2
            weights[used] -= rate * to_w / np.sqrt(seen_w[used])
            vectors[used] -= rate * to_v / np.sqrt(seen_v[used])
            bias -= rate * float(error.sum())
    return QualityModel(bias, weights, vectors)


def _score_batches(batches: Iterator[pa.RecordBatch], model: QualityModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(batch.column(1)):
            n_chars = batch.column(2).slice(first, len(texts)).to_numpy()
            score = np.full(len(texts), 0.5) if model is None else model.score(*text_inputs(texts, n_chars))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(score)], ["doc_id", "score"])


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text.

    Reads ``doc_id``, ``text`` and, where there is one, ``n_chars``. Returns one
    row per row of ``docs``: ``doc_id``, ``score`` (0 to 1, higher for better)
    and ``predicted``, 1 from ``threshold`` on. Null texts count as empty and are
    scored too; without a model all scores are 0.5.
    """
    scored = _columns(docs, "doc_id").mapInArrow(lambda b: _score_batches(b, model), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
