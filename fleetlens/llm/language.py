"""Language identification with a small convolutional network over bytes.

Bytes are embedded, filters of several widths slide over them, the strongest
response of each filter feeds a softmax. The network is trained with numpy on
labelled texts and applied to every text in windows of fixed length, so texts of
any length cost memory for one block of windows at a time. One more output stands
for text in none of the languages; it is trained on windows in made-up spellings
and scripts, so that the chances of all known languages are low for foreign text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from fleetlens.llm.words import blocks, text_bytes

WINDOW, WIDTHS, EMBEDDED, FILTERS = 252, (2, 3, 4), 8, 12
OVERLAP = max(WIDTHS) - 1
UNKNOWN = "und"
# First letters of Latin extensions, Greek, Cyrillic, Hebrew, Arabic, Devanagari, Thai, Hiragana, Chinese and Korean.
SCRIPTS = (0x250, 0x370, 0x400, 0x5D0, 0x620, 0x900, 0xE00, 0x3040, 0x4E00, 0xAC00)
LEAST_STEPS = 500  # of training, however few texts there are
_FOUND = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("has_letters", BooleanType())]


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the network; ``languages`` names its outputs but the last, which stands for none of them."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Chance of each language, and of none, for windows of bytes, shape ``(n, WINDOW)``."""
        n = len(windows)
        embedded = np.zeros((windows.size + max(WIDTHS), EMBEDDED), np.float32)
        np.take(self.embedding, windows.ravel(), axis=0, out=embedded[: windows.size], mode="clip")
        pooled = []
        for width, kernel in zip(WIDTHS, self.filters):
            best = None
            for shift in range(width):
                # Every width-th position at once: the embedded bytes already lie as the rows of one matrix.
                # WINDOW is a multiple of each width, so only the last of a window's rows runs into the next window.
                rows = embedded[shift : shift + windows.size].reshape(-1, width * EMBEDDED)
                response = (kernel.T @ rows.T).reshape(FILTERS, n, -1)
                top = (response[:, :, :-1] if shift else response).max(axis=2)
                best = top if best is None else np.maximum(best, top)
            pooled.append(best.T)
        return _softmax(np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0) @ self.output + self.output_bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _sample_windows(batches: Iterator[pa.RecordBatch], per_row: int) -> Iterator[pa.RecordBatch]:
    """Random windows of each text, half of them shorter than a whole window."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        languages, windows = [], []
        for i, language in enumerate(batch.column(0).to_pylist()):
            text = data[offsets[i] : offsets[i + 1]]
            random = np.random.default_rng(len(text))
            for j in range(min(per_row, len(text) // 8 + 1)):
                at = int(random.integers(0, max(1, len(text) - WINDOW + 1)))
                length = WINDOW if j % 2 else int(random.integers(8, WINDOW))
                languages.append(language)
                windows.append(text[at : at + length].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(windows, pa.binary())], ["lang", "bytes"])


def _foreign(window: bytes, random: np.random.Generator) -> bytes:
    """A window in no language: vowels and consonants exchanged among themselves, letters shuffled, or another script."""
    kind = random.integers(4)
    if kind < 2:
        spelling = bytearray(range(256))
        for letters in (b"aeiou", b"bcdfghjklmnpqrstvwxyz"):
            for old, new in zip(letters, random.permutation(list(letters))):
                spelling[old], spelling[old - 32] = new, new - 32
        return window.translate(bytes(spelling))
    if kind == 2:
        mixed = np.frombuffer(window, np.uint8).copy()
        letters = np.flatnonzero(mixed > 64)
        mixed[letters] = random.permutation(mixed[letters])
        return mixed.tobytes()
    first, size = random.choice(SCRIPTS), random.choice([30, 60, 500])
    return "".join(chr(first + x % size) if x else " " for x in random.integers(0, 8 * size, len(window))).encode()[: len(window)]


def train_language_model(labelled: DataFrame, rows_per_language: int = 400, windows_per_row: int = 8, epochs: int = 5) -> LanguageModel | None:
    """Fit the network on ``text`` and ``lang`` of at most ``rows_per_language`` rows of each language.

    Rows without a language or without a letter are left out. The sample is
    picked by a hash of the text, so reruns agree. Returns None when no row is left.
    """
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).filter("lang is not null")
    # Thinned before the window, so that its input does not grow with the corpus. The counts have one
    # row per language, as the network has one output.
    order = F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40
    # Copies count once, so that they cannot fill a language's sample.
    counts = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n"))
    thin = rows.withColumn("order", order).join(F.broadcast(counts), "lang").filter(F.col("order") * F.col("n") < 4 * rows_per_language)
    usable = thin.filter(F.col("text").rlike(r"\p{L}")).dropDuplicates(["lang", "text"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    picked = usable.withColumn("place", place).filter(F.col("place") <= rows_per_language).select("lang", "text")
    sample = picked.mapInArrow(lambda batches: _sample_windows(batches, windows_per_row), "lang string, bytes binary").toArrow()
    if not sample.num_rows:
        return None
    order = np.lexsort((sample["bytes"].to_numpy(), sample["lang"].to_numpy()))
    sample = sample.take(pa.array(order))
    languages = sorted(set(sample["lang"].to_pylist()))
    known, random = sample["bytes"].to_pylist(), np.random.default_rng(3)
    foreign = [_foreign(x, random) for x in known[::3]]
    label = np.append(np.searchsorted(languages, sample["lang"].to_pylist()), np.full(len(foreign), len(languages)))
    windows = np.stack([np.frombuffer(x.ljust(WINDOW, b"\0"), np.uint8) for x in known + foreign])
    return _fit(windows, label, languages, epochs)


def _fit(windows: np.ndarray, label: np.ndarray, languages: list[str], epochs: int, batch: int = 64, rate: float = 0.01) -> LanguageModel:
    random = np.random.default_rng(7)
    weight = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    pooled, outputs = len(WIDTHS) * FILTERS, len(languages) + 1
    values = [
        weight(256, EMBEDDED) * 8, *[weight(w * EMBEDDED, FILTERS) for w in WIDTHS],
        np.zeros(pooled, np.float32), weight(pooled, outputs), np.zeros(outputs, np.float32),
    ]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    share = len(label) / (outputs * np.bincount(label, minlength=outputs))
    step, batches = 0, max(1, len(windows) // batch)
    for _ in range(max(epochs, LEAST_STEPS // batches)):
        for chosen in np.array_split(random.permutation(len(windows)), batches):
            step += 1
            slopes = _slopes(values, windows[chosen], label[chosen], share)
            for i, slope in enumerate(slopes):
                first[i] += 0.1 * (slope - first[i])
                second[i] += 0.01 * (slope**2 - second[i])
                values[i] -= rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    embedding, *filters, bias, output, output_bias = values
    return LanguageModel(languages, embedding, filters, bias, output, output_bias)


def _slopes(values: list[np.ndarray], x: np.ndarray, label: np.ndarray, share: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy, rare languages weighted up."""
    embedding, *filters, bias, output, output_bias = values
    embedded = embedding[x]
    best, where = [], []
    for width, kernel in zip(WIDTHS, filters):
        spans = np.lib.stride_tricks.sliding_window_view(embedded, width, axis=1).transpose(0, 1, 3, 2)
        response = spans.reshape(*spans.shape[:2], -1) @ kernel
        where.append(response.argmax(axis=1))
        best.append(response.max(axis=1))
    raw = np.concatenate(best, axis=1) + bias
    hidden = np.maximum(raw, 0)
    error = _softmax(hidden @ output + output_bias)
    error[np.arange(len(x)), label] -= 1
    error *= (share[label] / len(x))[:, None].astype(np.float32)
    back = (error @ output.T) * (raw > 0)
    to_embedding = np.zeros_like(embedding)
    to_filters = []
    for i, (width, kernel) in enumerate(zip(WIDTHS, filters)):
        part = back[:, i * FILTERS : (i + 1) * FILTERS]
        # Only the span with the strongest response of a filter learns from it.
        spans = x[np.arange(len(x))[:, None, None], where[i][:, :, None] + np.arange(width)]
        to_filters.append(np.einsum("nfk,nf->kf", embedding[spans].reshape(len(x), FILTERS, -1), part))
        np.add.at(to_embedding, spans, part[:, :, None, None] * kernel.T.reshape(1, FILTERS, width, EMBEDDED))
    return [to_embedding, *to_filters, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def _window_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut every row's bytes into windows that overlap by the widest filter less one: row, start and end."""
    length = np.diff(offsets)
    n = np.maximum(1, -(-(length - OVERLAP) // (WINDOW - OVERLAP)))
    row = np.repeat(np.arange(len(length)), n)
    start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * (WINDOW - OVERLAP)
    return row, start, np.minimum(start + WINDOW, offsets[row + 1])


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel | None, at_once: int = 512) -> Iterator[pa.RecordBatch]:
    names = np.array(model.languages if model else [UNKNOWN], object)
    for batch in batches:
        for first, texts in blocks(batch.column(1)):
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            known = lettered & (model is not None)
            total = np.zeros((len(texts), len(names) + 1))
            if known.any():
                data, offsets = text_bytes(texts)
                row, start, end = _window_starts(offsets)
                for i in range(0, len(row), at_once):
                    place = start[i : i + at_once, None] + np.arange(WINDOW)
                    inside = place < end[i : i + at_once, None]
                    windows = np.where(inside, data[np.minimum(place, len(data) - 1)], np.uint8(0))
                    share = model.probabilities(windows) * inside.sum(axis=1, keepdims=True)
                    np.add.at(total, row[i : i + at_once], share)
                total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-12)
            total = total[:, :-1]
            best = total.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(texts)),
                    pa.array(np.where(known, names[best], UNKNOWN), pa.string()),
                    pa.array(np.where(known, np.clip(total.max(axis=1), 0, 1), 0.0)),
                    pa.array(lettered),
                ],
                [batch.schema.names[0], "lang_pred", "score", "has_letters"],
            )


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of every whole text.

    Reads ``doc_id`` and ``text`` only. Returns one row per row of ``docs``:
    ``doc_id``, ``lang_pred``, ``score`` (the mean chance of that language over
    the text's windows, low if it is in none of the languages) and ``has_letters``. A null text or one without letters
    is ``und`` with score 0, as is every text when ``model`` is None; equal
    chances go to the language that sorts first.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _predict(batches, model), "doc_id long, lang_pred string, score double, has_letters boolean"
    )


def rows_with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """As :func:`identify_language`, with the whole row of ``docs`` as the struct ``row`` in place of ``doc_id``."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").cast("string").alias("text"))
    found = StructType([rows.schema["row"], *_FOUND])
    return rows.mapInArrow(lambda batches: _predict(batches, model), found)
