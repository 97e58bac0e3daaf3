"""Word hashes of whole Arrow text columns, computed on their bytes with numpy.

A word is a run of ASCII letters, digits and bytes beyond ASCII, in lower
case, or whatever stands between given separators. Its hash is a polynomial over its bytes modulo 2**64; all words of a
block come out of one running sum, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20240607)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_LETTERS = [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]
WHITE_SPACE = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWER = _powers(_BASE, BLOCK_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its rows in them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of rows of about ``size`` bytes, each with the number of its first row."""
    _, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def word_hashes(texts: pa.Array, separators: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and for each row the number of its first word (one more at the end).

    With ``separators``, words are runs of all other bytes instead, and upper and lower case differ.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts) if separators is None else texts)
    in_word = np.full(256, separators is not None)
    in_word[_LETTERS if separators is None else list(separators)] = separators is None
    value = np.where(in_word, _BYTE_VALUE, np.uint64(0))
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    at, inside = 0, False
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        word = in_word[data[at:end]]
        inner = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end, "left")] - at
        whole = False
        if end < len(data):
            # Stop after the last byte outside a word or before the last row, so that only a word longer than a block is cut.
            stop = max(0 if word.all() else len(word) - int(np.argmin(word[::-1])), int(inner.max(initial=0)))
            whole = stop == 0
            end = at + (stop or len(word))
            word, inner = word[: end - at], inner[inner < end - at]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        begins[inner] = word[inner]
        ends = word.copy()
        ends[:-1] &= ~word[1:]
        ends[inner - 1] = word[inner - 1]
        total = np.cumsum(value[data[at:end]] * _POWER[: end - at])
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        before = np.where(first > 0, total[first - 1], np.uint64(0))
        found = mix((total[last] - before) * _INVERSE[first])
        if inside and word[0] and at not in offsets:
            # The rest of a word that the last block ended in.
            hashes[-1][-1:] = mix(hashes[-1][-1:] * np.uint64(_BASE) + found[:1])
            found, first = found[1:], first[1:]
        if len(found):
            hashes.append(found)
            places.append(first + at)
        at, inside = end, whole
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)
