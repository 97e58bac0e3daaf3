"""Finding licence notices by how well known wordings compress them.

Wherever a text has a word that licence notices use, the block of words around
it is compared with each notice: the notice serves as a raw dictionary for
zstandard, and the better it predicts the block, the smaller the block gets.
The notices are tried in the order of the bytes they save, and the first whose wording
matches up to a few differences counts, none of them in a number or a word that names
a licence. Marks of comments and lists between the words do not count. A notice that
the words before it deny is none. SPDX tags name their licences themselves.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.notices import NAMES, NOTICES

ANCHORS = r"(?i)licen[sc]e|permission|redistribut|unencumbered|waived|cc0"
SLACK = 0.1  # share of a notice's words that may differ
DENIALS = frozenset("not never no nor neither cannot isn't aren't wasn't weren't isn’t aren’t wasn’t weren’t".split())
DENIED_WITHIN = 4  # words before a notice, in the same part of a sentence
_WORD = re.compile(r"\S*\w\S*")
_ANCHOR = re.compile(ANCHORS)
_ITEM = re.compile(r"\W*\w[.)]\W*")
_BEFORE_ITEM = re.compile(r"\w{3}\W*[.:;]\W*$|^and$")
_VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)?")
_ID = r"\(*\w(?:[\w.+:-]*[\w+])?\)*"
_TAG = re.compile(rf"(?i)SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)")


def _plain(word: str) -> str:
    word = re.sub(r"^https?://(www\.)?", "", word.strip("\"'`“”‘’<>(),.;:*#/").lower())
    version = _VERSION.fullmatch(word)
    return version[1] if version else word


def _words(text: str) -> list[re.Match]:
    """The words of a text without the numbers and letters of list items."""
    words: list[re.Match] = []
    before = ""
    for word in _WORD.finditer(text):
        if not (_ITEM.fullmatch(word.group()) and _BEFORE_ITEM.search(before)):
            words.append(word)
        before = word.group()
    return words


def _telling(word: str) -> bool:
    """Whether a word decides which licence a notice names."""
    return any(c.isdigit() for c in word) or not NAMES.isdisjoint(word.split("-"))


def _denied(before: list[str]) -> bool:
    for word in reversed(before):
        if word[-1] in ".,;:!?":
            return False
        if word.lower() in DENIALS:
            return True
    return False


class NoticeFinder:
    """Finds notices in texts; ``notices`` maps a licence to its wordings, each with a word that ``ANCHORS`` matches."""

    def __init__(self, notices: dict[str, list[str]]):
        self.notices = []
        for licence, wordings in notices.items():
            for wording in wordings:
                filled = [bool(part % 2) for part, piece in enumerate(re.split(r"[{}]", wording)) for _ in _words(piece)]
                words = [w.group() for w in _words(re.sub(r"[{}]", "", wording))]
                anchor = next(i for i, w in enumerate(words) if _ANCHOR.search(w))
                plain = [_plain(w) for w in words]
                self.notices.append((licence, plain, filled, anchor, self._knowing(" ".join(plain))))
        self.alone = zstandard.ZstdCompressor()
        self.tag = self._knowing("spdx-license-identifier:")

    @staticmethod
    def _knowing(wording: str) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=3)
        return zstandard.ZstdCompressor(dict_data=known)

    def _differences(self, notice: list[str], filled: list[bool], block: list[str]) -> tuple[int, int] | None:
        """Differing words and the words of the block that the notice covers, or None where a number or name differs."""
        differ, used = 0, 0
        for kind, a, b, c, d in difflib.SequenceMatcher(None, notice, block, autojunk=False).get_opcodes():
            if kind != "equal":
                if b == len(notice) and kind == "insert":
                    break  # words after the notice
                if not any(filled[max(a - 1, 0) : b + 1]) and any(map(_telling, notice[a:b] + block[c:d])):
                    return None
                differ += max(b - a, d - c)
            used = d
        return differ, used

    def find(self, text: str) -> Iterator[tuple[int, int, str, float, int]]:
        """Start, end, licence, size reduction and differing words of each notice in a text, in order."""
        words = _words(text)
        plain = [_plain(w.group()) for w in words]
        free = 0
        for at, word in enumerate(words):
            if at < free or not _ANCHOR.search(word.group()):
                continue
            tag = _TAG.search(text, word.start()) if "spdx-" in word.group().lower() else None
            if tag and tag.start() < word.end():
                expression, end = tag[1], tag.end()
                while expression.endswith(")") and expression.count(")") > expression.count("("):
                    expression, end = expression[:-1], end - 1
                data = text[tag.start() : end].lower().encode()
                free = next((i for i in range(at, len(words)) if words[i].start() >= end), len(words))
                yield tag.start(), end, " ".join(expression.split()), 1 - len(self.tag.compress(data)) / len(self.alone.compress(data)), 0
                continue
            candidates, alone = [], {}
            for number, (_, notice, _, anchor, compressor) in enumerate(self.notices):
                begin = at - anchor
                if begin < free:
                    continue
                end = begin + len(notice) + int(SLACK * len(notice))
                if (begin, end) not in alone:
                    data = " ".join(plain[begin:end]).encode()
                    alone[begin, end] = data, len(self.alone.compress(data))
                data, size = alone[begin, end]
                saved = size - len(compressor.compress(data))
                if saved > 0:
                    candidates.append((-saved, number, begin, end, saved / size))
            for _, number, begin, end, reduction in sorted(candidates):
                licence, notice, filled, _, _ = self.notices[number]
                block, most = plain[begin:end], SLACK * len(notice)
                # A notice with too many words that the block lacks cannot match, which is quicker to see than its differences.
                match = self._differences(notice, filled, block) if len(set(notice).difference(block)) <= most else None
                if match and match[0] <= most:
                    free = begin + match[1]
                    if not _denied([w.group() for w in words[max(0, begin - DENIED_WITHIN) : begin]]):
                        yield words[begin].start(), words[free - 1].end(), licence, reduction, match[0]
                    break


@lru_cache(maxsize=4)
def _finder(notices: tuple[tuple[str, tuple[str, ...]], ...]) -> NoticeFinder:
    return NoticeFinder({licence: list(wordings) for licence, wordings in notices})


def _scan(batches: Iterator[pa.RecordBatch], notices: tuple) -> Iterator[pa.RecordBatch]:
    finder = _finder(notices)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py()
            rows += [(doc_id.as_py(), s, e, licence, text[s:e], r, d) for s, e, licence, r, d in finder.find(text)]
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.int64()]
            names = ["doc_id", "start", "end", "licence", "notice", "reduction", "differences"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def find_licences(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """Every licence notice in every whole text.

    Reads ``doc_id`` and ``text``. Returns one row per notice: ``doc_id``, its
    ``start`` and ``end`` in characters, the ``licence``, the ``notice`` as
    written, the size ``reduction`` the known wording gave, and the number of
    words that differ (``differences``). Numbers and words that name a licence must
    agree exactly. Licences have their SPDX identifier, the GNU licences without
    "only" or "or later"; an SPDX tag gives the expression it holds. Texts that are
    null or without a notice give no row.
    """
    frozen = tuple((licence, tuple(wordings)) for licence, wordings in (notices or NOTICES).items())
    candidates = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter(F.col("text").rlike(ANCHORS))
    return candidates.mapInArrow(
        lambda b: _scan(b, frozen),
        "doc_id long, start long, end long, licence string, notice string, reduction double, differences long",
    )
