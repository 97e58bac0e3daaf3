"""Repeated phrases against a plain search through all windows. All texts are invented."""

import random
import re

import numpy as np
import pyarrow as pa

from fleetlens.llm import phrases
from fleetlens.llm.words import WHITE_SPACE, word_hashes

SCHEMA = "doc_id long, text string, n_words string, text_hash int"


def made_up_documents():
    chance = random.Random(5)
    word = lambda: f"w{chance.randrange(3000)}"
    shared = [[word() for _ in range(n)] for n in (12, 13, 14, 40, 200)]
    rows = []
    for i in range(120):
        parts = []
        for _ in range(chance.randrange(1, 5)):
            parts += [word() for _ in range(chance.randrange(30))]
            passage = chance.choice(shared)
            begin = chance.randrange(max(1, len(passage) - 12))
            parts += passage[begin : begin + chance.choice((12, 13, 20, 500))]
        rows.append((1000 - i, chance.choice((" ", "\n", "\t \x0b")).join(parts)))
    loop = " ".join(["a", "b"] * 300)
    rows += [(1, loop), (2, loop + " c"), (3, loop), (4, None), (5, ""), (6, " \n "), (7, rows[0][1]), (None, rows[0][1]), (None, None)]
    rows += [(8, " ".join("abcdefghijklmno")), (9, "é " * 13), (10, " É é" * 13), (11, "x" * 2_500_000 + " " + "é " * 14), rows[3], rows[3]]
    return rows + [(rows[4][0], rows[5][1])]


def brute_force(rows, window=13):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, words in split:
        for n in range(len(words) - window + 1 if i is not None else 0):
            key = tuple(words[n : n + window])
            first[key] = min(i, first.get(key, i))
    result = []
    for i, words in split:
        gone = set()
        for n in range(len(words) - window + 1 if i is not None else 0):
            if first[tuple(words[n : n + window])] < i:
                gone.update(range(n, n + window))
        result.append((i, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return sorted(result, key=repr)


def test_removes_what_a_plain_search_removes(spark, monkeypatch):
    rows = made_up_documents()
    want = brute_force(rows)
    docs = spark.createDataFrame([(*r, "clash", 7) for r in rows], SCHEMA)
    for size in (phrases.ANCHOR_PASSAGES, 2):
        # With a small limit, common anchors are spread over several automata.
        monkeypatch.setattr(phrases, "ANCHOR_PASSAGES", size)
        got = phrases.remove_repeated_phrases(docs)
        assert got.columns == ["doc_id", "text", "text_hash", "kept_text", "n_words", "n_removed"]
        assert sorted(map(tuple, got.select("doc_id", "n_words", "n_removed", "kept_text").collect()), key=repr) == want


def test_an_empty_table_gives_an_empty_result(spark):
    assert phrases.remove_repeated_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_word_longer_than_a_block_is_one_word():
    long = "y" * 2_300_000
    hashes, first = word_hashes(pa.array([f"a {long} b", long, f"{long}z", None, f"{long[:-1]} b"]), WHITE_SPACE)
    assert np.diff(first).tolist() == [3, 1, 1, 0, 2]
    assert hashes[1] == hashes[3] and len({*hashes[[1, 4, 5]]}) == 3 and hashes[2] == hashes[6]
