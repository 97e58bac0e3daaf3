"""Operators on documents, against brute force, exact round trips and held-out texts. All texts are made up."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from fleetlens.llm.language import EMBEDDED, FILTERS, WIDTHS, WINDOW, LanguageModel, identify_language, train_language_model
from fleetlens.llm.licences import NoticeFinder, find_licences
from fleetlens.llm.lines import remove_repeated_runs
from fleetlens.llm.minhash import near_duplicates, signatures, weighted_shingles
from fleetlens.llm.mixing import cycled_weights, mix_sources
from fleetlens.llm.pieces import PieceEncoder, _Words, decode_tokens, encode_texts
from fleetlens.llm.quality import score_quality, train_quality_model
from fleetlens.llm.queries import piece_model

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_of(spark, texts, lang=None, source="s"):
    return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t)) for i, t in enumerate(texts)], DOCS)


def words(rng, n, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def shingles(text):
    found = {}
    parts = text.split()
    for i in range(max(1, len(parts) - 4)):
        key = tuple(parts[i : i + 5])
        found[key] = found.get(key, 0) + 1
    return found


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    both = sum(min(n, b.get(k, 0)) for k, n in a.items())
    return both / (sum(a.values()) + sum(b.values()) - both)


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    rng = random.Random(1)
    # Every pair repeats a phrase of its own, so that the pairs' errors are independent.
    left = [" ".join(words(rng, 60) + [f"a{i} b c{i} d e f"] * rng.randint(1, 9)) for i in range(150)]
    right = [" ".join(t.split()[: rng.randint(40, 60)] + [f"a{i} b c{i} d e f"] * rng.randint(1, 9)) for i, t in enumerate(left)]
    signs = []
    for texts in (left, right):
        row, shingle, weight = weighted_shingles(pa.array(texts))
        signs.append(signatures(row, shingle, weight.astype(float), len(texts), 125))
    agreed = (signs[0] == signs[1]).mean()
    assert agreed == pytest.approx(sum(map(similarity, left, right)) / 150, abs=0.01)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = [" ".join(words(rng, rng.randint(5, 120))) for _ in range(40)]
    for _ in range(60):
        changed = rng.choice(texts).split()
        for _ in range(rng.randint(0, 4)):
            changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similarity(texts[i], texts[j]) >= 0.8 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    odd = [None, "", "!!!", "!!!", "one two", "One, two!", "one two three"]
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_duplicates(docs_of(spark, texts + odd).withColumnRenamed("lang", "bands")).collect()}
    n = len(texts)
    assert got == {i: (g, g == i) for i, g in enumerate([*group, n, n + 1, n + 2, n + 3, n + 4, n + 4, n + 6])}


def brute_passages(texts, least):
    first, result = {}, []
    for i, text in enumerate(texts):
        raw = (text or "").split("\n")
        lines = [(n, line.strip()) for n, line in enumerate(raw) if line.strip()]
        gone = set()
        for a in range(len(lines)):
            size = 0
            for b in range(a, len(lines)):
                size += len(lines[b][1].split())
                if size >= least:
                    run = tuple(line for _, line in lines[a : b + 1])
                    doc, at = first.setdefault(run, (i, a))
                    if (doc, at) != (i, a):
                        gone |= {lines[q][0] for q in range(a if doc != i else max(a, at + len(run)), b + 1)}
        result.append(None if text is None else "\n".join(line for n, line in enumerate(raw) if n not in gone))
    return result


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "\n\n"]
    for i in range(90):
        lines = [rng.choice(["a b", "c", "d e f", " g ", "h i j k", "l m", ""]) for _ in range(rng.randint(0, 14))]
        if i and rng.random() < 0.5:
            other = (rng.choice(texts) or "").split("\n")
            lines[3:3] = other[rng.randint(0, len(other)) :][:9]
        texts.append("\n".join(lines))
    got = remove_repeated_runs(docs_of(spark, texts), 8)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "removed_lines"]
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == brute_passages(texts, 8)


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 30)), None, rng.choice(["a", "a", "a", "b", "c", None]), None) for i in range(3000)]
    rows += [(3000, None, None, "a", None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mix_sources(docs, cycled_weights(docs, (3, 1, 2))).collect()
    source = {r[0]: r[3] for r in rows}
    size, taken, target = {}, {}, {}
    for r in got:
        s = source[r["doc_id"]]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        size[s], taken[s], target[s] = size.get(s, 0) + r["size"], taken.get(s, 0) + r["taken"], r["target"]
    assert len(got) == 3001 and sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 60 for s in size)


def test_pieces_equal_the_library_and_decode_exactly(spark):
    model = piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(5)
    texts = ["", " ", "  two  spaces ", "line\nbreak\tand tab", "日本語 テスト 🎉", "aaaaaaaaaaa", "</s> <0x0A>", None]
    texts += ["".join(rng.choices("abcdefghiehtnoaer 0123ñéß\n.日", k=80)) for _ in range(300)]
    rows = encode_texts(docs_of(spark, texts), model).orderBy("doc_id")
    got = rows.collect()
    assert [r["tokens"] for r in got] == [None if t is None else library.encode(t) for t in texts]
    assert all(r["exact"] for r in got if r["tokens"] is not None)
    assert [r["text"] for r in decode_tokens(rows, model).orderBy("doc_id").collect()] == texts


def test_unigram_models_take_the_best_sum_of_scores():
    # A later field of the same kind is merged into the first, which turns the file's model into a unigram model.
    encoder = PieceEncoder(piece_model() + b"\x12\x02\x18\x01")
    best = {0: 0.0}
    word = "▁interthenationing"
    for end in range(1, len(word) + 1):
        best[end] = max(best[start] + encoder.scores[i] for start in range(end) if (i := encoder.ids.get(word[start:end])) is not None)
    assert sum(encoder.scores[i] for i in encoder.encode(word[1:])) == best[len(word)]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    sounds = {"xx": ["ka", "to", "mi", "ra"], "yy": ["sch", "ung", "ei", "ver"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(rng.randint(3, 200))), lang, None, None) for i, lang in enumerate(["xx", "yy"] * 80)]
    rows += [(900, None, None, None, None), (901, "12 !?", "xx", None, None), (902, "", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r["doc_id"]: r for r in identify_language(docs, train_language_model(docs.filter("doc_id % 4 != 0"))).collect()}
    held = [r for r in rows[:160] if r[0] % 4 == 0]
    assert sum(got[r[0]]["lang_pred"] == r[2] for r in held) >= 0.95 * len(held)
    assert all((got[i]["lang_pred"], got[i]["score"]) == ("und", 0.0) for i in (900, 901, 902))
    assert train_language_model(docs.filter("lang is null")) is None


def test_quality_of_held_out_texts(spark):
    rng = random.Random(7)
    texts = [" ".join(words(rng, 80)) if i % 2 else "!! ".join(words(rng, 2) * 30).upper() for i in range(200)] + [None, ""]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(5000, 1), (None, 1), (3, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in score_quality(docs, train_quality_model(docs, labels)).collect()}
    assert len(got) == 202 and all(0 <= r["score"] <= 1 for r in got.values())
    assert sum(got[i]["predicted"] == i % 2 for i in range(150, 200)) >= 48
    assert {r["score"] for r in score_quality(docs, None).collect()} == {0.5}


def test_licences_are_found_where_the_wording_matches(spark):
    texts = [
        "Some prose. Licensed under the Apache License, Version 2.0. More prose.",
        "licensed under the apache license, version 1.1",
        "This work is licensed under the GNU General Public License, version 3.\nReleased under the MIT License.",
        "I lost my fishing license and asked for permission.", None, "",
    ]
    got = [(r["doc_id"], r["licence"]) for r in find_licences(docs_of(spark, texts)).orderBy("doc_id", "start").collect()]
    assert got == [(0, "Apache-2.0"), (2, "GPL-3.0"), (2, "MIT")]


def test_licences_that_differ_in_their_name_are_told_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License"
    common = "This work is licensed under a Creative Commons {} 4.0 International License."
    texts = {
        gnu.format("General", "3"): "GPL-3.0", gnu.format("Affero General", "3"): "AGPL-3.0", gnu.format("Lesser General", "3"): "LGPL-3.0",
        gnu.format("General", "2"): "GPL-2.0", common.format("Attribution"): "CC-BY-4.0", common.format("Attribution-NoDerivatives"): "CC-BY-ND-4.0",
        common.format("Attribution-NonCommercial-ShareAlike"): "CC-BY-NC-SA-4.0", gnu.format("Unheard-of Affero General", "3"): "AGPL-3.0",
    }
    got = [(r["doc_id"], r["licence"]) for r in find_licences(docs_of(spark, list(texts))).orderBy("doc_id").collect()]
    assert got == list(enumerate(texts.values()))


def test_whole_notices_and_tags_name_their_licence(spark):
    opening = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:\n"
    copies = """# 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
# 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
#    in the documentation and/or other materials provided with the distribution.
"""
    names = "# 3. Neither the name of Mozilla nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    disclaimer = """# THIS SOFTWARE IS PROVIDED BY THE AUTHOR ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
# WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY DIRECT,
# INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
# LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
# OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    texts = {
        opening + copies + disclaimer: "BSD-2-Clause", opening + copies + names + disclaimer: "BSD-3-Clause", opening: "LicenseRef-BSD",
        "// SPDX-License-Identifier: (GPL-2.0-only OR MIT)\nint x;": "(GPL-2.0-only OR MIT)",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that"
        " the above copyright notice and this permission notice appear in all copies.": "ISC",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0": "EPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "The author has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
    }
    got = [(r["doc_id"], r["licence"]) for r in find_licences(docs_of(spark, list(texts))).orderBy("doc_id").collect()]
    assert got == list(enumerate(texts.values()))


def test_short_notices_are_found_and_denied_ones_are_not(spark):
    texts = {
        "It is licensed under the Apache License 2.0 since May.": ["Apache-2.0"],
        "GNU General Public License v3.0": ["GPL-3.0"],
        "Distributed under the MIT License.": ["MIT"],
        "The MIT License (MIT)": ["MIT"],
        "Content is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "This code is not licensed under the MIT License.": [],
        "It is not distributed under the GNU General Public License v3.0.": [],
        "Unless noted, and not before May, licensed under the MIT License.": ["MIT"],
    }
    got = {i: [] for i in range(len(texts))}
    for row in find_licences(docs_of(spark, list(texts))).collect():
        got[row["doc_id"]].append(row["licence"])
    assert list(got.values()) == list(texts.values())


def test_the_greatest_size_reduction_decides_between_matching_notices():
    # Both wordings match; the longer one saves more.
    short, long = "Permission to copy is hereby granted", "Permission to copy is hereby granted to all who keep this very line in place"
    for notices in ({"short": [short], "long": [long]}, {"long": [long], "short": [short]}):
        finder = NoticeFinder(notices)
        assert [found[2] for found in finder.find(f"{long}. Thanks.")] == ["long"]
        assert [found[2] for found in finder.find(f"{short}. Thanks.")] == ["short"]


def test_text_in_other_languages_scores_near_nothing(spark):
    rng = random.Random(12)
    # Two made-up languages, each with its own syllables.
    spoken = {"xa": ["the", "and", "ing", "er", "on", "tha", "re"], "xb": ["und", "ich", "sch", "ein", "ge", "ver", "ach"]}
    text = lambda parts: " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(60))
    rows = [(i, text(spoken[lang]), lang) for i, lang in enumerate(["xa", "xb"] * 60)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    foreign = ["Все люди рождаются свободными и равными", "人人生而自由，在尊严和权利上一律平等", "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι", "Minden emberi lény szabadon születik és egyenlő méltósága"]
    clean = [text(spoken["xa"]), text(spoken["xb"])]
    scores = [r["score"] for r in identify_language(docs_of(spark, foreign + clean), model).orderBy("doc_id").collect()]
    assert max(scores[:4]) < 0.005 and min(scores[4:]) > 0.5


def test_convolution_matches_plain_loops():
    random_ = np.random.default_rng(4)
    draw = lambda *shape: random_.standard_normal(shape).astype(np.float32)
    filters = [draw(width * EMBEDDED, FILTERS) for width in WIDTHS]
    pooled = len(WIDTHS) * FILTERS
    model = LanguageModel(["a", "b"], draw(256, EMBEDDED), filters, draw(pooled), draw(pooled, 3), draw(3))
    windows = random_.integers(0, 256, (3, WINDOW)).astype(np.uint8)
    for window, got in zip(windows, model.probabilities(windows)):
        best = [
            max(float(model.embedding[window[at : at + width]].ravel() @ kernel[:, f]) for at in range(WINDOW - width + 1))
            for width, kernel in zip(WIDTHS, filters) for f in range(FILTERS)
        ]
        raw = np.maximum(np.array(best) + model.bias, 0) @ model.output + model.output_bias
        assert got == pytest.approx(np.exp(raw - raw.max()) / np.exp(raw - raw.max()).sum(), abs=1e-4)


def test_long_words_are_not_remembered():
    known = _Words(lambda word: tuple(range(len(word))))
    assert known["x" * 300] == tuple(range(300)) and not known
    assert known["word"] == known["word"] == (0, 1, 2, 3) and len(known) == 1


def test_quality_is_learned_from_labels_not_from_a_column_of_the_documents(spark):
    docs = docs_of(spark, ["fine words here", "bad bad bad"] * 10).withColumn("quality", F.lit("x"))
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, train_quality_model(docs, labels)).collect()}
    assert scores[0] > 0.5 > scores[1]


def test_empty_tables_give_empty_results(spark):
    docs = docs_of(spark, ["x"]).limit(0)
    assert identify_language(docs, train_language_model(docs)).count() == 0
    assert score_quality(docs, train_quality_model(docs, docs.select("doc_id", F.lit(1).alias("quality")))).count() == 0
    assert near_duplicates(docs).count() == remove_repeated_runs(docs).count() == find_licences(docs).count() == 0
    assert mix_sources(docs, cycled_weights(docs, (1,))).count() == encode_texts(docs, piece_model()).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(8)
    passage = " ".join(words(rng, 60))
    texts = ["\n".join([" ".join(words(rng, 70)), passage, " ".join(words(rng, 40))]) for _ in range(30)]
    texts += [texts[0], "12 34", None, ""]
    docs = docs_of(spark, texts, lang="xx")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(kept) == list(range(30)) and passage in kept[0]["text"] and not any(passage in kept[i]["text"] for i in range(1, 30))
    assert all(r["n_chars"] == len(r["text"]) for r in kept.values())
    docs_of(spark, texts, lang="xx").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).filter("exact").count() > 0


def test_documents_without_an_id_pass_the_language_and_mixing_stages(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(9)
    rows = [(None if i % 2 else i, " ".join(words(rng, 40)), "xx", "s", None) for i in range(40)] + [(None, "12 34", "xx", "s", None)]
    docs = spark.createDataFrame(rows, DOCS)
    clean = {r[:2] for r in rows[:40]}
    known = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert known.count() == 40 and {(r["doc_id"], r["text"]) for r in known.collect()} == clean
    mixed = [(r["doc_id"], r["text"]) for r in corpus_pipeline.mix_to_weights(spark, known, str(tmp_path)).collect()]
    # One source fills the whole budget, one and a half times its words, so every document is taken once or twice.
    assert set(mixed) == clean and len(mixed) == 60
