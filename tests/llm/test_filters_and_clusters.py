"""The filter audit and exact clustering against plain Python over made-up rows."""

import hashlib
import itertools
import re

import numpy as np

from fleetlens.llm.clusters import cluster_vectors, nearest
from fleetlens.llm.filters import audit_filters, judged_documents

# Invented texts: long and varied, short, repetitive, shouting, marked up, copied, with odd white space.
VARIED = " ".join(f"word{i}" for i in range(60))
DOCS = [
    (1, VARIED, "a"), (2, VARIED, "b"), (3, VARIED, None), (4, "too short", "a"), (5, "echo " * 80, "a"),
    (6, VARIED.upper(), "b"), (7, VARIED + " # tag", ""), (8, None, "a"), (9, "", None), (10, "A B\x0bC\x1cD $", "b"),
    (11, "echo " * 80, "b"), (None, VARIED, "a"), (12, "Ж" * 40 + "AB" + " x" * 48, "a"), (13, "b a " * 25 + "A", "c"), (13, "b a " * 25 + "A", "c"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (5, None, 1), (5, 1, None), (6, 1, 0), (None, 1, 1), (99, 1, 1)]
DOCS_SCHEMA, LABELS_SCHEMA = "doc_id long, text string, source string, good string, first int", "doc_id long, quality int, toxic int, A int"


def failures(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copies = [d for d, t, _ in DOCS if d is not None and doc_id is not None and d < doc_id and (t or "") == text]
    return {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)), "E": bool(copies),
    }


def test_filter_audit_matches_running_every_order(spark):
    docs = spark.createDataFrame([(*d, "clash", 0) for d in DOCS], DOCS_SCHEMA)
    labels = spark.createDataFrame([(*x, 0) for x in LABELS], LABELS_SCHEMA)
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit_filters(judged_documents(docs, labels), list("ABCDE")).collect()}
    want, share = {}, {}
    for part in {s or "" for _, _, s in DOCS}:
        rows = []
        for d, t, s in DOCS:
            if (s or "") == part:
                marks = [(q, x) for i, q, x in LABELS if i == d and d is not None]
                rows.append((failures(d, t), any(q == 1 for q, _ in marks), any(x == 1 for _, x in marks)))
        for order in itertools.permutations("ABCDE"):
            left = list(rows)
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[0][name]]
                left = [r for r in left if not r[0][name]]
                fails = [r for r in rows if r[0][name]]
                alone = [r for r in fails if sum(r[0].values()) == 1]
                want[part, "".join(order), step] = (len(left), len(gone), len(fails) - len(gone), len(alone), sum(r[1] for r in gone), sum(r[2] for r in gone))
                share[part, name] = share.get((part, name), 0) + len(gone)
    assert got == {k: (*v, share[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_filter_audit_of_an_empty_table_is_empty(spark):
    docs, labels = spark.createDataFrame([], DOCS_SCHEMA), spark.createDataFrame([], LABELS_SCHEMA)
    assert audit_filters(judged_documents(docs, labels), list("ABCDE")).count() == 0


def test_nearest_centroid_is_that_of_all_comparisons():
    rng = np.random.default_rng(3)
    for size in (3, 1000, 2**26):
        vectors, centroids = rng.integers(-size, size, (500, 64)), rng.integers(-size, size, (8, 64))
        centroids[5] = centroids[2]
        vectors[:100] = centroids[rng.integers(0, 8, 100)]
        distance = np.array([[sum(int(d) ** 2 for d in x - c) for c in centroids] for x in vectors], object)
        best, least = nearest(vectors, centroids)
        assert best.tolist() == [row.tolist().index(min(row)) for row in distance]
        assert least.tolist() == distance.min(axis=1).tolist()


def test_clusters_match_plain_k_means(spark):
    rng = np.random.default_rng(4)
    x = (rng.standard_normal((5, 64))[rng.integers(0, 5, 300)] + 0.3 * rng.standard_normal((300, 64))).astype(np.float32)
    x[250:] = x[0]
    odd = [(900, None), (901, [1.0] * 63), (902, [None] + [1.0] * 63), (903, [float("nan")] * 64), (904, [float("inf")] * 64), (905, [2.0**20] * 64), (906, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(None, x[7].tolist()), (3, x[3].tolist())]
    got = cluster_vectors(spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<float>, cluster int")).collect()

    whole = [[int(np.floor(1024 * float(v))) for v in vector] for _, vector in rows]
    order = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), n) for n, (i, _) in enumerate(rows) if i is not None)
    centroids = [whole[n] for _, n in order[:8]]
    apart = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    for turn in range(11):
        best = [min(range(8), key=lambda k: (apart(v, centroids[k]), k)) for v in whole]
        for k in range(8) if turn < 10 else ():
            mine = [v for v, b in zip(whole, best) if b == k]
            if mine:
                centroids[k] = [sum(c) // len(mine) for c in zip(*mine)]
    distance = [apart(v, centroids[b]) for v, b in zip(whole, best)]
    per = {k: sum(d for d, b in zip(distance, best) if b == k) for k in range(8)}
    want = [
        (i, b, d, per[b], sum(distance), hashlib.sha256(",".join(map(str, centroids[b])).encode()).hexdigest())
        for (i, _), b, d in zip(rows, best, distance)
    ]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5] * 64), (2, [-0.5] * 64)], "vec_id long, embedding array<float>")
    assert {r["vec_id"]: r["distance"] for r in cluster_vectors(rows).collect()} == {1: 0, 2: 0}
    assert cluster_vectors(rows.limit(0)).count() == 0
