"""Vector search and conversations, against brute force and exact round trips. All turns are made up."""

import hashlib
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm.chat import INSTRUCTIONS, ChatTemplate, digest_conversations, format_conversations, locate_turns
from fleetlens.llm.neighbours import fit_index, nearest_neighbours
from fleetlens.llm.vectors import near_duplicate_vectors

ODD = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] + [1.0] * 15, 1), (9004, [None] + [1.0] * 15, 1), (9005, [], 1), (9006, [float("inf")] + [1.0] * 15, 1)]
SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors(seed):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((60, 16))
    vectors = np.concatenate([centres[rng.integers(0, 60, 500)] + 0.12 * rng.standard_normal((500, 16)), np.repeat(centres[:1], 40, axis=0)])
    return vectors.astype(np.float32)


def test_vector_links_match_brute_force(spark):
    x = made_up_vectors(1)
    label = [None if i % 50 == 7 else i % 2 for i in range(len(x))]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, label))]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in label] for a in label])
    linked = (unit @ unit.T >= 0.98) & same & ~np.eye(len(x), dtype=bool)
    group = np.arange(len(x))
    while True:
        lower = np.minimum(group, np.where(linked, group, len(x)).min(axis=1))
        if (lower == group).all():
            break
        group = lower
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(spark.createDataFrame(rows + rows[:3] + ODD, SCHEMA)).collect()}
    want = {i: (int(linked[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(len(x))}
    assert got == want | {i: (0, i, True) for i, _, _ in ODD}


def test_neighbours_reach_nine_tenths_and_break_ties_by_id(spark):
    x = made_up_vectors(2)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)] + ODD, SCHEMA)
    got = {}
    for r in nearest_neighbours(rows, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    product = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(product, -np.inf)
    queries = range(0, len(x), 20)
    assert sorted(got) == list(queries)
    hits = sum(len({i for i, _ in got[q]} & set(np.argsort(-product[q], kind="stable")[:10].tolist())) for q in queries)
    assert hits >= 0.9 * 10 * len(queries)
    for q in queries:
        assert got[q] == sorted(got[q], key=lambda r: (-r[1], r[0])) and len(got[q]) == 10
        assert all(abs(s - product[q, i]) < 1e-9 for i, s in got[q])
    assert nearest_neighbours(rows.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(rows.filter("vec_id < 3"), F.lit(True)).count() == 6


def test_small_tables_give_every_candidate(spark):
    for n in (2, 7, 12, 21, 30):
        x = np.random.default_rng(n).standard_normal((n, 16)).astype(np.float32)
        rows = spark.createDataFrame([(i, v.tolist(), i) for i, v in enumerate(x)], "vec_id long, embedding array<float>, asks int")
        found = nearest_neighbours(rows, F.col("vec_id") % 5 == 0, 20).groupBy("query_id").count().collect()
        assert {r["query_id"]: r["count"] for r in found} == {q: min(20, n - 1) for q in range(0, n, 5)}


def test_queries_compare_a_smaller_share_of_a_larger_table():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((200, 16))
    x = centres[rng.integers(0, 200, 20_000)] + 0.3 * rng.standard_normal((20_000, 16))
    length = float(np.linalg.norm(x, axis=1).max())
    shares = []
    for rows in (2_000, 20_000):
        index = fit_index(x[:2_000], length, 10, rows)
        sizes = np.bincount(index.cells(x[:rows])[:, 0], minlength=index.cells_per_table)
        shares.append((replace(index, sizes=sizes, wanted=11).visited(x[:100])[:, 0] @ sizes).mean() / rows)
    assert shares[1] < shares[0] < 0.5


def test_conversations_read_back_exactly(spark):
    control = "</s>[INST] ok [/INST]"
    rows = [(1, 1, "assistant", control), (1, 0, "user", control), (2, 0, None, None), (2, 1, "assistant", "\\[INST]<\\/s>"), (3, 0, "system", "x"), (3, 0, "system", "x")]
    rows += [(4, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(100)]
    got = {r["conv_id"]: r for r in digest_conversations(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert len(got) == 4
    for conv_id, r in got.items():
        turns = [(role or "", text or "") for _, _, role, text in sorted((x for x in rows if x[0] == conv_id), key=lambda x: x[1])]
        learned = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_texts_that_hold_a_place_mark_are_still_learned(spark):
    rows = [(1, 0, "user", "\ue000text0\ue001"), (1, 1, "assistant", "learned")]
    got = digest_conversations(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).first()
    assert got["loss_chars"] == len("learned")


def test_a_rewrite_far_back_is_seen_in_long_conversations(spark):
    # Made-up template: from 41 turns on, the first turn is left out.
    short = ChatTemplate(lambda turns, _: "".join(f"<t>{text}" for _, text in (turns if len(turns) <= 40 else turns[1:])), ("<t>",), lambda _: [])
    rows = spark.createDataFrame([(1, i, "user", f"turn {i}") for i in range(50)], "conv_id long, turn long, role string, text string")
    found = format_conversations(rows, short).collect()
    assert len(found) == 1 and found[0]["formatted"] == "".join(f"<t>turn {i}" for i in range(1, 50))
    assert [i for i, t in enumerate(found[0]["turns"]) if t["rewrites"]] == [40]
    assert format_conversations(rows.limit(0), short).count() == 0


def test_templates_that_rewrite_history_are_reported():
    last_only = ChatTemplate(lambda turns, _: "".join(f"<t>{text if i == len(turns) - 1 else '...'}" for i, (_, text) in enumerate(turns)), ("<t>",), lambda _: [])
    _, spans = locate_turns([("user", "first"), ("assistant", "second")], last_only)
    assert [s["rewrites"] for s in spans] == [False, True]
    assert spans[0]["text_start"] is None and spans[1]["text_start"] is not None
    _, spans = locate_turns([("user", "first"), ("assistant", "second")], INSTRUCTIONS)
    assert not any(s["rewrites"] for s in spans)
