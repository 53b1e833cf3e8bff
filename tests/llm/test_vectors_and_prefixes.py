"""Operations on vectors and on shared conversation beginnings, against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fabkpi.llm import neighbour_graph, prefix_trie, whitening

VECTORS = "vec_id long, embedding array<double>, score string, id int, vector string"


@pytest.fixture(scope="module")
def points():
    """Clusters with copies, and rows that no vector operation can use."""
    r = np.random.default_rng(5)
    good = (r.normal(size=(8, 6))[r.integers(0, 8, 400)] + 0.2 * r.normal(size=(400, 6))).round(3)
    good[300:] = good[7]
    rows = [(i, v.tolist()) for i, v in enumerate(good)]
    bad = [None, [], [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0]]
    return rows, [(500 + i, v) for i, v in enumerate(bad)]


def _table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, "y") for row in rows], VECTORS).repartition(4)


def _nearest(rows, query, k):
    at = np.array(dict(rows)[query])
    far = {i: float(np.sqrt(((np.array(v) - at) ** 2).sum())) for i, v in rows if i != query}
    return sorted((d, i) for i, d in far.items())[:k]


def test_nearest_matches_all_pairs(spark, points):
    good, bad = points
    zero, no_id, repeated = (600, [0.0] * 6), (None, good[0][1]), good[3]
    table = _table(spark, [*good, *bad, zero, no_id, repeated])
    got = defaultdict(list)
    for row in neighbour_graph.nearest(table, F.col("vec_id") % 100 == 0, neighbours=5).orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.score, row.vec_id))
        assert row["rank"] == len(got[row.query_id])
    assert set(got) == {0, 100, 200, 300}
    for query, found in got.items():
        assert [i for _, i in found] == [i for _, i in _nearest(good, query, 5)]
        assert np.allclose([d for d, _ in found], [d for d, _ in _nearest(good, query, 5)], atol=1e-12)


def test_nearest_with_few_or_no_rows(spark, points):
    good, bad = points
    few = neighbour_graph.nearest(_table(spark, good[:3]), F.col("vec_id") == 0).collect()
    assert [(row["rank"], row.vec_id) for row in few] == [(i + 1, v) for i, (_, v) in enumerate(_nearest(good[:3], 0, 10))]
    assert neighbour_graph.nearest(_table(spark, bad), F.lit(True)).collect() == []
    assert neighbour_graph.nearest(_table(spark, good[:1]).where("false"), F.lit(True)).collect() == []


def test_graph_search_finds_most_neighbours_of_far_clusters():
    r = np.random.default_rng(6)
    vectors = (20 * r.normal(size=(40, 16))[r.integers(0, 40, 6000)] + r.normal(size=(6000, 16))).astype(np.float32)
    queries = vectors[:200] + 0.01
    found, _ = neighbour_graph.Graph(vectors).search(queries, neighbour_graph.SEARCH_BEAM)
    true = [np.argsort(((vectors - q) ** 2).sum(axis=1))[:10] for q in queries]
    assert np.mean([len(set(a[:10]) & set(b)) / 10 for a, b in zip(found, true, strict=True)]) > 0.95


def _plain_whitening(vectors):
    x = np.floor(np.array(vectors) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    white = (x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    return n, ((n * x - sums) ** 2).sum(axis=1), white, values[::-1] / values.sum()


def test_whitening_matches_plain_covariance(spark, points):
    good, bad = points
    rows = [*good, good[0], (None, good[1][1])]
    got = whitening.whiten(_table(spark, [*rows, *bad]), components=4).toPandas()
    n, deviation, white, explained = _plain_whitening([v for _, v in rows])
    assert len(got) == 4 * len(rows) and set(got.n) == {n} and got.vec_id.isna().sum() == 4
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    by_id = {i: k for k, (i, _) in enumerate(good)}
    for component, part in got.dropna(subset="vec_id").groupby("component"):
        at = [by_id[int(i)] for i in part.vec_id]
        assert list(part.deviation) == deviation[at].tolist()
        assert np.allclose(part.explained, explained[component - 1])
        same, other = part.whitened.to_numpy(), white[at, component - 1]
        assert np.allclose(same, other, atol=1e-9) or np.allclose(same, -other, atol=1e-9)


def test_whitening_without_variance_or_rows(spark, points):
    good, bad = points
    still = whitening.whiten(_table(spark, [good[0], (9, good[0][1])]), components=2).collect()
    assert {(row.vec_id, row.component, row.n, row.deviation, row.whitened, row.identity_error) for row in still} == {
        (i, c, 1, 0, None, None) for i in (0, 9) for c in (1, 2)
    }
    assert whitening.whiten(_table(spark, bad[:1])).collect() == []


def test_covariance_stays_exact_for_huge_entries(spark):
    # Squares of these entries leave 64 bits, and their differences are small beside them.
    rows = [(i, [1e9 + i, -1e9 + i % 3]) for i in range(50)]
    got = whitening.whiten(_table(spark, rows), components=2).toPandas()
    x = np.array([[64 * i, 64 * (i % 3)] for i in range(50)], float)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(got[got.vec_id == 0].sort_values("component").explained, values / values.sum(), rtol=1e-9)


#: Made up for the test: null ids, turns, roles and texts, tied and repeated turns, one long conversation.
TURNS = [
    (0, 0, "user", "hello"), (0, 1, "assistant", "hi"), (0, None, None, "first"), (0, 2, "user", "b"), (0, 2, "user", "a"),
    (1, 0, "user", "own"), (1, 1, "assistant", None), (1, 1, "assistant", None), (2, 0, "user", "äö"), (3, 5, "", ""), (None, 0, "user", "lost"),
    (7, 0, "user", "no base"), *((8, i, "user", f"turn {i % 4}") for i in range(60)), *((9, i, "user", f"turn {i % 4}") for i in range(70)),
]
PLANS = [(0, 0, 2), (1, 0, 3), (2, 0, 9), (3, 0, 0), (7, 6, 1), (8, 8, 4), (9, 8, 30), (5, 0, 2), (6, 99, 1), (None, 0, 1)]


def _plain_prefixes(turns, plans):
    stored = defaultdict(list)
    for conv, turn, role, text in turns:
        stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {conv: [said[2:] for said in sorted(rows)] for conv, rows in stored.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, base, skip in plans:
        if conv is not None:
            whole = stored.get(base, [])[:skip] + stored.get(conv, [])[skip:]
            ends[tuple(whole)].append(conv)
            for depth in range(len(whole) + 1):
                members[tuple(whole[:depth])].append(conv)
    parents = {node[:-1] for node in members if node}
    found = Counter()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        up = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        children = sum(len(other) == len(node) + 1 for other in below)
        found[min(convs), len(node), up, len(convs), children, len(set(below) - parents), saved, digest] += 1
    return found


def _turns(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return table.select("*", *(F.lit("x").alias(name) for name in ("at", "ref", "print", "size"))).repartition(3)


def _plans(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, base_id long, skip int")


def test_shared_prefixes_match_rebuilt_texts(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "STRIDE", 16)
    got = prefix_trie.shared_prefixes(_turns(spark, TURNS), _plans(spark, PLANS)).collect()
    assert Counter(map(tuple, got)) == _plain_prefixes(TURNS, PLANS)


def test_colliding_references_are_found_and_replaced(spark, monkeypatch):
    real, asked = prefix_trie.reference, []

    def weak_at_first(salt):
        asked.append(salt)
        return real(salt) if salt else F.lit(7).cast(prefix_trie.PRINT)

    monkeypatch.setattr(prefix_trie, "reference", weak_at_first)
    got = prefix_trie.shared_prefixes(_turns(spark, TURNS[:9]), _plans(spark, PLANS[:4])).collect()
    assert asked == [0, 1] and Counter(map(tuple, got)) == _plain_prefixes(TURNS[:9], PLANS[:4])


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.shared_prefixes(_turns(spark, TURNS).where("false"), _plans(spark, PLANS).where("false")).collect() == []
