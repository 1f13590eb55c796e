import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import neighbours
from halfstar.llm.neighbours import nearest_neighbours


def brute_force(rows, query, count):
    vectors = {i: np.array(v) for i, v in rows}
    scores = [(-float(v @ vectors[query] / np.linalg.norm(v) / np.linalg.norm(vectors[query])), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted((round(s, 12), i) for s, i in scores)[:count]]


def found(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    result = {}
    for r in nearest_neighbours(table, F.col("id") % 10 == 0, **options).orderBy("query_id", "rank").collect():
        own = result.setdefault(r["query_id"], [])
        own.append((r["id"], r["score"]))
        assert r["rank"] == len(own)
    return result


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "REMEMBERED", 40)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 70)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(0, 0.6, 16)).tolist()) for i in range(1500)]
    got = found(spark, rows)
    assert len(got) == 150 and all(len(own) == 5 for own in got.values())
    hits = [len({i for i, _ in own} & {i for i, _ in brute_force(rows, q, 5)}) for q, own in got.items()]
    assert np.mean(hits) / 5 >= 0.9
    vectors = dict(rows)
    for q, own in got.items():
        for i, score in own:
            a, b = np.array(vectors[q]), np.array(vectors[i])
            assert score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)


def test_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    good = [(i, rng.normal(size=4).tolist()) for i in range(30)] + [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(30, 90)]
    bad = [None, [], [0.0] * 4, [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 1.0], [1.0, 2.0]]
    got = found(spark, good + [(100 + 10 * i, v) for i, v in enumerate(bad)] + [(None, [1.0] * 4)])
    assert set(got) == set(range(0, 90, 10))
    for q, own in got.items():
        assert [i for i, _ in own] == [i for i, _ in brute_force(good, q, 5)]


def test_ties_go_to_smaller_ids(spark):
    """Vectors of one direction are equally near, however many there are."""
    rows = [(i, [x * 2.0 ** (i % 90 - 45) for x in (0.3, -1.7, 0.9)]) for i in range(700)]
    rows += [(700 + i, [0.3, -1.7, 0.9 + 1e-5 * i]) for i in range(1, 450)]
    got = found(spark, rows)
    assert [i for i, _ in got[0]] == [1, 2, 3, 4, 5] and [i for i, _ in got[690]] == [0, 1, 2, 3, 4]


def test_few_or_no_vectors(spark):
    assert found(spark, [(0, [1.0, 0.0]), (1, [1.0, 1.0])]).keys() == {0}
    assert found(spark, [(0, [1.0, 0.0])]) == {}
    assert found(spark, []) == {}


def test_opposite_vectors(spark):
    assert found(spark, [(0, [1.0, -2.0, 3.0]), (10, [-1.0, 2.0, -3.0])]) == {0: [(10, pytest.approx(-1))], 10: [(0, pytest.approx(-1))]}


def test_recall_where_no_direction_is_preferred(spark, monkeypatch):
    """Neighbour lists of vectors without clusters take many rounds to settle."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 3)
    vectors = np.random.default_rng(5).normal(size=(4000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<double>")
    graph, _ = neighbours.neighbour_graph(table)
    # The graph is built on vectors rounded to bytes.
    rounded = np.rint(vectors / np.abs(vectors).max(axis=1, keepdims=True) * 127)
    units = rounded / np.linalg.norm(rounded, axis=1, keepdims=True)
    scores = units @ units.T
    np.fill_diagonal(scores, -2)
    best = np.argsort(-scores, axis=1)[:, : neighbours.NEIGHBOURS]
    hits = []
    for r in graph.collect():
        own = [x["other"] for x in r["nearest"]]
        assert len(set(own)) == len(own) == neighbours.NEIGHBOURS
        hits.append(len(set(own) & set(best[r["node"]].tolist())))
    assert len(hits) == 4000 and np.mean(hits) / neighbours.NEIGHBOURS >= 0.9


def test_search_goes_on_while_it_finds_better_vectors(spark):
    units = spark.createDataFrame([(i, bytes([127 - i, 5 * i])) for i in range(12)], "node long, unit binary")
    links = spark.createDataFrame([(i, [j for j in (i - 1, i + 1) if 0 <= j < 12]) for i in range(12)], "node long, near array<long>")
    walked = neighbours._walked(units.filter("node = 0"), links, units)
    assert {r["node"] for r in walked.collect()} == set(range(12))
