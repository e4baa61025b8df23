"""Vector search and hard negatives against brute force, on rows made up for the tests."""

import random

import numpy as np
import pytest

from rentalmart.llm import negatives, vectors
from rentalmart.llm.nearest import nearest
from rentalmart.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank int, block string, query_id long, rows int"


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(vectors, "ROWS_PER_BLOCK", 40)
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 7)


def _rows(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, "b", 2, 3) for row in rows], SCHEMA)


def _sample(n):
    """Vectors with many exact copies, equal scores and one row of each odd kind."""
    rng = random.Random(n)
    stock = [[rng.choice([-0.5, -0.25, 0.1, 0.3, 0.75]) for _ in range(11)] for _ in range(n // 4)]
    rows = [(i, rng.choice(stock) if i % 3 else stock[0], rng.randrange(3)) for i in range(n)]
    odd = [None, [], [0.5], [None] + [0.1] * 10, [float("nan")] * 11, [0.1] * 10 + [float("-inf")], [0.2] * 14]
    return rows + [(n + i, vector, 1) for i, vector in enumerate(odd)] + [(None, stock[1], 1), (n + 9, stock[1], None)]


def _whole(rows, factor):
    """Ids, padded whole-number vectors and labels of the rows that take part."""
    rows = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    matrix = np.zeros((len(rows), 14), np.int64)
    for own, (_, vector, _) in zip(matrix, rows):
        own[:len(vector)] = np.floor(np.array(vector, np.float32).astype(float) * factor)
    return [r[0] for r in rows], matrix, [r[2] for r in rows]


def test_nearest_equals_brute_force(spark):
    rows = _sample(150)
    table = _rows(spark, rows + rows[:5])
    ids, matrix, _ = _whole(rows, 1024)
    wanted = set()
    for own, scores in zip(ids, matrix @ matrix.T):
        if own % 5 == 0:
            order = sorted((-score, other) for other, score in zip(ids, scores.tolist()) if other != own)
            wanted |= {(own, i, other, -score) for i, (score, other) in enumerate(order[:10], 1)}
    found = nearest(table.filter("vec_id % 5 = 0"), table).collect()
    assert len(found) == len(wanted) and set(map(tuple, found)) == wanted


def test_large_numbers_and_few_rows(spark):
    table = _rows(spark, [(1, [3e5, 1.0], 0), (2, [3e5, -1.0], 0), (3, [3e5, 2.0], 0)])
    found = {tuple(r) for r in nearest(table, table).collect()}
    high = (1024 * 300_000) ** 2
    assert {x for x in found if x[0] == 1} == {(1, 1, 3, high + 2 * 1024 ** 2), (1, 2, 2, high - 1024 ** 2)}


def test_hard_negatives_equal_brute_force(spark):
    rows = _sample(150)
    table = _rows(spark, rows + rows[:5])
    ids, matrix, labels = _whole([r for r in rows if r[2] is not None], 256)
    wanted = set()
    for own, label, scores in zip(ids, labels, (matrix @ matrix.T).tolist()):
        if own % 4 == 0:
            order = sorted((-score, other, its) for other, its, score in zip(ids, labels, scores) if other != own)
            for positive, score in [(other, -x) for x, other, its in order if its == label][:5]:
                near = [(other, -x) for x, other, its in order if its != label and 50 * score <= -100 * x <= 95 * score]
                wanted |= {(own, positive, i, other, score, x) for i, (other, x) in enumerate(near[:3], 1)}
    found = hard_negatives(table.filter("vec_id % 4 = 0"), table).collect()
    assert len(found) == len(wanted) > 100 and set(map(tuple, found)) == wanted


def test_empty_tables(spark):
    table = _rows(spark, _sample(20))
    for asked, rows in ((table, table.limit(0)), (table.limit(0), table)):
        assert nearest(asked, rows).collect() == hard_negatives(asked, rows).collect() == []


def test_table_lookups_give_inner_products():
    rng = np.random.default_rng(1)
    for most, width in ((1, 1), (200, 8), (256, 13), (2 ** 20, 64), (2 ** 28, 3)):
        anchors, rows = (rng.integers(-most, most, (n, width)) for n in (5, 30))
        assert (negatives.scores(anchors, rows) == anchors @ rows.T).all()


def test_blocks_of_queries_are_not_broadcast(spark):
    # A few queries become a large table, as each block of rows gets them all.
    rows = spark.createDataFrame([(i,) for i in range(200)], "vec_id long")
    found = vectors.visit_all(rows.limit(20), rows, "vec_id long", lambda queries, held: {"vec_id": held.field("vec_id")})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert found.count() == 200 * 3


def test_anchors_are_not_broadcast(spark):
    anchors = spark.createDataFrame([(i, 0, [i, 1]) for i in range(20)], "vec_id long, label long, numbers array<long>")
    found = spark.createDataFrame([(3, 5, 7), (3, 6, 2), (4, 1, 9)], "anchor_id long, positive_id long, positive_score long")
    joined = negatives.with_positives(anchors, found)
    assert {r.vec_id: sorted(map(tuple, r.positives)) for r in joined.collect()} == {3: [(5, 7), (6, 2)], 4: [(1, 9)]}
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
