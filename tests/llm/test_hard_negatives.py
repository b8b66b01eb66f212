"""Hard negatives against a comparison of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import hard_negatives as module
from keyflow.llm.hard_negatives import SplitTree, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string, cell int"


def slow(ids, labels, vectors, anchors, count=5) -> set[tuple]:
    found = set()
    for a in anchors:
        score = vectors @ vectors[a]
        order = sorted((i for i in range(len(ids)) if i != a), key=lambda i: (-score[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:count]:
            near = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:count]
            found |= {(ids[a], ids[p], k + 1, ids[n], score[p], score[n]) for k, n in enumerate(near)}
    return found


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(module, "CELL_ROWS", 60)
    monkeypatch.setattr(module, "CHUNK_QUERIES", 40)


def test_equals_comparing_all_rows(spark, small_cells):
    rng = np.random.default_rng(6)
    centres = rng.integers(-40, 40, (12, 6))
    vectors = centres[rng.integers(0, 12, 1500)] + rng.integers(-4, 5, (1500, 6))
    vectors[:500] = vectors[0]
    labels = rng.integers(0, 4, 1500)
    labels[7] = 9
    ids = rng.permutation(1500) * 7 + (1 << 60)
    rows = [(int(i), int(l), [float(x) for x in v], "own", 1) for i, l, v in zip(ids, labels, vectors)]
    odd = [(None, 1, [1.0] * 6, "", 0), (7, None, [1.0] * 6, "", 0), (14, 1, None, "", 0), (21, 1, [1.0, None], "", 0),
           (28, 1, [float("nan")] * 6, "", 0), (35, 1, [float("inf")] * 6, "", 0), rows[3]]
    got = hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0)
    expected = slow(ids.tolist(), labels, vectors, np.flatnonzero(ids % 10 == 0))
    assert len(expected) > 1000
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected


def test_the_tree_passes_over_leaves_without_losing_scores():
    rng = np.random.default_rng(3)
    rows = rng.normal(0, 9, (30, 4))[rng.integers(0, 30, 4000)] + rng.normal(0, 0.4, (4000, 4))
    tree = SplitTree(rows[:800], 40)
    leaf = tree.place(rows, measure=True)
    score = rows[:50] @ rows.T
    least, most = 0.8 * score.max(1), score.max(1)
    reached = tree.reached(rows[:50], least, most)
    wanted = np.zeros_like(reached)
    row, at = np.nonzero((score >= least[:, None]) & (score <= most[:, None]))
    wanted[row, leaf[at]] = True
    assert not (wanted & ~reached).any()
    assert reached.mean() < 0.5


def test_few_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    rows = [(0, 1, [2.0, 1.0], "", 0), (1, 1, [2.0], "", 0), (2, 0, [1.8, 0.0], "", 0), (3, 5, [], "", 0)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r.positive_id, r.rank, r.negative_id, r.positive_score) for r in got] == [(1, 1, 2, 4.0)]
