import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vulnscope.llm import hard_negatives as hn
from vulnscope.llm.vector_cells import MultiIndex, train_codebooks

VECTORS = "vec_id long, label int, embedding array<float>"


def made_up_vectors(n=900, dims=9, seed=2):
    """Clusters, exact copies under several labels, and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    rows = []
    for i in range(n):
        v = centres[i % 6] + rng.normal(size=dims) * 0.4 if i % 5 else centres[0]
        rows.append((i, int(rng.integers(0, 4)), (v / np.linalg.norm(v)).astype(np.float32).tolist()))
    one = [1.0] * dims
    return rows + [(2000, None, one), (None, 1, one), (2010, 1, None), (2020, 1, [None, *one[1:]]), (2030, 1, [math.nan, *one[1:]]),
                   (2040, 2, [math.inf, *one[1:]]), (2050, 9, one), (2060, 1, [0.5] * (dims - 2)), (2070, 1, [])]


def brute_force(rows, step, positives=5, negatives=10):
    whole = {}
    for i, label, v in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        whole[i] = (label, [math.floor(256 * float(np.float32(x))) for x in v])
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    out = []
    for a in (i for i in whole if i % step == 0):
        others = sorted((-score(a, b), b) for b in whole if b != a)
        for s, p in [x for x in others if whole[x[1]][0] == whole[a][0]][:positives]:
            fits = [(t, b) for t, b in others if whole[b][0] != whole[a][0] and 30 * -s <= 100 * -t <= 90 * -s]
            out += [(a, p, k + 1, b, -s, -t) for k, (t, b) in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("index_rows,block", [(8192, 4096), (200, 7)])
def test_negatives_equal_a_full_search(spark, monkeypatch, index_rows, block):
    monkeypatch.setattr(hn, "INDEX_ROWS", index_rows)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", block)
    rows = made_up_vectors()
    got = hn.mine_hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(5), F.col("vec_id") % 30 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute_force(rows, 30)
    assert sorted(map(tuple, got.collect())) == want and len({r[0] for r in want}) > 25


def test_repeated_rows_count_once_and_columns_may_clash(spark):
    rows = made_up_vectors(200)
    twice = spark.createDataFrame(rows + rows[:90], VECTORS).withColumns({"vector": F.lit(1), "anchor_id": F.lit(2), "windows": F.lit(3)})
    assert sorted(map(tuple, hn.mine_hard_negatives(twice, F.col("vec_id") % 20 == 0).collect())) == brute_force(rows, 20)


@pytest.mark.parametrize("rows", [[], [(0, 1, [1.0, 0.0])], [(0, 1, [1.0]), (1, 1, [1.0])], [(1, 1, [1.0]), (2, 2, [1.0])]])
def test_tables_without_an_answer(spark, rows):
    assert hn.mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 100 == 0).collect() == []


def test_cells_come_by_falling_bounds_and_are_left_out_when_certain():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8)) * 300
    vectors = np.floor(np.repeat(centres, 100, 0) + rng.normal(size=(1200, 8)))
    index = MultiIndex(np.arange(1200), np.zeros(1200, int), vectors, train_codebooks(vectors, 12))
    visited = list(index.cells(vectors[0]))
    assert sorted(visited, key=lambda c: -c[0]) == visited and sum(b - a for _, a, b in visited) == 1200
    assert all((index.vectors[a:b] @ vectors[0]).max() <= bound for bound, a, b in visited)
    taken = []
    index.cells = lambda query, every=visited: (taken.append(c) or c for c in every)
    index.search(vectors[0], 0, True, [(-np.inf, np.inf)], 5)
    assert sum(b - a for _, a, b in taken) < 600
