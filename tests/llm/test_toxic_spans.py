import itertools
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from vulnscope.llm import toxic_spans as ts
from vulnscope.llm.textbytes import pieces

from .made_up import odd_texts, stored, documents, corpus


def test_marginals_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(1)
    score, moves = rng.normal(size=6), rng.normal(size=(2, 2))
    weight = {}
    for tags in itertools.product((0, 1), repeat=6):
        weight[tags] = np.exp(sum(score[i] * t for i, t in enumerate(tags)) + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
    total = sum(weight.values())
    want = [sum(w for t, w in weight.items() if t[i]) / total for i in range(6)]
    grid, inside = np.zeros((9, 2)), np.zeros((9, 2), bool)
    grid[:6, 0], grid[:, 1], inside[:6, 0], inside[:, 1] = score, 1.0, True, True
    got, pairs = ts.tag_marginals(grid, inside, moves)
    assert got[:6, 0] == pytest.approx(want)
    assert pairs.sum() == pytest.approx(5 + 8)


def test_made_up_insults_are_found(spark):
    # The insults are invented.
    clean = [r[1] for r in corpus() if r[1] and len(r[1]) > 200]
    bad = [t[:100] + " you grobnik and zlotfish " + t[100:] for t in clean]
    model = ts.fit(clean + bad, np.arange(2 * len(clean)) >= len(clean))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["plain words only", "what a Grobnik, a zlotfish!", *odd_texts()])], "doc_id long, text string")
    rows = sorted(ts.tag_documents(docs, model, ["doc_id"]).collect())
    assert rows[1]["score"] > 0.7 and all(r["score"] < 0.5 for r in rows if r["doc_id"] != 1)
    span = rows[1]["spans"][0]
    assert b"Grobnik" in b"what a Grobnik, a zlotfish!"[span["start"]:span["end"]]


def test_far_words_do_not_matter():
    clean = [r[1] for r in corpus() if r[1] and len(r[1]) > 200]
    model = ts.fit(clean + [t + " grobnik" for t in clean], np.arange(2 * len(clean)) >= len(clean))
    codes, bounds, *_ = ts.word_features(next(pieces(pa.array(["x " * 300 + "grobnik " + "x " * 300]))))
    near = model.marginals(codes, bounds)[1]
    wide, ts.REACH = ts.REACH, 400
    try:
        assert model.marginals(codes, bounds)[1].sum() - near.sum() == pytest.approx(near.min() * (601 - len(near)), rel=0.01, abs=1e-9)
    finally:
        ts.REACH = wide


def test_long_chains_take_little_memory_and_keep_their_marginals():
    rng = np.random.default_rng(2)
    features = np.sort(rng.integers(1, 1 << 63, 50).astype(np.uint64))
    model = ts.ToxicityModel(features, rng.normal(3, 3, 50), -2.0, rng.normal(size=(2, 2)) / 2)
    codes = np.where(rng.random((900_000, 1)) < 0.1, rng.choice(features, (900_000, 1)), np.uint64(0))
    bounds = np.array([0, 5, 3000, 900_000])
    tracemalloc.start()
    spots, toxic = model.marginals(codes, bounds)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6 and len(np.unique(spots)) == len(spots) > 800_000
    whole = model.bias + np.where(codes[5:3000, 0] > 0, model.weights[np.searchsorted(features, codes[5:3000, 0]) % 50], 0)
    want = ts.tag_marginals(whole[:, None], np.ones((2995, 1), bool), model.moves)[0][:, 0]
    mine = (spots >= 5) & (spots < 3000)
    assert toxic[mine] == pytest.approx(want[spots[mine] - 5], abs=1e-6)


def test_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = ts.score_toxicity(spark, sf001).where("held_out").join(labels, "doc_id").where("toxic is not null").collect()
    assert sum(r["predicted"] == r["toxic"] for r in rows) > 0.95 * len(rows)


def test_without_labels_all_scores_are_equal(spark, tmp_path):
    folder = stored(documents(spark), tmp_path)
    stored(spark.createDataFrame([], "doc_id long, quality int, toxic int"), tmp_path, "labels")
    assert ts.score_toxicity(spark, folder).select("score").distinct().count() == 1
