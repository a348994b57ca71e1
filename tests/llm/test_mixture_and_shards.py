from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vulnscope.llm import mixture, shards

from .made_up import corpus, documents, stored


def test_targets_follow_weights_and_caps():
    got = mixture.capped_targets([100, 100, 10, 0], [5, 2, 1, 5], 315, 2)
    assert got == pytest.approx([200, 95, 20, 0]) and mixture.capped_targets([], [], 0, 2) == []


def test_sources_come_near_their_targets(spark, tmp_path):
    folder = stored(documents(spark), tmp_path)
    rows = mixture.mix_documents(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == [r[0] for r in corpus()]
    source = {r[0]: r[3] for r in corpus()}
    sizes, taken, target, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in rows:
        s = source[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        largest[s] = max(largest[s], r["size"])
        target[s] = r["target"]
        assert r["taken"] <= 2 * r["size"] and len(r["positions"]) == r["copies"]
        assert all(0 <= p <= 1 for p in r["positions"])
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = mixture.capped_targets([sizes[s] for s in order], [[5, 2, 1][i % 3] for i in range(len(order))], 1.5 * sum(sizes.values()), 2)
    assert [target[s] for s in order] == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in order) and all(r["source_size"] == sizes[source[r["doc_id"]]] for r in rows)
    assert sorted(rows) == sorted(mixture.mix_documents(spark, folder).collect())


def test_documents_are_counted_in_the_mix_in_training_order(spark, tmp_path):
    rows = mixture.mix_documents(spark, stored(documents(spark), tmp_path)).collect()
    assert all(r["taken"] == r["copies"] * r["size"] and len(r["places"]) == r["copies"] for r in rows)
    reads = sorted((place, position) for r in rows for place, position in zip(r["places"], sorted(r["positions"])))
    assert reads and [place for place, _ in reads] == list(range(len(reads)))
    assert [position for _, position in reads] == sorted(position for _, position in reads)


def test_demand_is_the_integral_of_the_schedule():
    phases = [mixture.Phase(0.25, [1.0, 3.0]), mixture.Phase(0.75, [1.0, 1.0])]
    # Source 0 gets a quarter of the first quarter and half of the rest: 1/16 + 6/16.
    assert mixture.demand_curve(phases, 0)[0] == pytest.approx((0, 1 / 7, 0, 0.25))
    assert mixture.demand_curve(phases, 0)[1] == pytest.approx((1 / 7, 1, 0.25, 1))
    halves = mixture.warming_phases([5, 2, 1, 5])
    assert [sum(p.weights[i] for p in halves) / 2 for i in range(4)] == pytest.approx([5, 2, 1, 5])
    assert sum(halves[0].weights) == pytest.approx(13) and halves[0].weights[0] < 5


def test_mixed_documents_repeat_whole_rows(spark, tmp_path):
    docs = spark.read.parquet(stored(documents(spark), tmp_path) + "/documents.parquet").withColumn("position", F.lit("x"))
    out = mixture.mix_stored_documents(docs)
    assert out.columns == docs.columns and out.distinct().exceptAll(docs.distinct()).count() == 0
    assert mixture.mix_stored_documents(docs.limit(0)).count() == 0


def check_shards(rows, sizes, n):
    """Gapless slots, and no shard further from its share than one row."""
    by = defaultdict(list)
    for r in rows:
        by[r["shard"]].append(r)
    assert set(by) <= set(range(n))
    for own in by.values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    totals, share = [sum(sizes[r["doc_id"]] for r in by[s]) for s in range(n)], sum(sizes.values()) / n
    assert max(abs(t - share) for t in totals) <= max(sizes.values())


def test_documents_fall_into_contiguous_shards(spark, tmp_path):
    folder = stored(documents(spark), tmp_path)
    rows = shards.shard_documents(spark, folder, 7).orderBy("shard", "slot").collect()
    sizes = {r[0]: len((r[1] or "").encode()) + 16 for r in corpus()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes and [r["doc_id"] for r in rows] == sorted(sizes)
    check_shards(rows, sizes, 7)


def test_stored_order_is_kept_among_equal_rows(spark, tmp_path):
    rows = [(1, "same text", "en", "s", 9)] * 300 + corpus()
    docs = spark.read.parquet(stored(documents(spark, rows), tmp_path) + "/documents.parquet").withColumn("slot", F.lit(0))
    out = shards.shard_stored_documents(docs, 9)
    assert out.columns == [*docs.columns[:-1], "shard", "slot"] and out.count() == len(rows)
    assert out.groupBy("shard", "slot").count().where("count > 1").count() == 0
    assert shards.shard_stored_documents(docs.limit(0)).count() == 0
