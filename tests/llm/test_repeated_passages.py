import hashlib
from collections import Counter

import numpy as np

from vulnscope.llm import repeated_passages as rp

from .made_up import corpus, documents, stored


def expected(rows):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    out = {}
    for doc, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        spans = sum(gone[i] and (i == 0 or not gone[i - 1]) for i in range(len(t)))
        out[doc] = (len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest())
    return out


def test_removed_bytes_equal_a_search_for_every_passage(spark, tmp_path):
    folder = stored(documents(spark).repartition(3), tmp_path)
    got = {r[0]: tuple(r[1:]) for r in rp.cut_repeated_passages(spark, folder).collect()}
    want = expected(corpus())
    assert got == want and sum(w[1] > 0 for w in want.values()) > 20


def test_real_texts(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()
    assert {r[0]: tuple(r[1:]) for r in rp.cut_repeated_passages(spark, tiny).collect()} == expected(rows)


def test_crowded_anchors_give_the_same_result(spark):
    # One made-up passage within different text each time, some of it shared by a few only.
    shared, rng = "".join(map(chr, np.random.default_rng(3).integers(97, 122, 450))), np.random.default_rng(4)
    noise = lambda n: "".join(map(chr, rng.integers(97, 122, n)))
    tails = [noise(120) for _ in range(5)]
    rows = [(i, noise(150) + shared + tails[i % 5][:20 * (i % 7)] + noise(90)) for i in range(60)] + corpus()[:40]
    rows = [(i, r[1]) for i, r in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    want = {k: v[:3] for k, v in expected(rows).items()}
    for crowd in (1, 8, rp.CROWD):
        got = rp.remove_repeats(docs, ["doc_id"], crowd=crowd).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got} == want


def test_suffix_ranks_sort_like_the_suffixes():
    data = np.frombuffer(b"banana bandana banana" * 3, np.uint8)
    rank = rp.suffix_ranks(data, 13)
    cut = [data[i:i + 13].tobytes().ljust(13, b"\0") for i in range(len(data))]
    assert sorted(range(len(data)), key=lambda i: (rank[i], i)) == sorted(range(len(data)), key=lambda i: (cut[i], i))
    before, after = rp.previous_occurrences(rank, np.arange(len(data) - 12))
    for i in range(len(data) - 12):
        same = [j for j in range(len(data) - 12) if cut[j] == cut[i]]
        assert before[i] == max([j for j in same if j < i], default=-1)
        assert after[i] == min([j for j in same if j > i], default=-1)


def test_empty_table(spark, tmp_path):
    assert rp.cut_repeated_passages(spark, stored(documents(spark, []), tmp_path)).count() == 0
