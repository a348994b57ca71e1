import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from vulnscope.llm import frequency_filter as ff

from .made_up import corpus, documents, stored


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def test_base_scores_equal_plain_counts(spark, tmp_path):
    folder = stored(documents(spark).repartition(3), tmp_path)
    got = {r["doc_id"]: r for r in ff.score_documents(spark, folder).collect()}
    held = {r[0]: zlib.crc32(str(r[0]).encode()) % 5 == 1 for r in corpus()}
    count = Counter(t for r in corpus() if not held[r[0]] for t in tokens(r[1]))
    n, v = sum(count.values()), len(count)
    assert len(got) == len(corpus())
    for doc, text, *_ in corpus():
        r, own = got[doc], tokens(text)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held[doc], len(own), sum(count[t] > 0 for t in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((count[t] + .5) / (n + .5 * (v + 1))) for t in own))
        assert r["base_score"] - 0.302 < r["score"] <= 0


def test_filter_finds_all_levels_and_hardly_any_others():
    rng = np.random.default_rng(2)
    codes, others = (rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2) for n in (5000, 200_000))
    counts = rng.integers(1, 5000, 5000)
    model = ff.LogFrequencyFilter(codes, counts, 5000)
    levels, found = ff.count_levels(counts), model.levels(codes)
    assert (found >= levels).all() and (found == levels).mean() > 0.998
    assert (ff.LEAST[levels] <= counts).all() and (counts <= ff.MOST[levels]).all()
    assert (model.levels(others) > 0).mean() < 0.001


def test_probabilities_of_the_next_word_never_exceed_one():
    rng = np.random.default_rng(3)
    text = np.minimum(rng.zipf(1.3, 200_000), 30_000).astype(np.uint64)
    words, counts = np.unique(text, return_counts=True)
    pairs, both = np.unique(np.stack([text[:-1], text[1:]]), axis=1, return_counts=True)
    code = lambda a, b: ff.mix(a * ff.PAIR_SALT + b)
    model = ff.LogFrequencyFilter(np.concatenate([ff.mix(words), code(*pairs)]), np.concatenate([counts, both]), len(words))
    levels = model.levels(ff.mix(words))
    for k in [*range(20), *rng.integers(0, len(words), 80)]:
        follow = model.levels(code(np.full(len(words), words[k]), words))
        total = (10 ** ff.log_probabilities(levels, np.full(len(words), levels[k]), follow, len(text), len(words))).sum()
        assert 0.5 < total < 1.01


def test_held_out_texts_score_better_than_by_single_words(spark, sf001):
    rows = ff.score_documents(spark, sf001).where("held_out").collect()
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_scores_equal_plain_counts(spark, monkeypatch):
    # So many probes for each entry that none is found by chance.
    build = ff.LogFrequencyFilter.__init__
    monkeypatch.setattr(ff.LogFrequencyFilter, "__init__", lambda self, codes, counts, _: build(self, codes, counts, 1 << 40))
    docs = documents(spark).selectExpr("doc_id", "doc_id % 5 = 0 as held_out", "text")
    got = {r["doc_id"]: r for r in ff.score_texts(docs).collect()}
    train = [tokens(r[1]) for r in corpus() if r[0] % 5]
    words, pairs = Counter(t for own in train for t in own), Counter(p for own in train for p in zip([None, *own], own))
    n, v = sum(words.values()), len(words)
    level = lambda count: ff.count_levels(np.array([count]))[0] if count else 0
    for doc, text, *_ in corpus():
        own, model = tokens(text), 0
        for before, t in zip([None, *own], own):
            one, last, both = ff.LEAST[level(words[t])], ff.MOST[level(words[before])], ff.LEAST[level(pairs[before, t])]
            alone = (one + .5) / (n + .5 * (v + 1))
            model += math.log10((min(both, one, last) + ff.SMOOTHING * alone) / (last + ff.SMOOTHING))
        best, other = max(model, got[doc]["base_score"]), min(model, got[doc]["base_score"])
        assert got[doc]["score"] == pytest.approx(best + math.log10(.5 + .5 * 10 ** max(other - best, -300)))


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = documents(spark).selectExpr("doc_id", "doc_id % 5 = 0 as held_out", "text")
    assert ff.score_texts(docs.limit(0)).count() == 0
    assert ff.score_texts(docs.where("held_out")).where("n_known = 0").count() == docs.where("held_out").count()
