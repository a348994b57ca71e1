import random
import re
from collections import Counter

from vulnscope.llm import similar_texts as st
from vulnscope.operators.links import connected_components

from .made_up import corpus, documents, prose, stored, vocabulary


def shingles(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    links = {a: [b for b in sets if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in sets}
    out = {}
    for a in sets:
        group, todo = {a}, [a]
        while todo:
            new = set(links[todo.pop()]) - group
            group |= new
            todo += new
        out[a] = (min(group), len(links[a]))
    return out


def similar():
    """Copies, edited copies, a chain of edits, and a large group of edited copies."""
    rng, words, rows = random.Random(7), vocabulary(), [(r[0], r[1]) for r in corpus()]
    for k in range(12):
        base = prose(rng, words, 150 if k == 4 else rng.choice([6, 40, 150])).split(" ")
        for n in range(60 if k == 4 else rng.choice([2, 3, 4])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 80))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((1000 + 100 * k + n, " ".join(copy).upper() if n == 1 else " ".join(copy)))
            base = copy if k % 2 else base
    return rows


def test_classes_and_links_equal_a_comparison_of_all_pairs(spark, tmp_path, monkeypatch):
    rows = similar()
    want = expected(rows)
    assert max(Counter(c for c, _ in want.values()).values()) > 30
    folder = stored(documents(spark, [(*r, "en", "s", 0) for r in rows]), tmp_path)
    assert {r[0]: tuple(r[1:]) for r in st.join_similar_documents(spark, folder).collect()} == want
    monkeypatch.setattr(st, "BLOCK", 7)
    assert {r[0]: tuple(r[1:]) for r in st.join_similar_documents(spark, folder).collect()} == want


def test_real_texts(spark, tiny, odd):
    for folder in (tiny, odd):
        rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        assert {r[0]: tuple(r[1:]) for r in st.join_similar_documents(spark, folder).collect()} == expected(rows)


def test_one_row_of_each_class_stays(spark, tmp_path):
    rows = [(*r, "en", "s", 0) for r in similar()] + [(5, "the same row twice over and over", "en", "s", 1)] * 2
    docs = spark.read.parquet(stored(documents(spark, rows), tmp_path) + "/documents.parquet").selectExpr("*", "1 as id", "2 as node")
    kept = st.keep_one_of_each(docs)
    classes = {c for c, _ in expected([(i, r[1]) for i, r in enumerate(rows)]).values()}
    assert kept.columns == docs.columns and kept.count() == len(classes)
    assert st.keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(205, 201), (203, 205), (7, 7)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(50)}, 201: 201, 203: 201, 205: 201}


def test_prefix_is_as_long_as_the_recall_allows():
    assert st.shortest_prefix(0.8, 0.99999) == 4 and st.shortest_prefix(0.8, 0.5) == st.DEPTH
