import hashlib
import random
import re

from vulnscope.llm import decontamination as dc

from .made_up import corpus, documents, prose, stored, vocabulary

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items):
    windows = {}
    for name, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(name))
    sizes, out = {len(w) for w in windows}, {}
    for doc, text in rows:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out[doc] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def leaky():
    rng, base = random.Random(4), vocabulary(40)
    items = [(i, prose(rng, base, rng.choice([1, 4, 9, 10, 11, 30]))) for i in range(30)] + [(30, None), (31, " ..."), (2, "Same name twice")]
    rows = [(r[0], r[1]) for r in corpus()]
    for k in range(80):
        item = words(rng.choice(items)[1])
        cut = item[rng.randint(0, len(item) // 2):] if item else []
        rows.append((1000 + k, f"{prose(rng, base, rng.randint(0, 40))} {' '.join(cut).upper()} {prose(rng, base, 8)}"))
    return rows, items


def test_leaks_equal_a_search_for_every_window(spark, tmp_path):
    rows, items = leaky()
    folder = stored(documents(spark, [(*r, "en", "s", 0) for r in rows]), tmp_path)
    stored(spark.createDataFrame(items, "item_id long, text string"), tmp_path, "benchmark")
    got = {r[0]: tuple(r[1:]) for r in dc.leak_report(spark, folder).collect()}
    assert got == expected(rows, items)


def test_items_in_several_blocks_give_the_same_leaks(spark):
    rows, items = leaky()
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    one = dc.find_leaks(docs, items, keep=["doc_id"]).collect()
    assert sorted(one) == sorted(dc.find_leaks(docs, items, keep=["doc_id"], block_words=100).collect())


def test_removal_leaves_no_window_and_clean_texts_alone(spark):
    rows, items = leaky()
    docs, tests = documents(spark, [(*r, "en", "s", -1) for r in rows]), spark.createDataFrame(items, "item_id long, text string")
    left = {r["doc_id"]: r for r in dc.remove_leaks(docs, tests, max_coverage=0.3).collect()}
    before = expected(rows, items)
    for doc, text in rows:
        if not before[doc][1]:
            assert left[doc]["text"] == text and left[doc]["n_chars"] == -1
        elif doc in left:
            assert len(words(left[doc]["text"])) == before[doc][0] - before[doc][1]
            assert left[doc]["n_chars"] == len(left[doc]["text"])
        else:
            assert before[doc][1] > 0.3 * before[doc][0]
    assert len(left) < len(rows)


def test_items_without_an_id_leak_but_are_not_listed(spark):
    passage = " ".join(f"secret{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"before {passage} after"), (2, "nothing")], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage), ("b", "other words")], "item_id string, text string")
    found = {r["doc_id"]: r for r in dc.find_leaks(docs, items).collect()}
    assert [x["words"] for x in found[1]["leaks"]] == [12] and found[1]["leaked_items"] == [] and found[2]["leaks"] == []


def test_empty_tables(spark):
    rows, items = leaky()
    docs, tests = documents(spark), spark.createDataFrame(items, "item_id long, text string")
    assert dc.find_leaks(docs.limit(0), tests).count() == 0
    assert all(not r["leaks"] for r in dc.find_leaks(docs, tests.limit(0)).collect())
