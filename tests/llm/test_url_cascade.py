import random
import re

from vulnscope.llm import url_cascade as uc

PAGES = "page_id long, url string"


def expected(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(key, v) for v, key in rules if (host == key.split("/")[0] or host.endswith("." + key.split("/")[0]))
            and path.startswith(key[key.index("/"):])]
    key, verdict = max(fits, key=lambda f: len(f[0]), default=(None, "allow"))
    return host, path, key, verdict


def urls():
    rng = random.Random(8)
    hosts = ["example.com", "www.example.com", "WWW.Example.com", "a.b.example.net", "com", "net", "notexample.com", "example.com.", "", "münchen.net", "x..net"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/es/2?q=/fr/", "/fr/#a", "?x=/en/", "#/en/", "/EN/", "/en/\nsecond line"]
    out = [f"{rng.choice(['http', 'https', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)]
    return [None, "", "no scheme/en/", "a://b://example.com/en/", *out]


def judged(spark, rules):
    pages = spark.createDataFrame(list(enumerate(urls())), PAGES).selectExpr("*", "1 as host")
    rows = uc.judge_urls(pages, spark.createDataFrame(rules, "verdict string, key string")).collect()
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}


def test_verdicts_equal_a_search_through_all_rules(spark):
    assert judged(spark, uc.RULES) == {i: expected(u, uc.RULES) for i, u in enumerate(urls())}


def test_many_keys_need_several_levels(spark):
    keys = spark.range(3000).selectExpr("concat('h', id, '.org/') as key", "id")
    cascade = uc.build_cascade(keys.where("id % 2 = 0").select("key"), keys.where("id % 2 = 1").select("key"))
    assert len(cascade.filters) > 1
    assert keys.where(cascade.lists(keys["key"]) != (keys["id"] % 2 == 0)).count() == 0


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], "verdict string, key string")
    pages = spark.createDataFrame(list(enumerate(urls())), PAGES)
    assert {r["verdict"] for r in uc.judge_urls(pages, none).collect()} == {"allow"}
    assert uc.judge_urls(pages.limit(0), spark.createDataFrame(uc.RULES, "verdict string, key string")).count() == 0


def test_hosts_of_many_labels(spark):
    # A made-up host; only its last labels can belong to a rule.
    pages = spark.createDataFrame([(1, "http://" + "a." * 8000 + "example.com/en/x"), (2, "http://" + "a." * 8000 + "org/en/")], "page_id long, url string")
    rules = spark.createDataFrame(uc.RULES, "verdict string, key string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in uc.judge_urls(pages, rules).collect()}
    assert got == {1: ("example.com/en/", "block"), 2: (None, "allow")}
