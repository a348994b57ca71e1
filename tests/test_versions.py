"""Version keys and the range test of both modes, on hand-written cases."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from vulnscope.functions.versions import in_range, numeric_version, parse_status, segment_key

# (installed, affected, patched, numeric match, segment match)
CASES = [
    ("12.0", "12.0", "14.0", True, True),        # lower bound inclusive
    ("14.0", "12.0", "14.0", False, False),      # upper bound strict
    ("3.0.0", "3.0.0", "3.1.0", False, True),    # three parts
    ("7.9", "7.0", "7.10", False, True),         # decimal order misses it
    ("7.10", "7.0", "7.9", True, False),         # decimal order raises a false alarm
    ("1.0", "2.0", "2.5", True, False),          # below the range
    ("2.5", "2.0", "2.5.0", False, False),       # trailing zero
    ("v2.1", "2.0", "2.5", False, True),         # prefix
    ("  2.1  ", "2.0", "2.5", True, True),       # padding
    ("2.0", "2.0", None, False, True),           # exact version only
    ("2.1", None, "2.5", True, True),            # open lower end
    ("unknown", "2.0", "2.5", False, False),     # must not throw
    (None, "2.0", "2.5", False, False),          # NULL
    ("1.1f", "1.0", "2.0", False, True),         # letter suffix
    ("1.0.1f", "1.0", "1.0.1g", False, False),   # suffix ignored: a known miss
    ("2.1", "2.0", "NaN", False, False),         # not a number
    ("1_0", "1.0", "20", False, True),           # underscores are not digits
]


@pytest.mark.parametrize("mode,column", [("numeric", 3), ("segment", 4)])
def test_range_cases(spark, mode, column):
    df = spark.createDataFrame([c[:3] for c in CASES],
                               "installed string, affected string, patched string")
    key = numeric_version if mode == "numeric" else segment_key
    result = df.select(F.coalesce(in_range(key("installed"), key("affected"), key("patched"),
                                           F.col("patched"), mode), F.lit(False)).alias("m"))
    got = [r.m for r in result.collect()]
    assert got == [c[column] for c in CASES]


def test_segment_keys(spark):
    texts = ["2.5", "2.5.0", "v2.10", " 2.1 ", "1.0.1f", "unknown", "", "1.99999999999999999999",
             "0.0", "10.00.1", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [tuple(r) for r in df.select(segment_key("v"), parse_status("v")).collect()]
    assert got == [
        ([2, 5], "ok"), ([2, 5], "ok"), ([2, 10], "ok"), ([2, 1], "ok"),
        ([1, 0, 1], "suffix_ignored"), (None, "unparsed"), (None, "unparsed"),
        (None, "unparsed"), ([0], "ok"), ([10, 0, 1], "ok"), (None, "unparsed"),
    ]


def test_numeric_values(spark):
    texts = ["7.10", " 3 ", "1e3", ".5", "+2.", "inf", "NaN", "1.1f", "0x1p3", "1_0", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(numeric_version("v")).collect()]
    assert got == [7.1, 3.0, 1000.0, 0.5, 2.0, None, None, None, None, None, None]


def test_vendor_order(spark):
    from vulnscope.functions.versions import vendor_key
    ordered = ["10.0-dev", "10.0-alpha", "10.0-beta", "10.0-beta2", "10.0-rc1", "10.0", "10.0.1", "10.0.1a",
               "10.0.1f (5)", "10.0.1g", "10.0.1g (12)", "10.0.2-rc1", "10.0.2-rc2", "10.0.2", "10.1"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ordered)], "i int, v string")
    got = [r.i for r in df.orderBy(vendor_key("v"), "i").collect()]
    assert got == list(range(len(ordered)))
    same = spark.createDataFrame([("10.0",), ("10.0.0",), ("v10.0",), (" 10 ",)], "v string")
    assert len({tuple(r[0]) for r in same.select(vendor_key("v")).collect()}) == 1
    unread = spark.createDataFrame([("unknown",), ("",), (None,)], "v string")
    assert [r[0] for r in unread.select(vendor_key("v")).collect()] == [None] * 3
    # A tag in capitals counts as usual; a suffix of unknown form is ignored, not the whole version.
    for text, equal in (("10.0-RC1", "10.0-rc1"), ("10.0-weird", "10.0"), ("10.0-beta99999999999999999999", None)):
        keys = spark.createDataFrame([(text, equal or "10.0")], "a string, b string").select(vendor_key("a"), vendor_key("b")).first()
        assert keys[0] == keys[1] if equal else keys[0] < keys[1]


def test_vendor_mode_equals_segment_on_plain_versions(spark):
    from vulnscope.operators.correlate import correlate
    from tests.helpers import rows
    # Made-up inventory and catalogue with plain dotted versions only.
    inv = spark.createDataFrame(
        [(f"host-{i}", "Viewer.app", v) for i, v in enumerate(["1.0", "1.5", "2.0", "2.0.0", "v1.2", "3", "0.9"])],
        "Computer_Name string, Application_Title string, _Application_Version string")
    mapping = spark.createDataFrame([("Viewer", "viewer")], "jamf_app_title string, kev_product string")
    kevs = spark.createDataFrame(
        [("CVE-1", "d", 5.0, [("Viewer", [("1.0", "2.0"), ("2.0", None), (None, "1.1")])], None)],
        "cve_id string, description string, cvss_score double, "
        "affected_products array<struct<product:string,versions:array<struct<version:string,less_than:string>>>>, "
        "product string")
    assert rows(correlate(inv, mapping, kevs, "vendor").collect()) == rows(
        correlate(inv, mapping, kevs, "segment").collect())


def test_vendor_mode_catches_lettered_releases(spark):
    from vulnscope.operators.correlate import correlate
    # Made-up inventory and catalogue rows for the test.
    inv = spark.createDataFrame(
        [("host-1", "Crypto Lib", "1.0.1f"), ("host-2", "Crypto Lib", "1.0.1g"), ("host-3", "Crypto Lib", "1.0.1"),
         ("host-4", "Crypto Lib", "1.0.2-beta"), ("host-5", "Crypto Lib", "1.0.2")],
        "Computer_Name string, Application_Title string, _Application_Version string")
    mapping = spark.createDataFrame([("Crypto Lib", "cryptolib")], "jamf_app_title string, kev_product string")
    kevs = spark.createDataFrame(
        [("CVE-1", "d", 7.5, [("CryptoLib", [("1.0.1", "1.0.1g"), ("1.0.2-alpha", "1.0.2")])], None)],
        "cve_id string, description string, cvss_score double, "
        "affected_products array<struct<product:string,versions:array<struct<version:string,less_than:string>>>>, "
        "product string")
    vendor = sorted(r.Computer_Name for r in correlate(inv, mapping, kevs, "vendor").collect())
    segment = sorted(r.Computer_Name for r in correlate(inv, mapping, kevs, "segment").collect())
    assert vendor == ["host-1", "host-3", "host-4"]
    # A beta is after an alpha: the range starting at 1.0.2-beta leaves 1.0.2-alpha out.
    later = kevs.selectExpr("cve_id", "description", "cvss_score",
                            "array(named_struct('product', 'CryptoLib', 'versions', array(named_struct("
                            "'version', '1.0.2-beta', 'less_than', '1.0.2')))) AS affected_products", "product")
    alpha = inv.selectExpr("'host-6' AS Computer_Name", "Application_Title", "'1.0.2-alpha' AS _Application_Version")
    assert correlate(alpha.limit(1), mapping, later, "vendor").count() == 0
    assert "host-1" not in segment


def test_vendors_order_markers_their_own_way(spark):
    from vulnscope.operators.correlate import best_matches
    # Made-up products: for one vendor 'b' is a beta, for the other a patch letter.
    inv = spark.createDataFrame(
        [(f"{title}-{v}", title, v) for title in ("Early", "Late", "Plain") for v in ("2.0a", "2.0b", "2.0b2", "2.0", "2.0-RC1")],
        "Computer_Name string, Application_Title string, _Application_Version string")
    mapping = spark.createDataFrame([("early", "Early"), ("late", "LATE "), ("plain", "Plain")], "jamf_app_title string, kev_product string")
    kevs = spark.createDataFrame(
        [("CVE-1", "d", 5.0, [(p, [("2.0b", "2.0c")])], None) for p in ("EARLY", "Late ", "Plain")],
        "cve_id string, description string, cvss_score double, "
        "affected_products array<struct<product:string,versions:array<struct<version:string,less_than:string>>>>, "
        "product string")
    markers = spark.createDataFrame(
        [("early", "A", -3), ("Early", "b", -2), ("Early", "b", -2), ("late", "b", 2), ("late", None, 1), (None, "b", 7)],
        "product string, marker string, rank bigint")
    found = best_matches(inv, mapping, kevs, "vendor", markers=markers).collect()
    assert sorted(r.Computer_Name for r in found) == [
        "Early-2.0", "Early-2.0-RC1", "Early-2.0b", "Early-2.0b2", "Late-2.0b", "Late-2.0b2", "Plain-2.0b", "Plain-2.0b2"]
    with pytest.raises(ValueError):
        best_matches(inv, mapping, kevs, "segment", markers=markers)


def _plain_key(text, ranks):
    """A version's place in its vendor's order, worked out without Spark."""
    found = re.match(r"[vV]?(\d+(?:\.\d+)*)(.*)", (text or "").strip(" "), re.S)
    if not found:
        return None
    segments = [int(s) for s in found[1].split(".")]
    while len(segments) > 1 and not segments[-1]:
        segments.pop()
    if max(segments) >= 2 ** 63:
        return None
    suffix = re.fullmatch(r"(?:-?([a-zA-Z]+)(\d*))?(?:\s*\((\d+)\))?", found[2])
    marker, number, build = suffix.groups() if suffix else (None, None, None)
    common = {"alpha": -3, "beta": -2, "rc": -1} | {c: i for i, c in enumerate("abcdefghijklmnopqrstuvwxyz", 1)}
    rank = ranks.get((marker or "").lower(), common.get((marker or "").lower()))
    return segments, 0 if rank is None else rank, int(number or 0) if rank is not None else 0, int(build or 0)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_vendor_matches_equal_a_plain_search(spark, folder, request):
    from vulnscope.plans.correlation import correlate_vendor_versions
    tables = request.getfixturevalue(folder)
    con = duckdb.connect()
    read = lambda sql: con.execute(re.sub(r"@(\w+)", rf"'{tables}/\1.parquet'", sql)).fetchall()
    ranks = {}
    for product, marker, rank in read("SELECT trim(lower(product)), lower(marker), rank FROM @version_markers"):
        ranks.setdefault(product, {})[marker] = rank
    ranges = {}
    for cve, top, affected in read("SELECT cve_id, product, affected_products FROM @kevs UNION ALL "
                                   "SELECT cve_id, product, affected_products FROM @vendor_kevs"):
        for part in affected or []:
            product = part and (part["product"] if part["product"] is not None else top)
            for v in (part and part["versions"]) or []:
                if v and product is not None:
                    ranges.setdefault(product.lower(), set()).add((cve, v["version"], v["less_than"]))
    title_key = lambda title: title.replace(".app", "").lower()
    products = {}
    for title, product in read("SELECT jamf_app_title, kev_product FROM @app_mapping"):
        if title is not None and product is not None:
            products.setdefault(title_key(title), set()).add(product.lower())
    expected = set()
    for source, device, title, version in read(
            "SELECT DISTINCT 'jamf', Computer_Name, Application_Title, _Application_Version FROM @jamf_inventory UNION "
            "SELECT DISTINCT 'intune', device_name, app_name, app_version FROM @intune_inventory"):
        for product in products.get(title_key(title), ()):
            own = ranks.get(product.strip(" "), {})
            key = _plain_key(version, own)
            for cve, low, high in ranges.get(product, ()) if key else ():
                low_key, high_key = _plain_key(low, own), _plain_key(high, own)
                if (high_key and key < high_key and (low_key is None or low_key <= key)) or (high is None and key == low_key):
                    expected.add((source, device, title, version, cve))
    found = [tuple(r)[:5] for r in correlate_vendor_versions(spark, tables).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected
