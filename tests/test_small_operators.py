"""Small operators: version normalisation columns, report order, CVE details JSON reader."""

import datetime
import os
import tempfile

from vulnscope.operators.modes import normalize_versions
from vulnscope.operators.patching import device_patch_progress
from vulnscope.plans.correlation import matches
from vulnscope.plans.reports import exposures_by_cve
from vulnscope.schemas import CATALOG
from vulnscope.sources.exports import read_cve_details_json
from vulnscope.sources.tables import read_table

from .helpers import rows


def test_normalize_versions_adds_keys_and_status(spark):
    df = spark.createDataFrame([("7.10",), ("v2.0",), ("1.0.1f",), ("unknown",), (None,)], "v string")
    got = [tuple(r) for r in normalize_versions(df, "v", "v_").collect()]
    assert got == [
        ("7.10", 7.1, [7, 10], "ok"),
        ("v2.0", None, [2], "ok"),
        ("1.0.1f", None, [1, 0, 1], "suffix_ignored"),
        ("unknown", None, None, "unparsed"),
        (None, None, None, "unparsed"),
    ]


def test_cve_details_json_round_trip(spark, tiny):
    details = read_table(spark, tiny, "cve_details")
    target = os.path.join(tempfile.mkdtemp(prefix="details-"), "json")
    details.write.json(target)
    assert rows(read_cve_details_json(spark, target).collect()) == rows(details.collect())


def test_patch_progress_of_one_device(spark):
    """A made-up device with four weekly snapshots and one range: 1.0 up to 2.0."""
    week = [datetime.datetime(2026, 1, d) for d in (1, 8, 15, 22)]
    catalog = spark.createDataFrame([("CVE-1", "d", 5.0, [("Tool", [("1.0", "2.0")])], None)], CATALOG)
    titles = {"mended": ["1.5", "1.6", "2.0", "2.1"], "still": ["1.1"] * 4, "gone": ["1.1", None, None, None],
              "odd": ["1.1", "1.1", "1.1", "beta"]}
    mapping = spark.createDataFrame([(t, "tool") for t in titles], "jamf_app_title string, kev_product string")
    seen = [("mac", t, v, "S1", at) for t, versions in titles.items() for v, at in zip(versions, week) if v]
    inventory = spark.createDataFrame(seen + [("mac", "still", "1.1", None, week[0])],
                                      "Computer_Name string, Application_Title string, _Application_Version string, "
                                      "Serial_Number string, Report_Date timestamp")
    got = {r.title_key: (r.first_seen, r.last_seen, r.status, r.patched_at)
           for r in device_patch_progress(inventory, mapping, catalog).collect()}
    assert got == {"mended": (week[0], week[1], "patched", week[2]), "still": (week[0], week[3], "open", None),
                   "gone": (week[0], week[0], "absent", None), "odd": (week[0], week[2], "unknown", None)}
