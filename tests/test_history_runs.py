"""Match history, dashboards and the scheduled jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vulnscope.operators import alerts
from vulnscope.plans.correlation import matches
from vulnscope.sources.sinks import export_csv

from .helpers import rows


@pytest.fixture(scope="module")
def short_schedule(spark, tiny):
    """The sf0.001 tables with the schedule cut to its first eight runs, so a full replay
    with every write stays quick; the test builds this folder itself."""
    folder = tempfile.mkdtemp(prefix="short-schedule-")
    for name in os.listdir(tiny):
        if name != "run_schedule.parquet":
            os.symlink(os.path.join(tiny, name), os.path.join(folder, name))
    schedule = spark.read.parquet(os.path.join(tiny, "run_schedule.parquet"))
    first = schedule.orderBy("scheduled_at").limit(8)
    first.write.parquet(os.path.join(folder, "run_schedule.parquet"))
    return folder


def test_csv_export_round_trip(spark, odd):
    found = matches(spark, odd, "segment")
    target = os.path.join(tempfile.mkdtemp(prefix="csv-"), "matches")
    assert export_csv(found, target)
    files = [f for f in os.listdir(target) if not f.startswith((".", "_"))]
    assert files == ["matches.csv"]
    schema = ", ".join(f"{c} string" for c in found.columns)
    back = spark.read.schema(schema).csv(target, header=True, escape='"', multiLine=True,
                                         nullValue="\u0000", ignoreLeadingWhiteSpace=False,
                                         ignoreTrailingWhiteSpace=False)
    as_text = found.select(*[F.col(c).cast("string") for c in found.columns])
    assert rows(back.collect()) == rows(as_text.collect())


def test_csv_export_skips_empty(spark, tiny):
    target = os.path.join(tempfile.mkdtemp(prefix="csv-"), "none")
    assert not export_csv(matches(spark, tiny).limit(0), target)
    assert not os.path.exists(target)


def without_inventory(spark, tables, folder):
    """The same tables, with an inventory that has no rows."""
    for name in ("app_mapping", "kevs", "run_schedule"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{tables}/jamf_inventory.parquet").limit(0).write.parquet(f"{folder}/jamf_inventory.parquet")
    return str(folder)


def test_a_run_knows_which_alerts_had_a_ticket(spark):
    installs = spark.createDataFrame(
        [("pc1", "Editor", "1.0"), ("pc1", "Editor", None), ("pc2", "Editor", "1.0")],
        "Computer_Name string, Application_Title string, _Application_Version string")
    sent = spark.createDataFrame(
        [("pc1", "Editor", "1.0", "CVE-1", "T-1", "2025-01-01"), ("pc1", "Editor", None, "CVE-2", "T-2", "2025-01-01"),
         ("pc2", "Editor", "1.0", "CVE-1", "", "2025-01-01"), ("pc2", "Editor", "1.0", "CVE-2", "T-3", "2025-03-01")],
        "Computer_Name string, Application_Title string, _Application_Version string, cve_id string, issue_key string, sent_at string")
    for most in ("1000", "0"):  # broadcast or not
        spark.conf.set("vulnscope.broadcast.maxRows", most)
        try:
            told = alerts.with_ticketed_cves(installs, sent.withColumn("sent_at", F.to_timestamp("sent_at")), "2025-02-01").collect()
        finally:
            spark.conf.unset("vulnscope.broadcast.maxRows")
        assert {(r[0], r[2]): r.ticketed_cves for r in told} == {("pc1", "1.0"): ["CVE-1"], ("pc1", None): ["CVE-2"], ("pc2", "1.0"): None}
