"""Large results are written and matched where their rows are, not gathered or dealt out again."""

import os

import pytest
from pyspark.sql import DataFrame, functions as F

from vulnscope.operators.batching import batched_payloads, packed_payloads, packed_tickets, ticket_batches
from vulnscope.operators.correlate import correlate, correlation_targets
from vulnscope.operators.machines import current_fleet_exposures
from vulnscope.operators.patching import device_patch_progress
from vulnscope.sources.sinks import export_csv
from vulnscope.streaming.feed_exposures import new_exposures
from vulnscope.streaming.incremental import start_incremental_correlation

JAMF = "Computer_Name string, Application_Title string, _Application_Version string, Serial_Number string, Report_Date timestamp"
INTUNE = "device_name string, app_name string, app_version string, device_id string, last_sync timestamp"
CATALOG = ("cve_id string, description string, cvss_score double, product string, "
           "affected_products array<struct<product: string, versions: array<struct<version: string, less_than: string>>>>")


@pytest.fixture
def inputs(spark):
    inventory = spark.sql("SELECT 'mac' Computer_Name, 'Pad.app' Application_Title, v _Application_Version, 's1' Serial_Number, t Report_Date "
                          "FROM VALUES ('1.0', TIMESTAMP '2026-01-01'), ('1.0', TIMESTAMP '2026-01-08'), ('3.0', TIMESTAMP '2026-01-15') AS r(v, t)")
    mapping = spark.createDataFrame([("Pad", "pad")], "jamf_app_title string, kev_product string")
    catalog = spark.createDataFrame([(f"CVE-{i}", "", 5.0, "pad", [("pad", [("0", "2.0")])]) for i in range(3)], CATALOG)
    return inventory, mapping, catalog


def shuffled_after_matching(df: DataFrame) -> bool:
    """Whether the plan has an exchange above the join with the ranges, other than of broadcast tables."""
    above = df._jdf.queryExecution().executedPlan().toString().split("coalesce(", 1)[0]
    return "Exchange hashpartitioning" in above


def test_matches_are_not_shuffled(spark, inputs):
    inventory, mapping, catalog = inputs
    found = correlate(inventory, mapping, catalog, "segment")
    assert not shuffled_after_matching(found)
    assert sorted((r._Application_Version, r.cve_id) for r in found.collect()) == [("1.0", f"CVE-{i}") for i in range(3)]


def test_exposures_of_machines_are_not_shuffled(spark, inputs):
    inventory, mapping, catalog = inputs
    register = spark.createDataFrame([], "serial_number string, device_id string, asset_tag string")
    args = (spark.createDataFrame([], INTUNE), register, mapping, catalog)
    found = current_fleet_exposures(inventory.where("Report_Date < '2026-01-10'"), *args)
    assert not shuffled_after_matching(found)
    assert sorted(tuple(r) for r in found.collect()) == [("jamf:s1", f"CVE-{i}", ["pad"], 5.0) for i in range(3)]
    assert current_fleet_exposures(inventory, *args).isEmpty()


def test_exposures_of_devices_are_not_shuffled(spark, inputs):
    found = device_patch_progress(*inputs)
    assert not shuffled_after_matching(found)
    told = {(r.first_seen.day, r.last_seen.day, r.status, r.patched_at.day) for r in found.collect()}
    assert told == {(1, 8, "patched", 15)}


def test_new_exposures_of_a_feed_are_not_shuffled(spark, inputs):
    inventory, mapping, catalog = inputs
    ranges = correlation_targets(mapping, catalog.withColumn("fetch_id", F.lit(7)), "segment", ("fetch_id",))
    ranges = ranges.withColumn("batch_id", F.lit(1)).union(ranges.where("cve_id = 'CVE-0'").withColumn("batch_id", F.lit(0)))
    pad = inventory.select("Computer_Name", "Application_Title", "_Application_Version").distinct().withColumn("batch_id", F.lit(0))
    late = pad.withColumns({"Computer_Name": F.lit("late"), "batch_id": F.lit(1)})  # no earlier batch met it
    found = new_exposures(pad.union(late), ranges, 1, "segment")
    assert not shuffled_after_matching(found)
    assert sorted((r.Computer_Name, r.cve_id, r.first_fetch_id) for r in found.collect()) == [
        ("late", "CVE-0", 7), ("late", "CVE-1", 7), ("late", "CVE-2", 7), ("mac", "CVE-1", 7), ("mac", "CVE-2", 7)]


def test_matches_packed_into_tickets_are_not_gathered_again(spark):
    matches = spark.range(500).selectExpr("concat('m', id) Computer_Name", "'Pad' Application_Title", "'1' _Application_Version", "'C' cve_id")
    packed = packed_tickets(matches, 100)
    plan = packed_payloads(packed, "P")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Exchange ") == 1
    assert packed_payloads(packed, "P").collect() == batched_payloads(ticket_batches(matches, 100), "P").orderBy("ticket_no").collect()


def test_a_stream_remembers_installs_and_not_their_matches(spark, inputs, tmp_path):
    inventory, mapping, catalog = inputs
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    inventory.write.parquet(landing)
    query = start_incremental_correlation(spark, landing, inventory.schema, mapping, catalog, "segment", out, checkpoint, files_per_batch=100)
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 2
    assert spark.read.parquet(out).count() == 3


def test_one_csv_file_is_written_by_many_tasks(spark, tmp_path, monkeypatch):
    numbers = spark.range(0, 1000, 1, 7).selectExpr("id", "concat('é, ', id) AS text")
    monkeypatch.setattr(DataFrame, "repartition", lambda *_: pytest.fail("the lines were gathered"))
    for _ in range(2):  # a second export takes the place of the first
        assert export_csv(numbers, str(tmp_path / "out"))
    assert [f for f in os.listdir(tmp_path / "out") if f[0] not in "._"] == ["matches.csv"]
    lines = (tmp_path / "out" / "matches.csv").read_text(encoding="utf-8").splitlines()
    assert lines[0] == "id,text" and sorted(lines[1:]) == sorted(f'{i},"é, {i}"' for i in range(1000))
