"""Machines, upgrades, tickets and feed history on small tables with written-out results. All rows are
made up for the tests."""

import datetime
import json
import os
import random

from pyspark.sql import functions as F

from vulnscope.operators import batching, closing, machines, patching, upgrades
from vulnscope.operators.alerts import batch_outbox_rows
from vulnscope.operators.correlate import correlate
from vulnscope.plans import fleet
from vulnscope.schemas import AFFECTED_PRODUCTS, CATALOG, T
from vulnscope.streaming.exposure_events import device_events, read_exposure_events, start_exposure_events, version_changes

JAMF = "Computer_Name string, Application_Title string, _Application_Version string, Serial_Number string, Report_Date timestamp"
INTUNE = "device_id string, device_name string, app_name string, app_version string, last_sync timestamp"
REGISTER = "asset_tag string, serial_number string, device_id string"


def day(n, hour=0):
    return datetime.datetime(2026, 3, 1, hour) + datetime.timedelta(days=n)


def kevs(spark, *ranges):
    """Catalogue rows of product 'Viewer' from (cve, affected, patched)."""
    return spark.createDataFrame([(cve, f"about {cve}", 7.0, [("Viewer", [(a, b)])], None) for cve, a, b in ranges], CATALOG)


def aliases(spark):
    return spark.createDataFrame([("viewer.app", "viewer")], "jamf_app_title string, kev_product string")


def test_an_upgrade_leads_out_of_all_ranges(spark):
    ranges = kevs(spark, ("C1", "1.0", "1.5"), ("C2", "1.4", "2.0"), ("C3", "2.0", None), ("C4", "3", "3.2"), ("C5", "bad", "worse"), ("C6", None, "0.5"))
    installed = ["1.2", "1.4.1", "2.0.0", "3.1", "3.2", None, "0.1", "2.1"]
    inventory = spark.createDataFrame([(f"M{i}", "Viewer", v, None, None) for i, v in enumerate(installed * 2)], JAMF)
    got = {r[1]: (r[2], r[3]) for r in upgrades.safe_upgrade_versions(inventory, aliases(spark), ranges).collect()}
    # 2.0 ends C2 but is C3 itself, so 1.2 has to go up to 3.2; 0.5 is safe for 0.1.
    assert got == {"1.2": (1, "3.2"), "1.4.1": (2, "3.2"), "2.0.0": (1, "3.2"), "3.1": (1, "3.2"), "0.1": (1, "0.5")}


def test_no_upgrade_where_the_last_range_is_open(spark):
    inventory = spark.createDataFrame([("M", "Viewer", "1.0", None, None)], JAMF)
    assert upgrades.safe_upgrade_versions(inventory, aliases(spark), kevs(spark, ("C1", "1.0", None))).first()["safe_version"] is None


def test_installing_the_safe_version_ends_every_exposure(spark, tiny):
    tables = [spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("app_mapping", "kevs")]
    upgraded = fleet.safe_upgrade_versions(spark, tiny).where("safe_version IS NOT NULL").select(
        F.lit("M").alias("Computer_Name"), "Application_Title", F.col("safe_version").alias("_Application_Version"))
    assert upgraded.count() > 0 and correlate(upgraded, *tables, "segment").count() == 0


def test_devices_are_one_machine_through_chains_of_entries(spark):
    jamf = spark.createDataFrame([("DEFAULT", "a", "1", "S1", None), ("DEFAULT", "a", "1", "S9", None), ("DEFAULT", "a", "1", None, None), ("DEFAULT", "a", "1", "", None)], JAMF)
    intune = spark.createDataFrame([("D1", "DEFAULT", "a", "1", None), ("D2", "x", "a", "1", None)], INTUNE)
    chain = [("T0", "S1", None)] + [(f"T{k}", f"old{k}", None) for k in range(12)] + [(f"T{k + 1}", f"old{k}", None) for k in range(12)] + [("T12", None, "D1")]
    register = spark.createDataFrame([*chain, ("", "S9", None), ("", None, "D2"), (None, "", "D2")], REGISTER)
    got = {(r[0], r[1]): r[2] for r in machines.device_identity(jamf, intune, register).collect()}
    assert got == {("jamf", "S1"): "intune:D1", ("intune", "D1"): "intune:D1", ("jamf", "S9"): "jamf:S9", ("intune", "D2"): "intune:D2",
                   ("jamf-name", "DEFAULT"): "jamf-name:DEFAULT"}


def test_only_newest_reports_expose_a_machine(spark):
    jamf = spark.createDataFrame([("A", "Viewer", "1.0", "S1", day(0)), ("A", "Viewer", "9.0", "S1", day(5)), ("B", "Viewer", "1.1", "S2", day(1)), ("C", "Viewer", "1.0", "S2", None)], JAMF)
    intune = spark.createDataFrame([("D1", "A", "viewer", "1.2", day(3))], INTUNE)
    register = spark.createDataFrame([(None, "S2", "D1")], REGISTER)
    got = machines.current_fleet_exposures(jamf, intune, register, aliases(spark), kevs(spark, ("C1", "1.0", "2.0"), ("C2", "1.0", "1.1"))).collect()
    assert sorted(map(tuple, got)) == [("intune:D1", "C1", ["viewer"], 7.0), ("intune:D1", "C2", ["viewer"], 7.0)]


def test_stored_exposures_are_replaced_and_counted(spark, tiny, tmp_path):
    target = str(tmp_path / "fleet")
    first = fleet.current_fleet_exposures(spark, tiny, target).count()
    assert fleet.current_fleet_exposures(spark, tiny, target).count() == first
    row = fleet.fleet_summary(spark, tiny, target).first()
    assert row["exposures"] == first and 0 < row["exposed_machines"] <= row["reported_machines"]


def test_gaps_end_with_the_next_report(spark):
    jamf = spark.createDataFrame([("A", "a", "1", "S1", day(d)) for d in (0, 7, 7, 15)] + [("A", "a", "1", None, day(90)), ("A", "a", "1", "S1", None)], JAMF)
    intune = spark.createDataFrame([("S1", "A", "a", "1", day(22, 1))], INTUNE)
    got = sorted(map(tuple, machines.reporting_gaps(jamf, intune).collect()), key=str)
    assert got == [("jamf", "S1", day(15), None), ("jamf", "S1", day(7), day(15))]


def test_tickets_fill_up_in_order(spark):
    rows = [("M" * 4, "1"), ("M" * 5, "2"), ("N" * 30, "3"), ("O", None), ("P", "4")]
    matches = spark.createDataFrame([(m, "Viewer", v, cve) for m, v in rows for cve in ("C1", "C2")],
                                    "Computer_Name string, Application_Title string, _Application_Version string, cve_id string")
    packed = batching.ticket_batches(matches, 15)
    assert sorted((r[3], r[4], r[0][0]) for r in packed.collect()) == [(c, t, m) for c in ("C1", "C2") for t, m in [(1, "M"), (1, "M"), (2, "N"), (3, "O"), (3, "P")]]
    payloads = batching.batched_payloads(packed, "P").where("cve_id = 'C1'").orderBy("ticket_no").collect()
    assert [p["description"].split("\n") for p in payloads] == [
        ["Affected installations: 2", "MMMM: 1", "MMMMM: 2"], ["Affected installations: 1", "N" * 30 + ": 3"], ["Affected installations: 2", "O: ", "P: 4"]]
    assert batch_outbox_rows(batching.batched_payloads(packed, "P"), "r").select("alert_id").distinct().count() == 6


def test_open_exposures_count_until_they_were_last_seen(spark):
    """Ages 2 patched, 3 left, 5 patched."""
    rows = [("S1", "viewer", "C", day(0), day(1), "patched", day(2, 5)), ("S2", "viewer", "C", day(0), day(3), "open", None), ("S3", "viewer", "C", day(0), day(4), "patched", day(5)),
            ("S4", "other", "C", day(0), day(9), "absent", None)]
    progress = spark.createDataFrame(rows, "Serial_Number string, title_key string, cve_id string, first_seen timestamp, last_seen timestamp, status string, patched_at timestamp")
    got = sorted(map(tuple, patching.patch_time_curve(progress).collect()))
    assert [r[:4] for r in got] == [("viewer", 2, 3, 1), ("viewer", 5, 1, 1)] and abs(got[0][4] - 2 / 3) < 1e-12 and got[1][4] == 0


FEED = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()), T.StructField("cve_id", T.StringType()),
                     T.StructField("product", T.StringType()), T.StructField("affected_products", AFFECTED_PRODUCTS)])


def drift_of(lines):
    """The same report from Python's own JSON reader."""
    expected = {"cve_id": "string", "vendor_project": "string", "vulnerability_name": "string", "date_added": "string", "affected_products": "array",
                "affected_products[]": "object", "affected_products[].product": "string", "affected_products[].versions": "array",
                "affected_products[].versions[]": "object", "affected_products[].versions[].version": "string", "affected_products[].versions[].less_than": "string"}
    names = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array"}
    found = {}
    for file, line_id, text in lines:
        try:
            record = json.loads(text)
        except ValueError:
            continue
        todo = [(k, v) for k, v in record.items()] if isinstance(record, dict) else []
        while todo:
            path, value = todo.pop()
            if value is None:
                continue
            if expected.get(path) != names[type(value)]:
                found.setdefault((file, path, names[type(value)]), set()).add(line_id)
            elif isinstance(value, dict):
                todo += [(f"{path}.{k}", v) for k, v in value.items()]
            elif isinstance(value, list):
                todo += [(f"{path}[]", v) for v in value]
    return {k: len(v) for k, v in found.items()}


def test_events_follow_snapshots():
    assert device_events([1, 2, 3, 5], {("t", "C"): {2, 5}}) == {("t", "C", "opened", 2), ("t", "C", "closed", 3), ("t", "C", "opened", 5)}


def test_late_rows_correct_events_also_after_a_stop(spark, tmp_path):
    landing, events, checkpoint = (str(tmp_path / name) for name in ("landing", "events", "checkpoint"))
    ranges, names = kevs(spark, ("C1", "1.0", "2.0")), aliases(spark)

    def land(name, rows):
        spark.createDataFrame(rows, JAMF).coalesce(1).write.parquet(os.path.join(landing, f"part={name}"))
        schema = spark.createDataFrame([], JAMF).schema
        start_exposure_events(spark, landing, schema, names, ranges, events, checkpoint).awaitTermination()
        return sorted((r["event"], r["event_at"]) for r in read_exposure_events(spark, events).collect())

    assert land(1, [("A", "Viewer", "1.0", "S1", day(1)), ("A", "Viewer", "1.1", "S1", day(5)), ("A", "Viewer", "1.0", None, day(1))]) == [("opened", day(1))]
    # An older snapshot without the application lands late: the exposure had closed in between.
    assert land(2, [("A", "Other", "1", "S1", day(3))]) == [("closed", day(3)), ("opened", day(1)), ("opened", day(5))]
    # The rest of that snapshot shows the application after all.
    assert land(3, [("A", "Viewer", "1.3", "S1", day(3)), ("A", "Viewer", "2.0", "S1", day(8))]) == [("closed", day(8)), ("opened", day(1))]
    assert spark.read.parquet(events).where("change < 0").count() == 2


def test_streamed_events_follow_the_rule_in_any_order(spark, tmp_path):
    """Made-up devices whose snapshots land in pieces, late and twice."""
    rng, names = random.Random(3), aliases(spark)
    ranges = kevs(spark, ("C1", "1.0", "1.5"), ("C2", "1.2", "2.0"), ("C3", "3.0", None))
    exposed = {"1.0": {"C1"}, "1.2": {"C1", "C2"}, "1.7": {"C2"}, "3.0": {"C3"}, "4": set(), "?": set()}
    rows = [("M", rng.choice(["Viewer", "Viewer", "Other"]), rng.choice(list(exposed)), f"S{rng.randrange(12)}", day(rng.randrange(9))) for _ in range(150)]
    landing, events, checkpoint = (str(tmp_path / n) for n in ("landing", "events", "checkpoint"))
    for i in range(3):
        spark.createDataFrame(rows[40 * i:40 * i + 70], JAMF).coalesce(1).write.parquet(f"{landing}/part={i}")
        start_exposure_events(spark, landing, spark.createDataFrame([], JAMF).schema, names, ranges, events, checkpoint).awaitTermination()
    want = set()
    for device in {r[3] for r in rows}:
        own, held = [r for r in rows if r[3] == device], {}
        for _, title, version, _, at in own:
            for cve in exposed[version] if title == "Viewer" else ():
                held.setdefault(("viewer", cve), set()).add(at)
        want |= {(device, *e) for e in device_events(sorted({r[4] for r in own}), held)}
    assert {tuple(r) for r in read_exposure_events(spark, events).collect()} == want
    told = spark.read.parquet(events).groupBy("Serial_Number", "cve_id", "event", "event_at", "batch_id").count()
    assert told.where("count > 1").isEmpty()
    # What didn't change isn't looked up again.
    again = spark.createDataFrame([("S1", [(1, ("viewer", [1]), day(1)), (1, ("viewer", [1]), day(2))], day(2))], "Serial_Number string, "
                                  "items array<struct<at: long, app: struct<title_key: string, version: array<bigint>>, seen: timestamp>>, now timestamp")
    assert version_changes(again).isEmpty()


def test_a_revised_range_outdates_a_match(spark):
    inventory = spark.createDataFrame([(f"M{v}", "Viewer", v, None, None) for v in ("1.0", "1.5")], JAMF)
    feed = spark.createDataFrame([(1, day(1), "C3", "Viewer", [(None, [("1.0", "2.0")])]), (2, day(2), "C1", " Viewer ", [(None, [("1.4", "2.0")])]),
                                  (2, day(2), "C2", None, [("other", [("1.0", "2.0")])])], FEED)
    old = kevs(spark, ("C1", "1.0", "2.0"), ("C2", "1.5", None), ("C3", "1.5", "1.6"))
    got = sorted(tuple(r)[2:] for r in closing.outdated_matches(inventory, aliases(spark), old, feed).collect())
    assert got == [("1.0", "C1", "revised"), ("1.5", "C2", "revised"), ("1.5", "C3", "unlisted")]


def test_tickets_close_when_newer_reports_show_no_exposure(spark):
    inventory = spark.createDataFrame([
        ("A", "Viewer", "1.0", "S1", day(1)), ("A", "Viewer", "3.0", "S1", day(9)), ("B", "Viewer", "1.0", "S2", day(9)), ("C", "Viewer", "3.0", "S3", day(2)),
        ("D", "Viewer", "?", "S4", day(9))], JAMF)
    sent = [("K1", "A"), ("K1", "A"), ("K2", "A"), ("K2", "B"), ("K3", "C"), ("K4", "D"), ("K5", "gone"), ("", "A"), (None, "A")]
    receipts = spark.createDataFrame([(k, m, "viewer", "C1", day(5)) for k, m in sent],
                                     "issue_key string, Computer_Name string, Application_Title string, cve_id string, sent_at timestamp")
    told = closing.tickets_to_close(receipts, inventory, aliases(spark), kevs(spark, ("C1", "1.0", "2.0")))
    assert {r[0]: tuple(r[1:]) for r in told.collect()} == {"K1": ("close", 1, 0), "K2": ("keep", 2, 1), "K3": ("check", 1, 0), "K4": ("check", 1, 0), "K5": ("check", 1, 0)}
    assert [json.loads(r["payload"]) for r in closing.closing_requests(told, "r").collect()] == [{"issue_key": "K1", "action": "close", "alerts": 1}]
