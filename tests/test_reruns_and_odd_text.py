"""Reruns that find nothing, and texts that break lines, patterns or columns. All rows are made
up for the tests."""

import os

from pyspark.sql import functions as F

from vulnscope.functions.versions import numeric_version
from vulnscope.operators.alerts import reconcile_outbox, ticket_payloads
from vulnscope.schemas import JAMF_INVENTORY_TEXT
from vulnscope.session import build_session, checkpoint_root
from vulnscope.sources.exports import read_jamf_csv_export
from vulnscope.sources.feed_lines import check_line


def test_lines_that_are_no_text_or_too_deep_are_malformed():
    assert check_line('{"cve_id": "CVE-1", "product": "\\ud800"}') == ("malformed", None)
    assert check_line('{"cve_id": "CVE-1", "x": ' + "[" * 200_000 + "]" * 200_000 + "}") == ("malformed", None)


def test_a_version_with_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("2.1\n",), (" 2.1 ",)], "v string").select(numeric_version("v")).collect()
    assert [r[0] for r in rows] == [None, 2.1]


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "Application_Title,Computer_Name,_Application_Version,Serial_Number,Application_Path,Report_Date,_landed_at\nSafari,MAC-1,7.10,S1,/a,,\n")
    row = read_jamf_csv_export(spark, str(tmp_path)).first()
    assert (row["Computer_Name"], row["Application_Title"], row["_Application_Version"], row["Report_Date"]) == ("MAC-1", "Safari", "7.10", None)


def test_alerts_are_told_apart_by_run_and_fate(spark):
    key = "Computer_Name string, Application_Title string, _Application_Version string, cve_id string"
    queued = [(1, "ticket", "a", "t", None, "c"), (1, "ticket", "a", "t", None, "c"), (1, "ticket", "b", "t", "1", "c"),
              (1, "ticket", "d", "t", "1", "c"), (1, "chat", None, None, None, None), (3, "chat", None, None, None, None)]
    tried = [(1, "a", "t", None, "c", None), (1, "a", "t", None, "c", "K-1"), (1, "b", "t", "1", "c", ""), (2, "d", "t", "1", "c", "K-2")]
    rows = reconcile_outbox(spark.createDataFrame(queued, f"run_id long, channel string, {key}"),
                            spark.createDataFrame(tried, f"run_id long, {key}, issue_key string")).orderBy("run_id").collect()
    assert [tuple(r) for r in rows] == [(1, 3, 1, 1, 1, 0), (2, 0, 0, 0, 0, 1)]


def test_a_folder_is_made_where_none_is_set(spark):
    assert os.path.isdir(checkpoint_root(spark).removeprefix("file:")) and build_session() is not None
    assert spark.range(1).select(F.lit(1)).checkpoint().count() == 1


def test_a_csv_export_is_read_in_blocks_unless_values_hold_line_breaks(spark, tmp_path):
    """Made-up exports: one plain, one with Windows line ends, two with line breaks inside values."""
    header = ",".join(JAMF_INVENTORY_TEXT.fieldNames())
    texts = {"plain": ["a\"\"b", " 7.10 "] * 200, "windows": ["c"] * 3, "broken é 1": ["d\ne", "f"], "returns": ["g\rh"]}
    for name, values in texts.items():
        end = "\r\n" if name == "windows" else "\n"
        (tmp_path / f"{name}.csv").write_bytes((header + end + "".join(f'"{v}",,"",x,x,x,x{end}' for v in values)).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert read_jamf_csv_export(spark, str(tmp_path / "plain.csv")).rdd.getNumPartitions() > 3
        got = [tuple(r) for r in read_jamf_csv_export(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(v.replace('""', '"'), None, "", "x", "x", "x", "x") for values in texts.values() for v in values]
    assert sorted(got, key=repr) == sorted(want, key=repr)
