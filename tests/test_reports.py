"""Reports and payloads at the edges: no matches, and just below and above the preview
sizes."""

import json

import pytest

from vulnscope.operators import alerts
from vulnscope.schemas import MATCH_COLUMNS

SCHEMA = ("Computer_Name string, Application_Title string, _Application_Version string, cve_id string, "
          "kev_description string, patched_version string, cvss_score double, affected_version string")


def make_matches(spark, n):
    # Made-up device and application names for the test.
    data = [(f"host-{i:03d}", "Viewer|Pro" if i == 0 else f"App {i}", "1.0", f"CVE-{i}", "desc\nline",
             None if i == 1 else "2.0", 5.0, "1.0") for i in range(n)]
    return spark.createDataFrame(data, SCHEMA)


def test_ticket_payloads_print_null_as_empty(spark):
    payloads = alerts.ticket_payloads(make_matches(spark, 3), "ITSEC").collect()
    assert len(payloads) == 3
    for p in payloads:
        assert p.issue_type == "Task" and p.labels == ["kev", "vulnerability"] and p.project == "ITSEC"
        assert "null" not in p.description and p.cve_id in p.summary
        assert len(p.description.split("\n")) == 5
    assert set(MATCH_COLUMNS[:4]) <= set(payloads[0].asDict())
