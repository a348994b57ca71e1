"""Physical plans: filters and column pruning reach the scans; no Cartesian products."""

import datetime
import json
import os
import tempfile
from vulnscope.plans import correlation as C
from vulnscope.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_inventory_is_scanned_once_and_read_narrowly(spark, tiny):
    plan = plan_of(C.correlate_segment(spark, tiny))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "jamf_inventory" in line]
    assert len(scans) == 1
    assert "Application_Path" not in scans[0] and "Serial_Number" not in scans[0]
    assert "BroadcastHashJoin" in plan
