"""The choice of inventory, and what jobs report. All rows are made up for the tests."""

import glob

import pytest
from pyspark.sql import functions as F

from vulnscope.operators.presence import approx_endpoints_over_time
from vulnscope.plans import correlation, reports


def keys(df):
    return {tuple(r) for r in df.select("Computer_Name", "Application_Title", "_Application_Version", "cve_id").collect()}


def test_matches_of_each_source_and_of_all(spark, tiny):
    found = {source: keys(correlation.matches(spark, tiny, "segment", source=source)) for source in ("jamf", "intune", "all")}
    assert found["jamf"] and found["intune"] and found["all"] == found["jamf"] | found["intune"]
    both = correlation.correlate_unified_segment(spark, tiny)
    assert found["intune"] == keys(both.where("source = 'intune'"))
    assert reports.health_summary(spark, tiny, "segment", source="all").first()["match_count"] == len(found["all"])
    with pytest.raises(ValueError):
        correlation.matches(spark, tiny, source="other")


def test_a_device_without_a_name_counts(spark):
    runs_of = spark.sql("SELECT timestamp'2026-03-01 06:00:00' AS scheduled_at, 1L AS run_id, 1 AS ordinal")
    presence = runs_of.select(F.lit("").alias("Computer_Name"), F.array(F.struct("scheduled_at", "run_id", "ordinal")).alias("runs"))
    assert approx_endpoints_over_time(presence, runs_of).first()["endpoints_estimate"] == 1.0
