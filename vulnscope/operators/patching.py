"""Follow exposures of devices through their inventory snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.keys import title_key
from ..functions.times import MICROS_PER_DAY
from ..functions.versions import segment_key
from .correlate import correlation_candidates


def device_patch_progress(inventory: DataFrame, mapping: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each exposure (device serial, title key, CVE) that any snapshot of the device had, with
    when it was first and last seen and what the device's latest snapshot says of it:

    - ``open``: still exposed;
    - ``absent``: the application is gone;
    - ``unknown``: it is there, but a version of it can't be read;
    - ``patched``: it is there and no longer affected, since ``patched_at``.

    Rows without a serial number or report date belong to no snapshot.
    """
    device = ["Serial_Number", "title_key"]
    rows = inventory.where("Serial_Number IS NOT NULL AND Report_Date IS NOT NULL").select(
        "Serial_Number", "Application_Title", title_key("Application_Title").alias("title_key"), "_Application_Version", "Report_Date")
    # Snapshots of each device that hold a title, with the next one and the last one that do, and the
    # device's latest. All is told before versions are matched, so exposures are never shuffled.
    by_title = Window.partitionBy(*device)
    titles = (rows.repartition("Serial_Number").groupBy(*device, "Report_Date")
              .agg(F.min("Application_Title").alias("Application_Title"), F.collect_set("_Application_Version").alias("versions"),
                   F.max(segment_key("_Application_Version").isNull()).alias("unread"))
              .withColumns({"next": F.lead("Report_Date").over(by_title.orderBy("Report_Date")),
                            "end": F.max(F.struct("Report_Date", "unread")).over(by_title), "latest": F.max("Report_Date").over(Window.partitionBy("Serial_Number"))}))
    installed = titles.select("Serial_Number", F.col("Serial_Number").alias("Computer_Name"), "Application_Title",
                              F.explode("versions").alias("_Application_Version"), "Report_Date", "next",
                              F.col("end.Report_Date").alias("end"), F.col("end.unread").alias("unread"), "latest")
    told_before = ("next", "end", "unread", "latest")
    # The next snapshot after the last exposed one is the latest of them; the rest is the same in all rows.
    told = (correlation_candidates(installed, mapping, catalog, "segment", carry=("Serial_Number", "Report_Date", *told_before))
            .groupBy(*device, "cve_id").agg(F.min("Report_Date").alias("first_seen"), F.max("Report_Date").alias("last_seen"),
                                            *[F.max(c).alias(c) for c in told_before]))
    status = (F.when(F.col("last_seen") == F.col("latest"), "open").when(F.col("end") != F.col("latest"), "absent")
              .when(F.col("unread"), "unknown").otherwise("patched"))
    return told.withColumn("status", status).select(
        *device, "cve_id", "first_seen", "last_seen", "status", F.when(F.col("status") == "patched", F.col("next")).alias("patched_at"))


def patch_time_curve(progress: DataFrame) -> DataFrame:
    """Per title and age in whole days, the share of exposures still unpatched (Kaplan-Meier), from
    the rows of ``device_patch_progress``.

    An exposure that was not seen patched leaves at the age at which it was last seen: it counts as
    at risk until then, and never as patched. Counts are added up per age first, so the windows hold
    one row per title and age. Ages at which nothing was patched give no row.
    """
    end = F.when(F.col("status") == "patched", F.col("patched_at")).otherwise(F.col("last_seen"))
    age = F.floor((F.unix_micros(end) - F.unix_micros("first_seen")) / F.lit(MICROS_PER_DAY))
    ages = progress.groupBy("title_key", age.cast("bigint").alias("age_days")).agg(
        F.count("*").alias("leaving"), F.count_if(F.col("status") == "patched").alias("patched"))
    by_title = Window.partitionBy("title_key")
    counted = ages.withColumn("at_risk", F.sum("leaving").over(by_title.orderBy(F.desc("age_days")))).where("patched > 0")
    open_still = F.product(1 - F.col("patched") / F.col("at_risk")).over(by_title.orderBy("age_days"))
    return counted.select("title_key", "age_days", "at_risk", "patched", open_still.alias("share_open"))
