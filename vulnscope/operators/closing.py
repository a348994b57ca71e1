"""Find alerts that no longer hold: matches on outdated ranges, and tickets whose exposure is gone."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.keys import title_key
from ..functions.versions import segment_key
from ..schemas import CATALOG, MATCH_KEY
from .alerts import has_ticket
from .correlate import correlate, correlation_candidates
from .enrich import fetch_rows, with_row_products


def outdated_matches(inventory: DataFrame, mapping: DataFrame, catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Match keys (segment mode) that the latest fetch alone would not give, with the ``reason``:
    'unlisted' if it has no entry for the CVE, else 'revised'.

    The catalogue only grows, so ranges that the feed has changed stay active. Products are compared
    without outer spaces here, so that a slip in the feed's spelling outdates nothing.
    """
    matches = correlate(inventory, mapping, catalog, "segment").select(*MATCH_KEY)
    latest = fetch_rows(feed)
    products = F.transform(with_row_products("affected_products", "product"), lambda p: F.when(p.isNotNull(), F.struct(
        F.trim(p["product"]).alias("product"), p["versions"].alias("versions"))))
    ranges = latest.select("cve_id", F.lit(None).cast("string").alias("description"), F.lit(None).cast("double").alias("cvss_score"),
                           products.alias("affected_products"), F.trim("product").alias("product")).select(*CATALOG.fieldNames())
    # Devices don't matter for the versions that a range affects.
    installs = inventory.groupBy("Application_Title", "_Application_Version").agg(F.min("Computer_Name").alias("Computer_Name"))
    still = (correlation_candidates(installs, mapping.withColumn("kev_product", F.trim("kev_product")), ranges, "segment")
             .select("Application_Title", "_Application_Version", "cve_id").distinct())
    listed = latest.select("cve_id", F.lit("revised").alias("reason")).distinct()
    return (matches.join(still, ["Application_Title", "_Application_Version", "cve_id"], "left_anti").join(listed, "cve_id", "left")
            .select(*MATCH_KEY, F.coalesce("reason", F.lit("unlisted")).alias("reason")))


def current_rows(inventory: DataFrame) -> DataFrame:
    """Rows of each device's newest report. Those without a serial number or time can't be outdated."""
    device = F.nullif(F.col("Serial_Number"), F.lit(""))
    newest = inventory.where(device.isNotNull()).groupBy("Serial_Number").agg(F.max("Report_Date").alias("newest"))
    return inventory.join(newest, "Serial_Number", "left").where(
        F.col("newest").isNull() | F.col("Report_Date").isNull() | (F.col("Report_Date") == F.col("newest"))).drop("newest")


def tickets_to_close(receipts: DataFrame, inventory: DataFrame, mapping: DataFrame, catalog: DataFrame) -> DataFrame:
    """What to do with each delivered ticket, by the current rows of its devices: ``keep`` while one of
    its alerts is still exposed, ``check`` if that can't be told of one, else ``close``.

    It can't be told if no report has come since the alert was sent, or if a version of the
    application can't be read. Also returns the ticket's ``alerts`` and how many are still open.
    """
    current = current_rows(inventory)
    exposed = (correlation_candidates(current, mapping, catalog, "segment").select("Computer_Name", "title_key", "cve_id").distinct()
               .withColumn("open", F.lit(True)))
    reported = current.groupBy("Computer_Name").agg(F.max("Report_Date").alias("reported"))
    unread = (current.where(segment_key("_Application_Version").isNull())
              .select("Computer_Name", title_key("Application_Title").alias("title_key"), F.lit(True).alias("unread")).distinct())
    sent = receipts.where(has_ticket()).select("issue_key", "Computer_Name", title_key("Application_Title").alias("title_key"), "cve_id", "sent_at")
    judged = (sent.join(exposed, ["Computer_Name", "title_key", "cve_id"], "left").join(reported, "Computer_Name", "left")
              .join(unread, ["Computer_Name", "title_key"], "left"))
    is_open = F.coalesce("open", F.lit(False))
    unsure = ~F.coalesce(F.col("reported") > F.col("sent_at"), F.lit(False)) | F.coalesce("unread", F.lit(False))
    alert = F.struct("Computer_Name", "title_key", "cve_id")
    return judged.groupBy("issue_key").agg(
        F.when(F.max(is_open), "keep").when(F.max(unsure), "check").otherwise("close").alias("action"),
        F.count_distinct(alert).alias("alerts"), F.count_distinct(F.when(is_open, alert)).alias("open_alerts"))


def closing_requests(tickets: DataFrame, run_id: str) -> DataFrame:
    """Outbox rows that ask to close tickets, one for each ticket to close."""
    return tickets.where("action = 'close'").select(
        F.sha2(F.concat(F.lit("close:"), "issue_key"), 256).alias("alert_id"), F.lit("closing").alias("channel"),
        F.to_json(F.struct("issue_key", F.lit("close").alias("action"), "alerts")).alias("payload"), F.lit(run_id).alias("run_id"),
        *[F.lit(None).cast("string").alias(c) for c in MATCH_KEY])
