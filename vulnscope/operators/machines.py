"""Tell which reported devices are one machine, when it reported, and what it is exposed to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.keys import title_key
from ..schemas import INVENTORY_COLUMNS
from .correlate import best_matches
from .links import connected_components

MICROS_PER_DAY = 86_400_000_000


def _given(column: str) -> Column:
    """The text, or NULL if it is empty: neither identifies anything."""
    return F.nullif(F.col(column), F.lit(""))


def _node(kind: str, column: str) -> Column:
    return F.concat(F.lit(f"{kind}:"), _given(column))


def reported_rows(jamf: DataFrame, intune: DataFrame) -> DataFrame:
    """All inventory rows in one shape, with ``source``, ``source_id`` and ``reported_at``. Rows of the
    first source without a serial number stand for their device name, as source 'jamf-name'."""
    named = _given("Serial_Number").isNull()
    ours = jamf.select(*INVENTORY_COLUMNS, F.when(named, "jamf-name").otherwise("jamf").alias("source"),
                       F.when(named, F.col("Computer_Name")).otherwise(F.col("Serial_Number")).alias("source_id"), F.col("Report_Date").alias("reported_at"))
    theirs = intune.select(F.col("device_name").alias("Computer_Name"), F.col("app_name").alias("Application_Title"), F.col("app_version").alias("_Application_Version"),
                           F.lit("intune").alias("source"), F.col("device_id").alias("source_id"), F.col("last_sync").alias("reported_at"))
    return ours.unionByName(theirs)


def device_identity(jamf: DataFrame, intune: DataFrame, register: DataFrame) -> DataFrame:
    """Each reported device (``source``, ``source_id``) and its ``machine``: the first of the
    machine's reported devices, as 'source:source_id'.

    Identifiers that the register names in one entry belong to one machine, also through chains of
    entries. Device names link nothing, as many devices share a default name.
    """
    # The kinds of serial numbers and device ids are the sources that report them.
    names = F.array_compact(F.array(_node("jamf", "serial_number"), _node("intune", "device_id"), _node("tag", "asset_tag")))
    entries = register.select(names.alias("names")).where(F.size("names") > 1).distinct()
    edges = entries.select(F.get("names", 0).alias("a"), F.explode(F.slice("names", 2, 2)).alias("b"))
    groups = connected_components(edges)
    devices = (reported_rows(jamf, intune).select("source", "source_id").distinct()
               .withColumn("node", F.concat_ws(":", "source", "source_id")).join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    machines = devices.groupBy("component").agg(F.min("node").alias("machine"))
    return devices.join(machines, "component").select("source", "source_id", "machine")


def reporting_gaps(jamf: DataFrame, intune: DataFrame, max_days: float = 7) -> DataFrame:
    """Periods of more than ``max_days`` days in which a device sent no inventory: from the report
    before (``gap_start``) to the one after (``gap_end``), which is NULL if none has come by the
    latest report of any device. Rows without a device id or time are no report."""
    reports = (reported_rows(jamf, intune).where("source <> 'jamf-name' AND source_id <> '' AND reported_at IS NOT NULL")
               .select("source", "source_id", F.col("reported_at").alias("gap_start")).distinct())
    end = reports.agg(F.max("gap_start")).scalar()
    following = F.lead("gap_start").over(Window.partitionBy("source", "source_id").orderBy("gap_start"))
    each = reports.withColumn("gap_end", following).withColumn("end", end)
    length = F.unix_micros(F.coalesce("gap_end", "end")) - F.unix_micros("gap_start")
    return each.where(length > max_days * MICROS_PER_DAY).drop("end")


def current_fleet_exposures(jamf: DataFrame, intune: DataFrame, register: DataFrame, mapping: DataFrame,
                            catalog: DataFrame) -> DataFrame:
    """The CVEs that each machine is exposed to by the newest report of each of its devices, in
    segment mode: ``machine``, ``cve_id``, ``title_keys`` and ``max_cvss``.

    Rows without a time, or without a serial number, can't be outdated and always count.
    """
    rows = reported_rows(jamf, intune)
    dated = rows.where("source <> 'jamf-name' AND reported_at IS NOT NULL")
    newest = dated.groupBy("source", "source_id").agg(F.max("reported_at").alias("newest"))
    devices = device_identity(jamf, intune, register).join(newest, ["source", "source_id"], "left")
    current = rows.join(devices, ["source", "source_id"]).where("source = 'jamf-name' OR reported_at IS NULL OR reported_at = newest")
    # Machines take the place of device names. Each machine's applications are brought together before
    # they are matched, so its exposures, which are many more, are not shuffled.
    installed = current.select(F.col("machine").alias("Computer_Name"), "Application_Title", "_Application_Version").distinct()
    return (best_matches(installed.repartition("Computer_Name"), mapping, catalog, "segment")
            .groupBy(F.col("Computer_Name").alias("machine"), "cve_id")
            .agg(F.array_sort(F.collect_set(title_key("Application_Title"))).alias("title_keys"), F.max("cvss_score").alias("max_cvss")))
