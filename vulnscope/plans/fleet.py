"""Named queries over the machines of a fleet: which devices are one machine, what each is exposed
to, how quickly it is patched, and which version would end an exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import machines, patching, reports, upgrades
from ..session import work_folder
from ..sources.tables import read_table
from .correlation import DEVICE_PATCH_PROGRESS_SQL, CORRELATE_UNIFIED_SEGMENT_SQL, correlate_unified_segment, device_patch_progress
from .sql_parts import RANGES_SQL, correlate_sql, segment_sql, title_key_sql


def _inventories(spark: SparkSession, tables: str) -> list[DataFrame]:
    return [read_table(spark, tables, name) for name in ("jamf_inventory", "intune_inventory")]


def safe_upgrade_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Per exposed title and version, the smallest listed version that nothing affects."""
    return upgrades.safe_upgrade_versions(*[read_table(spark, tables, name) for name in ("jamf_inventory", "app_mapping", "kevs")])


def device_identity(spark: SparkSession, tables: str) -> DataFrame:
    """The machine behind each device that an inventory source reports."""
    return machines.device_identity(*_inventories(spark, tables), read_table(spark, tables, "device_register"))


def reporting_gaps(spark: SparkSession, tables: str, max_days: float = 7) -> DataFrame:
    """Periods in which a device sent no inventory."""
    return machines.reporting_gaps(*_inventories(spark, tables), max_days)


def current_fleet_exposures(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """What each machine is exposed to by its newest reports, stored as a table under ``target`` (a new
    work folder by default) that a rerun replaces."""
    target = target or work_folder(spark, "fleet-exposures")
    machines.current_fleet_exposures(*_inventories(spark, tables), *[read_table(spark, tables, name) for name in (
        "device_register", "app_mapping", "kevs")]).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def fleet_summary(spark: SparkSession, tables: str, stored: str) -> DataFrame:
    """One row: reported machines, exposed machines and exposures, from a stored table of exposures."""
    reported = device_identity(spark, tables).agg(F.count_distinct("machine").alias("reported_machines"))
    exposed = spark.read.parquet(stored).agg(F.count_distinct("machine").alias("exposed_machines"), F.count("*").alias("exposures"))
    return reported.join(F.broadcast(exposed))


def exposure_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Exposed endpoints and matches by title, severity and source, with all subtotals."""
    return reports.exposure_cube(correlate_unified_segment(spark, tables))


def patch_time_curve(spark: SparkSession, tables: str) -> DataFrame:
    """The share of exposures still unpatched, by title and age."""
    return patching.patch_time_curve(device_patch_progress(spark, tables))


# Every listed version is tried out: installed under each exposed title and correlated.
SAFE_UPGRADE_VERSIONS_SQL = f"""
WITH e AS (SELECT Application_Title, _Application_Version, count(DISTINCT cve_id) AS cve_count
           FROM ({correlate_sql('segment')}) GROUP BY ALL),
listed AS (SELECT DISTINCT {title_key_sql('m.jamf_app_title')} AS title_key, unnest([r.affected_version, r.patched_version]) AS version
           FROM app_mapping m JOIN ({RANGES_SQL}) r ON lower(m.kev_product) = lower(r.product)),
tried AS (SELECT DISTINCT '' AS Computer_Name, e.Application_Title, l.version AS _Application_Version
          FROM e JOIN listed l ON l.title_key = {title_key_sql('e.Application_Title')} WHERE l.version IS NOT NULL),
bad AS (SELECT DISTINCT Application_Title, _Application_Version FROM ({correlate_sql('segment', inventory='tried')})),
good AS (SELECT t.Application_Title, t._Application_Version AS version, {segment_sql('t._Application_Version')} AS key
         FROM tried t ANTI JOIN bad USING (Application_Title, _Application_Version)),
above AS (SELECT e.Application_Title, e._Application_Version, g.version,
                 row_number() OVER (PARTITION BY e.Application_Title, e._Application_Version ORDER BY g.key, g.version) AS n
          FROM e JOIN good g ON g.Application_Title = e.Application_Title AND g.key > {segment_sql('e._Application_Version')})
SELECT e.*, a.version AS safe_version
FROM e LEFT JOIN above a ON a.Application_Title = e.Application_Title AND a._Application_Version = e._Application_Version AND a.n = 1
"""

_REPORTED_SQL = """
SELECT *, source || ':' || source_id AS node FROM (
  SELECT Computer_Name, Application_Title, _Application_Version, Report_Date AS reported_at,
         CASE WHEN coalesce(Serial_Number, '') = '' THEN 'jamf-name' ELSE 'jamf' END AS source,
         CASE WHEN coalesce(Serial_Number, '') = '' THEN Computer_Name ELSE Serial_Number END AS source_id FROM jamf_inventory
  UNION ALL BY NAME
  SELECT device_name AS Computer_Name, app_name AS Application_Title, app_version AS _Application_Version,
         last_sync AS reported_at, 'intune' AS source, device_id AS source_id FROM intune_inventory)
"""

# Everything that can be reached from a device through the register, step by step.
DEVICE_IDENTITY_SQL = f"""
WITH RECURSIVE names AS (
  SELECT entry_id, unnest([CASE WHEN serial_number <> '' THEN 'jamf:' || serial_number END, CASE WHEN device_id <> '' THEN 'intune:' || device_id END,
                           CASE WHEN asset_tag <> '' THEN 'tag:' || asset_tag END]) AS node FROM device_register),
links AS (SELECT DISTINCT a.node AS a, b.node AS b FROM names a JOIN names b USING (entry_id) WHERE a.node IS NOT NULL AND b.node IS NOT NULL),
devices AS (SELECT DISTINCT source, source_id, node FROM ({_REPORTED_SQL})),
reached AS (SELECT node AS start, node FROM devices UNION SELECT r.start, l.b FROM reached r JOIN links l ON l.a = r.node)
SELECT d.source, d.source_id, min(r.node) AS machine
FROM devices d JOIN reached r ON r.start = d.node WHERE r.node IN (SELECT node FROM devices) GROUP BY ALL
"""

REPORTING_GAPS_SQL = f"""
WITH r AS (SELECT DISTINCT source, source_id, reported_at FROM ({_REPORTED_SQL})
           WHERE source <> 'jamf-name' AND source_id <> '' AND reported_at IS NOT NULL),
n AS (SELECT source, source_id, reported_at AS gap_start,
             (SELECT min(x.reported_at) FROM r x WHERE x.source = r.source AND x.source_id = r.source_id AND x.reported_at > r.reported_at) AS gap_end FROM r)
SELECT * FROM n WHERE coalesce(gap_end, (SELECT max(reported_at) FROM r)) - gap_start > INTERVAL 7 DAY
"""

# Machines take the place of device names in the correlation.
CURRENT_FLEET_EXPOSURES_SQL = f"""
WITH rows AS ({_REPORTED_SQL}),
newest AS (SELECT node, max(reported_at) AS newest FROM rows WHERE source <> 'jamf-name' GROUP BY node),
fleet AS (SELECT struct_pack(m := i.machine, c := r.Computer_Name) AS Computer_Name, r.Application_Title, r._Application_Version
          FROM rows r JOIN ({DEVICE_IDENTITY_SQL}) i USING (source, source_id) LEFT JOIN newest n USING (node)
          WHERE r.source = 'jamf-name' OR r.reported_at IS NULL OR r.reported_at = n.newest)
SELECT Computer_Name.m AS machine, cve_id, list_sort(list(DISTINCT {title_key_sql('Application_Title')})) AS title_keys, max(cvss_score) AS max_cvss
FROM ({correlate_sql('segment', inventory='fleet')}) GROUP BY ALL
"""

EXPOSURE_CUBE_SQL = f"""
WITH m AS (SELECT {title_key_sql('Application_Title')} AS title_key, source, Computer_Name,
  CASE WHEN cvss_score IS NULL OR isnan(cvss_score) THEN 'unscored' WHEN cvss_score >= 9 THEN 'critical' WHEN cvss_score >= 7 THEN 'high'
       WHEN cvss_score >= 4 THEN 'medium' WHEN cvss_score > 0 THEN 'low' ELSE 'none' END AS severity FROM ({CORRELATE_UNIFIED_SEGMENT_SQL}))
SELECT title_key, severity, source, count(*) AS match_count, count(DISTINCT Computer_Name) AS endpoint_count
FROM m GROUP BY CUBE (title_key, severity, source)
"""

PATCH_TIME_CURVE_SQL = f"""
WITH a AS (SELECT title_key, status, CAST(floor((epoch_us(CASE WHEN status = 'patched' THEN patched_at ELSE last_seen END) - epoch_us(first_seen))
                                                / 86400000000) AS BIGINT) AS age_days FROM ({DEVICE_PATCH_PROGRESS_SQL})),
c AS (SELECT title_key, age_days, (SELECT count(*) FROM a x WHERE x.title_key = a.title_key AND x.age_days >= a.age_days) AS at_risk,
             count(*) AS patched FROM a WHERE status = 'patched' GROUP BY ALL)
SELECT *, (SELECT product(1 - x.patched / x.at_risk) FROM c x WHERE x.title_key = c.title_key AND x.age_days <= c.age_days) AS share_open FROM c
"""
