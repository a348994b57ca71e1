"""Named correlation and inventory-audit queries over a folder of tables.

Each query is a function of ``(spark, tables)`` where ``tables`` is the folder holding the
Parquet tables; it returns a lazy DataFrame. Module-level ``*_SQL`` constants state the
same results in DuckDB SQL over the tables registered as views, for tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..functions.versions import SEGMENT_PATTERN
from ..operators import catalog as catalog_ops
from ..operators import inventory as inventory_ops
from ..operators import modes, patching, resolve, suggestions
from ..operators.correlate import best_matches, correlate
from ..operators.ranges import kev_version_ranges as distinct_ranges
from ..schemas import CATALOG, MATCH_KEY
from ..sources.sinks import read_catalog
from ..sources.tables import read_table
from .sql_parts import (INTUNE_AS_INVENTORY_SQL, RANGES_SQL, UNIFIED_INVENTORY_SQL, correlate_sql,
                        numeric_sql, segment_sql, title_key_sql)


def matches(spark: SparkSession, tables: str, mode: str = "numeric", state: str | None = None, source: str = "jamf") -> DataFrame:
    """Current matches in the given mode, of one inventory source or of 'all'. With the state folder
    of the scheduled jobs, the catalogue includes what they have loaded."""
    inventory = inventory_ops.chosen_inventory(read_table(spark, tables, "jamf_inventory"), read_table(spark, tables, "intune_inventory"), source)
    return correlate(inventory, read_table(spark, tables, "app_mapping"),
                     read_catalog(spark, tables, state and os.path.join(state, "catalog_loads")), mode)


def correlate_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Matches of the Jamf inventory to catalogued ranges, versions compared as decimals."""
    return matches(spark, tables, "numeric")


def correlate_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Matches with versions compared segment by segment, lower bound inclusive."""
    return matches(spark, tables, "segment")


def kev_version_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct vulnerable version ranges per CVE and product of the catalogue."""
    return distinct_ranges(read_table(spark, tables, "kevs"))


def resolve_products(spark: SparkSession, tables: str) -> DataFrame:
    """Each installed title paired with the catalogue products its aliases name."""
    return resolve.resolve_products(read_table(spark, tables, "jamf_inventory"),
                                    read_table(spark, tables, "app_mapping"))


def unmapped_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Installed title keys that no alias maps to, which correlation silently drops."""
    return resolve.unmapped_titles(read_table(spark, tables, "jamf_inventory"),
                                   read_table(spark, tables, "app_mapping"))


def title_key_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Raw titles that the title normalisation merges into one key."""
    return resolve.title_key_groups(read_table(spark, tables, "jamf_inventory"))


def unmatched_catalog_products(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue products no alias points to, so their CVEs can never match."""
    return resolve.unmatched_catalog_products(read_table(spark, tables, "kevs"),
                                              read_table(spark, tables, "app_mapping"))


def catalog_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """CVEs whose catalogue loads disagree on products or ranges."""
    return catalog_ops.catalog_revisions(read_table(spark, tables, "kevs"))


def unified_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Both inventory sources in the three-column shape, tagged by source."""
    return inventory_ops.unified_inventory(read_table(spark, tables, "jamf_inventory"),
                                           read_table(spark, tables, "intune_inventory"))


def correlate_intune_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric-mode matches of the second inventory source, read through its renaming."""
    inventory = inventory_ops.conform_intune(read_table(spark, tables, "intune_inventory"))
    return correlate(inventory, read_table(spark, tables, "app_mapping"),
                     read_table(spark, tables, "kevs"), "numeric")


def correlate_unified_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Segment-mode matches of both sources together, keyed and tagged by source."""
    inventory = inventory_ops.unified_inventory(read_table(spark, tables, "jamf_inventory"),
                                                read_table(spark, tables, "intune_inventory"))
    return best_matches(inventory, read_table(spark, tables, "app_mapping"), read_table(spark, tables, "kevs"),
                        "segment", key=("source", *MATCH_KEY), carry=("source",))


def mode_disagreement(spark: SparkSession, tables: str) -> DataFrame:
    """Match keys found by only one of the numeric and segment modes."""
    return modes.mode_disagreement(read_table(spark, tables, "jamf_inventory"),
                                   read_table(spark, tables, "app_mapping"),
                                   read_table(spark, tables, "kevs"))


def version_parse_report(spark: SparkSession, tables: str) -> DataFrame:
    """How every inventory and catalogue version text parses under both modes."""
    jamf = read_table(spark, tables, "jamf_inventory")
    intune = inventory_ops.conform_intune(read_table(spark, tables, "intune_inventory"))
    return modes.version_parse_report([jamf, intune], read_table(spark, tables, "kevs"))


CORRELATE_NUMERIC_SQL = correlate_sql("numeric")
CORRELATE_SEGMENT_SQL = correlate_sql("segment")
KEV_VERSION_RANGES_SQL = RANGES_SQL

RESOLVE_PRODUCTS_SQL = f"""
SELECT j.Computer_Name, j.Application_Title, j._Application_Version, m.kev_product
FROM jamf_inventory j JOIN app_mapping m
  ON {title_key_sql('j.Application_Title')} = {title_key_sql('m.jamf_app_title')}
"""

UNMAPPED_TITLES_SQL = f"""
WITH k AS (SELECT {title_key_sql('Application_Title')} AS title_key, Application_Title, Computer_Name
           FROM jamf_inventory)
SELECT title_key, count(DISTINCT Application_Title) AS variants, count(*) AS install_count,
       count(DISTINCT Computer_Name) AS device_count
FROM k WHERE NOT EXISTS (SELECT 1 FROM app_mapping m WHERE {title_key_sql('m.jamf_app_title')} = k.title_key)
GROUP BY title_key
"""

TITLE_KEY_GROUPS_SQL = f"""
SELECT {title_key_sql('Application_Title')} AS title_key, count(DISTINCT Application_Title) AS variants,
       count(*) AS install_count
FROM jamf_inventory GROUP BY 1 HAVING count(DISTINCT Application_Title) > 1
"""

UNMATCHED_CATALOG_PRODUCTS_SQL = f"""
WITH r AS ({RANGES_SQL})
SELECT lower(product) AS product_key, count(DISTINCT cve_id) AS cve_count FROM r
WHERE product IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM app_mapping m WHERE lower(m.kev_product) = lower(r.product))
GROUP BY 1
"""

CATALOG_REVISIONS_SQL = """
SELECT cve_id, count(*) AS row_count, count(DISTINCT struct_pack(a := affected_products)) AS variant_count
FROM kevs GROUP BY cve_id HAVING count(DISTINCT struct_pack(a := affected_products)) > 1
"""


CORRELATE_INTUNE_NUMERIC_SQL = correlate_sql("numeric", inventory=INTUNE_AS_INVENTORY_SQL)

CORRELATE_UNIFIED_SEGMENT_SQL = correlate_sql("segment", inventory=f"({UNIFIED_INVENTORY_SQL})",
                                              key="source")

MODE_DISAGREEMENT_SQL = f"""
WITH n AS (SELECT DISTINCT Computer_Name, Application_Title, _Application_Version, cve_id
           FROM ({correlate_sql('numeric')})),
     s AS (SELECT DISTINCT Computer_Name, Application_Title, _Application_Version, cve_id
           FROM ({correlate_sql('segment')}))
SELECT coalesce(n.Computer_Name, s.Computer_Name) AS Computer_Name,
       coalesce(n.Application_Title, s.Application_Title) AS Application_Title,
       coalesce(n._Application_Version, s._Application_Version) AS _Application_Version,
       coalesce(n.cve_id, s.cve_id) AS cve_id,
       n.cve_id IS NOT NULL AS in_numeric, s.cve_id IS NOT NULL AS in_segment
FROM n FULL OUTER JOIN s
  ON n.Computer_Name = s.Computer_Name AND n.Application_Title = s.Application_Title
 AND n._Application_Version = s._Application_Version AND n.cve_id = s.cve_id
WHERE n.cve_id IS NULL OR s.cve_id IS NULL
"""

VERSION_PARSE_REPORT_SQL = f"""
WITH texts AS (
  SELECT _Application_Version AS version FROM jamf_inventory
  UNION ALL SELECT app_version FROM intune_inventory
  UNION ALL SELECT unnest([v.v.version, v.v.less_than])
  FROM kevs k, (SELECT unnest(k.affected_products) AS ap) p, (SELECT unnest(p.ap.versions) AS v) v
  WHERE v.v IS NOT NULL),
c AS (SELECT version, count(*) AS occurrences FROM texts WHERE version IS NOT NULL GROUP BY version)
SELECT version, {numeric_sql('version')} AS numeric_value, {segment_sql('version')} AS segment_key,
  CASE WHEN {segment_sql('version')} IS NULL THEN 'unparsed'
       WHEN length(regexp_extract(trim(version), '{SEGMENT_PATTERN}', 0)) < length(trim(version))
       THEN 'suffix_ignored' ELSE 'ok' END AS status,
  occurrences
FROM c
"""


def correlate_vendor_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Matches of both inventory sources to the catalogue and to the vendors' own entries, with
    versions in each vendor's order: ``version_markers`` says which suffixes come before the
    plain version and which after it. Keyed and tagged by source."""
    inventory = inventory_ops.unified_inventory(read_table(spark, tables, "jamf_inventory"),
                                                read_table(spark, tables, "intune_inventory"))
    catalog = read_catalog(spark, tables).unionByName(read_table(spark, tables, "vendor_kevs").select(*CATALOG.fieldNames()))
    return best_matches(inventory, read_table(spark, tables, "app_mapping"), catalog, "vendor", key=("source", *MATCH_KEY),
                        carry=("source",), markers=read_table(spark, tables, "version_markers"))


def alias_suggestions(spark: SparkSession, tables: str, min_similarity: float = 0.5) -> DataFrame:
    """Catalogue products whose names share many words with installed titles that no alias maps."""
    return suggestions.alias_suggestions(unified_inventory(spark, tables), read_table(spark, tables, "app_mapping"),
                                         read_table(spark, tables, "kevs"), min_similarity)


def device_patch_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Exposures of each device through its snapshots: open, patched and since when, or unknown."""
    return patching.device_patch_progress(read_table(spark, tables, "jamf_inventory"),
                                          read_table(spark, tables, "app_mapping"), read_table(spark, tables, "kevs"))


ALIAS_SUGGESTIONS_SQL = f"""
WITH t AS (
  SELECT {title_key_sql('Application_Title')} AS title_key, count(*) AS install_count FROM ({UNIFIED_INVENTORY_SQL})
  GROUP BY 1),
tw AS (SELECT *, list_distinct(regexp_extract_all(title_key, '[\\p{{L}}\\p{{Nd}}]+')) AS tws FROM t
       WHERE title_key NOT IN (SELECT {title_key_sql('jamf_app_title')} FROM app_mapping WHERE jamf_app_title IS NOT NULL)),
pw AS (SELECT DISTINCT lower(product) AS product_key,
              list_distinct(regexp_extract_all(lower(product), '[\\p{{L}}\\p{{Nd}}]+')) AS pws
       FROM ({RANGES_SQL}) WHERE product IS NOT NULL),
pairs AS (SELECT title_key, product_key, install_count, len(list_intersect(tws, pws)) AS shared, len(tws) + len(pws) AS both_sizes
          FROM tw, pw)
SELECT title_key, product_key, shared / (both_sizes - shared) AS similarity, install_count
FROM pairs WHERE shared > 0 AND shared / (both_sizes - shared) >= 0.5
"""

# Each snapshot correlated by itself: its device and time travel in the device name.
DEVICE_PATCH_PROGRESS_SQL = f"""
WITH snap AS (SELECT *, {title_key_sql('Application_Title')} AS title_key FROM jamf_inventory
              WHERE Serial_Number IS NOT NULL AND Report_Date IS NOT NULL),
renamed AS (SELECT struct_pack(s := Serial_Number, d := Report_Date) AS Computer_Name, Application_Title,
                   _Application_Version FROM snap),
hits AS (SELECT Computer_Name.s AS Serial_Number, {title_key_sql('Application_Title')} AS title_key, cve_id,
                Computer_Name.d AS d FROM ({correlate_sql('segment', inventory='renamed')})),
e AS (SELECT Serial_Number, title_key, cve_id, min(d) AS first_seen, max(d) AS last_seen FROM hits GROUP BY ALL),
l AS (SELECT Serial_Number, max(Report_Date) AS latest FROM snap GROUP BY ALL),
s AS (SELECT e.*, CASE WHEN last_seen = latest THEN 'open'
    WHEN NOT EXISTS (SELECT 1 FROM snap x WHERE x.Serial_Number = e.Serial_Number AND x.title_key = e.title_key
                     AND x.Report_Date = latest) THEN 'absent'
    WHEN EXISTS (SELECT 1 FROM snap x WHERE x.Serial_Number = e.Serial_Number AND x.title_key = e.title_key
                 AND x.Report_Date = latest AND ({segment_sql('x._Application_Version')}) IS NULL) THEN 'unknown'
    ELSE 'patched' END AS status FROM e JOIN l USING (Serial_Number))
SELECT s.*, CASE WHEN status = 'patched' THEN (SELECT min(x.Report_Date) FROM snap x WHERE x.Serial_Number = s.Serial_Number
    AND x.title_key = s.title_key AND x.Report_Date > s.last_seen) END AS patched_at
FROM s
"""
