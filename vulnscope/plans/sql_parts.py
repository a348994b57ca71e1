"""DuckDB SQL fragments shared by the reference SQL of several queries.

The reference SQL states what a query returns in a second engine, over the same tables
registered as views under their names; tests compare each Spark query with it.
"""

from __future__ import annotations

from ..functions.versions import NUMERIC_PATTERN, SEGMENT_PATTERN, TRAILING_ZEROS_PATTERN


def title_key_sql(expr: str) -> str:
    return f"lower(replace({expr}, '.app', ''))"


def numeric_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), '{NUMERIC_PATTERN}') "
            f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END")


def _segment_parts_sql(expr: str) -> str:
    core = f"regexp_extract(trim({expr}), '{SEGMENT_PATTERN}', 1)"
    return (f"list_transform(string_split(regexp_replace({core}, '{TRAILING_ZEROS_PATTERN}', ''), '.'), "
            f"lambda s: TRY_CAST(s AS BIGINT))")


def segment_sql(expr: str) -> str:
    core = f"regexp_extract(trim({expr}), '{SEGMENT_PATTERN}', 1)"
    parts = _segment_parts_sql(expr)
    return (f"CASE WHEN {core} <> '' AND len(list_filter({parts}, lambda p: p IS NULL)) = 0 "
            f"THEN {parts} END")


def key_sql(expr: str, mode: str) -> str:
    return numeric_sql(expr) if mode == "numeric" else segment_sql(expr)


RANGES_SQL = """
SELECT DISTINCT k.cve_id, coalesce(p.ap.product, k.product) AS product,
       k.description AS kev_description, k.cvss_score,
       v.v.version AS affected_version, v.v.less_than AS patched_version
FROM kevs k,
     (SELECT unnest(k.affected_products) AS ap) p,
     (SELECT unnest(p.ap.versions) AS v) v
WHERE v.v IS NOT NULL
"""


def correlate_sql(mode: str, inventory: str = "jamf_inventory", key: str = "") -> str:
    """Reference SQL of a correlation over an inventory relation (a view or a subquery).

    ``key`` names extra leading match-key columns of the inventory (such as ``source``).
    """
    lead = f"{key}, " if key else ""
    inv_lead = f"i.{key}, " if key else ""
    partition = f"{lead}Computer_Name, Application_Title, _Application_Version, cve_id"
    if mode == "numeric":
        test = "i.ik < r.pk"
    else:
        test = ("i.ik IS NOT NULL AND ((r.pk IS NOT NULL AND i.ik < r.pk AND (r.ak IS NULL OR r.ak <= i.ik))"
                " OR (r.patched_version IS NULL AND i.ik = r.ak))")
    return f"""
WITH ranges AS ({RANGES_SQL}),
aliases AS (
  SELECT DISTINCT {title_key_sql('jamf_app_title')} AS title_key, lower(kev_product) AS product_key
  FROM app_mapping WHERE jamf_app_title IS NOT NULL AND kev_product IS NOT NULL),
ranged AS (
  SELECT r.*, lower(r.product) AS product_key,
         {key_sql('r.affected_version', mode)} AS ak, {key_sql('r.patched_version', mode)} AS pk
  FROM ranges r),
inv AS (
  SELECT {lead}Computer_Name, Application_Title, _Application_Version,
         {title_key_sql('Application_Title')} AS title_key,
         {key_sql('_Application_Version', mode)} AS ik
  FROM {inventory}),
cand AS (
  SELECT {inv_lead}i.Computer_Name, i.Application_Title, i._Application_Version,
         r.cve_id, r.kev_description, r.patched_version, r.cvss_score, r.affected_version, r.pk
  FROM inv i JOIN aliases a ON i.title_key = a.title_key
  JOIN ranged r ON r.product_key = a.product_key
  WHERE {test}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {partition}
    ORDER BY pk DESC NULLS LAST, patched_version DESC NULLS LAST, cvss_score DESC NULLS LAST,
             affected_version DESC NULLS LAST, kev_description DESC NULLS LAST) AS rn
  FROM cand)
SELECT {lead}Computer_Name, Application_Title, _Application_Version, cve_id, kev_description,
       patched_version, cvss_score, affected_version
FROM ranked WHERE rn = 1
"""


def latest_details_sql() -> str:
    return """
SELECT cve_id, description, cvss_score, cvss_vector, cwe, published_at, modified_at FROM (
  SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY modified_at DESC NULLS LAST,
    cvss_score DESC NULLS LAST, description DESC NULLS LAST, cvss_vector DESC NULLS LAST,
    cwe DESC NULLS LAST, published_at DESC NULLS LAST) AS rn
  FROM cve_details) WHERE rn = 1
"""


def row_products_sql(affected: str, row_product: str) -> str:
    return (f"list_transform({affected}, lambda ap: CASE WHEN ap IS NULL THEN NULL ELSE "
            f"struct_pack(product := coalesce(ap.product, {row_product}), versions := ap.versions) END)")


INTUNE_AS_INVENTORY_SQL = ("(SELECT device_name AS Computer_Name, app_name AS Application_Title, "
                           "app_version AS _Application_Version FROM intune_inventory)")

UNIFIED_INVENTORY_SQL = """
SELECT Computer_Name, Application_Title, _Application_Version, 'jamf' AS source FROM jamf_inventory
UNION ALL
SELECT device_name, app_name, app_version, 'intune' FROM intune_inventory
"""


RUN_MODES_CTE = """
SELECT run_id, scheduled_at,
       CASE WHEN lower(health_flag) = 'true' THEN 'health' ELSE 'normal' END AS mode
FROM run_schedule
"""


def fetch_loads_sql() -> str:
    """Catalogue rows each normal run's fetch adds, with the run and its time."""
    return f"""
SELECT e.cve_id, d.description, d.cvss_score,
       {row_products_sql('e.affected_products', 'e.product')} AS affected_products, e.product,
       r.scheduled_at AS loaded_at, r.run_id AS load_run_id
FROM (SELECT DISTINCT ON (fetch_id, cve_id) * FROM kev_feed) e
JOIN ({latest_details_sql()}) d USING (cve_id)
JOIN ({RUN_MODES_CTE}) r ON r.run_id = e.fetch_id AND r.mode = 'normal'
"""


def run_match_counts_sql(catalog: str, runs: str) -> str:
    """Per run of ``runs`` (run_id, scheduled_at): numeric-mode match keys and distinct
    device names over the inventory landed by the run and the ``catalog`` rows (with
    ``loaded_at`` and ``load_run_id``) that the run may see (``visible``)."""
    return f"""
WITH cat AS ({catalog}),
ranges AS (
  SELECT DISTINCT k.cve_id, lower(coalesce(p.ap.product, k.product)) AS product_key, k.visible_from,
         {numeric_sql('v.v.less_than')} AS pk
  FROM cat k, (SELECT unnest(k.affected_products) AS ap) p, (SELECT unnest(p.ap.versions) AS v) v
  WHERE v.v IS NOT NULL),
aliases AS (
  SELECT DISTINCT {title_key_sql('jamf_app_title')} AS title_key, lower(kev_product) AS product_key
  FROM app_mapping WHERE jamf_app_title IS NOT NULL AND kev_product IS NOT NULL),
runs AS ({runs}),
keys AS (
  SELECT DISTINCT r.run_id, j.Computer_Name, j.Application_Title, j._Application_Version, g.cve_id
  FROM runs r JOIN jamf_inventory j ON j._landed_at <= r.scheduled_at
  JOIN aliases a ON {title_key_sql('j.Application_Title')} = a.title_key
  JOIN ranges g ON g.product_key = a.product_key AND g.visible_from <= r.scheduled_at
  WHERE {numeric_sql('j._Application_Version')} < g.pk)
SELECT run_id, count(*) AS match_count, count(DISTINCT Computer_Name) AS endpoint_count
FROM keys GROUP BY run_id
"""
