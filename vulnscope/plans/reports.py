"""Named report and alert queries over the current matches and delivery receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import alerts, reports
from ..session import checkpoint_root
from ..sources.tables import read_table
from .correlation import matches
from .sql_parts import correlate_sql, numeric_sql


def health_summary(spark: SparkSession, tables: str, mode: str = "numeric", state: str | None = None, source: str = "jamf") -> DataFrame:
    """Whether matches exist, how many, and on how many distinct endpoints (one row)."""
    return reports.health_summary(matches(spark, tables, mode, state, source))


def preview_matches(spark: SparkSession, tables: str, n: int = reports.TICKET_PREVIEW_ROWS,
                    mode: str = "numeric", state: str | None = None, source: str = "jamf") -> DataFrame:
    """The first n matches by device and application, with the five preview columns."""
    return reports.preview_matches(matches(spark, tables, mode, state, source), n)


def stored_matches(spark: SparkSession, tables: str, mode: str = "numeric", state: str | None = None, source: str = "jamf") -> DataFrame:
    """Current matches, checkpointed to the shared checkpoint folder, for reports that read
    them twice (a count and a preview) without correlating twice."""
    checkpoint_root(spark)
    return matches(spark, tables, mode, state, source).checkpoint(eager=True)


def markdown_preview(spark: SparkSession, tables: str, mode: str = "numeric", state: str | None = None, source: str = "jamf") -> DataFrame:
    """The first 25 matches as a Markdown table for the health ticket."""
    return reports.markdown_preview(stored_matches(spark, tables, mode, state, source)).select("markdown", "shown", "total")


def chat_digest_payload(spark: SparkSession, tables: str, mode: str = "numeric", state: str | None = None, source: str = "jamf") -> DataFrame:
    """The chat message of the health summary as a JSON payload."""
    return reports.chat_digest_payload(stored_matches(spark, tables, mode, state, source))


def exposures_by_cve(spark: SparkSession, tables: str, mode: str = "numeric", state: str | None = None, source: str = "jamf") -> DataFrame:
    """Per CVE: exposed endpoints, installs and applications, and its score."""
    return reports.exposures_by_cve(matches(spark, tables, mode, state, source))


def exposures_by_device(spark: SparkSession, tables: str, mode: str = "numeric", state: str | None = None, source: str = "jamf") -> DataFrame:
    """Per endpoint name: its CVEs, matches and worst score."""
    return reports.exposures_by_device(matches(spark, tables, mode, state, source))


def top_cves_by_endpoints(spark: SparkSession, tables: str, mode: str = "numeric",
                          state: str | None = None, source: str = "jamf") -> DataFrame:
    """The ten CVEs exposed on the most endpoints."""
    return reports.top_cves_by_endpoints(matches(spark, tables, mode, state, source))


def suppress_sent_alerts(spark: SparkSession, tables: str, mode: str = "numeric",
                         state: str | None = None, source: str = "jamf") -> DataFrame:
    """Current matches whose alert has not yet produced a ticket."""
    return alerts.suppress_sent_alerts(matches(spark, tables, mode, state, source),
                                       read_table(spark, tables, "ticket_receipts"))


def delivery_tally(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: alerts attempted, tickets created and failures."""
    return alerts.delivery_tally(read_table(spark, tables, "ticket_receipts"))


def failed_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts that never produced a ticket in any attempt."""
    return alerts.failed_deliveries(read_table(spark, tables, "ticket_receipts"))


_MATCHES_NUMERIC = f"({correlate_sql('numeric')})"
_ORDER = "Computer_Name, Application_Title, _Application_Version, cve_id"

HEALTH_SUMMARY_SQL = f"""
SELECT count(*) > 0 AS found, count(*) AS match_count, count(DISTINCT Computer_Name) AS endpoint_count
FROM {_MATCHES_NUMERIC} m
"""

PREVIEW_MATCHES_SQL = f"""
SELECT row_number() OVER (ORDER BY {_ORDER}) AS position, Computer_Name, Application_Title,
       _Application_Version, cve_id, patched_version
FROM {_MATCHES_NUMERIC} m ORDER BY {_ORDER} LIMIT {reports.TICKET_PREVIEW_ROWS}
"""

EXPOSURES_BY_CVE_SQL = f"""
SELECT cve_id, count(DISTINCT Computer_Name) AS endpoint_count, count(*) AS install_count,
       count(DISTINCT Application_Title) AS app_count, max(cvss_score) AS cvss_score
FROM {_MATCHES_NUMERIC} m GROUP BY cve_id
"""

EXPOSURES_BY_DEVICE_SQL = f"""
SELECT Computer_Name, count(DISTINCT cve_id) AS cve_count, count(*) AS match_count,
       max(cvss_score) AS max_cvss
FROM {_MATCHES_NUMERIC} m GROUP BY Computer_Name
"""

TOP_CVES_BY_ENDPOINTS_SQL = f"""
SELECT cve_id, count(DISTINCT Computer_Name) AS endpoint_count, count(*) AS install_count
FROM {_MATCHES_NUMERIC} m GROUP BY cve_id
ORDER BY endpoint_count DESC, install_count DESC, cve_id LIMIT 10
"""

SUPPRESS_SENT_ALERTS_SQL = f"""
SELECT m.* FROM {_MATCHES_NUMERIC} m
WHERE NOT EXISTS (
  SELECT 1 FROM ticket_receipts r
  WHERE r.issue_key IS NOT NULL AND r.issue_key <> ''
    AND r.Computer_Name = m.Computer_Name AND r.Application_Title = m.Application_Title
    AND r._Application_Version = m._Application_Version AND r.cve_id = m.cve_id)
"""

_PER_ALERT = """
SELECT {group} Computer_Name, Application_Title, _Application_Version, cve_id,
       max(CASE WHEN issue_key IS NOT NULL AND issue_key <> '' THEN 1 ELSE 0 END) AS ticketed,
       count(*) AS attempts, min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM ticket_receipts GROUP BY ALL
"""

DELIVERY_TALLY_SQL = f"""
WITH a AS ({_PER_ALERT.format(group='run_id,')})
SELECT run_id, count(*) AS alerts, CAST(sum(ticketed) AS BIGINT) AS tickets_created,
       CAST(count(*) - sum(ticketed) AS BIGINT) AS failed
FROM a GROUP BY run_id
"""

FAILED_DELIVERIES_SQL = f"""
WITH a AS ({_PER_ALERT.format(group='')})
SELECT Computer_Name, Application_Title, _Application_Version, cve_id, attempts, first_run_id, last_run_id
FROM a WHERE ticketed = 0
"""


def exposures_by_severity(spark: SparkSession, tables: str, mode: str = "numeric",
                          state: str | None = None, source: str = "jamf") -> DataFrame:
    """Per CVSS rating: CVEs, matches and endpoints exposed now, for patch priorities."""
    return reports.exposures_by_severity(matches(spark, tables, mode, state, source))


EXPOSURES_BY_SEVERITY_SQL = f"""
SELECT CASE WHEN cvss_score IS NULL THEN 'unscored' WHEN cvss_score >= 9.0 THEN 'critical'
            WHEN cvss_score >= 7.0 THEN 'high' WHEN cvss_score >= 4.0 THEN 'medium'
            WHEN cvss_score > 0.0 THEN 'low' ELSE 'none' END AS severity,
       count(DISTINCT cve_id) AS cve_count, count(*) AS match_count,
       count(DISTINCT Computer_Name) AS endpoint_count
FROM {_MATCHES_NUMERIC} m GROUP BY 1
"""


def remediation_targets(spark: SparkSession, tables: str, mode: str = "numeric", state: str | None = None, source: str = "jamf") -> DataFrame:
    """Per installed title and version with exposures: reach, worst score, version to install."""
    return reports.remediation_targets(matches(spark, tables, mode, state, source), mode)


REMEDIATION_TARGETS_SQL = f"""
WITH m AS {_MATCHES_NUMERIC},
best AS (
  SELECT Application_Title, _Application_Version, patched_version,
         row_number() OVER (PARTITION BY Application_Title, _Application_Version
                            ORDER BY {numeric_sql('patched_version')} DESC NULLS LAST, patched_version DESC) AS rn
  FROM m WHERE patched_version IS NOT NULL)
SELECT g.Application_Title, g._Application_Version, g.endpoint_count, g.cve_count, g.max_cvss,
       b.patched_version AS upgrade_to
FROM (SELECT Application_Title, _Application_Version, count(DISTINCT Computer_Name) AS endpoint_count,
             count(DISTINCT cve_id) AS cve_count, max(cvss_score) AS max_cvss
      FROM m GROUP BY ALL) g
LEFT JOIN best b ON b.Application_Title = g.Application_Title
 AND b._Application_Version = g._Application_Version AND b.rn = 1
"""


def alert_outbox_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """What became of each run's queued ticket alerts."""
    return alerts.reconcile_outbox(read_table(spark, tables, "alert_outbox"), read_table(spark, tables, "ticket_receipts"))


ALERT_OUTBOX_RECONCILIATION_SQL = """
WITH q AS (SELECT DISTINCT run_id, Computer_Name, Application_Title, _Application_Version, cve_id
           FROM alert_outbox WHERE channel = 'ticket'),
     r AS (SELECT run_id, Computer_Name, Application_Title, _Application_Version, cve_id,
                  bool_or(issue_key IS NOT NULL AND issue_key <> '') AS sent
           FROM ticket_receipts GROUP BY ALL)
SELECT coalesce(q.run_id, r.run_id) AS run_id, count(q.run_id) AS queued,
       count(*) FILTER (q.run_id IS NOT NULL AND r.sent) AS delivered,
       count(*) FILTER (q.run_id IS NOT NULL AND NOT r.sent) AS failed,
       count(*) FILTER (r.run_id IS NULL) AS never_attempted, count(*) FILTER (q.run_id IS NULL) AS unqueued
FROM q FULL JOIN r ON q.run_id = r.run_id AND q.Computer_Name IS NOT DISTINCT FROM r.Computer_Name
  AND q.Application_Title IS NOT DISTINCT FROM r.Application_Title
  AND q._Application_Version IS NOT DISTINCT FROM r._Application_Version AND q.cve_id IS NOT DISTINCT FROM r.cve_id
GROUP BY 1
"""
