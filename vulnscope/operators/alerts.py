"""Ticket payloads, suppression of alerts already ticketed, and delivery accounting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.text import one_line, plain_text
from ..schemas import INVENTORY_COLUMNS, MATCH_KEY
from .sizing import bounded_broadcast

DEFAULT_PROJECT = "ITSEC"
TICKET_LABELS = ("kev", "vulnerability")
HEALTH_LABELS = ("kev", "vulnerability", "healthcheck")


def alert_id(*columns: str) -> Column:
    """Stable id of an alert: SHA-256 of its match key as JSON (NULL-safe, unambiguous)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns or MATCH_KEY])), 256)


def has_ticket(issue_key: Column | str = "issue_key") -> Column:
    """A receipt produced a ticket when its issue key is neither NULL nor empty."""
    key = F.col(issue_key) if isinstance(issue_key, str) else issue_key
    return key.isNotNull() & (key != "")


def ticket_payloads(matches: DataFrame, project: Column | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One ticket per match: key columns, ``keep`` extras, project, type, labels, summary and
    description."""
    project_col = F.lit(project) if isinstance(project, str) else project
    summary = F.concat(
        F.lit("Known exploited vulnerability "), plain_text("cve_id"), F.lit(" in "),
        plain_text("Application_Title"), F.lit(" on "), plain_text("Computer_Name"))
    description = F.concat(
        F.lit("Device: "), one_line("Computer_Name"), F.lit("\n"),
        F.lit("Application: "), one_line("Application_Title"), F.lit("\n"),
        F.lit("Installed version: "), one_line("_Application_Version"), F.lit("\n"),
        F.lit("CVE: "), one_line("cve_id"), F.lit("\n"),
        F.lit("Fixed in: "), one_line("patched_version"))
    return matches.select(
        *MATCH_KEY, *keep,
        project_col.alias("project"),
        F.lit("Task").alias("issue_type"),
        F.array(*[F.lit(x) for x in TICKET_LABELS]).alias("labels"),
        summary.alias("summary"),
        description.alias("description"),
    )


def ticket_outbox_rows(payloads: DataFrame, run_id: Column, key: tuple[str, ...] = MATCH_KEY, keep: tuple[str, ...] = ()) -> DataFrame:
    """Outbox rows of ticket payloads: alert id (of the ``key`` columns), channel, JSON payload,
    run and match key, so that receipts can be held against them (``reconcile_outbox``), and the
    ``keep`` extras."""
    body = F.to_json(F.struct("project", "issue_type", "labels", "summary", "description"))
    return payloads.select(alert_id(*key).alias("alert_id"), F.lit("ticket").alias("channel"),
                           body.alias("payload"), run_id.cast("string").alias("run_id"), *MATCH_KEY, *keep)


def batch_outbox_rows(payloads: DataFrame, run_id: str) -> DataFrame:
    """Outbox rows of tickets that hold many matches. They have no match key of their own, but for
    the title and CVE that their matches share."""
    body = F.to_json(F.struct("project", "issue_type", "labels", "summary", "description"))
    none = F.lit(None).cast("string")
    return payloads.select(alert_id("cve_id", "Application_Title", "ticket_no").alias("alert_id"), F.lit("ticket").alias("channel"), body.alias("payload"),
                           F.lit(run_id).alias("run_id"), none.alias("Computer_Name"), "Application_Title", none.alias("_Application_Version"), "cve_id")


def health_outbox_rows(tickets: DataFrame, digests: DataFrame) -> DataFrame:
    """Outbox rows of health tickets and chat digests, one of each per run. They concern no
    single match, so their key columns are NULL."""
    no_match = [F.lit(None).cast("string").alias(c) for c in MATCH_KEY]
    run = F.col("run_id").cast("string")
    body = F.to_json(F.struct("project", "labels", "summary", "description"))
    return (tickets.select(alert_id("run_id").alias("alert_id"), F.lit("health_ticket").alias("channel"),
                           body.alias("payload"), run.alias("run_id"), *no_match)
            .unionByName(digests.select(F.sha2(F.concat(F.lit("chat:"), run), 256).alias("alert_id"),
                                        F.lit("chat").alias("channel"), "payload", run.alias("run_id"), *no_match)))


def ticketed_alerts(receipts: DataFrame) -> DataFrame:
    """Distinct match keys with at least one receipt that produced a ticket."""
    return receipts.where(has_ticket()).select(*MATCH_KEY).distinct()


def suppress_sent_alerts(matches: DataFrame, receipts: DataFrame) -> DataFrame:
    """Matches whose alert has not yet produced a ticket. Receipts are reduced to distinct
    ticketed keys (partially, on the map side) before the anti-join."""
    return matches.join(ticketed_alerts(receipts), list(MATCH_KEY), "left_anti")


def with_ticketed_cves(inventory: DataFrame, receipts: DataFrame, before) -> DataFrame:
    """The inventory with ``ticketed_cves``: the CVEs for which the installed application had a ticket
    by the time ``before``, whatever source reported it (NULL: none). A NULL in the device, title or
    version equals another.

    Installed applications have fewer and shorter rows than their matches, so this join is made before
    correlation; ``is_ticketed`` then tells for each match.
    """
    sent = ticketed_alerts(receipts.where(F.col("sent_at") < F.lit(before).cast("timestamp")))
    cves = bounded_broadcast(sent.groupBy(*[F.col(c).alias(f"sent_{c}") for c in INVENTORY_COLUMNS]).agg(F.collect_set("cve_id").alias("ticketed_cves")))
    same = [inventory[c].eqNullSafe(cves[f"sent_{c}"]) for c in INVENTORY_COLUMNS]
    return inventory.join(cves, same, "left").select(*inventory.columns, "ticketed_cves")


def is_ticketed() -> Column:
    """Whether a candidate's CVE is among its ``ticketed_cves``."""
    return F.coalesce(F.array_contains("ticketed_cves", F.col("cve_id")), F.lit(False))


def _per_alert(receipts: DataFrame, *group: str) -> DataFrame:
    return receipts.groupBy(*group, *MATCH_KEY).agg(
        F.max(has_ticket().cast("int")).alias("ticketed"),
        F.count("*").alias("attempts"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
    )


def delivery_tally(receipts: DataFrame) -> DataFrame:
    """Per run: alerts attempted, alerts that got a ticket, and the rest as failed."""
    per_alert = receipts.groupBy("run_id", *MATCH_KEY).agg(
        F.max(has_ticket().cast("int")).alias("ticketed"))
    tally = per_alert.groupBy("run_id").agg(
        F.count("*").alias("alerts"), F.sum("ticketed").cast("bigint").alias("tickets_created"))
    return tally.select("run_id", "alerts", "tickets_created",
                        (F.col("alerts") - F.col("tickets_created")).alias("failed"))


def failed_deliveries(receipts: DataFrame) -> DataFrame:
    """Alerts none of whose attempts produced a ticket, with attempts and run span."""
    return (_per_alert(receipts).where(F.col("ticketed") == 0)
            .select(*MATCH_KEY, "attempts", "first_run_id", "last_run_id"))


def reconcile_outbox(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per run, its distinct ticket alerts by what became of them: delivered, failed, never
    attempted, or attempted without having been queued. Only receipts of the same run count.

    Both tables become rows of one shape and meet in an aggregation by alert, so a NULL version
    equals another and repeated rows change nothing."""
    queued = outbox.where("channel = 'ticket'").select("run_id", *MATCH_KEY, F.lit(1).alias("q"), F.lit(0).alias("a"), F.lit(0).alias("d"))
    tried = receipts.select("run_id", *MATCH_KEY, F.lit(0).alias("q"), F.lit(1).alias("a"), has_ticket().cast("int").alias("d"))
    each = queued.unionAll(tried).groupBy("run_id", *MATCH_KEY).agg(*[(F.max(c) == 1).alias(c) for c in "qad"])
    return each.groupBy("run_id").agg(
        F.count_if(F.expr("q")).alias("queued"), F.count_if(F.expr("q and d")).alias("delivered"),
        F.count_if(F.expr("q and a and not d")).alias("failed"), F.count_if(F.expr("q and not a")).alias("never_attempted"),
        F.count_if(F.expr("a and not q")).alias("unqueued"))
