"""Pack many alerts into tickets of bounded length."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..functions.text import one_line, plain_text
from ..schemas import MATCH_KEY
from .alerts import TICKET_LABELS

MAX_LENGTH = 1000
TICKET = ("cve_id", "Application_Title", "ticket_no")
INSTALL = ("Computer_Name", "_Application_Version")


def packed_tickets(matches: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """The matches of each CVE and title packed into tickets: one row per ticket, numbered by
    ``ticket_no`` from 1, with its ``installs`` (device and version). Matches are taken by device and
    version; each joins the current ticket if the ticket's length stays within ``max_length``, or else
    starts the next one. A match counts with the characters of its device and version and two more; a
    longer one has a ticket of its own.

    Where a ticket ends depends on all before it, so one task reads the keys of a CVE and title in
    order. It keeps the current ticket and one batch of rows, and as it has each ticket's matches in one
    place, they aren't gathered again for the ticket's text.
    """
    names = ("cve_id", "Application_Title", *INSTALL)
    rows = matches.select(*names).repartition("cve_id", "Application_Title").sortWithinPartitions(*names)
    length = F.length(F.coalesce("Computer_Name", F.lit(""))) + F.length(F.coalesce("_Application_Version", F.lit(""))) + 2

    def table(tickets: list[tuple]) -> pa.RecordBatch:
        cves, titles, numbers, installs = zip(*tickets)
        starts = pa.array(accumulate(map(len, installs), initial=0), pa.int32())
        devices, versions = zip(*chain.from_iterable(installs))
        packed = pa.StructArray.from_arrays([pa.array(devices, pa.string()), pa.array(versions, pa.string())], names=INSTALL)
        return pa.RecordBatch.from_arrays([pa.array(cves, pa.string()), pa.array(titles, pa.string()), pa.array(numbers, pa.int64()),
                                           pa.ListArray.from_arrays(starts, packed)], names=[*TICKET, "installs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tickets, filled = [], 0
        for batch in batches:
            for cve, title, device, version, size in zip(*[column.to_pylist() for column in batch.columns]):
                same = bool(tickets) and tickets[-1][:2] == (cve, title)
                if same and filled + size <= max_length:
                    filled += size
                    tickets[-1][3].append((device, version))
                else:
                    tickets.append((cve, title, tickets[-1][2] + 1 if same else 1, [(device, version)]))
                    filled = size
            if len(tickets) > 1:  # the last one may go on in the next batch
                yield table(tickets[:-1])
                del tickets[:-1]
        if tickets:
            yield table(tickets)

    return rows.withColumn("length", length).mapInArrow(
        run, "cve_id string, Application_Title string, ticket_no long, installs array<struct<Computer_Name: string, _Application_Version: string>>")


def batched_matches(tickets: DataFrame) -> DataFrame:
    """The match key of every match in ``packed_tickets`` and the ``ticket_no`` it belongs to."""
    return tickets.select(*TICKET, F.inline("installs")).select(*MATCH_KEY, "ticket_no")


def ticket_batches(matches: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """The match key of every match and the ``ticket_no`` it belongs to (see ``packed_tickets``)."""
    return batched_matches(packed_tickets(matches, max_length))


def batched_payloads(batches: DataFrame, project: Column | str) -> DataFrame:
    """One payload per ticket of ``ticket_batches``, which lists its devices and versions."""
    return packed_payloads(batches.groupBy(*TICKET).agg(F.collect_list(F.struct(*INSTALL)).alias("installs")), project)


def packed_payloads(packed: DataFrame, project: Column | str) -> DataFrame:
    """One payload per ticket of ``packed_tickets``, which lists its devices and versions."""
    def line(install: Column) -> Column:
        return F.concat(one_line(install["Computer_Name"]), F.lit(": "), one_line(install["_Application_Version"]))

    tickets = packed.select(*TICKET, F.sort_array(F.transform("installs", line)).alias("lines"))
    return tickets.select(
        *TICKET, (F.lit(project) if isinstance(project, str) else project).alias("project"), F.lit("Task").alias("issue_type"),
        F.array(*[F.lit(x) for x in TICKET_LABELS]).alias("labels"),
        F.concat(F.lit("Known exploited vulnerability "), plain_text("cve_id"), F.lit(" in "), plain_text("Application_Title"),
                 F.lit(", part "), F.col("ticket_no")).alias("summary"),
        F.concat(F.format_string("Affected installations: %d\n", F.size("lines")), F.array_join("lines", "\n")).alias("description"))
