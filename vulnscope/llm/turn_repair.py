"""Repair the structure of conversations: one system turn at most, then user and assistant in turn."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from .edit_plans import DELETE, INSERT, NEXT, RENAME, ROLES, SOUND, START, SYSTEM, UNFINISHED, UNWANTED, EditPlanner

VISIBLE = r"[^\x20\x09-\x0D]"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"
GOOD_PAIRS = {"su", "ua", "au"}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
OUT_ROWS = 10_000


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with a digest of role and text, by which equal turns are found and those that share
    a number are ordered."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return turns.select(F.struct("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), code.alias("code"))


def _batches(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by number (null first);
    those with one number in a fixed order. Nulls count as empty. The first fault of a turn counts:
    ``blank`` (nothing visible), ``duplicate`` (role and text came before) or ``truncated`` (no end of
    a sentence). ``gaps`` are missing turn numbers, ``illegal`` counts neighbours whose roles don't
    follow each other. ``audit`` has a letter for each edit, in order: K keeps a turn, R gives it the
    role that fits, D deletes it, I inserts an empty one. ``cost`` is their total.

    One task reads a conversation's turns in order, without their texts.
    """
    rows = _ordered_turns(turns)
    kind = F.when(~F.col("text").rlike(VISIBLE), "blank").when(~F.col("text").rlike(FINISHED), "truncated").otherwise("")
    slim = rows.select("conv", "turn", "role", "code", F.left("role", F.lit(1)).alias("initial"), kind.alias("fault"))
    # Where a repeated turn came first; counted before it is sent, however often it occurs.
    repeated = (slim.groupBy("conv", "code").agg(F.count("*").alias("times"), F.min(F.struct("turn")).alias("first"))
                .where("times > 1").drop("times"))
    again = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
    told = slim.join(repeated, ["conv", "code"], "left").select("conv", "turn", "role", "code", "initial", "fault", again.alias("again"))

    schema = T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *[T.StructField(c, T.LongType()) for c in COUNTS],
                           T.StructField("audit", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, conv, shape = [], None, None

        def close():
            cost, audit = planner.finish()
            missing = last - least + 1 - numbers if numbers else 0
            done.append((conv["conv_id"], missing, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit))

        for batch in batches:
            if shape is None:
                shape = pa.schema([("conv_id", batch.column(0).type.field(0).type), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string())])
            for own, turn, _, code, initial, fault, seen in zip(*[c.to_pylist() for c in batch.columns]):
                if own != conv:
                    if conv is not None:
                        close()
                    conv, planner, faults = own, EditPlanner(), dict.fromkeys(("blank", "duplicate", "truncated", ""), 0)
                    illegal, numbers, least, last, before = 0, 0, turn, None, None
                if fault != "blank" and (seen or before == (turn, code)):
                    fault = "duplicate"
                faults[fault] += 1
                illegal += before is not None and role + initial not in GOOD_PAIRS
                if turn is not None and turn != last:
                    least, last, numbers = turn if last is None else least, turn, numbers + 1
                before, role = (turn, code), initial
                planner.add(initial, {"": SOUND, "truncated": UNFINISHED}.get(fault, UNWANTED))
            if len(done) >= OUT_ROWS:
                yield _batches(done, shape)
                done = []
        if conv is not None:
            close()
            yield _batches(done, shape)

    return told.repartition("conv").sortWithinPartitions("conv", "turn", "role", "code").mapInArrow(run, schema)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that the edits of ``plans`` (``conv_id``, ``audit``) leave: ``conv_id``, ``place``
    (from 0), ``role``, ``text`` and ``edit``. One turn at a time is in memory."""
    rows = _ordered_turns(turns).select("conv", F.lit(None).cast("string").alias("audit"), "turn", "role", "code", "text")
    first = plans.select(F.struct("conv_id").alias("conv"), "audit", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("turn", "long"), ("role", "string"), ("code", "string"), ("text", "string"))])
    schema = T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), T.StructField("place", T.LongType()),
                           *[T.StructField(c, T.StringType()) for c in ("role", "text", "edit")]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []

            def put(role: str, text: str, edit: str) -> None:
                nonlocal place, state
                out.append((conv["conv_id"], place, role, text, edit))
                place, state = place + 1, SYSTEM if state == START and role[:1] == "s" else NEXT[state][1]

            for own, edits, _, role, _, text in zip(*[c.to_pylist() for c in batch.columns]):
                if edits is not None:  # stands before the turns
                    conv, audit, at, place, state = own, edits, 0, 0, START
                else:
                    edit, at = audit[at], at + 1
                    if edit != DELETE:
                        put(ROLES[NEXT[state][0]] if edit == RENAME else role, text, edit)
                while at < len(audit) and audit[at] == INSERT:
                    put(ROLES[NEXT[state][0]], "", INSERT)
                    at += 1
            if out:
                yield _batches(out, pa.schema([("conv_id", batch.column(0).type.field(0).type), ("place", pa.int64()),
                                               *[(c, pa.string()) for c in ("role", "text", "edit")]]))

    order = [F.col("conv"), F.col("audit").isNull(), F.col("turn"), F.col("role"), F.col("code")]
    return rows.unionByName(first).repartition("conv").sortWithinPartitions(*order).mapInArrow(run, schema)


def digest_turns(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text``, joined by line breaks, from repaired turns.
    A digest needs its text in order, so one task reads each conversation, turn by turn."""
    schema = T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), T.StructField("repaired_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, done, shape = None, [], None
        for batch in batches:
            shape = shape or pa.schema([("conv_id", batch.column(0).type.field(0).type), ("repaired_sha256", pa.string())])
            for own, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if own != conv:
                    if conv is not None:
                        done.append((conv["conv_id"], digest.hexdigest()))
                    conv, digest = own, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if len(done) >= OUT_ROWS:
                yield _batches(done, shape)
                done = []
        if conv is not None:
            yield _batches([*done, (conv["conv_id"], digest.hexdigest())], shape)

    return (turns.select(F.struct("conv_id").alias("conv"), "place", "role", "text").repartition("conv")
            .sortWithinPartitions("conv", "place").mapInArrow(run, schema))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns for every ``conv_id`` of ``conversations``,
    also those without turns."""
    plans = plan_repairs(turns)
    digests = digest_turns(apply_repairs(turns, plans))
    every = conversations.select(F.struct("conv_id").alias("conv")).distinct()
    key = lambda df: df.withColumn("conv", F.struct("conv_id")).drop("conv_id")
    found = every.join(key(plans), "conv", "left").join(key(digests), "conv", "left")
    return found.select("conv.conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
