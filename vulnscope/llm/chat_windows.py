"""Format conversations as training windows of bounded length.

A turn is written as ``<|turn|>role``, a line break, its text, and ``<|end|>``. Control strings
inside texts get a backslash after their first character (one more if they have some already),
so reading back takes exactly one away and no text can end its own turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .running_totals import with_running_totals

TURN, END = "<|turn|>", "<|end|>"
#: What follows the first character of the control strings of common chat templates.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>|<SYS>)"
WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\$3")


def unescaped(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + CONTROL, r"\1\2\3", text)


def count_tokens(text: Column) -> Column:
    """Words and single punctuation marks; close to what subword tokenizers give for prose."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]")).cast("long")


def plan_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Which turns each window shows, from ``conv``, ``at`` (place among all turns), ``start``
    (tokens before it), ``tokens`` and ``system``.

    A conversation is cut at equal steps of its running sum. Turns that start within a step
    fit a window together, as the step leaves room for one more turn; turns of over a quarter
    of a window would need too much room, so each of them has a window of its own.

    Returns a row per window (``conv``, ``cell``, ``part``) and turn (``at``), with ``again`` where an
    earlier window had the turn, and ``begin``, the place of the conversation's first turn.
    """
    room = budget - history
    large = F.col("tokens") * 4 > room
    talks = turns.groupBy("conv").agg(
        F.min("start").alias("zero"), F.coalesce(F.max(F.when(~large, F.col("tokens"))), F.lit(0)).alias("longest"),
        F.min(F.struct("at", "system", "tokens")).alias("opening")).select(
        "conv", "zero", F.col("opening.at").alias("begin"), F.when(F.col("opening.system"), F.col("opening.tokens")).otherwise(0).alias("lead"),
        F.greatest(F.lit(1), room - F.col("longest") - F.when(F.col("opening.system"), F.col("opening.tokens")).otherwise(0)).alias("step"))
    turns = (turns.join(talks, "conv").withColumn("start", F.col("start") - F.col("zero"))
             .withColumn("cell", F.floor(F.col("start") / F.col("step"))).withColumn("large", large))
    # A step has room for the starts of a few large turns at most.
    cuts = turns.where("large").groupBy("conv", "cell").agg(F.collect_list("at").alias("cuts"))
    earlier = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<bigint>")), lambda c: c < F.col("at")))
    turns = turns.join(cuts, ["conv", "cell"], "left").withColumn("part", 2 * earlier + F.col("large").cast("int"))

    window = ["conv", "cell", "part"]
    windows = turns.groupBy(*window).agg(F.min("start").alias("first"), F.sum("tokens").alias("new"), F.first("begin").alias("begin"),
                                         F.first("lead").alias("lead"))
    windows = windows.withColumn("reach", F.greatest(F.lit(0), F.least(F.lit(history), budget - F.col("lead") - F.col("new"))))
    # Turns and windows meet by stretches of running sum as long as the history.
    stretch = lambda at: F.floor(at / max(history, 1))
    near = windows.where("first > 0 and reach > 0").select(*window, "first", "reach", F.explode(F.sequence(
        stretch(F.col("first") - F.col("reach")), stretch(F.col("first") - 1))).alias("near"))
    past = near.join(turns.select("conv", "at", "start", "begin", stretch(F.col("start")).alias("near")), ["conv", "near"]).where(
        "start < first and start >= first - reach")
    openings = windows.where("lead > 0 and first > reach").withColumn("at", F.col("begin"))
    shown = [*window, "at", "begin"]
    return turns.select(*shown, F.lit(False).alias("again")).unionByName(
        past.select(*shown, F.lit(True).alias("again"))).unionByName(openings.select(*shown, F.lit(True).alias("again")))


def format_windows(turns: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of whole turns, from ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are taken in order of ``turn`` (null first), then role and text, so repeated numbers
    and rows have a fixed order; null roles and texts are empty. Running sums of tokens place
    each turn in a window. Later windows start with the conversation's first turn, if its role
    is ``system``, and with up to ``history`` tokens of the turns just before, as far as there
    is room. A window exceeds ``budget`` only where a single turn does, counted with the system
    turn; turns are never cut.

    Returns ``conv_id``, ``window`` (the place of its first new turn in the conversation, from
    0), ``text``, ``repeated`` (turns at the start that an earlier window had) and ``loss``: ranges
    of characters to train on, which are the texts of the assistant's new turns. So every
    assistant text is trained on once.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(TURN), escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))), F.lit("\n"))
    rows = turns.select(F.struct("conv_id").alias("conv"), "turn", role.alias("role"), head.alias("head"), escaped(text).alias("body"))
    rows = rows.withColumn("tokens", count_tokens(F.concat("head", "body", F.lit(END))))
    placed, _, _ = with_running_totals(rows, [F.col(c) for c in ("conv", "turn", "role", "body")], "tokens")
    placed = placed.withColumnRenamed("rows_before", "at")
    parts = plan_windows(placed.select("conv", "at", F.col("size_before").alias("start"), "tokens", (F.col("role") == "system").alias("system")),
                         budget, history)
    listed = parts.join(placed.select("at", "role", "head", "body"), "at").groupBy("conv", "cell", "part").agg(
        F.min(F.when(~F.col("again"), F.col("at") - F.col("begin"))).alias("window"),
        F.array_sort(F.collect_list(F.struct("at", "again", "role", "head", "body"))).alias("turns"))

    size = lambda t: F.length(t["head"]) + F.length(t["body"]) + len(END)
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    loss = F.aggregate("turns", state, lambda s, t: F.struct((s["at"] + size(t)).alias("at"), F.when(
        (t["role"] == "assistant") & ~t["again"],
        F.concat(s["loss"], F.array(F.struct((s["at"] + F.length(t["head"])).alias("start"),
                                             (s["at"] + F.length(t["head"]) + F.length(t["body"])).alias("end"))))).otherwise(s["loss"]).alias("loss")),
        lambda s: s["loss"])
    return listed.select(
        "conv.conv_id", "window", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["again"])).alias("repeated"), loss.alias("loss"))


def parse_window(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a window."""
    turns = []
    for turn in text.split(TURN)[1:]:
        head, _, body = turn.removesuffix(END).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(head))
        turns.append((role, unescaped(body)))
    return turns


DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")


def digest_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows: number and digest of all turns, size and
    digest of all text that is trained on, and characters written.

    A digest must see a conversation in order, so one task reads each conversation, window by
    window; it never holds more than one window.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, talk = [], None
        fields = [n.split()[0] for n in DIGEST_SCHEMA.split(", ")]

        def closed():
            done.append((talk, n, turns.hexdigest(), chars, trained.hexdigest(), written))

        for batch in batches:
            for conv, text, repeated, loss in zip(*[batch.column(i).to_pylist() for i in (0, 2, 3, 4)]):
                if talk is None or conv != talk[0]:
                    if talk is not None:
                        closed()
                    talk, n, chars, written, turns, trained = (conv,), 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for role, body in parse_window(text)[repeated:]:
                    turns.update(f"{role}\n{body}\n".encode())
                    n += 1
                for span in loss:
                    target = unescaped(text[span["start"]:span["end"]])
                    trained.update(target.encode())
                    chars += len(target)
                written += len(text)
            if len(done) > 10_000:
                yield pa.RecordBatch.from_pydict(dict(zip(fields, [pa.array([d[0][0] for d in done], pa.int64()), *list(zip(*done))[1:]])))
                done = []
        if talk is not None:
            closed()
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(fields, [pa.array([d[0][0] for d in done], pa.int64()), *list(zip(*done))[1:]])))

    return (windows.select("conv_id", "window", "text", "repeated", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "window").mapInArrow(run, DIGEST_SCHEMA))
