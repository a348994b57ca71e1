"""Mix document sources to target weights that change over the course of training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..sources.sinks import written_once
from ..sources.tables import read_table
from .running_totals import with_running_totals
from .stored_rows import with_row_keys

WORD = r"[^\x20\x09-\x0D]+"
MAX_SOURCES = 100_000  # the mix is a stated plan over sources, held by the driver


@dataclass(frozen=True)
class Phase:
    """A stretch of training with fixed weights, one per source."""

    share: float
    weights: list[float]


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, none above ``most`` times its size; what a capped source
    cannot take goes to the others by weight, until none is above its cap."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] > most * sizes[i] * weight}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else left * weights[i] / weight if weight else 0.0
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def demand_curve(phases: list[Phase], source: int) -> list[tuple[float, float, float, float]]:
    """A source's cumulative demand, from integrating its share of the weights over time:
    straight pieces (demand from, to, time from, to), both scaled to run from 0 to 1."""
    rates = [p.weights[source] / (sum(p.weights) or 1) for p in phases]
    whole, length = sum(r * p.share for r, p in zip(rates, phases)), sum(p.share for p in phases)
    pieces, demand, time = [], 0.0, 0.0
    for rate, phase in zip(rates, phases):
        more = rate * phase.share / whole if whole else phase.share / length
        if more > 0:
            pieces.append((demand, demand + more, time, time + phase.share / length))
        demand, time = demand + more, time + phase.share / length
    return pieces


def warming_phases(weights: list[float], tilt: float = 0.2) -> list[Phase]:
    """Two halves that average to ``weights``: the heaviest sources get ``tilt`` less than
    their weight in the first half and as much more in the second; the others make up for it."""
    if not weights:
        return [Phase(1.0, [])]
    top, total = max(weights), sum(weights)
    heavy = sum(w for w in weights if w == top) / total
    rest = tilt * heavy / (1 - heavy) if heavy < 1 else 0.0
    tilt = tilt if heavy < 1 else 0.0
    return [Phase(0.5, [w * (1 - sign * tilt if w == top else 1 + sign * rest) for w in weights])
            for sign in (1, -1)]


def plan_mixture(rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), epochs: float = 1.5,
                 most: float = 2.0) -> DataFrame:
    """Decide how often, and when, each document is read.

    ``rows`` has ``source``, ``size`` (tokens), ``doc_id``, by whose hash the documents of a
    source are shuffled, and ``key``, which is unique. Sources, in code-point order with null last, weigh
    ``weights`` in turn and share ``epochs`` times all tokens; none gets more than ``most``
    times its own. Each source is read in a fixed shuffled order, over and over, until its
    target is met: a document is taken once for each reading that reaches its middle. So the
    tokens taken are within half a document of the target, and no document is taken more
    than ``most`` times (rounded up).

    Adds ``source_size``, ``target``, ``copies``, and ``positions``: for every copy the point
    in training (0 to 1) at which the source's cumulative demand reaches it.
    """
    spark = rows.sparkSession
    order = [F.col("source").isNull(), F.col("source"), F.xxhash64("doc_id"), F.col("key")]
    placed, _, total = with_running_totals(rows, order, "size")
    sources = (placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("size_before").alias("source_start"))
               .orderBy(F.col("source").isNull(), "source").limit(MAX_SOURCES + 1).collect())
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    sizes = [s["source_size"] for s in sources]
    weighed = [float(weights[i % len(weights)]) for i in range(len(sources))]
    targets, phases = capped_targets(sizes, weighed, epochs * total, most), warming_phases(weighed)
    plan = spark.createDataFrame(
        [(s["source"], s["source_size"], s["source_start"], t, demand_curve(phases, i))
         for i, (s, t) in enumerate(zip(sources, targets))],
        "mix_source string, source_size long, source_start long, target double, "
        "curve array<struct<d0: double, d1: double, t0: double, t1: double>>")
    joined = placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("mix_source")))

    middle = F.col("size_before") - F.col("source_start") + F.col("size") / 2
    readings = F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1))
    reached = F.transform(readings, lambda e: e * F.col("source_size") + middle)
    taken = F.filter(reached, lambda at: at < F.col("target"))

    def when(at):
        share = at / F.col("target")
        piece = F.element_at(F.filter("curve", lambda c: (share < c["d1"]) | (c["t1"] >= 1 - 1e-9)), 1)
        return piece["t0"] + (share - piece["d0"]) / (piece["d1"] - piece["d0"]) * (piece["t1"] - piece["t0"])

    return (joined.withColumn("positions", F.transform(taken, when))
            .withColumn("copies", F.size("positions").cast("long"))
            .drop("mix_source", "source_start", "curve", "rows_before", "size_before"))


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _sized(keyed: DataFrame) -> DataFrame:
    """The rows that ``plan_mixture`` takes, from documents with row keys."""
    return keyed.select(F.struct("file", "row").alias("key"), "doc.doc_id", F.col("doc.source").alias("source"),
                        word_count(F.col("doc.text")).alias("size"))


def _in_training_order(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents in the order of their positions in ``plan``, each once for every position."""
    placed = plan.select("key.file", "key.row", F.explode("positions").alias("position"))
    return (keyed.join(placed, ["file", "row"]).repartitionByRange("position", "file", "row")
            .sortWithinPartitions("position", "file", "row"))


def mix_documents(spark, folder: str) -> DataFrame:
    """How many words of every document the mix takes, counted in the mix itself, with its source's
    size and target. ``places`` tells where in the mix, which starts with place 0, it is read."""
    keyed = with_row_keys(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    plan = written_once(plan_mixture(_sized(keyed)), "mixture-plan")
    read = written_once(_in_training_order(keyed, plan).select(
        F.struct("file", "row").alias("key"), word_count(F.col("doc.text")).alias("words"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place")), "mixture")
    # One row for each partition of the mix: how many documents come before it.
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    starts = read.groupBy("part").agg(F.count("*").alias("n")).select("part", before.alias("start"))
    taken = read.join(F.broadcast(starts), "part").groupBy("key").agg(
        F.sum("words").alias("words"), F.sort_array(F.collect_list(F.col("start") + F.col("place"))).alias("places"))
    return plan.join(taken, "key", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0)).cast("long").alias("taken"), "copies", "positions",
        F.coalesce("places", F.array().cast("array<long>")).alias("places"))


def mix_stored_documents(docs: DataFrame) -> DataFrame:
    """The documents in training order, each as often as the mix takes it. The columns are
    those of ``docs``; the order is that of the partitions and of the rows within them."""
    keyed = with_row_keys(docs)
    return _in_training_order(keyed, plan_mixture(_sized(keyed))).select("doc.*")
