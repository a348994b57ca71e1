"""Report each device's exposures as they open and close, while its inventory lands.

A snapshot is what a device reported at one time. An exposure opens with a snapshot that has it when
the one before does not, and closes with the next snapshot that lacks it. Snapshots may land in
pieces, late or in another order. So each device's state keeps what its snapshots had installed, and
when new rows change which events are true, the stream withdraws the old ones and reports the right
ones. Events are stored with ``change`` 1 (reported) or -1 (withdrawn), and ``read_exposure_events``
adds them up.

The state is an aggregation in Spark's state store and each micro-batch replaces its own partition, so
a stopped stream goes on without losing or repeating an event. It holds versions, not CVEs: only where
a device's version of a title changed are CVEs looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.keys import title_key
from ..functions.versions import in_range, segment_key
from ..operators.correlate import correlation_targets
from ..operators.sizing import bounded_broadcast
from ..sources.sinks import overwrite_partition, written_once
from .incremental import ROCKSDB_PROVIDER

EVENT = ("Serial_Number", "title_key", "cve_id", "event", "event_at")
STORED_EVENTS = ("Serial_Number string, title_key string, cve_id string, event string, event_at timestamp, change int, batch_id long")


def device_events(times: list[int], exposures: dict[tuple[str, str], set[int]]) -> set[tuple[str, str, str, int]]:
    """All events of a device with snapshots at ``times``, given when it had each exposure: the rule that
    the stream follows, in its plainest form."""
    events = set()
    for (title, cve), held in exposures.items():
        exposed = False
        for at in times:
            if (at in held) != exposed:
                exposed = not exposed
                events.add((title, cve, "opened" if exposed else "closed", at))
    return events


def title_ranges(mapping: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per title key, all its affected ranges in segment mode."""
    ranges = F.struct("cve_id", "affected_key", "patched_key", "patched_version")
    return correlation_targets(mapping, catalog, "segment").groupBy(F.col("target_title_key").alias("title_key")).agg(
        F.collect_set(ranges).alias("ranges"))


def device_states(inventory: DataFrame, titles: DataFrame) -> DataFrame:
    """Per device of a stream, all that its snapshots had installed so far of the given titles, and in
    which batches each was seen. Other rows only tell that there was a snapshot."""
    rows = inventory.where("Serial_Number IS NOT NULL AND Report_Date IS NOT NULL").select(
        "Serial_Number", F.unix_micros("Report_Date").alias("at"), title_key("Application_Title").alias("installed"),
        segment_key("_Application_Version").alias("version"), F.current_timestamp().alias("seen"))
    known = F.col("title_key").isNotNull() & F.col("version").isNotNull()
    item = F.struct("at", F.when(known, F.struct("title_key", "version")).alias("app"), "seen")
    return (rows.join(titles, rows["installed"] == titles["title_key"], "left")
            .groupBy("Serial_Number").agg(F.collect_set(item).alias("items")).withColumn("now", F.current_timestamp()))


def version_changes(states: DataFrame) -> DataFrame:
    """Where the versions of a title differ between two snapshots of a device that follow each other, if
    the current batch changed that: the versions before and after (``new``), and what was thought of
    them until this batch (``old``)."""
    earlier = F.filter("items", lambda i: i["seen"] != F.col("now"))
    both = states.repartition("Serial_Number").select("Serial_Number", F.explode(F.array(
        F.struct(F.lit(True).alias("current"), F.col("items")), F.struct(F.lit(False).alias("current"), earlier.alias("items")))).alias("state"))
    items = both.select("Serial_Number", "state.current", F.sort_array(F.array_distinct("state.items.at")).alias("times"),
                        F.explode("state.items").alias("item")).where("item.app IS NOT NULL")
    following = F.get("times", F.array_position("times", F.col("item.at")).cast("int"))
    preceding = F.get("times", F.array_position("times", F.col("item.at")).cast("int") - 2)
    held = items.select("Serial_Number", "current", "item.app.title_key", "item.at", "item.app.version", preceding.alias("preceding"),
                        following.alias("following")).groupBy("Serial_Number", "title_key", "current", "at", "preceding", "following").agg(
        F.sort_array(F.collect_set("version")).alias("versions"))
    line = Window.partitionBy("Serial_Number", "title_key", "current").orderBy("at")
    none = F.array().cast("array<array<bigint>>")
    told = held.withColumns({
        "before": F.when(F.lag("at").over(line) == F.col("preceding"), F.lag("versions").over(line)).otherwise(none),
        "gone": F.col("following").isNotNull() & ~F.coalesce(F.lead("at").over(line) == F.col("following"), F.lit(False))})
    steps = told.select("Serial_Number", "title_key", "current", F.explode(F.array(
        F.struct("at", "before", F.col("versions").alias("after")),
        F.when(F.col("gone"), F.struct(F.col("following").alias("at"), F.col("versions").alias("before"), none.alias("after"))))).alias("step"))
    step = F.struct("step.before", "step.after")
    return (steps.where("step.before <> step.after").groupBy("Serial_Number", "title_key", F.col("step.at").alias("at"))
            .agg(F.max(F.when(F.col("current"), step)).alias("new"), F.max(F.when(~F.col("current"), step)).alias("old"))
            .where("NOT new <=> old"))


def changed_events(changes: DataFrame, ranges: DataFrame) -> DataFrame:
    """The events that ``version_changes`` make true (``change`` 1) or untrue (-1)."""
    def cves(versions: Column) -> Column:
        met = F.filter("ranges", lambda r: F.exists(versions, lambda v: F.coalesce(
            in_range(v, r["affected_key"], r["patched_key"], r["patched_version"], "segment"), F.lit(False))))
        return F.coalesce(F.array_distinct(met["cve_id"]), F.array().cast("array<string>"))

    sides = {f"{step}_{side}": cves(F.col(f"{step}.{side}")) for step in ("new", "old") for side in ("before", "after")}
    found = changes.join(ranges, "title_key").select("Serial_Number", "title_key", "at", *[c.alias(name) for name, c in sides.items()])
    told = []
    for event, start, end in (("opened", "before", "after"), ("closed", "after", "before")):
        new, old = (F.array_except(f"{step}_{end}", f"{step}_{start}") for step in ("new", "old"))
        told += [F.struct(F.lit(event).alias("event"), F.lit(change).alias("change"), F.array_except(these, those).alias("cves"))
                 for change, these, those in ((1, new, old), (-1, old, new))]
    return (found.select("Serial_Number", "title_key", F.timestamp_micros("at").alias("event_at"), F.explode(F.array(*told)).alias("told"))
            .select("*", "told.event", "told.change", F.explode("told.cves").alias("cve_id")).select(*EVENT, "change"))


def start_exposure_events(spark: SparkSession, landing: str, inventory_schema, mapping: DataFrame, catalog: DataFrame,
                          events_path: str, checkpoint: str, files_per_batch: int = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Start following the inventory files (Parquet) that land under ``landing``. Returns the
    running query; each batch stores its events in ``events_path``."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    inventory = spark.readStream.schema(inventory_schema).option("maxFilesPerTrigger", str(files_per_batch)).parquet(landing)
    stored = written_once(title_ranges(mapping, catalog), "title-ranges")  # every batch reads them
    ranges, titles = bounded_broadcast(stored), bounded_broadcast(stored.select("title_key"))

    def store(batch: DataFrame, batch_id: int) -> None:
        overwrite_partition(changed_events(version_changes(batch), ranges), events_path, batch_id=batch_id)

    writer = device_states(inventory, titles).writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_exposure_events(spark: SparkSession, path: str) -> DataFrame:
    """The events that hold now: those reported and not withdrawn."""
    return (spark.read.schema(STORED_EVENTS).parquet(path).groupBy(*EVENT).agg(F.sum("change").alias("change"))
            .where("change > 0").drop("change"))
