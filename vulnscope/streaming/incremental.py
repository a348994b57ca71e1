"""Correlate inventory as it lands, emitting each match key once.

Inventory files land under one folder; the stream joins each micro-batch to the fixed
catalogue and alias table (a static side, broadcast if its size allows; otherwise devices are
dealt to several copies of it, so that a title found everywhere doesn't end up in one task). For every inventory row
the preferred passing range is picked without any state: the targets hold, per title key
and CVE, all ranges already sorted in preference order, and the first one that passes the
version test wins. Because every row of a match key meets the same ranges, any batch
that first sees a key emits the same values the batch job would. So an installed application
has all its matches emitted when it first lands. A streaming de-duplication keeps the installed
applications already seen in the state store, of which there are far fewer than matches, and
one repeated by later or late rows is not matched again. Each micro-batch writes its new
matches, and one ticket payload per match, to partitions named by the batch id; after a
stop Spark reruns an unfinished batch with the same input and state, and the rerun
replaces its own partitions, so the output is exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.keys import title_key
from ..functions.versions import in_range, may_have_key, version_keys
from ..operators.alerts import DEFAULT_PROJECT, ticket_outbox_rows, ticket_payloads
from ..operators.correlate import correlation_targets
from ..operators.sizing import bounded_broadcast, fits_broadcast
from ..sources.sinks import overwrite_partition, written_once
from ..schemas import INVENTORY_COLUMNS, MATCH_COLUMNS, MATCH_KEY, MATCHES

TARGET_COPIES = 16
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ranked_targets(mapping: DataFrame, catalog: DataFrame, mode: str) -> DataFrame:
    """Per (title key, CVE): its ranges as an array sorted in preference order (highest
    target rank first)."""
    targets = correlation_targets(mapping, catalog, mode)
    ranked = F.struct("target_rank", F.col("patched_key").alias("rank_key"), "patched_version", "cvss_score",
                      "affected_version", "kev_description", "affected_key")
    return targets.groupBy("target_title_key", "cve_id").agg(
        F.sort_array(F.collect_list(ranked), asc=False).alias("ranges"))


def row_matches(inventory: DataFrame, targets: DataFrame, mode: str) -> DataFrame:
    """Each inventory row's match per CVE, with the preferred passing range (stateless).

    Adaptive execution cannot split a frequent title in a stateful stream. So where the targets
    are too large to be broadcast, each is joined in ``TARGET_COPIES`` copies, one per share of
    the devices.
    """
    copies = 1 if fits_broadcast(targets) else TARGET_COPIES
    shares = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    targets = F.broadcast(targets) if copies == 1 else targets.withColumn("target_share", shares)
    inv = inventory.select(*INVENTORY_COLUMNS, title_key("Application_Title").alias("title_key"),
                           version_keys("_Application_Version", mode).alias("installed_key")
                           ).where(F.col("installed_key").isNotNull())
    same = inv["title_key"] == targets["target_title_key"]
    if copies > 1:
        same &= F.pmod(F.xxhash64(inv["Computer_Name"]), F.lit(copies)) == targets["target_share"]
    joined = inv.join(targets, same)
    passing = F.filter("ranges", lambda r: F.coalesce(
        in_range(F.col("installed_key"), r["affected_key"], r["rank_key"], r["patched_version"], mode),
        F.lit(False)))
    best = joined.select(*INVENTORY_COLUMNS, "cve_id", F.get(passing, 0).alias("best"))
    return best.where(F.col("best").isNotNull()).select(
        *MATCH_KEY, *[F.col(f"best.{c}").alias(c) for c in MATCH_COLUMNS if c not in MATCH_KEY])


def new_installs(inventory: DataFrame, targets: DataFrame, mode: str) -> DataFrame:
    """Each installed application of a stream when it first lands, if its title has any ranges."""
    titles = bounded_broadcast(targets.select("target_title_key").distinct())
    landed = inventory.where(may_have_key("_Application_Version", mode)).select(*INVENTORY_COLUMNS)
    reached = landed.join(titles, title_key("Application_Title") == titles["target_title_key"], "left_semi")
    return reached.dropDuplicates(list(INVENTORY_COLUMNS))


def start_incremental_correlation(spark: SparkSession, landing: str, inventory_schema,
                                  mapping: DataFrame, catalog: DataFrame, mode: str,
                                  matches_path: str, checkpoint: str, files_per_batch: int = 1,
                                  available_now: bool = True, outbox_path: str | None = None,
                                  project: str = DEFAULT_PROJECT) -> StreamingQuery:
    """Start correlating inventory files landing under ``landing`` (Parquet). Each batch's
    new matches go to ``matches_path`` (partition ``batch_id``) and, when ``outbox_path``
    is given, one ticket payload per new match to that outbox (channel 'ticket', run
    ``stream-<batch id>``). Returns the running query."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    inventory = (spark.readStream.schema(inventory_schema)
                 .option("maxFilesPerTrigger", str(files_per_batch))
                 .parquet(landing))
    targets = written_once(ranked_targets(mapping, catalog, mode), "ranked-targets")  # every batch reads them
    new_matches = row_matches(new_installs(inventory, targets, mode), targets, mode)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        overwrite_partition(batch, matches_path, batch_id=batch_id)
        if outbox_path:
            stored = spark.read.schema(MATCHES).parquet(f"{matches_path}/batch_id={batch_id}")
            run = f"stream-{batch_id}"
            overwrite_partition(ticket_outbox_rows(ticket_payloads(stored, project), F.lit(run)), outbox_path, channel="ticket", run_id=run)

    writer = (new_matches.writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
