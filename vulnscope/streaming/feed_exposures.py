"""Find what each landed feed fetch exposes in the inventory already stored.

Every micro-batch of feed entries is enriched and correlated with the whole inventory. Match
keys that an earlier batch exposed are left out, so each exposure is stored, and its ticket
queued, once, with the fetch that first exposed it.

What earlier batches exposed follows from the ranges they brought and the installed applications
they met. The stream keeps both next to its checkpoint, so neither stored exposures nor new ones
are shuffled. A batch replaces its own partitions, so a batch that Spark repeats after a stop
changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.keys import title_key
from ..functions.versions import in_range, may_have_key, version_keys
from ..operators.alerts import DEFAULT_PROJECT, ticket_outbox_rows, ticket_payloads
from ..operators.correlate import RANGE_COLUMNS, correlation_targets
from ..operators.enrich import enrich_feed
from ..operators.sizing import bounded_broadcast
from ..schemas import INVENTORY_COLUMNS, MATCH_KEY, MATCHES
from ..sources.sinks import overwrite_partition, path_exists

FEED_EXPOSURES = T.StructType([*MATCHES.fields, T.StructField("first_fetch_id", T.LongType()),
                               T.StructField("batch_id", T.LongType())])


def read_feed_exposures(spark: SparkSession, path: str) -> DataFrame:
    """Stored exposures: match columns, first_fetch_id and the batch that stored them."""
    return spark.read.schema(FEED_EXPOSURES).parquet(path)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows that batches stored under ``path``, with their ``batch_id``."""
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def new_exposures(installed: DataFrame, ranges: DataFrame, batch_id: int, mode: str) -> DataFrame:
    """Matches of ``installed`` with the ranges of batch ``batch_id``, without those that an earlier
    batch exposed. Both inputs carry the ``batch_id`` that brought them: an application is
    exposed only by batches that met it. ``installed`` has each application once."""
    by_exposure = ranges.groupBy("target_title_key", "cve_id")
    version_range = ("affected_key", "patched_key", "patched_version")
    now = F.col("batch_id") == batch_id
    columns = ["target_rank", "fetch_id", *dict.fromkeys([*version_range, *RANGE_COLUMNS])]
    targets = bounded_broadcast(by_exposure.agg(
        F.sort_array(F.collect_list(F.when(now, F.struct(*columns))), asc=False).alias("ranges"),
        F.collect_set(F.when(~now, F.struct("batch_id", *version_range))).alias("earlier")).where(F.size("ranges") > 0))
    rows = installed.select(*INVENTORY_COLUMNS, F.col("batch_id").alias("met_in"), title_key("Application_Title").alias("title_key"),
                            version_keys("_Application_Version", mode).alias("installed_key"))

    def passes(r):
        return F.coalesce(in_range(F.col("installed_key"), *[r[c] for c in version_range], mode), F.lit(False))

    found = (rows.join(targets, rows["title_key"] == targets["target_title_key"])
             .withColumn("met", F.filter("ranges", passes))
             .where((F.size("met") > 0) & ~F.exists("earlier", lambda r: (r["batch_id"] >= F.col("met_in")) & passes(r))))
    return found.select(*MATCH_KEY, *[F.col("met")[0][c].alias(c) for c in RANGE_COLUMNS],
                        F.array_min(F.transform("met", lambda r: r["fetch_id"])).alias("first_fetch_id"))


def start_feed_correlation(spark: SparkSession, landing: str, feed_schema: T.StructType, details: DataFrame,
                           mapping: DataFrame, inventory: DataFrame, mode: str, exposures_path: str,
                           outbox_path: str, checkpoint: str, files_per_batch: int = 1,
                           available_now: bool = True, project: str = DEFAULT_PROJECT) -> StreamingQuery:
    """Start correlating feed fetches (Parquet files landing in fetch order under ``landing``)
    with the inventory. Returns the running query."""
    feed = (spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", str(files_per_batch))
            .option("recursiveFileLookup", "true").parquet(landing))

    installed_path, ranges_path = os.path.join(checkpoint, "installed"), os.path.join(checkpoint, "ranges")
    installed = inventory.where(may_have_key("_Application_Version", mode)).select(*INVENTORY_COLUMNS).distinct()
    met = []

    def store(batch: DataFrame, batch_id: int) -> None:
        if not met:  # the inventory may have grown since an earlier start
            known = _stored(spark, installed_path, installed.schema).where(F.col("batch_id") < batch_id)
            same = F.lit(True)
            for c in INVENTORY_COLUMNS:
                same &= installed[c].eqNullSafe(known[c])
            overwrite_partition(installed.join(known, same, "left_anti") if batch_id > 0 else installed, installed_path, batch_id=batch_id)
            met.append(batch_id)
        ranges = correlation_targets(mapping, enrich_feed(batch, details), mode, ("fetch_id",))
        overwrite_partition(ranges, ranges_path, batch_id=batch_id)
        until = F.col("batch_id") <= batch_id
        found = new_exposures(_stored(spark, installed_path, installed.schema).where(until),
                              _stored(spark, ranges_path, ranges.schema).where(until), batch_id, mode)
        overwrite_partition(found, exposures_path, batch_id=batch_id)
        new = read_feed_exposures(spark, exposures_path).where(F.col("batch_id") == batch_id)
        overwrite_partition(ticket_outbox_rows(ticket_payloads(new, project), F.lit(f"feed-{batch_id}")),
                            outbox_path, channel="ticket", run_id=f"feed-{batch_id}")

    writer = feed.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
