"""Find versions that end an exposure for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from .correlate import correlation_candidates, correlation_targets
from .sizing import bounded_broadcast


def safe_versions(targets: DataFrame) -> DataFrame:
    """Per title key, the listed versions that lie in no affected range, as an array of (key,
    version) in version order, from the targets of a correlation in segment mode.

    Range starts and listed versions are swept in version order: a version is affected if a range
    that started at or before it reaches beyond it. So ranges are never compared with each other,
    however many overlap. Of texts with one key the first in code point order is kept.
    """
    starts = targets.select("target_title_key", F.col("affected_key").alias("key"), F.col("patched_key").alias("reach"),
                            F.col("patched_version").isNull().alias("only_this"), F.lit(None).cast("string").alias("version"))
    listed = targets.select("target_title_key", F.explode(F.array("affected_version", "patched_version")).alias("version"),
                            "affected_version", "affected_key", "patched_key").select(
        "target_title_key", F.when(F.col("version") == F.col("affected_version"), F.col("affected_key")).otherwise(F.col("patched_key")).alias("key"),
        F.lit(None).cast("array<bigint>").alias("reach"), F.lit(False).alias("only_this"), "version")
    swept = starts.unionByName(listed.where("version IS NOT NULL AND key IS NOT NULL").distinct())
    so_far = Window.partitionBy("target_title_key").orderBy("key")
    affected = F.coalesce(F.max("reach").over(so_far) > F.col("key"), F.lit(False)) | F.max("only_this").over(
        Window.partitionBy("target_title_key", "key"))
    free = swept.withColumn("affected", affected).where("version IS NOT NULL AND NOT affected")
    return (free.groupBy("target_title_key", "key").agg(F.min("version").alias("version"))
            .groupBy(F.col("target_title_key").alias("title_key")).agg(F.sort_array(F.collect_list(F.struct("key", "version"))).alias("safe")))


def safe_upgrade_versions(inventory: DataFrame, mapping: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per exposed title and version, its number of CVEs and ``safe_version``: the smallest listed
    version above the installed one that no catalogued range of the title affects, or NULL.

    The inventory is reduced to its distinct titles and versions before it is correlated.
    """
    installs = inventory.groupBy("Application_Title", "_Application_Version").agg(F.min("Computer_Name").alias("Computer_Name"))
    targets = bounded_broadcast(correlation_targets(mapping, catalog, "segment"))
    exposed = (correlation_candidates(installs, mapping, catalog, "segment", targets=targets)
               .groupBy("Application_Title", "_Application_Version", "title_key", "installed_key")
               .agg(F.count_distinct("cve_id").alias("cve_count")))
    above = F.filter("safe", lambda v: v["key"] > F.col("installed_key"))
    return exposed.join(bounded_broadcast(safe_versions(targets)), "title_key", "left").select(
        "Application_Title", "_Application_Version", "cve_count", F.get(above, 0)["version"].alias("safe_version"))
