"""Compare the two version modes and report how version texts parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.keys import title_key
from ..functions.versions import in_range, may_have_key, numeric_version, parse_status, segment_key
from ..schemas import INVENTORY_COLUMNS, MATCH_KEY
from .correlate import correlation_targets
from .sizing import bounded_broadcast


def mode_disagreement(inventory: DataFrame, mapping: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match keys found by exactly one of the two modes.

    Both version tests run in one pass: the inventory is joined once to targets carrying
    both modes' keys, on the title key with either test as the residual condition, and
    one aggregation per match key records which modes matched.
    """
    numeric = correlation_targets(mapping, catalog, "numeric").select(
        "target_title_key", "cve_id", "affected_version", "patched_version",
        F.col("affected_key").alias("ak_numeric"), F.col("patched_key").alias("pk_numeric"))
    targets = bounded_broadcast(numeric.select(
        "*", segment_key("affected_version").alias("ak_segment"),
        segment_key("patched_version").alias("pk_segment")))
    early = inventory.where(may_have_key("_Application_Version", "numeric")
                            | may_have_key("_Application_Version", "segment"))
    inv = early.select(
        *INVENTORY_COLUMNS,
        title_key("Application_Title").alias("title_key"),
        numeric_version("_Application_Version").alias("ik_numeric"),
        segment_key("_Application_Version").alias("ik_segment"),
    )
    numeric_test = F.coalesce(in_range(inv["ik_numeric"], targets["ak_numeric"], targets["pk_numeric"],
                                       targets["patched_version"], "numeric"), F.lit(False))
    segment_test = F.coalesce(in_range(inv["ik_segment"], targets["ak_segment"], targets["pk_segment"],
                                       targets["patched_version"], "segment"), F.lit(False))
    joined = inv.join(targets, (inv["title_key"] == targets["target_title_key"])
                      & (numeric_test | segment_test))
    flags = joined.select(*MATCH_KEY, numeric_test.alias("n"), segment_test.alias("s")).groupBy(
        *MATCH_KEY).agg(F.max("n").alias("in_numeric"), F.max("s").alias("in_segment"))
    return flags.where(F.col("in_numeric") != F.col("in_segment"))


def catalog_version_texts(catalog: DataFrame) -> DataFrame:
    """Every version and less_than text in the catalogue, one row per occurrence."""
    ranges = (catalog.select(F.explode("affected_products").alias("ap"))
              .select(F.explode("ap.versions").alias("v")).where(F.col("v").isNotNull()))
    return ranges.select(F.explode(F.array("v.version", "v.less_than")).alias("version"))


def version_parse_report(inventories: list[DataFrame], catalog: DataFrame) -> DataFrame:
    """Per distinct version text: its numeric value, segment key, parse status and the
    number of inventory rows and catalogue entries carrying it. Texts are counted first
    (partial aggregation absorbs common versions), then parsed once per distinct text."""
    texts = catalog_version_texts(catalog)
    for inv in inventories:
        texts = texts.unionByName(inv.select(F.col("_Application_Version").alias("version")))
    counted = (texts.where(F.col("version").isNotNull())
               .groupBy("version").agg(F.count("*").alias("occurrences")))
    return counted.select(
        "version",
        numeric_version("version").alias("numeric_value"),
        segment_key("version").alias("segment_key"),
        parse_status("version").alias("status"),
        "occurrences",
    )


def normalize_versions(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """Add the comparable keys of a version column under both modes and its parse status:
    ``<prefix>numeric_value``, ``<prefix>segment_key``, ``<prefix>status``."""
    return df.withColumns({
        f"{prefix}numeric_value": numeric_version(column),
        f"{prefix}segment_key": segment_key(column),
        f"{prefix}status": parse_status(column),
    })
