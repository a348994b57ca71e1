"""Resolve inventory titles through the alias table, and audit what does not resolve."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.keys import product_key, title_key
from .ranges import flatten_ranges
from .sizing import bounded_broadcast


def resolve_products(inventory: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every (inventory row, alias row) pair with equal non-NULL title keys.

    Repeated rows on either side give repeated pairs. The alias table is broadcast when
    its size is proven small, so the inventory is never shuffled.
    """
    aliases = bounded_broadcast(mapping.select(
        title_key("jamf_app_title").alias("alias_key"), "kev_product",
    ).where(F.col("alias_key").isNotNull()))
    inv = inventory.select("Computer_Name", "Application_Title", "_Application_Version",
                           title_key("Application_Title").alias("title_key"))
    return (inv.join(aliases, inv["title_key"] == aliases["alias_key"])
            .select("Computer_Name", "Application_Title", "_Application_Version", "kev_product"))


def _alias_keys(mapping: DataFrame) -> DataFrame:
    return (mapping.select(title_key("jamf_app_title").alias("title_key"))
            .where(F.col("title_key").isNotNull()).distinct())


def unmapped_titles(inventory: DataFrame, mapping: DataFrame) -> DataFrame:
    """Title keys of installed applications that no alias maps to, with their spread."""
    keyed = inventory.select(title_key("Application_Title").alias("title_key"),
                             "Application_Title", "Computer_Name")
    missing = keyed.join(bounded_broadcast(_alias_keys(mapping)), "title_key", "left_anti")
    return missing.groupBy("title_key").agg(
        F.count_distinct("Application_Title").alias("variants"),
        F.count("*").alias("install_count"),
        F.count_distinct("Computer_Name").alias("device_count"),
    )


def title_key_groups(inventory: DataFrame) -> DataFrame:
    """Title keys shared by more than one distinct raw title."""
    keyed = inventory.select(title_key("Application_Title").alias("title_key"), "Application_Title")
    return (keyed.groupBy("title_key")
            .agg(F.count_distinct("Application_Title").alias("variants"),
                 F.count("*").alias("install_count"))
            .where(F.col("variants") > 1))


def unmatched_catalog_products(catalog: DataFrame, mapping: DataFrame) -> DataFrame:
    """Catalogue product keys that no alias points to, with their number of CVEs."""
    products = (flatten_ranges(catalog)
                .select(product_key("product").alias("product_key"), "cve_id")
                .where(F.col("product_key").isNotNull()))
    targets = (mapping.select(product_key("kev_product").alias("product_key"))
               .where(F.col("product_key").isNotNull()).distinct())
    return (products.join(bounded_broadcast(targets), "product_key", "left_anti")
            .groupBy("product_key").agg(F.count_distinct("cve_id").alias("cve_count")))
