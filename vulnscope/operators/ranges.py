"""Flatten the nested catalogue into affected version ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.keys import product_key

RANGE_COLUMNS = ("cve_id", "product", "kev_description", "cvss_score", "affected_version",
                 "patched_version")


def flatten_ranges(catalog: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per catalogue row, product element and version element.

    The product is the element's own, else the row's top-level ``product``. NULL or empty
    arrays and NULL elements give no row. Values are not trimmed or case-folded. ``carry``
    names further catalogue columns kept on each range.
    """
    products = catalog.select(
        "cve_id", "description", "cvss_score", *carry,
        F.col("product").alias("row_product"),
        F.explode("affected_products").alias("ap"),
    )
    versions = products.select(
        "cve_id", "description", "cvss_score", *carry,
        F.coalesce(F.col("ap.product"), F.col("row_product")).alias("product"),
        F.explode("ap.versions").alias("v"),
    ).where(F.col("v").isNotNull())
    return versions.select(
        "cve_id", "product",
        F.col("description").alias("kev_description"),
        "cvss_score",
        F.col("v.version").alias("affected_version"),
        F.col("v.less_than").alias("patched_version"),
        *carry,
    )


def kev_version_ranges(catalog: DataFrame) -> DataFrame:
    """Distinct ranges; loading the same catalogue rows again changes nothing."""
    return flatten_ranges(catalog).distinct()


def marker_ranks(markers: DataFrame) -> DataFrame:
    """How each product's version markers order, from ``product``, ``marker`` and ``rank``.

    Returns ``marked_product`` (trimmed product key) and ``marker_ranks``, its markers in lower
    case with their ranks, sorted. A marker with two ranks keeps the lower one.
    """
    named = markers.where(F.col("product").isNotNull() & F.col("marker").isNotNull() & F.col("rank").isNotNull())
    ranks = named.groupBy(F.trim(product_key("product")).alias("marked_product"), F.lower("marker").alias("marker")).agg(
        F.min("rank").alias("rank"))
    return ranks.groupBy("marked_product").agg(F.sort_array(F.collect_list(F.struct("marker", "rank"))).alias("marker_ranks"))
