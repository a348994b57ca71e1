"""Correlate installed applications with the catalogue's affected version ranges.

Plan: the catalogue and the alias table are small and fixed, so they are joined first into
one "targets" table keyed by title key (alias title -> product -> ranges, with version keys
precomputed). The inventory, the only large input, is scanned once and joined to the targets
on the title key with the version test as the join's residual condition; the targets are
broadcast when one aggregate job proves them small. Within each (title key, CVE) the
targets are ranked once, in preference order, on that small table; matches are then
deduplicated per match key by a hash aggregate of the best rank. Installed applications are made
distinct first, so a key repeated by many devices (one shared device name, re-sent exports)
collapses early, and only installed applications are shuffled, never their matches. The preferred range's
columns (descriptions can be long) are fetched back through the same broadcast table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.keys import product_key, title_key
from ..functions.versions import check_mode, in_range, may_have_key, rank_parts, vendor_key, vendor_parts, version_keys
from ..schemas import INVENTORY_COLUMNS, MATCH_COLUMNS, MATCH_KEY
from .ranges import flatten_ranges, marker_ranks
from .sizing import bounded_broadcast


def correlation_targets(mapping: DataFrame, catalog: DataFrame, mode: str,
                        carry: Sequence[str] = (), markers: DataFrame | None = None) -> DataFrame:
    """Ranges reachable from each alias title key, with the mode's version keys.

    ``carry`` names catalogue columns kept on each target, at their least value over the
    loads that repeat the range (such as when it was first loaded). ``markers`` (vendor mode
    only) says how vendors order their version markers; targets then carry ``marked_product`` and
    its ``marker_ranks``, by which installed versions have to be read too.
    """
    if check_mode(mode) != "vendor" and markers is not None:
        raise ValueError("version markers need vendor mode")
    ranges = flatten_ranges(catalog, tuple(carry))
    keyed = ranges.select(
        product_key("product").alias("product_key"),
        "cve_id", "kev_description", "cvss_score", "affected_version", "patched_version", *carry,
    )
    if markers is not None:
        ranks = marker_ranks(markers)
        keyed = keyed.join(ranks, F.trim("product_key") == ranks["marked_product"], "left").na.fill("", ["marked_product"])
    aliases = (mapping.select(title_key("jamf_app_title").alias("title_key"),
                              product_key("kev_product").alias("product_key"))
               .where(F.col("title_key").isNotNull() & F.col("product_key").isNotNull()))
    # Both inputs are small fixed-size tables; one distinct after the join absorbs repeated
    # aliases and ranges repeated across catalogue loads.
    reached = aliases.join(keyed, "product_key").drop("product_key")
    if carry:
        targets = reached.groupBy(*[c for c in reached.columns if c not in carry]).agg(
            *[F.min(c).alias(c) for c in carry])
    else:
        targets = reached.distinct()
    key, ranked = (lambda version: version_keys(version, mode)), []
    if markers is not None:
        ranks = F.map_from_entries("marker_ranks")
        key, ranked = (lambda version: vendor_key(version, ranks)), ["marked_product", ranks.alias("marker_ranks")]
    keyed_targets = targets.select(
        F.col("title_key").alias("target_title_key"),
        "cve_id", "kev_description", "cvss_score", "affected_version", "patched_version",
        key("affected_version").alias("affected_key"),
        key("patched_version").alias("patched_key"),
        *carry, *ranked,
    )
    # Preference within a (title key, CVE): largest patched key (NULL last), then largest
    # patched text, score, affected text, description (code point order, NULL last). The
    # highest rank is the preferred range.
    preference = Window.partitionBy("target_title_key", "cve_id").orderBy(
        "patched_key", "patched_version", "cvss_score", "affected_version", "kev_description", *carry)
    return keyed_targets.withColumn("target_rank", F.row_number().over(preference))


def correlation_candidates(inventory: DataFrame, mapping: DataFrame, catalog: DataFrame,
                           mode: str, carry: Sequence[str] = (),
                           target_carry: Sequence[str] = (),
                           targets: DataFrame | None = None) -> DataFrame:
    """Every (inventory row, range) pair that passes the mode's version test.

    ``carry`` names extra inventory columns kept on each candidate (a source tag, a landing
    time); ``target_carry`` names catalogue columns kept likewise. ``targets`` may pass
    targets already built and size-checked. Repeated inventory rows give repeated
    candidates.
    """
    if targets is None:
        targets = bounded_broadcast(correlation_targets(mapping, catalog, mode, target_carry))
    early = inventory.where(may_have_key("_Application_Version", mode))
    ranked = "marker_ranks" in targets.columns
    inv = early.select(
        *INVENTORY_COLUMNS, *carry,
        title_key("Application_Title").alias("title_key"),
        (vendor_parts("_Application_Version") if ranked else version_keys("_Application_Version", mode)).alias("installed_key"),
    )
    same_target = inv["title_key"] == targets["target_title_key"]
    if ranked:
        # The order depends on the product: a version is read once for each product its title
        # stands for, not once for each range.
        orders = bounded_broadcast(
            targets.select(F.col("target_title_key").alias("title_key"), F.col("marked_product").alias("ordered_as"),
                           F.col("marker_ranks").alias("ranks")).dropDuplicates(["title_key", "ordered_as"]))
        inv = inv.join(orders, "title_key").withColumn(
            "installed_key", rank_parts(F.col("installed_key"), F.col("ranks"))).drop("ranks")
        same_target = (inv["title_key"] == targets["target_title_key"]) & (inv["ordered_as"] == targets["marked_product"])
    # The version test is wrapped so that no "key is not NULL" filter is inferred, which would
    # parse every version twice. A NULL key still never matches.
    condition = same_target & F.coalesce(in_range(
        inv["installed_key"], targets["affected_key"], targets["patched_key"],
        targets["patched_version"], mode), F.lit(False))
    return inv.join(targets, condition, "inner")


# The range columns a match carries, in match column order.
RANGE_COLUMNS = tuple(c for c in MATCH_COLUMNS if c not in MATCH_KEY)


def best_matches(inventory: DataFrame, mapping: DataFrame, catalog: DataFrame, mode: str,
                 key: Sequence[str] = MATCH_KEY, carry: Sequence[str] = (),
                 extra: Mapping[str, Column] | None = None, target_carry: Sequence[str] = (),
                 markers: DataFrame | None = None) -> DataFrame:
    """One row per match key with its preferred range's columns, plus ``extra`` aggregates
    over the key's candidates (``carry`` and ``target_carry`` name the inventory and catalogue
    columns they need). ``markers`` gives the vendors' own version order in vendor mode."""
    extra = dict(extra or {})
    targets = bounded_broadcast(correlation_targets(mapping, catalog, mode, target_carry, markers))
    if set(carry) <= set(key):
        # Rows dealt out by the installed part of the key already hold each match key in one place, so
        # the matches, of which an installed application can have many, are not shuffled.
        installed = [c for c in key if c in inventory.columns]
        inventory = inventory.where(may_have_key("_Application_Version", mode)).select(*installed).distinct()
    candidates = correlation_candidates(inventory, mapping, catalog, mode, carry=carry, targets=targets)
    # The title key is a function of the raw title, so grouping by it too keeps the groups.
    best = candidates.groupBy(*key, "title_key").agg(
        F.max("target_rank").alias("target_rank"),
        *[agg.alias(name) for name, agg in extra.items()],
    )
    ranges = targets.select(F.col("target_title_key").alias("title_key"), "cve_id", "target_rank",
                            *RANGE_COLUMNS)
    return best.join(ranges, ["title_key", "cve_id", "target_rank"]).select(*key, *RANGE_COLUMNS, *extra)


def correlate(inventory: DataFrame, mapping: DataFrame, catalog: DataFrame,
              mode: str) -> DataFrame:
    """Matches of installed applications to catalogued vulnerable ranges (8 columns)."""
    return best_matches(inventory, mapping, catalog, mode)
