"""Bring inventory sources into the one three-column inventory shape."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from ..schemas import INTUNE_COLUMN_MAP, INVENTORY_COLUMNS


def conform_inventory(df: DataFrame, column_map: Mapping[str, str],
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename a source's columns onto the inventory shape, keeping ``keep`` extras.

    Values are unchanged. A source missing one of the three columns is rejected.
    """
    renamed = df.withColumnsRenamed(dict(column_map))
    missing = [c for c in INVENTORY_COLUMNS if c not in renamed.columns]
    if missing:
        raise ValueError(f"inventory source lacks columns {missing}")
    return renamed.select(*INVENTORY_COLUMNS, *keep)


def conform_intune(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The second source's device, app and version columns as the inventory columns."""
    return conform_inventory(df, INTUNE_COLUMN_MAP, keep)


def union_inventories(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One inventory of all sources, each row tagged with its source name."""
    tagged = [df.select(*INVENTORY_COLUMNS, F.lit(name).alias("source")) for name, df in sources.items()]
    result = tagged[0]
    for df in tagged[1:]:
        result = result.unionByName(df)
    return result


def unified_inventory(jamf: DataFrame, intune: DataFrame) -> DataFrame:
    """Both device-management sources in the inventory shape, tagged 'jamf' or 'intune'."""
    return union_inventories({"jamf": jamf, "intune": conform_intune(intune)})


def chosen_inventory(jamf: DataFrame, intune: DataFrame, source: str) -> DataFrame:
    """The inventory of one source ('jamf' or 'intune') or of both ('all'), tagged by source."""
    sources = {"jamf": jamf, "intune": conform_intune(intune)}
    if source != "all":
        if source not in sources:
            raise ValueError(f"source must be 'all' or one of {tuple(sources)}, got {source!r}")
        sources = {source: sources[source]}
    return union_inventories(sources)
