"""Join keys for application titles and catalogue products."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_key(title: Column | str) -> Column:
    """Title join key: every literal '.app' removed (case-sensitive), then lower-cased.

    No trimming: ' Viewer' and 'Viewer' stay different, and 'Viewer.APP' keeps its suffix
    as 'viewer.app'. Both sides of the title join use this same rule.
    """
    return F.lower(F.replace(_col(title), F.lit(".app"), F.lit("")))


def product_key(product: Column | str) -> Column:
    """Product join key: lower-cased, untrimmed."""
    return F.lower(_col(product))
