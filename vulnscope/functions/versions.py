"""Version parsing and comparison for the two correlation modes.

``numeric`` compares versions as decimal numbers, the way a plain cast would, but only
when the whole trimmed text is a decimal literal. ``segment`` compares dot-separated
integer segments, so '7.10' is after '7.9' and '2.5' equals '2.5.0'.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A decimal literal: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent. Text such as 'inf', 'NaN', '1.1f' or '0x1p3' is not a number here.
NUMERIC_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Leading numeric part of a version: optional 'v' or 'V', then dot-separated digit groups.
SEGMENT_PATTERN = r"^[vV]?([0-9]+([.][0-9]+)*)"

# Trailing zero segments, removed so that '2.5', '2.5.0' and '2.5.00' compare equal.
TRAILING_ZEROS_PATTERN = r"([.]0+)+$"

# Versions with vendor suffixes: numeric part, up to two markers with an optional number
# ('f', '-beta', '-rc2', 'f-rc1'), optional build number in parentheses (' (1148)').
VENDOR_PATTERN = (r"^[vV]?[0-9]+(?:[.][0-9]+)*(?:-?([a-zA-Z]+)[.]?([0-9]*))?"
                  r"(?:-([a-zA-Z]+)[.]?([0-9]*))?(?:\s*\(([0-9]+)\))?\z")

# Where markers stand when a vendor has not said otherwise: below 0 before the plain version.
# Single letters follow it in alphabetical order.
COMMON_MARKERS = {"dev": -4, "alpha": -3, "beta": -2, "pre": -2, "preview": -2, "rc": -1}

MODES = ("numeric", "segment", "vendor")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return mode


def numeric_version(version: Column | str) -> Column:
    """The trimmed text as a double when it is a decimal literal, else NULL."""
    text = F.trim(_col(version))
    return F.when(text.rlike(NUMERIC_PATTERN), text.try_cast("double"))


def segment_key(version: Column | str) -> Column:
    """Comparable ``array<bigint>`` key of a version, or NULL when it has no numeric part.

    The key is read from the leading numeric part of the trimmed text; trailing zero
    segments are dropped; a segment beyond the signed 64-bit range makes the whole key NULL
    (a partial key would sort below every real version). Built from code-generated
    expressions only (no lambda functions), as it runs once per inventory row.
    """
    text = F.trim(_col(version))
    core = F.regexp_extract(text, SEGMENT_PATTERN, 1)
    parts = F.split(F.regexp_replace(core, TRAILING_ZEROS_PATTERN, ""), r"\.").try_cast("array<bigint>")
    # A segment that overflowed is a NULL element; it shows as the marker when joined.
    complete = ~F.array_join(parts.cast("array<string>"), ".", "?").contains("?")
    return F.when((core != "") & complete, parts)


def parse_status(version: Column | str) -> Column:
    """'unparsed' without a segment key, 'suffix_ignored' when text follows the numeric
    part the key was read from, else 'ok'."""
    text = F.trim(_col(version))
    matched = F.regexp_extract(text, SEGMENT_PATTERN, 0)
    return (F.when(segment_key(version).isNull(), F.lit("unparsed"))
            .when(F.length(matched) < F.length(text), F.lit("suffix_ignored"))
            .otherwise(F.lit("ok")))


def _suffix_number(digits: Column) -> Column:
    """A number in a suffix: 0 when absent; one beyond 64 bits counts as the largest."""
    return F.when(digits == "", F.lit(0)).otherwise(
        F.coalesce(digits.try_cast("bigint"), F.lit(2**63 - 1))).cast("bigint")


def vendor_parts(version: Column | str) -> Column:
    """A version split for vendor order: its segment key, two markers in lower case with their
    numbers, and the build number. A suffix of another form is ignored, as in segment mode, so
    that its installs are not left out."""
    text = F.trim(_col(version))
    part = lambda group: F.regexp_extract(text, VENDOR_PATTERN, group)
    return F.struct(segment_key(version).alias("segments"),
                    F.lower(part(1)).alias("marker"), _suffix_number(part(2)).alias("number"),
                    F.lower(part(3)).alias("next_marker"), _suffix_number(part(4)).alias("next_number"),
                    _suffix_number(part(5)).alias("build"))


def _marker_rank(marker: Column, ranks: Column | None) -> Column:
    """The vendor's rank of a marker, else the common one; NULL for none or an unknown one."""
    common = F.when(F.length(marker) == 1, F.ascii(marker) - 96)
    for name, rank in COMMON_MARKERS.items():
        common = common.when(marker == name, F.lit(rank))
    common = common.cast("bigint")
    return common if ranks is None else F.coalesce(F.try_element_at(ranks, marker), common)


def rank_parts(parts: Column, ranks: Column | None = None) -> Column:
    """Comparable key of ``vendor_parts``, or NULL when there is no numeric part.

    The segment key, then an end marker (-1, so any further segment sorts higher), the rank and
    number of both markers and the build number, each 0 when absent. ``ranks`` maps markers to
    the ranks that the product's vendor gives them. So 1.0.1 < 1.0.1f < 1.0.1g < 1.0.2,
    10.0-beta < 10.0-rc1 < 10.0-rc2 < 10.0 = 10.0.0, and 1.15 < 1.15 (1148); where a vendor
    uses 'b' for beta, 1.15b < 1.15.
    """
    trailer = [F.lit(-1)]
    for marker, number in (("marker", "number"), ("next_marker", "next_number")):
        rank = _marker_rank(parts[marker], ranks)
        trailer += [F.coalesce(rank, F.lit(0)), F.when(rank.isNotNull(), parts[number]).otherwise(F.lit(0))]
    return F.concat(parts["segments"], F.array(*[c.cast("bigint") for c in [*trailer, parts["build"]]]))


def vendor_key(version: Column | str, ranks: Column | None = None) -> Column:
    """Comparable key of a version text in vendor order (see ``rank_parts``)."""
    return rank_parts(vendor_parts(version), ranks)


# Text that can have a segment or vendor key starts like this (after trimming).
KEY_START_PATTERN = r"^[vV]?[0-9]"


def may_have_key(version: Column | str, mode: str) -> Column:
    """A cheap test that every version with a key in ``mode`` passes; used to drop rows
    early (it may reach the scan), while the full key is parsed later in parallel."""
    check_mode(mode)
    if mode == "numeric":
        return numeric_version(version).isNotNull()
    return F.trim(_col(version)).rlike(KEY_START_PATTERN)


def version_keys(installed: Column | str, mode: str) -> Column:
    """The key that the given mode compares for an installed or catalogue version."""
    check_mode(mode)
    if mode == "numeric":
        return numeric_version(installed)
    return segment_key(installed) if mode == "segment" else vendor_key(installed)


def in_range(installed_key: Column, affected_key: Column, patched_key: Column,
             patched_text: Column, mode: str) -> Column:
    """Whether an installed version falls in an affected range, given precomputed keys.

    numeric: installed < patched; no lower bound; a NULL on either side never matches.
    segment and vendor: affected <= installed < patched, with an open lower end when the
    affected key is NULL; when the range has no patched version at all, only
    installed = affected.
    """
    if check_mode(mode) == "numeric":
        return installed_key < patched_key
    bounded = (patched_key.isNotNull() & (installed_key < patched_key)
               & (affected_key.isNull() | (affected_key <= installed_key)))
    exact = patched_text.isNull() & (installed_key == affected_key)
    return installed_key.isNotNull() & (bounded | exact)
