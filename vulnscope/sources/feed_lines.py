"""Validate and parse landed feed lines (JSON Lines) into feed records.

Each line is checked against the feed's shape by a small Arrow-batched pandas helper built
on Python's ``json`` module, because it keeps a JSON number's literal text ('7.10' stays
'7.10'), which Spark's JSON readers normalise away. The helper returns a rejection reason,
or the record re-encoded with every number as a string; Spark then parses that with the
feed schema. Rejected lines keep their reason for quarantine.
"""

from __future__ import annotations

import datetime
import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from ..schemas import AFFECTED_PRODUCTS

# Rejection reasons, in the order they are tested.
REASONS = ("malformed", "missing_cve_id", "bad_affected_products", "bad_date_added", "bad_field")

FEED_RECORD = T.StructType([
    T.StructField("cve_id", T.StringType()),
    T.StructField("vendor_project", T.StringType()),
    T.StructField("vulnerability_name", T.StringType()),
    T.StructField("date_added", T.StringType()),
    T.StructField("affected_products", AFFECTED_PRODUCTS),
])

PARSED_COLUMNS = ("file_name", "line_no", "cve_id", "vendor_project", "vulnerability_name",
                  "date_added", "affected_products")

_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


class _Number(str):
    """A JSON number, held as its literal text."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _is_text(value) -> bool:
    return value is None or isinstance(value, str)


def _text(value):
    return None if value is None else str(value)


def _ranges(versions) -> list | None:
    return None if versions is None else [
        {"version": _text(v.get("version")), "less_than": _text(v.get("less_than"))} for v in versions]


def check_line(line: str | None) -> tuple[str | None, str | None]:
    """(reason, None) for a rejected line, or (None, normalised JSON) for an accepted one."""
    if line is None or not line.strip():
        return "malformed", None
    try:
        record = json.loads(line, parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)
        json.dumps(record, ensure_ascii=False).encode()  # half a surrogate pair is no text
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(record, dict):
        return "malformed", None
    cve_id = record.get("cve_id")
    if not isinstance(cve_id, str) or isinstance(cve_id, _Number) or not cve_id.strip():
        return "missing_cve_id", None
    products = record.get("affected_products")
    if products is not None:
        if not isinstance(products, list):
            return "bad_affected_products", None
        for product in products:
            if not isinstance(product, dict) or not _is_text(product.get("product")):
                return "bad_affected_products", None
            versions = product.get("versions")
            if versions is None:
                continue
            if not isinstance(versions, list):
                return "bad_affected_products", None
            for version in versions:
                if (not isinstance(version, dict) or not _is_text(version.get("version"))
                        or not _is_text(version.get("less_than"))):
                    return "bad_affected_products", None
    date_added = record.get("date_added")
    if date_added is not None:
        if not isinstance(date_added, str) or isinstance(date_added, _Number) or not _DATE.match(date_added):
            return "bad_date_added", None
        try:
            datetime.date.fromisoformat(date_added)
        except ValueError:
            return "bad_date_added", None
    for name in ("vendor_project", "vulnerability_name", "product"):
        if not _is_text(record.get(name)):
            return "bad_field", None
    normalised = {
        "cve_id": cve_id,
        "vendor_project": _text(record.get("vendor_project")),
        "vulnerability_name": _text(record.get("vulnerability_name")),
        "date_added": date_added,
        "affected_products": None if products is None else [
            {"product": _text(p.get("product")), "versions": _ranges(p.get("versions"))} for p in products],
    }
    return None, json.dumps(normalised, ensure_ascii=False)


CHECKED_LINE = T.StructType([T.StructField("reason", T.StringType()), T.StructField("record", T.StringType())])


@F.pandas_udf(CHECKED_LINE)
def checked_line(lines: pd.Series) -> pd.DataFrame:
    results = [check_line(line) for line in lines]
    return pd.DataFrame(results, columns=["reason", "record"])


# Ship this module's helper code with the function itself, so Python workers run it
# without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines (file_name, line_no, line) with their rejection reason and parsed record."""
    checked = lines.select("file_name", "line_no", "line", checked_line(F.col("line")).alias("c"))
    return checked.select("file_name", "line_no", "line", F.col("c.reason").alias("reason"),
                          F.from_json(F.col("c.record"), FEED_RECORD).alias("r"))


def accepted_records(classified: DataFrame) -> DataFrame:
    """The accepted lines as feed records: file_name, line_no and the fields as given."""
    return classified.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "r.cve_id", "r.vendor_project", "r.vulnerability_name",
        F.to_date("r.date_added").alias("date_added"), "r.affected_products")


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """The rejected lines, unchanged, with the first reason that applies."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    return accepted_records(classify_lines(lines))


def quarantine_feed_lines(lines: DataFrame) -> DataFrame:
    return quarantined_lines(classify_lines(lines))


def read_landed_lines(spark, root: str) -> DataFrame:
    """(file_name, line_no, line) of every JSON Lines file under ``root``, of any size."""
    from ..streaming.feed_validation import numbered_lines, text_lines
    return numbered_lines(text_lines(spark.read, root), root)


def read_feed(spark, root: str) -> DataFrame:
    """Landed feed files under ``root`` as feed records (lines that fit the schema)."""
    return parse_feed_lines(read_landed_lines(spark, root))
