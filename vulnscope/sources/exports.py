"""Readers for device-management exports, with explicit schemas (nothing inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, functions as F

from ..operators.inventory import conform_intune
from ..schemas import INTUNE_EXPORT, JAMF_INVENTORY_TEXT

# Marks NULL in CSV reads: an empty unquoted field becomes this value (and so NULL), while
# a quoted empty field stays ''. No real field holds this character.
CSV_NULL_SENTINEL = "\u0000"


def read_jamf_csv_export(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A Jamf-shaped CSV export (header, quoted fields, quotes doubled) with every column
    as text, found by its header name: no trimming, no case change, no number inference. An empty unquoted field is
    NULL and a quoted empty field is ''. ``multi_line`` keeps quoted line breaks inside a
    value. A file that has any is read by one task; all others are read in blocks by many."""
    def export(whole_files: bool) -> DataFrameReader:
        return (spark.read.option("header", "true")
                .option("quote", '"').option("escape", '"')
                .option("multiLine", str(whole_files).lower())
                .option("nullValue", CSV_NULL_SENTINEL)
                .option("emptyValue", "")
                .option("ignoreLeadingWhiteSpace", "false")
                .option("ignoreTrailingWhiteSpace", "false")
                .option("mode", "FAILFAST"))

    columns = JAMF_INVENTORY_TEXT.fieldNames()
    if not multi_line:
        return export(False).csv(path).select(*columns)
    whole = export(True).csv(path)
    in_blocks = export(False).schema(whole.schema).csv(path)
    broken = _files_with_broken_lines(spark, path)
    if not broken:
        return in_blocks.select(*columns)
    is_broken = F.col("_metadata.file_path").isin(broken)
    return in_blocks.where(~is_broken).select(*columns).unionByName(whole.where(is_broken).select(*columns))


def _files_with_broken_lines(spark: SparkSession, path: str) -> list[str]:
    """The files under ``path`` in which a line may end inside a quoted value: an odd number of quotes
    in a line, or a carriage return that is not at its end."""
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = (quotes % 2 == 1) | F.instr("value", "\r").between(F.lit(1), F.length("value") - 1)
    return [r[0] for r in lines.where(broken).select("_metadata.file_path").distinct().collect()]


def read_intune_json_export(spark: SparkSession, path: str) -> DataFrame:
    """The second source's JSON Lines export, conformed to the inventory columns plus
    device_id, publisher and os. Missing fields are NULL."""
    raw = spark.read.schema(INTUNE_EXPORT).json(path)
    return conform_intune(raw, keep=("device_id", "publisher", "os"))


CVE_DETAILS_JSON = "cve_id string, description string, cvss_score double, cvss_vector string, cwe string, " \
                   "published_at timestamp, modified_at timestamp"


def read_cve_details_json(spark: SparkSession, path: str) -> DataFrame:
    """CVE details delivered as JSON Lines, read with an explicit schema."""
    return spark.read.schema(CVE_DETAILS_JSON).json(path)
