"""Explicit schemas. Versions are always text; nothing is inferred."""

from pyspark.sql import types as T

VERSION_RANGE = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("less_than", T.StringType()),
])

AFFECTED_PRODUCT = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("versions", T.ArrayType(VERSION_RANGE)),
])

AFFECTED_PRODUCTS = T.ArrayType(AFFECTED_PRODUCT)

CATALOG = T.StructType([
    T.StructField("cve_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("cvss_score", T.DoubleType()),
    T.StructField("affected_products", AFFECTED_PRODUCTS),
    T.StructField("product", T.StringType()),
])

# The three columns every inventory source is conformed to.
INVENTORY_COLUMNS = ("Computer_Name", "Application_Title", "_Application_Version")

# A match is identified by device name, raw title, raw version and CVE.
MATCH_KEY = ("Computer_Name", "Application_Title", "_Application_Version", "cve_id")

MATCH_COLUMNS = (
    "Computer_Name", "Application_Title", "_Application_Version", "cve_id",
    "kev_description", "patched_version", "cvss_score", "affected_version",
)

# The five columns shown in report previews and dashboard tables.
PREVIEW_COLUMNS = ("Computer_Name", "Application_Title", "_Application_Version", "cve_id",
                   "patched_version")

JAMF_INVENTORY_TEXT = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "Computer_Name", "Application_Title", "_Application_Version", "Application_Path",
        "Serial_Number", "Report_Date", "_landed_at")
])

INTUNE_EXPORT = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("device_name", T.StringType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("last_sync", T.StringType()),
])

# Column renaming that conforms the second inventory source to the inventory shape.
INTUNE_COLUMN_MAP = {
    "device_name": "Computer_Name",
    "app_name": "Application_Title",
    "app_version": "_Application_Version",
}

MATCHES = T.StructType([
    T.StructField("Computer_Name", T.StringType()),
    T.StructField("Application_Title", T.StringType()),
    T.StructField("_Application_Version", T.StringType()),
    T.StructField("cve_id", T.StringType()),
    T.StructField("kev_description", T.StringType()),
    T.StructField("patched_version", T.StringType()),
    T.StructField("cvss_score", T.DoubleType()),
    T.StructField("affected_version", T.StringType()),
])

# Stored match history: matches stamped with their run, partitioned by day and run.
HISTORY = T.StructType([*MATCHES.fields, T.StructField("_processed_at", T.TimestampType()),
                        T.StructField("day", T.DateType()), T.StructField("run_id", T.LongType())])

# Matches of health runs, partitioned by run.
RUN_MATCHES = T.StructType([*MATCHES.fields, T.StructField("run_id", T.LongType())])
