"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..sources.tables import read_table
from .running_totals import with_running_totals
from .stored_rows import with_row_keys

ROW_BYTES = 16  # what a stored row takes besides its text


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus a fixed amount per row; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def assign_shards(rows: DataFrame, order_by: list[Column], size: str, shards: int) -> DataFrame:
    """Cut ``rows``, taken in the order ``order_by``, into ``shards`` contiguous runs.

    The running total of ``size`` is cut at equal targets: a row goes to the shard in which
    its middle falls, so no shard is further from its target than one row's size. Adds
    ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2, ... within the shard). A row larger
    than a shard leaves its neighbours empty. An empty table gives an empty result.
    """
    placed, _, total = with_running_totals(rows, order_by, size)
    middle = F.col("size_before") + F.col(size) / 2
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
    # One row per shard, so the table is small whatever the input.
    firsts = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return (placed.join(F.broadcast(firsts), "shard")
            .withColumn("slot", F.col("rows_before") - F.col("first_row"))
            .drop("first_row", "rows_before", "size_before"))


def shard_documents(spark, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard and place when the corpus is cut, in order of ``doc_id``, into
    40 contiguous shards of nearly equal bytes."""
    text = F.col("text")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", text_bytes(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(rows, [F.col("doc_id"), F.col("text_crc32")], "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def shard_stored_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The documents with their ``shard`` and ``slot``, cut in the order in which they are
    stored. Columns of ``docs`` that have these names give way."""
    keyed = with_row_keys(docs)
    sized = keyed.select("file", "row", text_bytes(F.col("doc.text")).alias("size"))
    placed = assign_shards(sized, [F.col("file"), F.col("row")], "size", shards)
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return keyed.join(placed.drop("size"), ["file", "row"]).select(*kept, "shard", "slot")
