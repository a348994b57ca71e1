"""Validate landed feed files as a stream, file after file.

Feed files are JSON Lines text files landing under one root folder. Large files are read in
blocks, many at a time, and their lines are still numbered from the start of the file; every
micro-batch writes its accepted records and its quarantined lines to partitions named by the
batch id. Spark's checkpoint
records which files each batch took; after a stop, the unfinished batch is rerun with the
same files and replaces its own partitions, so no line is lost or written twice.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window, functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ..sources.feed_lines import accepted_records, classify_lines, quarantined_lines
from ..sources.sinks import overwrite_partitions


# Scheme and authority of a file URI ('file:', 'hdfs://host:port', 's3a://bucket').
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _root_path(root: str) -> str:
    """The path part of ``root``, without scheme, authority or a final slash."""
    if re.match(_SCHEME, root) and ":" in root.split("/")[0]:
        return re.sub(_SCHEME, "", root).rstrip("/")
    return os.path.abspath(root).rstrip("/")


def text_lines(reader: DataFrameReader | DataStreamReader, root: str) -> DataFrame:
    """The lines of all files under ``root``, with the file's path and the block they start in."""
    return (reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(root)
            .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value"))


def _number_in_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``row``: how many lines of the same block come before. A task reads each of its
    blocks from start to end."""
    last, count = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        paths, blocks = batch.column(0).dictionary_encode(), batch.column(1).to_numpy()
        change = (np.diff(paths.indices.to_numpy()) != 0) | (np.diff(blocks) != 0)
        starts = np.concatenate([[0], np.flatnonzero(change) + 1])
        rows = np.arange(batch.num_rows) - np.repeat(starts, np.diff(np.append(starts, batch.num_rows)))
        if (batch.column(0)[0].as_py(), blocks[0]) == last:
            rows[:starts[1] if len(starts) > 1 else None] += count
        last, count = (batch.column(0)[-1].as_py(), blocks[-1]), int(rows[-1]) + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.int64())], names=["path", "block", "value", "row"])


# Python workers get this module's helper with the job, so they need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def numbered_lines(lines: DataFrame, root: str) -> DataFrame:
    """(file_name relative to ``root``, 1-based line_no, line) from ``text_lines``. A final line
    break does not start another line, and an empty file has none. A byte order mark at the
    start of a file does not belong to its first line.

    The lines are read twice: to count those of each block, and to number them. Only the counts
    per block, one row for each 128 MB or so, are brought together by file.
    """
    prefix = _root_path(root) + "/"
    path = F.url_decode(F.replace(F.regexp_replace(F.col("path"), _SCHEME, ""), F.lit("+"), F.lit("%2B")))
    relative = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "block").count().select(
        "path", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = lines.mapInArrow(_number_in_block, "path string, block long, value string, row long")
    return numbered.join(blocks, ["path", "block"]).select(
        relative.alias("file_name"), (F.col("before") + F.col("row") + 1).alias("line_no"), F.col("value").alias("line"))


def start_feed_validation(spark: SparkSession, root: str, accepted_path: str, quarantine_path: str,
                          checkpoint: str, files_per_batch: int = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Start validating the feed files under ``root``; returns the running query."""
    lines = text_lines(spark.readStream.option("maxFilesPerTrigger", str(files_per_batch)), root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(numbered_lines(batch, root)).persist()
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        overwrite_partitions(accepted_records(classified).select("*", tag), accepted_path, "batch_id")
        overwrite_partitions(quarantined_lines(classified).select("*", tag), quarantine_path, "batch_id")
        classified.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
