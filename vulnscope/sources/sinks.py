"""Writers for the catalogue, match history, outbox and CSV exports.

Every write that belongs to a run replaces that run's partitions (dynamic partition
overwrite), so rerunning a run after a failure never duplicates rows.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.times import utc_date
from ..schemas import CATALOG, HISTORY, MATCHES
from ..session import work_folder
from .tables import read_table

# Stored rows repeat long texts and hold hashes, which this codec packs into about half the space.
PACKED = {"compression": "zstd"}
WRITES_AT_ONCE = 4


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored in a new work folder and read back, for results that are used twice."""
    folder = work_folder(df.sparkSession, name)
    df.write.options(**PACKED).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay.

    Rows are rebalanced by the partition columns first, so each partition is written as a
    few files of a sensible size; adaptive execution splits a partition that holds a large
    share of the rows instead of sending it to one task.
    """
    (df.hint("rebalance", *partition_cols).write.options(**PACKED).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def overwrite_partition(df: DataFrame, path: str, **values) -> None:
    """Replace one partition, named by its column values in order, with ``df``; also when
    ``df`` has no rows, so a rerun that finds nothing leaves nothing of the earlier run."""
    folder = "/".join([path, *[f"{name}={value}" for name, value in values.items()]])
    df.drop(*values).write.options(**PACKED).mode("overwrite").parquet(folder)


def write_each(write: Callable[..., None], items: Iterable) -> None:
    """Call ``write`` for every item, a few at a time, so that small writes don't leave the cores
    idle. The first error is raised."""
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        for _ in pool.map(write, items):
            pass


def append_catalog_load(load: DataFrame, loads_path: str, run_id: int, loaded_at) -> None:
    """Append one run's load to the catalogue's loads, stamped with the run and its time.

    The loads are partitioned by run, so a rerun replaces its own load, also by an empty one.
    """
    stamped = load.select(*CATALOG.fieldNames(), F.lit(loaded_at).cast("timestamp").alias("loaded_at"))
    overwrite_partition(stamped, loads_path, load_run_id=run_id)


def read_catalog(spark: SparkSession, tables: str, loads_path: str | None = None,
                 until=None) -> DataFrame:
    """The catalogue: the stored ``kevs`` table plus the loads appended by runs, optionally
    only those loaded at or before ``until``."""
    base = read_table(spark, tables, "kevs").select(*CATALOG.fieldNames())
    if loads_path is None or not path_exists(spark, loads_path):
        return base
    loads = spark.read.parquet(loads_path)
    if until is not None:
        loads = loads.where(F.col("loaded_at") <= F.lit(until).cast("timestamp"))
    return base.unionByName(loads.select(*CATALOG.fieldNames()))


def write_match_history(history: DataFrame, path: str) -> None:
    """Store history partitioned by UTC day of processing and by run."""
    overwrite_partitions(history.withColumn("day", utc_date("_processed_at")), path, "day", "run_id")


def write_seen_history(found: DataFrame, runs: DataFrame, path: str) -> None:
    """Store, partitioned as by ``write_match_history``, the history of ``runs``: each sees the rows
    of ``found`` from their ``seen_from`` on and before their ``seen_until`` (NULL: for ever).

    ``found`` should be stored rows: every run reads them and writes its own partition, so the
    history, which has each row once per run, is never shuffled or sorted. A run before all rows
    only gets a partition, without rows, where it had one.
    """
    first = found.agg(F.min("seen_from")).first()[0]
    times: dict[tuple, list[datetime.datetime]] = {}
    for run in runs.where("scheduled_at IS NOT NULL").select("run_id", "scheduled_at", utc_date("scheduled_at").alias("day")).collect():
        times.setdefault((run.day, run.run_id), []).append(run.scheduled_at)
    # Without a run there is no partition, but still a table.
    write_match_history(found.select(*MATCHES.fieldNames(), F.col("seen_from").alias("_processed_at"), F.lit(0).alias("run_id")).limit(0), path)

    def write(part: tuple) -> None:
        if (first is None or max(times[part]) < first) and not path_exists(found.sparkSession, f"{path}/day={part[0]}/run_id={part[1]}"):
            return
        stamped = [seen_at(found, at).select(*MATCHES.fieldNames(), F.lit(at).cast("timestamp").alias("_processed_at")) for at in times[part]]
        overwrite_partition(reduce(DataFrame.unionByName, stamped), path, day=part[0], run_id=part[1])

    write_each(write, times)


def seen_at(found: DataFrame, at: datetime.datetime) -> DataFrame:
    """The rows of ``found`` that a run at the time ``at`` sees (see ``write_seen_history``)."""
    time = F.lit(at).cast("timestamp")
    return found.where((F.col("seen_from") <= time) & (F.col("seen_until").isNull() | (F.col("seen_until") > time)))


def read_match_history(spark: SparkSession, path: str) -> DataFrame:
    """Stored history; an explicit schema makes a history without rows readable too."""
    return spark.read.schema(HISTORY).parquet(path).drop("day")


def write_outbox(rows: DataFrame, path: str) -> None:
    """Queue payloads for senders, partitioned by channel and run."""
    overwrite_partitions(rows, path, "channel", "run_id")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def csv_field(value: F.Column) -> F.Column:
    """One CSV field: NULL is an empty unquoted field; a value holding a comma, quote, line
    break or a leading or trailing space is quoted with quotes doubled; others are raw."""
    text = value.cast("string")
    needs_quotes = text.rlike('[,"\\r\\n]|^ | $') | (text == "")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(hadoop_path(source), hadoop_path(target)):
        raise OSError(f"could not rename {source} to {target}")


def _delete_parts(spark: SparkSession, folder: str) -> None:
    """Delete the empty data files that an overwrite has just left in ``folder``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for part in fs.globStatus(hadoop_path(folder + "/part-*")):
        if part.getLen() == 0:
            fs.delete(part.getPath(), False)


def _rename_single_part(spark: SparkSession, folder: str, file_name: str) -> None:
    """Give the one data file Spark wrote into ``folder`` the name ``file_name``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = fs.globStatus(jvm.org.apache.hadoop.fs.Path(folder + "/part-*"))
    if len(parts) == 1:
        fs.rename(parts[0].getPath(), jvm.org.apache.hadoop.fs.Path(folder + "/" + file_name))


def _mounted(spark: SparkSession, path: str) -> str | None:
    """The plain path of ``path`` if it is on a mounted file system, which tasks can open, else None."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def _write_in_place(lines: DataFrame, header: str, file: str) -> None:
    """Write ``header`` and the stored ``lines`` (with their line breaks) as the new file ``file``. Every
    task writes its lines at their own place in it, so no task handles all of them."""
    sizes = dict(lines.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("value"))).collect())
    head = header.encode()
    starts = dict(zip(sizes, accumulate(sizes.values(), initial=len(head))))
    first = next(iter(sizes))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        with open(os.open(file, os.O_CREAT | os.O_WRONLY, 0o666), "wb") as out:  # keeps what other tasks wrote
            if part == first:
                out.write(head)
            out.seek(starts.get(part, 0))
            for batch in batches:
                written += out.write(b"".join(batch.column(0).cast(pa.binary()).to_pylist()))
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bytes": pa.array([written], pa.int64())})

    done = {part: size for part, size in lines.mapInArrow(write, "part int, bytes long").collect() if size}
    if done != sizes:
        raise RuntimeError(f"the lines of {file} changed while they were written")


def export_csv(df: DataFrame, path: str, file_name: str = "matches.csv") -> bool:
    """Write all rows of ``df`` as one CSV file with a header, ``path/file_name``.

    Lines are rendered in parallel. On a mounted file system (local or shared) they are also written
    in parallel; other stores let only one task write a file. When ``df`` is empty there is no such
    file afterwards, not even one of an earlier run, and the result is False.
    """
    spark, found = df.sparkSession, not df.isEmpty()
    folder = _mounted(spark, path)
    if not found or folder:
        if found or path_exists(spark, path):
            spark.createDataFrame([], "value string").write.mode("overwrite").text(path)
        if not found:
            return False
    header = ",".join(df.columns)
    line = F.concat_ws(",", *[csv_field(F.col(c)) for c in df.columns])
    if folder:
        _delete_parts(spark, path)
        lines = written_once(df.select(F.concat(line, F.lit("\n")).alias("value")), "csv-lines")
        _write_in_place(lines, header + "\n", f"{folder}/_{file_name}")
        _rename(spark, f"{path}/_{file_name}", f"{path}/{file_name}")
        return True
    lines = df.select(line.alias("value"), F.lit(1).alias("part"))
    head = spark.range(1).select(F.lit(header).alias("value"), F.lit(0).alias("part"))
    (head.unionByName(lines).repartition(1).sortWithinPartitions("part").select("value")
     .write.mode("overwrite").text(path))
    _rename_single_part(spark, path, file_name)
    return True


def export_csv_by_run(df: DataFrame, path: str, file_name: str = "matches.csv") -> None:
    """As ``export_csv``, for many runs: the rows of each ``run_id`` become one file
    ``path/run_id=R/file_name``. Runs without rows get none."""
    runs = [r.run_id for r in df.select("run_id").distinct().collect()]
    write_each(lambda run: export_csv(df.where(F.col("run_id") == run).drop("run_id"), f"{path}/run_id={run}", file_name), runs)
