"""Totals over all rows that come before a row in a global order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from ..session import checkpoint_root


def with_running_totals(df: DataFrame, order_by: list[Column], size: str) -> tuple[DataFrame, int, int]:
    """Sort ``df`` by ``order_by`` and add ``rows_before`` and ``size_before``: how many rows,
    and how much of the whole-number column ``size``, come before each row. Also returns the
    number of rows and the sum of sizes.

    Rows are range-partitioned and sorted; the driver sees one pair of totals per partition,
    and each task adds its partition's start to its own running sums. No key's rows meet in
    one task, however frequent the key: rows that tie in ``order_by`` are spread by a random
    last key, so name a unique column last where reruns must agree. The sorted rows are
    checkpointed, since both passes must see the same partitions; keep ``df`` narrow.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    placed = (df.withColumn("_spread", F.rand(7))
              .repartitionByRange(*order_by, "_spread").sortWithinPartitions(*order_by, "_spread")
              .drop("_spread").withColumn("_part", F.spark_partition_id()).checkpoint())
    totals = placed.groupBy("_part").agg(F.count("*").alias("n"), F.sum(size).alias("s")).collect()
    begins: dict[int, tuple[int, int]] = {}
    rows = sizes = 0
    for t in sorted(totals, key=lambda t: t["_part"]):
        begins[t["_part"]] = (rows, sizes)
        rows, sizes = rows + t["n"], sizes + t["s"]

    names = placed.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, total = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            # A task holds whole partitions, one after another.
            parts = batch.column("_part").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
            for a, b in zip(cuts, cuts[1:]):
                own = batch.slice(a, b - a)
                if parts[a] != part:
                    part = int(parts[a])
                    row, total = begins[part]
                sums = np.cumsum(own.column(size).to_numpy())
                before = total + np.concatenate([[0], sums[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [own.column(n) for n in names[:-1]]
                    + [pa.array(np.arange(row, row + b - a)), pa.array(before.astype(np.int64))],
                    names=[*names[:-1], "rows_before", "size_before"])
                row, total = row + b - a, total + int(sums[-1])

    schema = T.StructType([*placed.drop("_part").schema.fields,
                           T.StructField("rows_before", T.LongType()),
                           T.StructField("size_before", T.LongType())])
    return placed.mapInArrow(run, schema), rows, sizes
