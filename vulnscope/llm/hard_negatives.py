"""Mine hard negatives: for an anchor and a vector of its label, similar vectors of other labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from ..sources.sinks import written_once
from .sharing import share, shared
from .vector_cells import MultiIndex, train_codebooks

SCALE = 256  # components are stored as whole multiples of 1 / SCALE
LARGEST = 1 << 20  # stored components from here on take no part: scores would not be exact
CENTRES = 8  # of each half's codebook
SAMPLE = 4096  # vectors from which the codebooks are trained; they affect the speed only
INDEX_ROWS = 8192  # vectors in one index
BLOCK_ANCHORS = 4096  # anchors searched for in one go

FOUND = "array<struct<away long, id long>>"  # ``away`` is the score with its sign turned


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (32-bit whole numbers, floor(256 * x)) of all rows that
    have an id, a label and a vector of finite components. Shorter vectors end with zeros."""
    dims = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = np.diff(lists.offsets.to_numpy())
            own = np.repeat(np.arange(len(lists)), sizes)
            at = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            wide = np.zeros((len(lists), max(dims, 1)))
            wide[own, at] = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            fit = (np.abs(wide) < LARGEST).all(axis=1)  # false for NaN, which null components become
            rows = wide[fit].astype("<i4")
            yield pa.RecordBatch.from_arrays([*[batch.column(c).filter(pa.array(fit)) for c in (0, 1)],
                                              pa.array([r.tobytes() for r in rows], pa.binary())], names=["vec_id", "label", "vector"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.dropna().mapInArrow(run, "vec_id long, label long, vector binary")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<i4").reshape(len(rows), -1)


def _once(table: pa.Table) -> pa.Table:
    """The first row of every id, by label and vector."""
    table = table.sort_by([(c, "ascending") for c in ("vec_id", "label", "vector")])
    ids = table.column("vec_id").to_numpy()
    return table.filter(pa.array(np.concatenate([[True], ids[1:] != ids[:-1]])[:len(ids)]))


def _search(rows: DataFrame, anchors: DataFrame, anchor_count: int, row_count: int, books, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows in every window of every anchor: ``anchor_id``, ``window`` and ``found``.

    ``anchors`` have ``windows``, pairs of the least and the most score. Rows and anchors are dealt
    into small groups by a hash of their ids, and each group of anchors meets each group of rows in
    a task of its own. So no label, cell or vector, however frequent, makes a task larger.
    """
    shards, blocks = -(-row_count // INDEX_ROWS) or 1, -(-anchor_count // BLOCK_ANCHORS) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def run(table: pa.Table) -> pa.Table:
        out: dict[str, list] = {"anchor_id": [], "window": [], "found": []}
        asks = pc.is_valid(table.column("windows"))
        left, right = _once(table.filter(pc.invert(asks))), _once(table.filter(asks))
        if left.num_rows and right.num_rows:
            index = MultiIndex(left.column("vec_id").to_numpy(), left.column("label").to_numpy(), _matrix(left.column("vector")), shared(books))
            queries = _matrix(right.column("vector")).astype(np.float64)
            for query, anchor, label, windows in zip(queries, *[right.column(c).to_pylist() for c in ("vec_id", "label", "windows")]):
                best = index.search(query, label, same, [(w["least"], w["most"]) for w in windows], k, anchor)
                for window, found in enumerate(best):
                    if found:
                        out["anchor_id"].append(anchor)
                        out["window"].append(window)
                        out["found"].append([{"away": -s, "id": i} for s, i in found])
        return pa.table(out, pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()),
                                        ("found", pa.list_(pa.struct([("away", pa.int64()), ("id", pa.int64())])))]))

    indexed = rows.select("vec_id", "label", "vector", F.lit(None).cast("array<struct<least:double,most:double>>").alias("windows"), deal(shards).alias("shard"), every(blocks).alias("block"))
    asking = anchors.select("vec_id", "label", "vector", "windows", every(shards).alias("shard"), deal(blocks).alias("block"))
    told = indexed.union(asking).groupBy("shard", "block").applyInArrow(run, f"anchor_id long, window int, found {FOUND}")
    return told.groupBy("anchor_id", "window").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives from ``vec_id``, ``label`` and ``embedding``, as triplets for training.

    Scores are inner products of vectors in whole steps of 1/256; higher ones come first, then
    smaller ids. Every row that fulfils the condition ``anchor`` gets its ``positives`` best other
    rows of its label, and with each of them the ``negatives`` best rows of other labels that
    score between ``least`` and ``most`` percent of the positive. So negatives are close, but not
    so close that they may be unlabelled positives. Answers are exact.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.
    Rows without an id or label, or with a null, infinite or huge component, take no part. Of
    rows that share an id the first by label and vector counts. Anchors without positives or
    without negatives in range give no row.
    """
    spark = vectors.sparkSession
    rows = written_once(whole_vectors(vectors), "vectors")
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if(anchor).alias("anchors")).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "label", "vector").limit(SAMPLE).select("vector").toArrow()
    books = share(spark, train_codebooks(_matrix(sample.column(0)) if sample.num_rows else np.zeros((0, 2)), CENTRES))
    anchors = rows.where(anchor)

    no_limit = F.array(F.struct(F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most")))
    near = written_once(_search(rows, anchors.withColumn("windows", no_limit), sizes["anchors"], sizes["rows"], books, True, positives)
                        .select("anchor_id", F.col("found").alias("positives")), "positives")
    # With negative scores the range is empty: its upper end is below the lower one.
    ends = F.transform("positives", lambda p: F.struct(
        F.ceil(-p["away"] * least / 100).cast("double").alias("least"), F.floor(-p["away"] * most / 100).cast("double").alias("most")))
    asked = anchors.join(near, F.col("vec_id") == F.col("anchor_id")).withColumn("windows", ends)
    found = _search(rows, asked, sizes["anchors"], sizes["rows"], books, False, negatives)
    positive = F.element_at("positives", F.col("window") + 1)
    return (found.join(near, "anchor_id").select("anchor_id", positive.alias("positive"), F.posexplode("found").alias("at", "negative"))
            .select("anchor_id", F.col("positive.id").alias("positive_id"), (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                    (-F.col("positive.away")).alias("positive_score"), (-F.col("negative.away")).alias("negative_score")))
