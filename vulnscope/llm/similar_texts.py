"""Join near-duplicate texts by the Jaccard similarity of their word shingles.

Texts are compared as sets of five-word shingles. Each set has a min-hash signature, read as
the path of a leaf in a forest of prefix tries. Texts that share a long prefix in some trie are
close; shorter prefixes find more of them. The prefix is shortened until texts at the wanted
similarity meet in some trie with the target recall. Texts that meet are linked to one of them
if their signatures agree well enough, and all pairs in a linked group are then compared by
their whole sets, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..operators.links import connected_components
from ..session import work_folder
from ..sources.tables import read_table
from .stored_rows import with_row_keys
from .textbytes import PUNCTUATION, Fingerprints, Piece, find_words, gram_codes, gram_owners, mix, pieces

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.99999
TREES, DEPTH = 24, 6
ROUGH_MARGIN = 0.25  # signatures may fall this much short of the similarity; six standard errors
BLOCK = 512  # texts compared at once

_FACTORS = (mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)


def shortest_prefix(similarity: float, recall: float) -> int:
    """The longest prefix at which two texts of this similarity still meet in some trie with
    the target recall."""
    for depth in range(DEPTH, 1, -1):
        if 1 - (1 - similarity ** depth) ** TREES >= recall:
            return depth
    return 1


def shingle_sets(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, text after text, and where each text starts. A text
    of fewer than five words is one shingle; one without words has none."""
    piece = piece.lowered()
    words = find_words(piece, PUNCTUATION)
    codes = Fingerprints(piece).of(words.starts, words.ends)
    owners = gram_owners(words.bounds, SHINGLE_WORDS)
    grams, owners = gram_codes(codes, SHINGLE_WORDS)[owners >= 0], owners[owners >= 0]
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    few = np.array([gram_codes(codes[words.bounds[r]:words.bounds[r + 1]], int(counts[r]))[0] for r in short], np.uint64)
    grams, owners = np.concatenate([grams, few]), np.concatenate([owners, short])
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return grams[new], np.searchsorted(owners[new], np.arange(piece.rows + 1))


def set_codes(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One code per set, the same for equal sets; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(7)))])
    sizes = np.diff(bounds).astype(np.uint64)
    return np.where(sizes > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes), np.uint64(0)).astype(np.uint64)


def signatures(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Min-hashes of the non-empty sets, 16 bits each, trie after trie."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    if not len(starts):
        return np.zeros((0, len(_FACTORS)), np.uint16)
    slim = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), len(_FACTORS)), np.uint16)
    for k, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat((slim ^ (factor >> np.uint32(7))) * factor, starts)
        out[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch.column(1)):
            grams, bounds = shingle_sets(piece)
            full = np.diff(bounds) > 0
            rows = np.full(piece.rows, None, object)
            rows[full] = [s.tobytes() for s in signatures(grams, bounds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(piece.first, piece.rows), pa.array(set_codes(grams, bounds).view(np.int64), mask=~full),
                 pa.array(rows, pa.binary())], names=["id", "node", "signature"])


def agreement(a: bytes, b: bytes) -> float:
    return float((np.frombuffer(a, np.uint16) == np.frombuffer(b, np.uint16)).mean())


def _agreeing(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for i in (2, 3))
                kept = (own == other).mean(axis=1) >= least
                yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(kept)) for i in (0, 1)], names=["a", "b"])
    return run


def candidate_links(nodes: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links (``a``, ``b``) between each set and the first one in its trie nodes, at the full
    depth and at the shortest prefix that the target recall needs."""
    depths = sorted({DEPTH, shortest_prefix(similarity, recall)})
    prefixes = [F.xxhash64(F.substring("signature", 2 * DEPTH * t + 1, 2 * d), F.lit(t * DEPTH + d)) for t in range(TREES) for d in depths]
    leaves = nodes.select("node", F.explode(F.array(*prefixes)).alias("prefix"))
    firsts = leaves.groupBy("prefix").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    met = leaves.join(firsts, "prefix").where("node <> first").select("node", "first").distinct()
    both = (met.join(nodes.select("node", "signature"), "node")
            .join(nodes.select(F.col("node").alias("first"), F.col("signature").alias("other")), "first"))
    return both.select("node", "first", "signature", "other").mapInArrow(_agreeing(similarity - ROUGH_MARGIN), "a long, b long")


def _compare_blocks(similarity: float):
    """All pairs of a pair of blocks: links per set, and the least set it is connected with."""
    def run(table: pa.Table) -> pa.Table:
        side, other = table.column("side")[0].as_py(), table.column("other")[0].as_py()
        nodes, owner, grams = [], [], []
        for piece in pieces(table.column("text"), 1 << 24):
            own, bounds = shingle_sets(piece)
            nodes.append(set_codes(own, bounds).view(np.int64))
            owner.append(np.repeat(np.arange(piece.rows) + piece.first, np.diff(bounds)))
            grams.append(own)
        nodes, owner, grams = np.concatenate(nodes), np.concatenate(owner), np.concatenate(grams)
        sizes = np.bincount(owner, minlength=len(nodes)).astype(np.float32)
        # Texts that were replaced since, or repeated, do not count twice.
        valid = nodes == table.column("node").to_numpy()
        valid[np.setdiff1d(np.arange(len(nodes)), np.unique(nodes, return_index=True)[1])] = False
        column, times = np.unique(grams, return_inverse=True, return_counts=True)[1:]
        rank = np.cumsum(times > 1) - 1
        common = times[column] > 1
        rows, columns = owner[common], rank[column[common]]
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        shared = np.zeros((len(nodes), len(nodes)), np.float32)
        width = 2048
        for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
            part = slice(*np.searchsorted(columns, [start, start + width]))
            matrix = np.zeros((len(nodes), width), np.float32)
            matrix[rows[part], columns[part] - start] = 1
            shared += matrix @ matrix.T
        linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
        linked &= valid[:, None] & valid[None, :]
        np.fill_diagonal(linked, False)
        group = np.arange(len(nodes))
        order = np.argsort(nodes)
        group[order] = np.arange(len(nodes))
        while True:  # spread the least rank over each connected group
            least = np.minimum(group, np.where(linked, group[None, :], len(nodes)).min(axis=1))
            if (least == group).all():
                break
            group = least
        if side != other:  # pairs within one block are another task's to count
            first = table.column("block").to_numpy() == side
            linked &= first[:, None] != first[None, :]
        links = linked @ table.column("copies").to_numpy()
        return pa.table({"node": nodes[valid], "linked": nodes[order][group][valid], "links": links[valid].astype(np.int64)})
    return run


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """Classes of near-duplicate texts, from ``id`` (a unique whole number) and ``text``.

    Returns ``id``, ``class_id`` (the least id of all texts connected by links) and ``n_links``,
    the number of other texts at least ``similarity`` alike, copies included. Texts with equal
    sets are one node, so copies are never compared. Null texts and texts without words are
    alike to none.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "signatures")
    docs.select("id", "text").mapInArrow(_describe, "id long, node long, signature binary").write.parquet(folder)
    described = spark.read.parquet(folder)
    nodes = described.where("node is not null").groupBy("node").agg(
        F.first("signature").alias("signature"), F.count("*").alias("copies"), F.min("id").alias("sample"))
    groups = connected_components(candidate_links(nodes, similarity, recall))

    counted = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    chosen = (groups.join(counted, "component").join(nodes.select("node", "copies", "sample"), "node")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    texts = chosen.join(docs.select(F.col("id").alias("sample"), "text"), "sample")
    paired = texts.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "with").alias("side"), F.greatest("block", "with").alias("other"), "block", "node", "copies", "text")
    checked = paired.groupBy("component", "side", "other").applyInArrow(
        _compare_blocks(similarity), "node long, linked long, links long").checkpoint()

    classes = connected_components(checked.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    members = (nodes.select("node", "copies", "sample").join(classes, "node", "left").join(links, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    least = members.groupBy("component").agg(F.min("sample").alias("class_id"))
    named = members.join(least, "component").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return described.select("id", "node").join(named, "node", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def join_similar_documents(spark, folder: str) -> DataFrame:
    """Class of near duplicates and number of near duplicates of every document."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicates(docs).withColumnRenamed("id", "doc_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each class the row with the least ``doc_id``
    stays, unchanged."""
    keyed = with_row_keys(docs).withColumn("id", F.xxhash64("file", "row"))
    classes = near_duplicates(keyed.select("id", F.col("doc.text").alias("text")))
    kept = (classes.join(keyed.select("id", F.struct("doc.doc_id", "id").alias("order")), "id")
            .groupBy("class_id").agg(F.min("order").alias("kept")).select("kept.id"))
    return keyed.join(kept, "id", "left_semi").select("doc.*")
