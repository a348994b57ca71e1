"""Token ids in binary files of fixed-width numbers.

A file holds the ids of many documents one after another. Every id takes the fewest bits that the
vocabulary needs, lowest bit first. Ids are packed in blocks of ``BLOCK_IDS``, each starting at a
whole byte. After the blocks come three tables of 64-bit numbers: where each block starts, where
each document starts (counted in ids), and the documents' numbers; then flags for documents that
have a number, and a trailer. So any range of ids can be read without what lies before it.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from ..session import work_folder
from ..sources.tables import read_table
from .subwords import encode_texts

BLOCK_IDS = 1 << 16
END_ID = 0
MAGIC = b"PACKIDS1"
TRAILER = "<QQQQ8s"  # bits of an id, blocks, documents, ids, magic


def id_bits(vocabulary: int) -> int:
    """The fewest bits that tell ``vocabulary`` ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack_ids(raw: bytes, bits: int, count: int) -> np.ndarray:
    data = np.frombuffer(raw, np.uint8)
    if bits % 8 == 0:
        own = data[:count * bits // 8].reshape(count, bits // 8)
    else:
        own = np.packbits(np.unpackbits(data, count=count * bits, bitorder="little").reshape(count, bits), axis=1, bitorder="little")
    wide = np.zeros((count, 4), np.uint8)
    wide[:, :own.shape[1]] = own
    return wide.view("<u4").reshape(-1)


class TokenFileWriter:
    """Writes one file from front to back, holding one block and the tables."""

    def __init__(self, sink, bits: int):
        self.sink, self.bits = sink, bits
        self.rest, self.ids, self.at = np.zeros(0, np.uint32), 0, 0
        self.blocks: list[int] = []
        self.starts: list[np.ndarray] = []
        self.numbers: list[np.ndarray] = []
        self.numbered: list[np.ndarray] = []

    def add(self, numbers: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Append documents: their numbers (null for none), all their ids, and where each starts."""
        self.starts.append(bounds[:-1] + self.ids)
        self.numbers.append(numbers.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        self.numbered.append(numbers.is_valid().to_numpy(zero_copy_only=False))
        self.ids += len(ids)
        ids = np.concatenate([self.rest, ids])
        full = len(ids) - len(ids) % BLOCK_IDS
        for k in range(0, full, BLOCK_IDS):
            self._block(ids[k:k + BLOCK_IDS])
        self.rest = ids[full:]

    def _block(self, ids: np.ndarray) -> None:
        self.blocks.append(self.at)
        self.at += self.sink.write(pack_ids(ids, self.bits))

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        documents = sum(map(len, self.starts))
        for table in ([np.array(self.blocks, "<i8")], self.starts, self.numbers, self.numbered):
            for part in table:
                self.sink.write(part.tobytes())
        self.sink.write(struct.pack(TRAILER, self.bits, len(self.blocks), documents, self.ids, MAGIC))
        self.sink.close()


class TokenFile:
    """Random access to the ids and documents of one file."""

    def __init__(self, source):
        self.source = source
        end = source.size() - struct.calcsize(TRAILER)
        self.bits, blocks, self.documents, self.ids, magic = struct.unpack(TRAILER, self._read(end, source.size() - end))
        if magic != MAGIC:
            raise ValueError("not a file of packed ids")
        self.tables = end - 8 * blocks - 17 * self.documents
        self.blocks = np.frombuffer(self._read(self.tables, 8 * blocks), "<i8")

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``, from the blocks that hold them."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS
        end = self.tables if last + 1 == len(self.blocks) else int(self.blocks[last + 1])
        raw = memoryview(self._read(int(self.blocks[first]), end - int(self.blocks[first])))
        parts = []
        for k in range(first, last + 1):
            count = min(BLOCK_IDS, self.ids - k * BLOCK_IDS)
            parts.append(unpack_ids(raw[int(self.blocks[k] - self.blocks[first]):][:-(-count * self.bits // 8)], self.bits, count))
        return np.concatenate(parts)[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]

    def table(self, first: int, last: int) -> tuple[list[int | None], np.ndarray]:
        """Numbers of documents ``first`` to ``last`` and where each starts, with the end."""
        at, n = self.tables + 8 * len(self.blocks), last - first
        starts = np.frombuffer(self._read(at + 8 * first, 8 * min(n + 1, self.documents - first)), "<i8")
        numbers = np.frombuffer(self._read(at + 8 * (self.documents + first), 8 * n), "<i8")
        numbered = np.frombuffer(self._read(at + 16 * self.documents + first, n), bool)
        return pa.array(numbers, mask=~numbered), starts if len(starts) > n else np.append(starts, self.ids)


def write_token_files(docs: DataFrame, tokenizer: Tokenizer, folder: str, end: int = END_ID) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write their ids to files in ascending order of
    ``doc_id``, with the id ``end`` after each document. Null texts are empty. Documents without
    a ``doc_id`` come first; those that share one follow each other in a fixed order.

    ``folder`` must be on storage that all workers reach and that ``pyarrow.fs`` knows. Each task
    writes one file under a name of its own, and ``folder/files`` lists the files of the tasks
    that ended well, so repeated tasks leave no double rows.
    """
    spark = docs.sparkSession
    # A worker keeps this object from task to task, and with it the words it has encoded.
    memo = spark.sparkContext.broadcast({"tokenizer": tokenizer.to_str()})
    bits = id_bits(tokenizer.get_vocab_size())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = memo.value
        if "words" not in kept:
            kept |= {"words": {}, "encoder": Tokenizer.from_str(kept["tokenizer"])}
        name = f"{uuid.uuid4().hex}.ids"
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        out = TokenFileWriter(system.open_output_stream(f"{path}/{name}"), bits)
        for batch in batches:
            for first, ids, bounds in encode_texts(batch.column(1), kept["encoder"], kept["words"], end):
                out.add(batch.column(0).slice(first, len(bounds) - 1), ids, bounds)
        out.close()
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "name": [name],
                                          "ids": [out.ids], "documents": [sum(map(len, out.starts))]})

    order = ["doc_id", "code"]
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("code"), F.rand(5).alias("spread"))
    (rows.repartitionByRange(*order, "spread").sortWithinPartitions(*order, "text").select("doc_id", "text")
     .mapInArrow(write, "part long, name string, ids long, documents long").write.parquet(f"{folder}/files"))


def token_file_parts(spark: SparkSession, folder: str, documents: int = 20_000) -> DataFrame:
    """Runs of at most ``documents`` documents of the files in ``folder``: name, first and last
    document, and how many ids all files before this one have. The list has a row per file."""
    files = spark.read.parquet(f"{folder}/files").where("documents > 0")
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("documents") - 1, F.lit(documents).cast("long")))
    return files.withColumn("before", before).withColumn("first", firsts).select(
        "name", "first", F.least(F.col("first") + documents, "documents").alias("last"), "before")


def digest_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files back: per document its ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, and ``ids_crc32`` of its ids as little-endian 32-bit numbers. A task holds a few
    blocks at a time, however long a document is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            with system.open_input_file(f"{path}/{row['name']}") as source:
                file = TokenFile(source)
                numbers, starts = file.table(row["first"], row["last"])
                sums, held, begin = [], np.zeros(0, np.uint32), 0
                for a, b in zip(starts.tolist(), starts[1:].tolist()):
                    crc = 0
                    while a < b:
                        if not begin <= a < begin + len(held):
                            begin = a - a % BLOCK_IDS
                            held = file.read(begin, min(begin + 16 * BLOCK_IDS, file.ids))
                        part = held[a - begin:b - begin]
                        crc = zlib.crc32(part.astype("<u4").tobytes(), crc)
                        a += len(part)
                    sums.append(crc)
                yield pa.RecordBatch.from_arrays([numbers, pa.array(starts[:-1] + row["before"]), pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = token_file_parts(spark, folder)
    return parts.repartition(max(1, spark.sparkContext.defaultParallelism), "name", "first").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents, store their ids in a new work folder, and describe every document as
    read back. ``tokenizer`` is a tokenizer's JSON file (by default the byte-level one in the
    folder that the environment variable ``TOKENIZER_DIR`` names)."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = work_folder(spark, "token-ids")
    write_token_files(read_table(spark, folder, "documents"), Tokenizer.from_file(path), target)
    return digest_token_files(spark, target)
