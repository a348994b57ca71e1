"""Score texts with n-gram counts held in a log-frequency Bloom filter.

All words and word pairs of the training documents are counted exactly. The filter then
stores each count as a level on a logarithmic scale: an n-gram of level q is entered q times,
as "n-gram, 1" to "n-gram, q", and its count is found by probing levels. The filter grows with
the counts, so no worker holds all of it: n-grams are sent to the segment of their bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ..sources.tables import read_table
from .buckets import bucket_count, bucket_cuts
from .textbytes import WHITESPACE, Fingerprints, Piece, find_words, mix, pieces

LEVEL_BASE = 1.5
LEVELS = 64  # 1.5 ** 63 is over 10 ** 11 occurrences
SMOOTHING = 100.0  # weight of the single-word model, in occurrences of the word before

END = np.uint64(1)  # code of the end of a text, which also stands before its first word
PAIR_SALT = np.uint64(0xD6E8FEB86659FD93)

CHUNK_BYTES = 8 << 20  # text whose counts are combined before they are sent on
CHUNK_ROWS = 60_000


def token_codes(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all tokens (lower-case words, then an end per text) and where texts start."""
    piece = piece.lowered()
    words = find_words(piece, WHITESPACE)
    codes = Fingerprints(piece).of(words.starts, words.ends)
    return np.insert(codes, words.bounds[1:], END), words.bounds + np.arange(piece.rows + 1)


def pair_codes(codes: np.ndarray) -> np.ndarray:
    """Codes of every token with the one before it; the first follows an end."""
    before = np.concatenate([[END], codes[:-1]]) if len(codes) else codes
    return mix(before * PAIR_SALT + codes)


def count_levels(counts: np.ndarray) -> np.ndarray:
    """The level of each count: 1 for one occurrence, then by powers of the base."""
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


#: The least and the most occurrences of each level; level 0 is an n-gram that was not found.
LEAST = np.array([0.0, *[max(1.0, np.ceil(LEVEL_BASE ** (q - 1) - 1e-6)) for q in range(1, LEVELS + 1)]])
MOST = np.array([0.0, *[np.ceil(LEVEL_BASE ** q - 1e-6) - 1 for q in range(1, LEVELS + 1)]])


def chunks(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[list[pa.RecordBatch], list[Piece]]]:
    """Group a task's rows into chunks of bounded text size, with their pieces."""
    rows, held, size, count = [], [], 0, 0
    for batch in batches:
        for piece in pieces(batch.column(text)):
            if held and (size + len(piece.data) > CHUNK_BYTES or count + piece.rows > CHUNK_ROWS):
                yield rows, held
                rows, held, size, count = [], [], 0, 0
            rows.append(batch.slice(piece.first, piece.rows))
            held.append(piece)
            size, count = size + len(piece.data), count + piece.rows
    if held:
        yield rows, held


class LogFrequencyFilter:
    """A Bloom filter that answers with the level of an n-gram's count, never with a lower one.

    A false answer adds to the probability of a word that never followed another. There are as many
    such words as the vocabulary has, so the probes of each entry grow with its logarithm, and the
    bits with the probes; all false answers together then add less than 1 %.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, vocabulary: int):
        self.probes = max(8, int(vocabulary).bit_length())
        levels = count_levels(counts).astype(np.uint64)
        self.size = np.uint64(max(8, int(levels.sum()) * self.probes * 3 // 2))
        bits = np.zeros(int(self.size), bool)
        while len(codes):
            for k in range(self.probes):
                bits[self._positions(codes, levels, k)] = True
            levels = levels - np.uint64(1)
            codes, levels = codes[levels > 0], levels[levels > 0]
        self.bits = np.packbits(bits, bitorder="little")

    def _positions(self, codes: np.ndarray, levels: np.ndarray | np.uint64, probe: int) -> np.ndarray:
        """The bit of each code at a level. The last term keeps the probes of a code apart when its
        steps happen to lead in a circle."""
        h = mix(codes + levels * PAIR_SALT)
        steps = np.uint64(probe) * (h & np.uint64(0xFFFFFFFF) | np.uint64(1)) + np.uint64((probe ** 3 - probe) // 6)
        return (((h >> np.uint64(32)) + steps) % self.size).astype(np.int64)

    def levels(self, codes: np.ndarray) -> np.ndarray:
        """Probe level after level, until one is missing."""
        out, alive = np.zeros(len(codes), np.int64), np.arange(len(codes))
        for level in range(1, LEVELS + 1):
            for k in range(self.probes):
                at = self._positions(codes[alive], np.uint64(level), k)
                alive = alive[self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0]
            if not len(alive):
                break
            out[alive] = level
        return out


def planes(values: np.ndarray) -> bytes:
    """Integers as bytes, those of equal weight side by side, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def from_planes(raw: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different codes in order, and the place of each code among them."""
    order = np.argsort(codes)
    codes = codes[order]
    new = np.concatenate([[True], codes[1:] != codes[:-1]])
    places = np.empty(len(codes), np.uint32)
    places[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    return codes[new], places


def distinct_pairs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs among a chunk's tokens in order, and which one each token ends."""
    return distinct(pair_codes(codes) & ~np.uint64(0xFFFF))


def log_probabilities(word: np.ndarray, before: np.ndarray, both: np.ndarray, tokens: int, entries: int) -> np.ndarray:
    """log10 of each token's smoothed probability after the token before it, from the levels of the
    two and of the pair. Pairs count with the least of their level and the token before with the most
    of its own, so the probabilities of all tokens that can follow never exceed 1 together."""
    alone = (LEAST[word] + 0.5) / (tokens + 0.5 * (entries + 1))
    pair = np.minimum(LEAST[both], np.minimum(LEAST[word], MOST[before]))  # no pair is more frequent than its words
    return np.log10((pair + SMOOTHING * alone) / (MOST[before] + SMOOTHING))


def _chunk_rows(chunk: int, buckets: int, rows: list[pa.RecordBatch], held: list[Piece]) -> pa.RecordBatch:
    """One row with a chunk's documents and their tokens, and for every bucket a row with the
    chunk's words and pairs and how often its training documents have them."""
    ids = pa.chunked_array([r.column(0) for r in rows])
    held_out = np.concatenate([r.column(1).to_numpy(zero_copy_only=False) for r in rows]).astype(bool)
    found = [token_codes(piece) for piece in held]
    codes, sizes = np.concatenate([c for c, _ in found]), np.concatenate([np.diff(b) for _, b in found])
    del found
    learnt = np.repeat(~held_out, sizes)

    def parts(grams: np.ndarray, places: np.ndarray) -> Iterator[list[bytes]]:
        cuts = bucket_cuts(grams, buckets)
        for values in (grams, np.bincount(places[learnt], minlength=len(grams)).astype(np.uint32)):
            yield [planes(values[a:b]) for a, b in zip(cuts, cuts[1:])]

    words, places = distinct(codes)
    a, b = parts(words, places)
    c, d = parts(*distinct_pairs(codes))
    home = (7 * (chunk >> 24) + chunk) % buckets  # differs between the tasks' first chunks
    nothing = [None] * buckets
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array([home, *range(buckets)], pa.int32()), "chunk": [chunk] * (buckets + 1),
        "ids": pa.array([ids.to_pylist(), *nothing], pa.list_(pa.int64())),
        "held_out": [held_out.astype(np.uint8).tobytes(), *nothing],
        "a": [sizes.astype(np.int64).tobytes(), *a], "b": [planes(places), *b],
        "c": pa.array([None, *c], pa.binary()), "d": pa.array([None, *d], pa.binary()),
        "tokens": pa.nulls(buckets + 1, pa.int64()), "entries": pa.nulls(buckets + 1, pa.int64())})


def _ask(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, (rows, held) in enumerate(chunks(batches, 2)):
            yield _chunk_rows((task << 24) + number, buckets, rows, held)
    return run


CHUNK_SCHEMA = ("bucket int, chunk long, ids array<long>, held_out binary, a binary, b binary, c binary, d binary, "
                "tokens long, entries long")


def _answer(table: pa.Table, buckets: int) -> pa.Table:
    """Sum a bucket's counts over all chunks, enter them in the bucket's filter segment, and
    give each chunk the exact counts of its words and the levels of its words and pairs."""
    asked = table.filter(pc.is_null(table.column("held_out")))
    grams, places, totals, sizes = [], [], [], []
    for codes, learnt in ("ab", "cd"):
        parts = [from_planes(x, np.uint64) for x in asked.column(codes).to_pylist()]
        found, at = distinct(np.concatenate(parts))
        times = np.concatenate([from_planes(x, np.uint32) for x in asked.column(learnt).to_pylist()])
        grams.append(found)
        places.append(at)
        totals.append(np.bincount(at, times, len(found)).astype(np.int64))
        sizes.append(np.cumsum([len(x) for x in parts])[:-1])
    kept = [t > 0 for t in totals]
    entries = int(kept[0].sum())
    # Words are spread evenly over the buckets.
    model = LogFrequencyFilter(np.concatenate([g[k] for g, k in zip(grams, kept)]), np.concatenate([t[k] for t, k in zip(totals, kept)]), entries * buckets)
    levels = [np.split(model.levels(g).astype(np.uint8)[at], cuts) for g, at, cuts in zip(grams, places, sizes)]
    n = asked.num_rows
    answers = {"b": [planes(x) for x in np.split(totals[0][places[0]], sizes[0])], "c": [x.tobytes() for x in levels[0]],
               "d": [x.tobytes() for x in levels[1]], "tokens": [int(totals[0].sum())] * n, "entries": [entries] * n}
    for name, values in answers.items():
        at = asked.schema.get_field_index(name)
        asked = asked.set_column(at, asked.schema.field(at), pa.array(values, asked.schema.field(at).type))
    return pa.concat_tables([table.filter(pc.is_valid(table.column("held_out"))), asked])


def _finish(table: pa.Table) -> pa.Table:
    """Score a chunk's documents with the counts from all buckets."""
    rows = table.to_pylist()
    own = next(r for r in rows if r["held_out"] is not None)
    told = sorted((r for r in rows if r["held_out"] is None), key=lambda r: r["bucket"])
    join = lambda name, read: np.concatenate([read(r[name]) for r in told])
    levels = lambda raw: np.frombuffer(raw, np.uint8)
    tokens, entries = sum(r["tokens"] for r in told), sum(r["entries"] for r in told)
    sizes, at = np.frombuffer(own["a"], np.int64), from_planes(own["b"], np.uint32)
    starts = np.cumsum(sizes) - sizes
    total = join("b", lambda raw: from_planes(raw, np.int64))
    pair_at = distinct_pairs(join("a", lambda raw: from_planes(raw, np.uint64))[at])[1]
    word = join("c", levels)[at]
    # The last token is an end, as is the one before the first.
    model = np.add.reduceat(log_probabilities(word, np.roll(word, 1), join("d", levels)[pair_at], tokens, entries), starts)
    base = np.add.reduceat(np.log10(total + 0.5)[at], starts) - sizes * np.log10(tokens + 0.5 * (entries + 1))
    # Half of each model's probability: never much worse than the better one.
    best, other = np.maximum(base, model), np.minimum(base, model)
    score = best + np.log10(0.5 + 0.5 * 10.0 ** np.maximum(other - best, -300))
    return pa.table({"doc_id": pa.array(own["ids"], pa.int64()), "held_out": np.frombuffer(own["held_out"], np.uint8) > 0,
                     "n_tokens": sizes, "n_known": np.add.reduceat((total > 0)[at].astype(np.int64), starts),
                     "train_tokens": np.full(len(sizes), tokens), "base_score": base, "score": score})


SCORE_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on the rows of ``docs`` (``doc_id``, ``held_out``, ``text``) that are not held out
    and score all of them.

    One pass over the texts: a chunk of documents tells each bucket its words and pairs with
    their counts, and gets those of the whole corpus back. ``base_score`` is exact. ``score`` is
    the log10 probability under an even mixture of that model and of the pair model in the
    filter, which has all words and all pairs, however many there are. A null text
    is empty: its one token is the end.
    """
    buckets = bucket_count(docs)
    asked = docs.select("doc_id", "held_out", "text").mapInArrow(_ask(buckets), CHUNK_SCHEMA)
    return (asked.groupBy("bucket").applyInArrow(lambda table: _answer(table, buckets), CHUNK_SCHEMA)
            .groupBy("chunk").applyInArrow(_finish, SCORE_SCHEMA))


def score_documents(spark, folder: str) -> DataFrame:
    """Scores of all documents, learnt from four fifths of them."""
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score_texts(read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(fifth == 1, F.lit(False)).alias("held_out"), "text"))
