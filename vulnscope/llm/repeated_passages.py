"""Find and remove passages that occur more than once in a corpus, by suffix order.

A passage is ``LENGTH`` bytes. Comparing every suffix of a corpus with every other would sort
the whole corpus many times over, so the work is split by content. Each passage has an anchor:
of the ``ANCHOR`` byte strings in it, the one with the smallest fingerprint. Equal passages
have equal anchors at the same place, and neighbouring passages mostly share theirs, so a
text falls into stretches, one per anchor. Stretches whose anchor occurs nowhere else hold no
repeats; stretches with an equal twin are repeats throughout. Only the others, at the edges of
copied text, are brought together by anchor and put into a suffix array. Where a passage is
shared so widely that its edges alone would overfill a task, the passages of those edges are
brought together by their own fingerprints instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import checkpoint_root
from ..sources.tables import read_table
from .buckets import bucket_count, bucket_cuts
from .stored_rows import with_row_keys
from .textbytes import Fingerprints, Piece, covered, mix, pieces

LENGTH = 200
ANCHOR = 64
BLOCK_ROWS = 512  # stored rows whose repeats are worked out together

CROWD = 2048  # different stretches with one anchor, above which their passages are spread over all tasks

# A stretch with an equal twin; one whose text is to be compared; one whose passages are counted one by one.
REPEATED, WANTED, CROWDED = 1, 2, 4

_PLACE = np.uint64((1 << 31) - 1)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, from running minima of blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


class Stretches:
    """The stretches of a piece in order: first and last passage start, anchor place, the
    anchor's fingerprint and that of the whole text from first start to last end."""

    def __init__(self, piece: Piece, length: int = LENGTH, anchor: int = ANCHOR):
        empty = np.zeros(0, np.int64)
        self.first = self.last = self.place = empty
        self.anchors = self.contents = empty.astype(np.uint64)
        sizes = np.diff(piece.bounds)
        if not (sizes >= length).any():
            return
        prints = Fingerprints(piece)
        codes = prints.windows(anchor)
        # Of equal fingerprints the first counts, wherever the passage stands.
        places = window_minima(codes & ~_PLACE | np.arange(len(codes), dtype=np.uint64), length - anchor + 1) & _PLACE
        whole = np.zeros(len(piece.data) + 1, np.int64)
        long = sizes >= length
        whole[piece.bounds[:-1][long]] += 1
        whole[piece.bounds[1:][long] - length + 1] -= 1
        inside = np.cumsum(whole)[:len(places)] > 0
        change = np.ones(len(places) + 1, bool)
        change[1:-1] = places[1:] != places[:-1]
        change[piece.bounds[piece.bounds <= len(places)]] = True
        edge = np.concatenate([[False], inside, [False]])
        self.first = np.flatnonzero(inside & (change[:-1] | ~edge[:-2]))
        self.last = np.flatnonzero(inside & (change[1:] | ~edge[2:]))
        self.place = places[self.first].astype(np.int64)
        self.anchors = mix(codes[self.place])  # the smallest codes are all alike; these fill all buckets
        self.contents = prints.of(self.first, self.last + length)


def _announce(buckets: int):
    """Per block and bucket of anchors: the distinct stretches, and which occur twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(block: int, held: list[Stretches]) -> Iterator[pa.RecordBatch]:
            contents = np.concatenate([s.contents for s in held])
            contents, at, times = np.unique(contents, return_index=True, return_counts=True)
            anchors = np.concatenate([s.anchors for s in held])[at]
            order = np.argsort(anchors)
            cuts = bucket_cuts(anchors[order], buckets)
            filled = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
            part = lambda a, b: a[order[cuts[b]:cuts[b + 1]]].tobytes()
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(filled, pa.int32()), "block": pa.array([block] * len(filled), pa.int64()),
                "anchors": [part(anchors, b) for b in filled], "contents": [part(contents, b) for b in filled],
                "twice": [part(times > 1, b) for b in filled]})

        block, held = None, []
        for batch in batches:
            for piece in pieces(batch.column(1)):
                blocks = batch.column(0).to_numpy()[piece.first:piece.first + piece.rows]
                cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), piece.rows]
                for a, b in zip(cuts, cuts[1:]):
                    if held and blocks[a] != block:
                        yield from rows(block, held)
                        held = []
                    block = int(blocks[a])
                    bounds = piece.bounds[a:b + 1]
                    held.append(Stretches(Piece(0, piece.data[bounds[0]:bounds[-1]], bounds - bounds[0])))
        if held:
            yield from rows(block, held)
    return run


def _judge(table: pa.Table, crowd: int) -> pa.Table:
    """Tell each block which of its stretches are repeated, and whose text or passages are wanted."""
    blocks, twice = table.column("block").to_numpy(), table.column("twice").to_pylist()
    join = lambda name: np.frombuffer(b"".join(table.column(name).to_pylist()), np.uint64)
    anchors, contents, sizes = join("anchors"), join("contents"), np.array([len(t) for t in twice])
    order = np.lexsort((contents, anchors))
    a, c, n = anchors[order], contents[order], np.frombuffer(b"".join(twice), np.uint8)[order].astype(np.int64) + 1
    new_anchor = np.concatenate([[True], a[1:] != a[:-1]])
    new = new_anchor | np.concatenate([[True], c[1:] != c[:-1]])
    start = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    repeated = np.add.reduceat(n, start) > 1
    anchor_of = np.cumsum(new_anchor)[start] - 1
    kinds = np.bincount(anchor_of)[anchor_of]
    wanted = np.select([kinds > crowd, kinds > 1], [CROWDED, WANTED], 0)
    # One block supplies each distinct stretch.
    flags = np.zeros(len(order), np.uint8)
    flags[order] = REPEATED * repeated[group] + wanted[group] * new
    owner, told = np.repeat(np.arange(len(sizes)), sizes), flags > 0
    cuts = np.searchsorted(owner[told], np.arange(len(sizes) + 1))
    contents, flags = contents[told], flags[told]
    filled = [r for r in range(len(sizes)) if cuts[r] < cuts[r + 1]]
    return pa.table({"block": pa.array(blocks[filled], pa.int64()),
                     "contents": pa.array([contents[cuts[r]:cuts[r + 1]].tobytes() for r in filled], pa.binary()),
                     "flags": pa.array([flags[cuts[r]:cuts[r + 1]].tobytes() for r in filled], pa.binary())})


def _told(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    contents = np.frombuffer(b"".join(answers.column("contents").to_pylist()), np.uint64)
    order = np.argsort(contents)
    return contents[order], np.frombuffer(b"".join(answers.column("flags").to_pylist()), np.uint8)[order]


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of sorted keys; 0 where a wanted one is missing."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0).astype(values.dtype)


def _passages(piece: Piece, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and fingerprints of all passages of some stretches."""
    counts = last - first + 1
    starts = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
    return starts, Fingerprints(piece).windows(LENGTH)[starts] if len(starts) else np.zeros(0, np.uint64)


SUPPLIED = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("content", pa.int64()), ("flags", pa.int32()), ("text", pa.binary()),
                      ("passages", pa.binary()), ("twice", pa.binary())])


def _supply(buckets: int):
    """The wanted stretches of a block: their text, by bucket of anchors, or where an anchor is
    crowded their distinct passages, by bucket of those, and which of them are known to occur twice."""
    def run(_, docs: pa.Table, answers: pa.Table) -> pa.Table:
        keys, flags = _told(answers)
        some = flags & (WANTED | CROWDED) > 0
        keys, flags, seen, out = keys[some], flags[some], set(), []
        codes, twice = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
        block = docs.column("block")[0].as_py() if docs.num_rows else 0
        for piece in pieces(docs.column("text")):
            s = Stretches(piece)
            own = _look_up(keys, flags, s.contents)
            for i in np.flatnonzero(own & WANTED).tolist():
                content, anchor = int(s.contents[i]), int(s.anchors[i])
                if content not in seen:
                    seen.add(content)
                    out.append({"bucket": anchor * buckets >> 64, "block": block, "content": content - (1 << 63), "flags": int(own[i]),
                                "text": piece.data[s.first[i]:s.last[i] + LENGTH].tobytes()})
            crowded = np.flatnonzero(own & CROWDED)
            if len(crowded):
                codes.append(_passages(piece, s.first[crowded], s.last[crowded])[1])
                twice.append(np.repeat(own[crowded] & REPEATED > 0, s.last[crowded] - s.first[crowded] + 1))
        found, at, times = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
        again = (times > 1) | (np.bincount(at, np.concatenate(twice), len(found)) > 0)
        cuts = bucket_cuts(found, buckets)
        out += [{"bucket": b, "block": block, "passages": found[cuts[b]:cuts[b + 1]].tobytes(), "twice": again[cuts[b]:cuts[b + 1]].tobytes()}
                for b in np.flatnonzero(np.diff(cuts)).tolist()]
        return pa.Table.from_pylist(out, SUPPLIED)
    return run


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The place of every suffix in the order of their first ``length`` bytes; suffixes that
    agree so far share a place. Ranks of twice the length come from pairs of shorter ones.
    Positions nearer than ``length`` to the end are compared as if zeros followed."""
    rank, done = data.astype(np.uint64) + np.uint64(1), 1  # UTF-8 has no byte over 244, so eight fit in 64 bits
    while done < length:
        step = min(done, length - done)
        after = np.zeros_like(rank)
        after[:-step] = rank[step:]
        rank = rank * np.uint64(int(after.max(initial=0)) + 1) + after
        done += step
        if done >= 8 or done == length:
            rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64) + np.uint64(1)
    return rank


def previous_occurrences(rank: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For some suffixes the nearest earlier and later position, among them, of an equal one;
    -1 where there is none. In suffix order, ties by position, both are neighbours, so a
    suffix has a previous factor of the ranked length exactly where the first is given."""
    order = starts[np.lexsort((starts, rank[starts]))]
    same = rank[order][1:] == rank[order][:-1]
    before, after = np.full(len(rank), -1), np.full(len(rank), -1)
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    return before[starts], after[starts]


def _match(table: pa.Table) -> pa.Table:
    """Compare what the blocks supplied: texts with each other, and single passages by number."""
    texts, single = (table.filter(table.column(c).is_valid()) for c in ("text", "passages"))
    found = [_compare(texts)] if texts.num_rows else []
    if single.num_rows:
        # Each passage is an anchor of its own, so none is crowded.
        codes = single.column("passages")
        judged = _judge(pa.table({"block": single.column("block"), "anchors": codes, "contents": codes, "twice": single.column("twice")}), 1)
        found.append(pa.table({"block": judged.column("block"), "passages": judged.column("contents")}))
    return pa.concat_tables([MATCHED.empty_table(), *found], promote_options="default").select(MATCHED.names)


MATCHED = pa.schema([("block", pa.int64()), ("content", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("passages", pa.binary())])


def _compare(table: pa.Table) -> pa.Table:
    """Which passages of the supplied stretches also occur in another one. All passages of a
    stretch hold its anchor, so the repeated ones together cover one range of bytes."""
    texts = table.column("text").to_pylist()
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    piece = Piece(0, np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], ends]))
    # Texts without a passage whose fingerprint recurs stay out of the suffix array.
    codes = Fingerprints(piece).windows(LENGTH)
    counts = ends - begins - LENGTH + 1
    text_of = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begins[text_of]
    _, at, times = np.unique(codes[starts], return_inverse=True, return_counts=True)
    kept = np.unique(text_of[times[at] > 1])
    if not len(kept):
        return pa.table({n: pa.array([], t) for n, t in (("block", pa.int64()), ("content", pa.int64()), ("first", pa.int32()), ("last", pa.int32()))})
    data = np.concatenate([piece.data[begins[t]:ends[t]] for t in kept])
    sizes, counts = (ends - begins)[kept], counts[kept]
    zero = np.cumsum(sizes) - sizes
    text_of = np.repeat(np.arange(len(kept)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    before, after = previous_occurrences(suffix_ranks(data, LENGTH), offset + zero[text_of])
    hit = np.flatnonzero((before >= 0) | (after >= 0))
    owner = text_of[hit]
    edge = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    last = np.append(edge[1:], len(hit)) - 1
    own = kept[owner[edge]]
    part = np.flatnonzero(table.column("flags").to_numpy()[own] & REPEATED == 0) if len(own) else edge
    return pa.table({"block": table.column("block").to_numpy()[own][part], "content": table.column("content").to_numpy()[own][part],
                     "first": offset[hit][edge][part].astype(np.int32), "last": offset[hit][last][part].astype(np.int32)})


def _remove(_, docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Cut all repeated passages out of a block's texts."""
    keys, flags = _told(answers.filter(answers.column("contents").is_valid()))
    crowded, keys = keys[flags & (REPEATED | CROWDED) == CROWDED], keys[flags & REPEATED > 0]
    known = np.sort(np.frombuffer(b"".join(answers.column("passages").drop_null().to_pylist()), np.uint64))
    some = answers.filter(answers.column("content").is_valid())
    partial = some.column("content").to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
    order = np.argsort(partial)
    firsts, lasts = some.column("first").to_numpy()[order] + 1, some.column("last").to_numpy()[order] + 1
    out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
    for piece in pieces(docs.column("text")):
        s = Stretches(piece)
        whole = _look_up(keys, np.ones(len(keys), np.int64), s.contents) > 0
        first, last = _look_up(partial[order], firsts, s.contents), _look_up(partial[order], lasts, s.contents)
        cut = ~whole & (first > 0)
        spread = _look_up(crowded, np.ones(len(crowded), np.int64), s.contents) > 0
        single, codes = _passages(piece, s.first[spread], s.last[spread])
        single = single[_look_up(known, np.ones(len(known), np.int64), codes) > 0]
        starts = np.concatenate([s.first[whole], s.first[cut] + first[cut] - 1, single])
        ends = np.concatenate([s.last[whole], s.first[cut] + last[cut] - 1, single]) + LENGTH
        gone = covered(starts, ends, len(piece.data))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = piece.bounds[:-1][np.diff(piece.bounds) > 0]
        begins[edges] = gone[edges]
        out["n_bytes"] += np.diff(piece.bounds).tolist()
        removed = piece.sums(gone)
        out["n_removed"] += removed.tolist()
        out["n_spans"] += piece.sums(begins).tolist()
        for r, (a, b) in enumerate(zip(piece.bounds.tolist(), piece.bounds[1:].tolist())):
            data = piece.data[a:b]
            out["kept"].append((data[~gone[a:b]] if removed[r] else data).tobytes())
    return pa.table([docs.column("id"), *[pa.array(out[n], pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")],
                     pa.array(out["kept"], pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, keep: list[str], text: str = "text", crowd: int = CROWD) -> DataFrame:
    """Cut every byte out of the texts that lies in a passage of ``LENGTH`` bytes which starts
    anywhere else too, in the same text or another; all copies go.

    Returns the columns ``keep`` with ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept``, the bytes that are left; a cut can fall within a character. A null text is empty.

    What is shuffled first is a few fingerprints per hundred bytes of text, once per block of
    rows however often a passage occurs in it. The texts follow twice, by block: to supply the
    edges of copied text for comparison, and to be cut. Edges with more than ``crowd`` different
    texts around one anchor are compared passage by passage, so that they spread over all tasks.
    """
    checkpoint_root(docs.sparkSession)
    buckets = bucket_count(docs)
    block = F.xxhash64("file", F.floor(F.col("row") / BLOCK_ROWS)).alias("block")
    rows = with_row_keys(docs).select(block, F.struct(*[F.col(f"doc.`{c}`") for c in keep]).alias("id"), F.col(f"doc.`{text}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    judged = (rows.select("block", "text")
              .mapInArrow(_announce(buckets), "bucket int, block long, anchors binary, contents binary, twice binary")
              .groupBy("bucket").applyInArrow(lambda t: _judge(t, crowd), "block long, contents binary, flags binary").checkpoint())
    edges = (rows.select("block", "text").groupBy("block").cogroup(judged.groupBy("block"))
             .applyInArrow(_supply(buckets), "bucket int, block long, content long, flags int, text binary, passages binary, twice binary")
             .groupBy("bucket").applyInArrow(_match, "block long, content long, first int, last int, passages binary"))
    found = judged.unionByName(edges, allowMissingColumns=True)
    return (rows.groupBy("block").cogroup(found.groupBy("block"))
            .applyInArrow(_remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").select("id.*", "n_bytes", "n_removed", "n_spans", "kept"))


def cut_repeated_passages(spark, folder: str) -> DataFrame:
    """What is left of every document when passages found elsewhere are cut out."""
    return remove_repeats(read_table(spark, folder, "documents"), ["doc_id"]).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
