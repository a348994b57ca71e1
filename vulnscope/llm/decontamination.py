"""Find and remove benchmark passages in training texts with a suffix automaton."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from ..sources.tables import read_table
from .sharing import share, shared
from .textbytes import PUNCTUATION, Fingerprints, Piece, Words, covered, find_words, pieces

WINDOW = 10  # consecutive item words that count as a leak
MAX_COVERAGE = 0.5  # share of leaked words from which a whole document goes
BLOCK_WORDS = 200_000  # item words in one automaton: bounds what is broadcast (about 200 MB as objects)


def text_words(piece: Piece) -> tuple[Words, np.ndarray]:
    """Words of letters and digits in lower case (all characters beyond ASCII belong to
    words), with their fingerprints."""
    piece = piece.lowered()
    words = find_words(piece, PUNCTUATION)
    return words, Fingerprints(piece).of(words.starts, words.ends)


class SuffixAutomaton:
    """All runs of words that occur in a set of items.

    A state stands for runs that end at the same places in the items; ``size`` is its longest
    run and ``link`` leads to the state of the longest run that ends at more places. A window
    is any ``window`` consecutive words of an item, or the whole of a shorter item.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size, self.items = [-1], [0], [set()]
        self.whole: list[dict[int, set[str]]] = [{}]  # items shorter than a window, by length
        for name, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
                self.items[last].add(name)
            if 0 < len(words) < window:
                self.whole[last].setdefault(len(words), set()).add(name)
        self.window = window
        # Places pass from longer runs to their suffixes; shorter states come last.
        order = sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True)
        for s in order:
            if self.link[s] > 0:
                self.items[self.link[s]] |= self.items[s]
        # The shortest matched length at which a state contains a window, if any.
        self.least = [1 << 60] * len(self.size)
        for s in reversed(order):
            own = [window] if self.size[s] >= window else []
            self.least[s] = min([*own, *self.whole[s], self.least[self.link[s]]])

    def _state(self, size: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        self.items.append(set())
        self.whole.append({})
        return len(self.size) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state of exactly the parent's longest run followed by ``word``."""
        child = self.next[parent][word]
        if self.size[child] == self.size[parent] + 1:
            return child
        copy = self._state(self.size[parent] + 1, self.link[child], dict(self.next[child]))
        self.link[child] = copy
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.size[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def windows_at(self, state: int, length: int) -> tuple[int, set[str]]:
        """The longest window that ends a match of ``length`` words, and all items with one."""
        longest, found = 0, set()
        while state > 0:
            if self.size[self.link[state]] < self.window <= length:
                longest, found = self.window, found | self.items[state]
            for size, names in self.whole[state].items():
                if size <= length:
                    longest, found = max(longest, size), found | names
            state = self.link[state]
            length = min(length, self.size[state])
        return longest, found

    def scan(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Stream words and track the longest match: (position, words in the window that ends
        there, items)."""
        following, link, size, least = self.next, self.link, self.size, self.least
        state = length = 0
        seen: dict[tuple[int, int], tuple[int, set[str]]] = {}
        for i, word in enumerate(words):
            to = following[state].get(word)
            while to is None and state:
                state = link[state]
                length = size[state]
                to = following[state].get(word)
            if to is None:
                continue
            state, length = to, length + 1
            if length >= least[state]:
                key = (state, min(length, self.window))
                if key not in seen:
                    seen[key] = self.windows_at(state, length)
                yield i, *seen[key]


class ItemIndex:
    """An automaton over a block of items, and the words that it knows."""

    def __init__(self, names: list[str | None], texts: list[str | None], window: int):
        items = []
        for piece in pieces(pa.array(texts, pa.string())):
            words, codes = text_words(piece)
            items += [(names[piece.first + r], codes[words.bounds[r]:words.bounds[r + 1]].tolist()) for r in range(piece.rows)]
        self.vocabulary = np.unique(np.array([w for _, ws in items for w in ws], np.uint64))
        self.shortest = min([window, *[len(ws) for _, ws in items if ws]])
        ids = {int(w): i for i, w in enumerate(self.vocabulary)}
        self.automaton = SuffixAutomaton([(n, [ids[w] for w in ws]) for n, ws in items], window)

    def leaks(self, words: Words, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
        """Word ranges of all windows found, and their items. Only runs of known words that
        are long enough for a window are streamed; any other word resets a match."""
        if not len(self.vocabulary) or not len(codes):
            return np.zeros(0, int), np.zeros(0, int), []
        ids = np.minimum(np.searchsorted(self.vocabulary, codes), len(self.vocabulary) - 1)
        known = np.zeros(len(codes) + 1, bool)
        known[:-1] = self.vocabulary[ids] == codes
        edge = np.zeros(len(codes) + 1, bool)
        edge[words.bounds] = True
        starts = np.flatnonzero(known[:-1] & (edge[:-1] | ~np.concatenate([[False], known[:-2]])))
        ends = np.flatnonzero(known[:-1] & (edge[1:] | ~known[1:])) + 1
        long = ends - starts >= self.shortest
        first, last, found = [], [], []
        for a, b in zip(starts[long].tolist(), ends[long].tolist()):
            for i, size, names in self.automaton.scan(ids[a:b].tolist()):
                first.append(a + i + 1 - size)
                last.append(a + i + 1)
                found.append(names)
        return np.array(first, int), np.array(last, int), found


def item_blocks(items: DataFrame, name: str, text: str, limit: int) -> list[DataFrame]:
    """Split the items so that each block has about ``limit`` words at most, by a hash."""
    size = items.select(F.sum(F.length(text))).first()[0] or 0
    blocks = -(-size // (5 * limit)) or 1
    return [items.where(F.pmod(F.xxhash64(name, text), F.lit(blocks)) == b) if blocks > 1 else items for b in range(blocks)]


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", keep: list[str] | None = None,
               window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where texts contain windows of benchmark items.

    ``items`` has ``item_id`` and ``text``. Returns the columns ``keep`` of every document (all
    by default) with ``n_words``, ``leaks`` (byte and word ranges of leaked runs of words:
    start, end, words) and ``leaked_items`` (sorted). A set of items too large for one
    automaton is taken in blocks, one pass each. Null texts have no words and no leaks. Items
    without an id leak like others, but are not listed.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "leaks", "leaked_items")]
    sent = kept if text in kept else [*kept, text]
    leak = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "end", "words")]))
    found = [T.StructField("n_words", T.LongType()), T.StructField("leaks", leak),
             T.StructField("leaked_items", T.ArrayType(T.StringType()))]
    blocks = item_blocks(items, "item_id", "text", block_words)
    out = docs.select(*[F.col(f"`{c}`") for c in sent])
    for k, block in enumerate(blocks):
        # A block is small by construction; its automaton goes to every worker once.
        rows = block.select(F.col("item_id").cast("string"), "text").toArrow()
        index = share(docs.sparkSession, ItemIndex(rows.column(0).to_pylist(), rows.column(1).to_pylist(), window))
        last = k == len(blocks) - 1
        fields = [docs.schema[c] for c in (kept if last else sent)] + found
        out = out.mapInArrow(_leak_pass(index, sent.index(text), fields, k > 0), T.StructType(fields))
    return out


def _leak_pass(index, at: int, fields: list[T.StructField], again: bool):
    """One pass over the texts; ``again``: earlier passes have left their findings."""
    names, width = [f.name for f in fields], len(fields) - 3
    leak = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "end", "words")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_items: ItemIndex = shared(index)
        for batch in batches:
            for piece in pieces(batch.column(at)):
                words, codes = text_words(piece)
                first, last, items = known_items.leaks(words, codes)
                rows = batch.slice(piece.first, piece.rows)
                owner = np.searchsorted(words.bounds, first, "right") - 1
                by_row: list[set[str]] = [set() for _ in range(piece.rows)]
                for r, found in zip(owner.tolist(), items):
                    by_row[r] |= found
                if again:
                    for r, (old, known) in enumerate(zip(rows.column(-2).to_pylist(), rows.column(-1).to_pylist())):
                        by_row[r] |= set(known)
                        for x in old:
                            a = np.searchsorted(words.starts, x["start"] + piece.bounds[r])
                            first, last = np.append(first, a), np.append(last, a + x["words"])
                hit = np.zeros(len(codes) + 1, bool)
                hit[:-1] = covered(first, last, len(codes))
                edge = np.zeros(len(codes) + 1, bool)
                edge[words.bounds] = True
                begins = np.flatnonzero(hit[:-1] & (edge[:-1] | ~np.concatenate([[False], hit[:-2]])[:len(codes)]))
                ends = np.flatnonzero(hit[:-1] & (edge[1:] | ~hit[1:])) + 1
                owner = np.searchsorted(words.bounds, begins, "right") - 1
                leaks: list[list[dict]] = [[] for _ in range(piece.rows)]
                for r, a, b in zip(owner.tolist(), begins.tolist(), ends.tolist()):
                    zero = piece.bounds[r]
                    leaks[r].append({"start": int(words.starts[a] - zero), "end": int(words.ends[b - 1] - zero), "words": b - a})
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:width], pa.array(np.diff(words.bounds).astype(np.int64)), pa.array(leaks, leak),
                     pa.array([sorted(s - {None}) for s in by_row], pa.list_(pa.string()))], names=names)

    return run


def leak_report(spark, folder: str) -> DataFrame:
    """Which benchmark items every document contains, and how many of its words are theirs."""
    found = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    hit = F.aggregate("leaks", F.lit(0).cast("long"), lambda n, x: n + x["words"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def remove_leaks(docs: DataFrame, items: DataFrame, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """The documents without leaked passages: the runs of words are cut out of the text, and
    documents of which more than ``max_coverage`` has leaked are dropped. Others stay as they
    are. ``n_chars``, where there is one, follows the text."""
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("text").alias("doc_text"))
    found = find_leaks(inner, items, text="doc_text")
    hit = F.aggregate("leaks", F.lit(0).cast("long"), lambda n, x: n + x["words"])
    raw = F.col("doc_text").cast("binary")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<binary>").alias("parts"))
    cut = F.aggregate("leaks", start, lambda s, x: F.struct(
        x["end"].alias("at"), F.concat(s["parts"], F.array(F.substring(raw, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")))).alias("parts")),
        lambda s: F.concat(F.array_join(F.transform(s["parts"], lambda p: p.cast("string")), ""),
                           F.substring(raw, (s["at"] + 1).cast("int"), F.octet_length(raw)).cast("string")))
    text = F.when(hit > 0, cut).otherwise(F.col("doc_text"))
    out = {c: F.col(f"doc.`{c}`") for c in docs.columns} | {"text": text}
    if "n_chars" in out:
        out["n_chars"] = F.when(hit > 0, F.length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("doc.n_chars"))
    return found.where(hit <= max_coverage * F.col("n_words")).select(*[e.alias(c) for c, e in out.items()])
