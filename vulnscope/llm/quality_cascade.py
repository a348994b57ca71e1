"""Reject poor documents by a short-circuit cascade of rules, cheapest rejections first."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from ..sources.tables import read_table
from .textbytes import NEWLINE, PIECE_BYTES, WHITESPACE, Fingerprints, Piece, covered, find_words, gram_codes, \
    gram_owners, mix, pieces

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
LETTER, CAPITAL = 1, 2
CHEROKEE = range(0x13A0, 0x13F6)  # mostly written in its capitals alone, which then stress nothing
REPEAT_WINDOW = 8

SAMPLE_DOCUMENTS = 2000  # documents on which the rules' cost and selectivity are estimated


@cache
def letter_kinds() -> np.ndarray:
    """For every code point: 0, or that it is a letter or a capital one, in any script."""
    chars = map(chr, range(sys.maxunicode + 1))
    kinds = np.fromiter((c.isalpha() and LETTER + c.isupper() for c in chars), np.uint8, sys.maxunicode + 1)
    kinds[CHEROKEE] = LETTER
    return kinds


def code_points(data: np.ndarray, leads: np.ndarray) -> np.ndarray:
    """The code points of the characters of two to four UTF-8 bytes that start at ``leads``."""
    first = data[leads]
    more = 1 + (first >= 0xE0).astype(np.uint8) + (first >= 0xF0)
    codes = (first & (0x3F >> more)).astype(np.int64)
    for k in (1, 2, 3):
        own = np.flatnonzero(more >= k)
        codes[own] = codes[own] << 6 | data[np.minimum(leads[own] + k, len(data) - 1)] & 0x3F
    return np.minimum(codes, sys.maxunicode)  # only broken text has larger ones


class Measures:
    """What rules look at, per text of a piece; each is computed once, when first asked for."""

    def __init__(self, piece: Piece):
        self.piece, self._found = piece, {}

    def __getattr__(self, name: str):
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._found:
            self._found[name] = getattr(type(self), f"_{name}")(self)
        return self._found[name]

    def _words(self):
        return find_words(self.piece, WHITESPACE)

    def _prints(self):
        return Fingerprints(self.piece)

    def _word_codes(self):
        return self.prints.of(self.words.starts, self.words.ends)

    def _n_words(self):
        return np.diff(self.words.bounds)

    def _word_chars(self):
        data = self.piece.data
        return self.piece.sums(~WHITESPACE[data] & ((data & 0xC0) != 0x80))

    def _n_symbols(self):
        return self.piece.sums(SYMBOLS[self.piece.data])

    def _n_capitals(self):
        return self.piece.sums(self.letters == CAPITAL)

    def _n_letters(self):
        return self.piece.sums(self.letters > 0)

    def _letters(self):
        """The kind of letter that starts at each byte."""
        data = self.piece.data
        kinds = np.where(data < 0x80, letter_kinds()[data], 0)
        leads = np.flatnonzero(data >= 0xC0)
        kinds[leads] = letter_kinds()[code_points(data, leads)]
        return kinds

    def _n_lines(self):
        return self.lines[0]

    def _n_dup_lines(self):
        return self.lines[1]

    def _lines(self):
        """Lines with a word, and those of them that equal an earlier line of the text."""
        lines = find_words(self.piece, NEWLINE)
        first_word = np.searchsorted(self.words.starts, lines.starts)
        filled = first_word < np.searchsorted(self.words.starts, lines.ends)
        owners = lines.owners()[filled]
        codes = self.prints.of(lines.starts[filled], lines.ends[filled])
        again = repeats(codes, owners)
        again[again] = ~firsts(codes[again], owners[again])
        return np.bincount(owners, minlength=self.piece.rows), np.bincount(owners[again], minlength=self.piece.rows)

    def _n_repeat_words(self):
        """Words in windows of eight words that occur twice or more in the text."""
        codes = gram_codes(self.word_codes, REPEAT_WINDOW)
        owners = gram_owners(self.words.bounds, REPEAT_WINDOW)
        whole = np.flatnonzero(owners >= 0)
        at = whole[repeats(codes[whole], owners[whole])]
        hit = covered(at, at + REPEAT_WINDOW, len(self.words.starts))
        return np.bincount(self.words.owners()[hit], minlength=self.piece.rows)

    def _n_stutters(self):
        """Words equal to the word before them."""
        same = np.flatnonzero(self.word_codes[1:] == self.word_codes[:-1])
        owners = self.words.owners()
        return np.bincount(owners[same][owners[same] == owners[same + 1]], minlength=self.piece.rows)


def repeats(codes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which codes occur more than once with the same owner."""
    keys = codes ^ mix(owners.astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def firsts(codes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which codes have no equal before them with the same owner."""
    out = np.zeros(len(codes), bool)
    out[np.unique(codes ^ mix(owners.astype(np.uint64)), return_index=True)[1]] = True
    return out


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` gives one boolean per text."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


#: Few words; or over 30 % of the words in repeated windows.
BASE_RULES = [
    Rule("short", lambda m: m.n_words < 20),
    Rule("repetitive", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
]
RULES = [
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("capitals", lambda m: 10 * m.n_capitals > 3 * np.maximum(m.n_letters, 1)),
    Rule("repeated_lines", lambda m: 10 * m.n_dup_lines > 4 * m.n_lines),
    Rule("stuttering", lambda m: 10 * m.n_stutters > 2 * m.n_words),
]


def order_rules(sample: pa.Array, rules: list[Rule]) -> list[Rule]:
    """Sort rules by texts rejected per second on the sample, best first. The order affects
    speed and which rule a rejected text is filed under, never which texts are rejected."""
    letter_kinds()  # made once per process, so not part of a rule's cost
    gain = {}
    for rule in rules:
        hit, began = 0, time.thread_time()
        for piece in pieces(sample):
            hit += int(rule.rejects(Measures(piece)).sum())
        gain[rule.name] = hit / max(time.thread_time() - began, 1e-6)
    return sorted(rules, key=lambda r: -gain[r.name])


def subset(piece: Piece, rows: np.ndarray) -> Piece:
    """The chosen texts of a piece."""
    if len(rows) == piece.rows:
        return piece
    sizes = np.diff(piece.bounds)
    bounds = np.concatenate([[0], np.cumsum(sizes[rows])])
    chosen = np.zeros(piece.rows, bool)
    chosen[rows] = True
    return Piece(piece.first, piece.data[np.repeat(chosen, sizes)], bounds)


def cascade(measures: Measures, rules: list[Rule]) -> np.ndarray:
    """Per text the position of the first rule that rejects it, or -1. Later rules see only
    the texts that all earlier ones let through."""
    verdict, left = np.full(measures.piece.rows, -1), np.arange(measures.piece.rows)
    for k, rule in enumerate(rules):
        if not len(left):
            break
        bad = rule.rejects(measures)
        if bad.any():
            verdict[left[bad]] = k
            left, measures = left[~bad], Narrowed(measures, ~bad)
    return verdict


class Narrowed(Measures):
    """Measures of the texts that are left: known ones are cut down, new ones are taken on
    the remaining texts alone."""

    def __init__(self, before: Measures, keep: np.ndarray):
        super().__init__(subset(before.piece, np.flatnonzero(keep)))
        self._found = {k: v[keep] for k, v in before._found.items() if isinstance(v, np.ndarray) and len(v) == len(keep)
                       and k.startswith("n_")}


def sample_texts(docs: DataFrame, text: str, count: int = SAMPLE_DOCUMENTS) -> pa.Array:
    """Some texts from the first partitions that have any; only speed depends on them."""
    return pa.array([r[0] for r in docs.select(F.col(f"`{text}`").cast("string")).take(count)], pa.string())


def quality_verdicts(docs: DataFrame, text: str = "text", keep: list[str] | None = None, rules: list[Rule] = RULES,
                     measures: tuple[str, ...] = (), verdict: str = "rejected_by") -> DataFrame:
    """The columns ``keep`` of every document (all by default) with ``verdict``, the name of a
    rule that rejects it or null if it passes all, and the named whole-text ``measures`` as
    long columns, which are taken for rejected documents too.

    One pass over the texts with no shuffle. Null and empty texts have no words and are
    rejected as short. Columns of ``docs`` with the names of added ones give way.
    """
    added = [verdict, *measures]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField(verdict, T.StringType()),
                           *[T.StructField(m, T.LongType()) for m in measures]])
    ordered = order_rules(sample_texts(docs, text), rules)
    names = pa.array([r.name for r in ordered], pa.string())
    sent = kept if text in kept else [*kept, text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(sent.index(text))):
                whole = Measures(piece)
                counts = [pa.array(getattr(whole, m).astype(np.int64)) for m in measures]
                found = cascade(whole, ordered)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(piece.first, piece.rows).columns[:len(kept)],
                     names.take(pa.array(found, mask=found < 0)), *counts], names=schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in sent]).mapInArrow(run, schema)


def judge_documents(spark, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = read_table(spark, folder, "documents")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return quality_verdicts(docs, keep=["doc_id"], measures=counts).select(
        "doc_id", *counts, failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, unchanged."""
    return quality_verdicts(docs, verdict="_rejected_by").where("_rejected_by is null").drop("_rejected_by")
