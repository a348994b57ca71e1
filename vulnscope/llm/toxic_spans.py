"""Tag toxic spans with a linear-chain conditional random field and score documents by them.

Labels say only whether a document is toxic. Words are labelled first: a word of a toxic
training document counts as toxic if the word, or its beginning, is common in toxic documents
and all but absent from clean ones. The field learns from these labelled words, in both kinds
of documents, how telling each beginning is and how toxic words follow each other. A document's
score comes from the marginal probabilities of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from ..sources.tables import read_table
from .sharing import share, shared
from .textbytes import PUNCTUATION, Fingerprints, Piece, find_words, mix, pieces

TRAINING_DOCUMENTS = 800  # labelled documents of each kind that the model is fitted on, at most
BEGINNINGS = (4, 5, 6, 7, 8, 1 << 30)  # bytes of a word that serve as features; the last is all of it
TRAINING_BYTES = 1 << 17  # longer labelled documents are not used for fitting
REACH = 48  # words after which the chain has forgotten a tag, to within rounding
PART, SIDE_BY_SIDE = 512, 512  # words of a chain that are worked out at once, and parts at a time
LEAST_SHARE = 0.01  # of the toxic documents must have a feature that marks words as toxic


def word_features(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of each word's beginnings (words by features; 0 where a word is too short for
    one), the first word of each text, and the words' bytes."""
    piece = piece.lowered()
    words = find_words(piece, PUNCTUATION)
    prints, codes = Fingerprints(piece), []
    for size in BEGINNINGS:
        ends = np.minimum(words.starts + size, words.ends)
        code = mix(prints.of(words.starts, ends) + np.uint64(size))
        codes.append(np.where(words.ends - words.starts > size, code, np.uint64(0)) if size != BEGINNINGS[-1] else code)
    return np.stack(codes, axis=1) if len(words.starts) else np.zeros((0, len(BEGINNINGS)), np.uint64), words.bounds, words.starts, words.ends


@dataclass
class ToxicityModel:
    """Feature weights, tag transitions and the calibration of document scores."""

    features: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))  # sorted
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = -6.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))  # log scores, from tag to tag
    calibration: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def __post_init__(self):
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[(self.features & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def places(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which codes are known features, and which ones."""
        flat = codes.reshape(-1)
        maybe = np.flatnonzero(self.sieve[(flat & np.uint64((1 << 20) - 1)).astype(np.int64)])
        if not len(maybe) or not len(self.features):
            return maybe[:0], maybe[:0]
        at = np.minimum(np.searchsorted(self.features, flat[maybe]), len(self.features) - 1)
        hit = self.features[at] == flat[maybe]
        return maybe[hit], at[hit]

    def marginals(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words near any known feature and their probability of being toxic. All other
        words have the probability of a word without features, which counts as none."""
        where, which = self.places(codes)
        if not len(where):
            return where, np.zeros(0)
        score = np.full(len(codes), self.bias)
        np.add.at(score, where // codes.shape[1], self.weights[which])
        told = np.unique(where // codes.shape[1])
        text = np.searchsorted(bounds, told, "right") - 1
        first, last = np.maximum(told - REACH, bounds[text]), np.minimum(told + REACH + 1, bounds[text + 1])
        fresh = np.concatenate([[True], (first[1:] > last[:-1]) | (text[1:] > text[:-1])])
        starts = first[fresh]
        sizes = np.maximum.reduceat(last, np.flatnonzero(fresh)) - starts
        # Long chains are cut into parts that overlap by what a tag can reach.
        ends, cuts = starts + sizes, -(-sizes // PART)
        chain = np.repeat(np.arange(len(starts)), cuts)
        begin = starts[chain] + PART * (np.arange(len(chain)) - np.repeat(np.cumsum(cuts) - cuts, cuts))
        end = np.minimum(begin + PART, ends[chain])
        low, high = np.maximum(begin - REACH, starts[chain]), np.minimum(end + REACH, ends[chain])
        # Parts of similar length run side by side, so the grids have few empty places.
        order, found = np.argsort(low - high, kind="stable"), []
        for some in np.split(order, range(SIDE_BY_SIDE, len(order), SIDE_BY_SIDE)):
            spots = low[some] + np.arange((high - low)[some[0]])[:, None]
            inside = spots < high[some]
            grid = np.where(inside, score[np.minimum(spots, len(score) - 1)], 0.0)
            own = (spots >= begin[some]) & (spots < end[some])
            found.append((spots[own], tag_marginals(grid, inside, self.moves)[0][own]))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def document_features(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        spots, toxic = self.marginals(codes, bounds)
        owner = np.searchsorted(bounds, spots, "right") - 1
        total = np.bincount(owner, toxic, len(bounds) - 1)
        most = np.zeros(len(bounds) - 1)
        np.maximum.at(most, owner, toxic)
        return np.stack([np.ones(len(total)), most, np.log1p(total)], axis=1)

    def scores(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.document_features(codes, bounds) @ self.calibration, -30, 30)))


def tag_marginals(grid: np.ndarray, inside: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once (positions by chains). ``grid`` is each
    word's log score for the toxic tag; the clean tag scores 0. Returns the probabilities of
    the toxic tag and the expected number of each move, over all chains."""
    steps, (width, chains) = np.exp(moves), grid.shape
    emit = np.stack([np.ones_like(grid), np.exp(np.minimum(grid, 50))])
    ahead, back = np.ones((width, 2, chains)), np.ones((width, 2, chains))
    state = np.ones((2, chains))
    for t in range(width):
        state = (steps.T @ state if t else state) * emit[:, t]
        state = ahead[t] = state / state.sum(axis=0)
    state = np.ones((2, chains))
    for t in range(width - 2, -1, -1):
        state = steps @ (state * emit[:, t + 1])
        state /= state.sum(axis=0)
        state = np.where(inside[t + 1], state, 1.0)  # a chain begins its way back at its own end
        back[t] = state
    both = ahead * back
    toxic = both[:, 1] / both.sum(axis=1)
    pair = ahead[:-1, :, None] * steps[None, :, :, None] * (back[1:] * emit.transpose(1, 0, 2)[1:])[:, None]
    pair /= pair.sum(axis=(1, 2), keepdims=True)
    return toxic, (pair * inside[1:, None, None]).sum(axis=(0, 3))


def telling_features(codes: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features found in several toxic documents and in hardly any clean one."""
    out = []
    for column in range(codes.shape[1]):  # one at a time, to keep the driver's memory small
        has = codes[:, column] > 0
        flat, docs = codes[has, column], owner[has].astype(np.int32)
        order = np.lexsort((docs, flat))
        flat, docs = flat[order], docs[order]
        new = np.ones(len(flat), bool)
        new[1:] = (flat[1:] != flat[:-1]) | (docs[1:] != docs[:-1])
        known, at = np.unique(flat[new], return_inverse=True)
        bad = np.bincount(at, toxic[docs[new]], len(known))
        good = np.bincount(at, ~toxic[docs[new]], len(known))
        rate = (bad + 0.1) / max(toxic.sum(), 1) / ((good + 0.1) / max((~toxic).sum(), 1))
        out.append(known[(bad >= max(4, LEAST_SHARE * toxic.sum())) & (rate > 20)])
    return np.unique(np.concatenate(out))


def fit(texts: list[str | None], toxic: np.ndarray, steps: int = 80) -> ToxicityModel:
    """Label words, train the field on them by gradient ascent, then calibrate scores by
    logistic regression. Without documents of both kinds every score is the share of toxic
    ones."""
    model = ToxicityModel()
    prior = (toxic.sum() + 0.5) / (len(toxic) + 1)
    model.calibration[0] = np.log(prior / (1 - prior))
    if not toxic.any() or toxic.all():
        return model
    parts = [word_features(p)[:2] for p in pieces(pa.array(texts, pa.string()))]
    codes = np.concatenate([c for c, _ in parts])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))])
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    telling = telling_features(codes, owner, toxic)
    if not len(telling):
        return model
    labels = np.zeros(len(codes), bool)
    for column in codes.T:
        labels |= np.isin(column, telling)
    labels &= toxic[owner]

    # Stretches of words around labelled ones, and as many from anywhere.
    length, rng = 32, np.random.default_rng(5)
    near = np.flatnonzero(labels)
    near = near[rng.permutation(len(near))[:4000]] - rng.integers(0, length, min(len(near), 4000))
    any_ = rng.integers(0, max(1, len(codes) - length), 4000)
    starts = np.clip(np.concatenate([near, any_]), 0, max(0, len(codes) - length))
    spots = starts[None, :] + np.arange(length)[:, None]
    inside = (spots < len(codes)) & (owner[np.minimum(spots, len(codes) - 1)] == owner[starts][None, :])
    spots = np.where(inside, spots, 0)
    gold = labels[spots] & inside
    known, at = np.unique(codes[spots[inside]], return_inverse=True)
    at = at.reshape(-1, codes.shape[1])
    counts = np.bincount(at.reshape(-1), minlength=len(known))
    used = (counts >= 3) & np.isin(known, telling)
    moved = np.array([[((gold[:-1] == a) & (gold[1:] == b) & inside[1:]).sum() for b in (0, 1)] for a in (0, 1)])

    weights, bias, moves = np.zeros(len(known)), -3.0, np.zeros((2, 2))
    speed = {k: [0.0, 0.0] for k in "wbm"}

    def climb(key: str, value, slope, step: int):
        speed[key] = [0.9 * speed[key][0] + 0.1 * slope, 0.99 * speed[key][1] + 0.01 * slope ** 2]
        a, b = speed[key][0] / (1 - 0.9 ** step), speed[key][1] / (1 - 0.99 ** step)
        return value + 0.3 * a / (np.sqrt(b) + 1e-8)

    for step in range(1, steps + 1):
        grid = np.zeros(spots.shape)
        grid[inside] = bias + (weights * used)[at].sum(axis=1)
        expected, pairs = tag_marginals(grid, inside, moves)
        off = (gold.astype(float) - expected)[inside]
        slope = np.bincount(at.reshape(-1), np.repeat(off, at.shape[1]), len(known)) * used - 0.05 * weights
        weights = climb("w", weights, slope, step)
        bias = climb("b", bias, off.sum(), step)
        moves = climb("m", moves, moved - pairs - 0.05 * moves, step)
    strong = used & (weights != 0)
    model = ToxicityModel(known[strong], weights[strong], float(bias), moves, model.calibration)

    x = np.concatenate([model.document_features(c, b) for c, b in parts])
    y, w = toxic.astype(float), model.calibration.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * w)
    model.calibration = w
    return model


def train_toxicity(labelled: DataFrame, most: int = TRAINING_DOCUMENTS, longest: int = TRAINING_BYTES) -> ToxicityModel:
    """Fit on at most ``most`` documents of each kind (``text``, ``toxic``, ``pick``: the order
    in which documents are taken), each of at most ``longest`` bytes. Both bounds keep the
    driver's share fixed."""
    labelled = labelled.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= longest)
    rows = [labelled.where(F.col("toxic") == kind).orderBy("pick").limit(most).toArrow() for kind in (1, 0)]
    texts = rows[0].column("text").to_pylist() + rows[1].column("text").to_pylist()
    return fit(texts, np.arange(len(texts)) < rows[0].num_rows)


def tag_documents(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``score`` (0 to 1, higher: more likely toxic) and ``spans``:
    byte ranges of runs of words that are more likely toxic than not. Null and empty texts
    have no words and get the score of a text without toxic words."""
    box = share(docs.sparkSession, model)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = T.StructType([*[docs.schema[c] for c in keep], T.StructField("score", T.DoubleType()), T.StructField(
        "spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field_ = shared(box)
        for batch in batches:
            for piece in pieces(batch.column(len(keep))):
                codes, bounds, starts, ends = word_features(piece)
                spots, toxic = field_.marginals(codes, bounds)
                bad = np.sort(spots[toxic > 0.5])
                text_of = np.searchsorted(bounds, bad, "right") - 1
                new = np.flatnonzero(np.concatenate([[True], (np.diff(bad) > 1) | (np.diff(text_of) > 0)])) if len(bad) else bad
                spans: list[list[dict]] = [[] for _ in range(piece.rows)]
                for a, b in zip(new, np.append(new[1:], len(bad)) - 1):
                    zero = piece.bounds[text_of[a]]
                    spans[text_of[a]].append({"start": int(starts[bad[a]] - zero), "end": int(ends[bad[b]] - zero)})
                yield pa.RecordBatch.from_arrays([*batch.slice(piece.first, piece.rows).columns[:len(keep)],
                                                  pa.array(field_.scores(codes, bounds)), pa.array(spans, span)], names=names)

    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("_text")).mapInArrow(run, schema)


def score_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    third = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", third.alias("held_out"), "text")
    labels = read_table(spark, folder, "labels").where(~third & F.col("toxic").isNotNull()).select(
        "doc_id", "toxic", F.xxhash64("doc_id").alias("pick"))
    # Only as many labels as are wanted meet the documents, so no text is shuffled.
    some = labels.where("toxic = 1").orderBy("pick").limit(TRAINING_DOCUMENTS).unionAll(
        labels.where("toxic = 0").orderBy("pick").limit(TRAINING_DOCUMENTS))
    model = train_toxicity(docs.join(F.broadcast(some), "doc_id"))
    return tag_documents(docs, model, ["doc_id", "held_out"]).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")
