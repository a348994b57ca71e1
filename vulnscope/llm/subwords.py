"""Subword ids of many texts, each distinct word encoded once."""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from .textbytes import Fingerprints, Piece, pieces

MEMO_WORDS = 700_000  # distinct words that a worker keeps with their ids (about 150 MB)

_SPACE, _BREAK = 0x20, 0x0A
_GRAPHIC = np.array([0x21 <= b <= 0x7E for b in range(256)])
_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
_MARK = _GRAPHIC & ~np.array([b < 0x80 and chr(b).isalnum() for b in range(256)])
#: First bytes of characters beyond ASCII, leaving out those of which some are white space.
_WIDE = np.array([0xC3 <= b <= 0xDF or 0xE4 <= b <= 0xF4 for b in range(256)])
#: Words whose bytes, but for the space, are their own signs in the alphabet of byte-level models.
_PLAIN = re.compile(rb" ?(?:[A-Za-z]|\xC3[\xA1-\xAC\xAE-\xB6\xB8-\xBF])+")
_TWO_BYTES = np.array([0xC3 <= b <= 0xDF for b in range(256)])


def splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Whether a tokenizer looks at words one by one, each with the space before it, so that a
    text may be cut between them: byte-level pairs with the usual splitting pattern."""
    splitter = repr(tokenizer.pre_tokenizer)
    return (tokenizer.normalizer is None and re.match(r"ByteLevel\(", splitter) is not None
            and "add_prefix_space=False" in splitter and "use_regex=True" in splitter)


def word_cuts(piece: Piece) -> np.ndarray:
    """Byte positions where texts can be cut without changing any id: the start of each text,
    a single space or line break between two visible characters, the character after such a line
    break, and a punctuation mark after a letter."""
    data = np.concatenate([[0, 0], piece.data, [0]]).astype(np.uint8)
    before, here, after = data[1:-2], data[2:-1], data[3:]
    ends_visible = _GRAPHIC[data] | np.concatenate([[False], _TWO_BYTES[data[:-1]]])  # by last byte
    begins_visible = _GRAPHIC | _WIDE
    single = ends_visible[1:-2] & begins_visible[after]
    cut = ((here == _SPACE) | (here == _BREAK)) & single
    cut[1:] |= (here[:-1] == _BREAK) & cut[:-1]
    cut |= _LETTER[before] & _MARK[here]
    # A character at the edge of a text has no neighbour there.
    edges = piece.bounds[:-1][np.diff(piece.bounds) > 0]
    cut[edges] = True
    inner = edges[edges > 0]
    lone = inner[(piece.data[inner - 1] == _SPACE) | (piece.data[inner - 1] == _BREAK)] - 1
    cut[lone] = np.isin(lone, edges)
    follow = edges[edges + 1 < len(cut)] + 1
    after_break = follow[piece.data[follow - 1] == _BREAK]
    cut[after_break] = np.isin(after_break, edges)
    return np.flatnonzero(cut)


def encode_texts(texts: pa.Array, tokenizer: Tokenizer, memo: dict[int, bytes], end: int | None = None):
    """Ids of each text as ``(first row, ids, bounds)``, some rows at a time; ``end`` is appended
    to every text. ``memo`` keeps words and their ids between calls and never grows beyond
    ``MEMO_WORDS`` and one batch. Null texts are empty."""
    by_word, model = splits_at_spaces(tokenizer), tokenizer.model
    whole = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
    for piece in pieces(texts):
        raw = piece.data.tobytes()
        # Control strings that the tokenizer knows as one id must not be cut.
        apart = by_word and not any(token in raw for token in whole)
        starts = word_cuts(piece) if apart else piece.bounds[:-1][np.diff(piece.bounds) > 0]
        ends = np.append(starts[1:], len(piece.data))[:len(starts)]
        codes, first, place = np.unique(Fingerprints(piece).of(starts, ends), return_index=True, return_inverse=True)
        keys = codes.tolist()
        new = [i for i, c in enumerate(keys) if c not in memo]
        if len(memo) + len(new) > MEMO_WORDS:
            memo.clear()
            new = list(range(len(keys)))
        others = []
        for i, a, b in zip(new, starts[first[new]].tolist(), ends[first[new]].tolist()):
            word = raw[a:b]
            if apart and _PLAIN.fullmatch(word):
                memo[keys[i]] = array("I", [t.id for t in model.tokenize(word.decode("latin-1").replace(" ", "\u0120"))]).tobytes()
            else:
                others.append((i, word.decode()))
        for (i, _), found in zip(others, tokenizer.encode_batch([word for _, word in others], add_special_tokens=False)):
            memo[keys[i]] = array("I", found.ids).tobytes()
        held = [memo[c] for c in keys]
        flat = np.frombuffer(b"".join(held), np.uint32)
        sizes = np.array([len(h) for h in held], np.int64) // 4
        # Lay the ids of every word side by side, in the order of the texts.
        begin, size = (np.cumsum(sizes) - sizes)[place], sizes[place]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = flat[np.arange(total[-1]) + np.repeat(begin - total[:-1], size)]
        bounds = total[np.searchsorted(starts, piece.bounds)]
        if end is not None:
            ids = np.insert(ids, bounds[1:], np.uint32(end))
            bounds = bounds + np.arange(piece.rows + 1)
        yield piece.first, ids, bounds
