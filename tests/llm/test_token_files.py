import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vulnscope.llm import token_files as tf
from vulnscope.llm.subwords import encode_texts, splits_at_spaces

from .made_up import corpus, documents, stored


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def plain_ids(tokenizer, texts):
    return [found.ids + [0] for found in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_words_encoded_apart_give_the_ids_of_whole_texts(tokenizer):
    """Random strings of what splitting patterns treat specially."""
    rng = random.Random(4)
    bits = ["a", "b", "é", "漢", "1", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "　", "\x85", "\x1c", ".", "'", "'s", "I'll", "×", "🙂", "\x00"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 25))) for _ in range(20_000)] + [None, "", "a<|endoftext|>b"]
    assert splits_at_spaces(tokenizer)
    memo, got = {}, []
    for _, ids, bounds in encode_texts(pa.array(texts), tokenizer, memo, 0):
        got += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert got == plain_ids(tokenizer, texts) and memo


@pytest.mark.parametrize("vocabulary,bits", [(2, 1), (257, 9), (50_257, 16), (128_000, 17), (1 << 24, 24), (1 << 32, 32)])
def test_ids_take_the_fewest_bits_and_can_be_read_anywhere(vocabulary, bits):
    assert tf.id_bits(vocabulary) == bits
    rng = np.random.default_rng(bits)
    ids = rng.integers(0, vocabulary, 3 * tf.BLOCK_IDS + 77).astype(np.uint32)
    sink = io.BytesIO()
    sink.close = lambda: None
    out = tf.TokenFileWriter(sink, bits)
    cuts = [0, 5, 5, 2 * tf.BLOCK_IDS + 3, len(ids)]
    out.add(pa.array([7, None]), ids[:5], np.array([0, 5, 5]))
    out.add(pa.array([8, 9]), ids[5:], np.array(cuts[2:]) - 5)
    out.close()
    assert len(sink.getvalue()) < len(ids) * bits / 8 + 200
    file = tf.TokenFile(pa.BufferReader(sink.getvalue()))
    for a, b in [(0, len(ids)), (0, 0), (70_000, 70_001), (tf.BLOCK_IDS - 1, tf.BLOCK_IDS + 1), (len(ids) - 1, len(ids))]:
        assert (file.read(a, b) == ids[a:b]).all()
    numbers, starts = file.table(1, 3)
    assert numbers.to_pylist() == [None, 8] and starts.tolist() == cuts[1:4]
    with pytest.raises(ValueError):
        tf.pack_ids(np.array([1 << bits], np.uint64).astype(np.uint32) if bits < 32 else np.array([1 << 32]), bits)


def expected(tokenizer, rows):
    out, start = [], 0
    for row, ids in zip(rows, plain_ids(tokenizer, [r[1] for r in rows])):
        out.append((row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_files_hold_every_document_in_order(spark, tokenizer, tmp_path):
    rows = corpus()
    random.Random(1).shuffle(rows)
    got = tf.store_token_ids(spark, stored(documents(spark, rows).repartition(7), tmp_path))
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(map(tuple, got.collect())) == expected(tokenizer, sorted(rows, key=lambda r: r[0]))


def test_null_and_repeated_ids_and_clashing_names(spark, tokenizer, tmp_path):
    rows = [(None, "no id", 1), (3, "b", 2), (3, "b", 2), (3, None, 2), (1, "x " * 70_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, code int").withColumnRenamed("code", "spread")
    tf.write_token_files(docs, tokenizer, str(tmp_path / "ids"))
    got = sorted(tf.digest_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, 1, 3, 3, 3]
    assert sorted(r["n_tokens"] for r in got[2:]) == [1, 2, 2]
    assert {(r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got} == {(a, n, c) for a, _, n, c in expected(tokenizer, rows)}
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:k]) for k in range(5)]


def test_no_documents(spark, tokenizer, tmp_path):
    tf.write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer, str(tmp_path / "ids"))
    assert tf.digest_token_files(spark, str(tmp_path / "ids")).collect() == []
