"""Small tables whose texts are invented for the tests."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def vocabulary(n: int = 400, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnoprstué") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def prose(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".", "\n"]) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, punctuation only, other scripts, repeats, a long text."""
    rng = random.Random(9)
    return [None, "", "   \n\t ", "word", "... !!! ###", "漢字 かな 한글 العربية", "Word word WORD word", "a" * 500, "ab " * 400,
            "line one\nline one\n\nline one\nother", prose(rng, vocabulary(), 4000)]


def corpus(seed: int = 3, n: int = 60) -> list[tuple]:
    """Documents with copied passages, whole copies and odd texts."""
    rng, words = random.Random(seed), vocabulary()
    passages = [prose(rng, words, 60) for _ in range(4)]
    texts = [prose(rng, words, rng.randint(1, 200)) for _ in range(n)]
    texts += [f"{prose(rng, words, rng.randint(0, 30))} {rng.choice(passages)} {prose(rng, words, rng.randint(0, 30))}" for _ in range(n // 2)]
    texts += [texts[i] for i in range(5)] + odd_texts()
    return [(i, t, None if i % 11 == 5 else "en", None if i % 7 == 3 else f"s{i % 5}", None if t is None else len(t))
            for i, t in enumerate(texts)]


def documents(spark, rows=None):
    return spark.createDataFrame(corpus() if rows is None else rows, DOCUMENTS)


def stored(df, tmp_path, name="documents"):
    df.write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)
