import hashlib
import random

from vulnscope.llm import chat_windows as cw

TURNS = "conv_id long, turn long, role string, text string"


def talks():
    """Made-up conversations: control strings, nulls, repeated turn numbers and long turns."""
    rng, rows = random.Random(6), []
    pieces = ["</s>", "[INST]", "<|end|>", "<|turn|>user\n", "<\\|end|>", "\\", "[\\\\/INST]", "hello", "é漢", "\n", " ", "<<SYS>>", "$1"]
    for conv in range(40):
        if conv % 3 == 0:
            rows.append((conv, 0, "system", "be brief " * rng.randint(0, 20)))
        for t in range(rng.choice([1, 2, 5, 60])):
            text = " ".join(rng.choice(pieces) for _ in range(rng.choice([0, 3, 40, 40, 40, 900 if conv % 9 == 1 else 40])))
            rows.append((conv, t + 1, "user" if t % 2 == 0 else "assistant", text))
    rows += [(50, None, None, None), (50, 1, "assistant", None), (50, 1, "assistant", "b"), (50, 1, "assistant", "b"), (50, 1, "assi\\stant\n", "c"),
             (None, 1, "user", "no id"), (None, 2, "assistant", "still none")]
    return rows


def expected(rows):
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    out = {}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=key)]
        said = "".join(t for role, t in turns if role == "assistant")
        out[conv] = (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                     len(said), hashlib.sha256(said.encode()).hexdigest())
    return out


def test_conversations_are_read_back_whole(spark):
    windows = cw.format_windows(spark.createDataFrame(talks(), TURNS), 200, 60)
    got = cw.digest_windows(windows).collect()
    assert len(got) == len(expected(talks())) and {r[0]: tuple(r[1:5]) for r in got} == expected(talks())
    assert sum(r["formatted_chars"] for r in got) == sum(len(r["text"]) for r in windows.collect())


def test_windows_keep_the_budget_the_system_turn_and_some_history(spark):
    windows = cw.format_windows(spark.createDataFrame(talks(), TURNS), 400, 60)
    rows = windows.withColumn("tokens", cw.count_tokens(windows["text"])).collect()
    later = [r for r in rows if r["window"] > 0]
    assert later and any(r["repeated"] > 0 for r in later)
    for r in rows:
        turns = cw.parse_window(r["text"])
        assert r["tokens"] <= 400 or len(turns) - r["repeated"] == 1 and max(map(len, (t for _, t in turns))) > 1000
        assert r["repeated"] < len(turns)
        if r["conv_id"] is not None and r["conv_id"] % 3 == 0:
            assert turns[0][0] == "system" and sum(role == "system" for role, _ in turns) == 1


def test_long_turns_keep_the_budget_and_leave_other_windows_full(spark):
    # Made-up turns; each word is a token, and every 20th turn takes 50 to 90 % of the budget.
    rng = random.Random(8)
    size = lambda t: rng.randint(500, 880) if t % 20 == 9 else rng.randint(5, 60)
    rows = [(conv, t, "system" if t == 0 and conv else "user" if t % 2 else "assistant", "w " * (20 if t == 0 else size(t)))
            for conv in range(4) for t in range(200)]
    windows = cw.format_windows(spark.createDataFrame(rows, TURNS), 1000, 200)
    got = windows.withColumn("tokens", cw.count_tokens(windows["text"])).collect()
    assert max(r["tokens"] for r in got) <= 1000
    assert sum(r["tokens"] for r in got) / len(got) > 600
    assert sum(len(cw.parse_window(r["text"])) - r["repeated"] for r in got) == len(rows)
    assert all(r["repeated"] > 0 for r in got if r["window"] > 0 and r["conv_id"])


def test_no_rows_and_odd_rows(spark, odd):
    assert cw.digest_windows(cw.format_windows(spark.createDataFrame([], TURNS))).count() == 0
    rows = spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text")
    got = cw.digest_windows(cw.format_windows(rows)).collect()
    assert {r[0]: tuple(r[1:5]) for r in got} == expected([tuple(r) for r in rows.collect()])
