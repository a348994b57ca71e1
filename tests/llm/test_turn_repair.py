"""All conversations are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from vulnscope.llm import turn_repair as tr
from vulnscope.llm.edit_plans import EditPlanner, EditTree

TURNS = "conv_id long, turn int, role string, text string"


def cheapest(rows):
    """Try all edits of a short list of (first letter of the role, kind)."""
    best = None

    def go(i, roles, cost, audit, added):
        nonlocal best
        if best is not None and cost > best[0]:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
        if added < 2:
            for role in "ua":
                go(i, roles + role, cost + 5, audit + "I", added + 1)
        if i < len(rows):
            role, kind = rows[i]
            go(i + 1, roles, cost + 2, audit + "D", 0)
            if kind < 2:
                go(i + 1, roles + role, cost + 5 * kind, audit + "K", 0)
                for other in "ua":
                    go(i + 1, roles + other, cost + 5 * kind + 1, audit + "R", 0)

    go(0, "", 0, "", 0)
    return best


def made_up_rows(rng, n):
    return [(rng.choice("suauauax"), rng.choice([0, 0, 0, 0, 1, 2])) for _ in range(n)]


def planned(rows, **settings):
    planner = EditPlanner(**settings)
    for row in rows:
        planner.add(*row)
    return planner.finish()


def test_edits_are_the_cheapest_and_first_as_text():
    rng = random.Random(3)
    for _ in range(80):
        rows = made_up_rows(rng, rng.randint(0, 4))
        assert planned(rows) == cheapest(rows), rows


def test_writing_out_the_common_beginning_changes_nothing():
    rng = random.Random(5)
    for n in (10, 300, 2000):
        rows = made_up_rows(rng, n)
        assert planned(rows, nodes=40) == planned(rows)


def test_sequences_are_ordered_as_text_also_when_hashes_clash(monkeypatch):
    monkeypatch.setattr("vulnscope.llm.edit_plans._MODULUS", 7)
    rng, tree, nodes = random.Random(1), EditTree(), {"": 0}
    for _ in range(400):
        text = rng.choice(list(nodes))
        for letter in rng.choices("DIKR", k=3):
            nodes[text + letter] = nodes.get(text + letter) or tree.add(nodes[text], letter)
            text += letter
    texts = rng.sample(sorted(nodes), 60)
    assert all(tree.before(nodes[a], nodes[b]) == (a < b) for a in texts for b in texts)


def talks():
    rng, rows = random.Random(8), []
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why? ", "é漢.", "a\nb.", "Yes."]
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 4, 9])):
            if rng.random() < 0.9:
                rows.append((conv, turn, rng.choice(["user", "assistant"] if turn else ["system", "user"]), rng.choice(texts)))
    return rows + [(99, None, "user", "Hello."), (99, None, "user", "Hello."), (99, 3, "assistant", "Good."), (99, 7, "user", "Hello."),
                   (98, 1, None, None), (97, 1, "", "No role."), (None, 1, "user", "No id."), (None, 2, "assistant", "None.")]


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        turns, seen, faults = [(r[2] or "", r[3] or "") for r in own], set(), []
        for turn in turns:
            text = turn[1].strip("\t\n\v\f\r ")
            faults.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
            seen.add(turn)
        numbers = {r[1] for r in own} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit = planned([(r[:1], {"": 0, "truncated": 1}.get(f, 2)) for (r, _), f in zip(turns, faults)])
        left, rest = [], iter(turns)
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(rest)
            if edit in "IR":
                role = "assistant" if left and left[-1].startswith("user:") else "user"
            if edit != "D":
                left.append(f"{role}:{text}")
        out[conv] = (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
                     hashlib.sha256("\n".join(left).encode()).hexdigest())
    return out


def test_reports_equal_a_plain_search(spark):
    rows = talks()
    turns = spark.createDataFrame(rows, TURNS).withColumns({"code": F.lit(1), "conv": F.lit(2), "audit": F.lit("x")}).repartition(6)
    got = tr.repair_report(turns, spark.createDataFrame([*rows, (500, None, None, None)], TURNS))
    assert got.columns == ["conv_id", *tr.COUNTS, "audit", "repaired_sha256"]
    want = expected(rows) | {500: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want


def test_repaired_turns_have_the_right_form(spark):
    turns = spark.createDataFrame(talks(), TURNS)
    left = tr.apply_repairs(turns, tr.plan_repairs(turns)).orderBy("conv_id", "place").collect()
    for conv in {r["conv_id"] for r in left}:
        roles = "".join(r["role"][0] for r in left if r["conv_id"] == conv)
        assert re.fullmatch("s?(ua)+", roles), roles


@pytest.mark.parametrize("rows", [[], [(1, 1, "user", "Alone.")]])
def test_few_rows(spark, rows):
    turns = spark.createDataFrame(rows, TURNS)
    assert [r["audit"] for r in tr.repair_report(turns, turns).collect()] == ["D"] * len(rows)
