"""Conversation repair and hard negatives against plain versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives, turn_repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
TURNS = "conv_id long, turn long, role string, text string, cost string"


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits of the best repair, trying every edit at every turn until nothing gets better."""
    best = {(0, ""): (0, "")}
    for at in range(len(turns) + 1):
        for _ in range(3):
            for role in ("", "s", "u", "a"):
                if (at, role) in best:
                    cost, edits = best[at, role]
                    to = at, "a" if role == "u" else "u"
                    best[to] = min(best.get(to, (cost + 3, edits + "I")), (cost + 3, edits + "I"))
        if at == len(turns):
            break
        letter, fault = turns[at]
        for role in ("", "s", "u", "a"):
            if (at, role) not in best:
                continue
            cost, edits = best[at, role]
            ways = [(cost + 4, edits + "D", role)]
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                ways.append((cost + more + 3, edits + "R", "a" if role == "u" else "u"))
                if letter and letter in FOLLOWS[role]:
                    ways.append((cost + more, edits + "K", letter))
            for c, e, r in ways:
                best[at + 1, r] = min(best.get((at + 1, r), (c, e)), (c, e))
    return min(best[len(turns), r] for r in ("", "a") if (len(turns), r) in best)


def plain_report(rows: list[tuple]) -> tuple:
    """What the report says of one conversation, from its (turn, role, text) rows."""
    rows = sorted(((t, r or " ", x or " " if x is None else x) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    seen, turns = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role[:1], fault))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest(turns)
    lines, role, left = [], "", iter(rows)
    for edit in audit:
        new = "assistant" if role == "u" else "user"
        _, old, text = (None, new, "") if edit == "I" else next(left)
        if edit != "D":
            new = old if edit == "K" else new
            lines.append(f"{new}:{text}")
            role = new[0]
    faults = [f for _, f in turns]
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns() -> dict[int, list[tuple]]:
    """Conversations made up for the test: repeats, gaps, nulls, unknown roles and blank texts."""
    draw = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "it breaks", "", " \t", "\x1c", None, "Ends in space. \n", "é" * 3000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    return {i: [(draw.choice([None, *range(6)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 12))]
            for i in range(120)}


@pytest.mark.parametrize("stretch", [3, 1024])
def test_repair_equals_the_plain_version(spark, monkeypatch, stretch):
    monkeypatch.setattr(turn_repair, "STRETCH", stretch)
    talks = made_up_turns()
    rows = [(i, *row, "clash") for i, turns in talks.items() for row in turns]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(i,) for i in [*talks, 999]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_report(turns, ids).collect()}
    want = {i: plain_report(turns) for i, turns in talks.items()}
    assert got == want | {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_stretches_change_nothing(monkeypatch):
    draw = random.Random(1)
    for _ in range(500):
        monkeypatch.setattr(turn_repair, "STRETCH", draw.choice([1, 2, 5]))
        turns = [(draw.choice("suax"), draw.choice([None, None, "truncated", "blank"])) for _ in range(draw.randint(0, 15))]
        talk = turn_repair.Conversation()
        for letter, fault in turns:
            talk.add("-" if fault == "blank" else letter.upper() if fault else letter)
        assert talk.all_edits() == cheapest(turns)[1]


def test_repair_of_no_turns_and_of_a_long_talk(spark):
    empty = spark.createDataFrame([], TURNS)
    assert turn_repair.repair(empty).count() == 0
    assert turn_repair.repair_report(empty, empty).count() == 0
    long = spark.range(5000).select(F.lit(None).cast("long").alias("conv_id"), F.col("id").alias("turn"),
                                    F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                    F.concat("id", F.lit(".")).alias("text"))
    repaired = turn_repair.repair(long)
    assert repaired.filter("edit = 'K'").count() == repaired.count() == 5000


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    usable = [(i, label, np.floor(256 * np.array(v, np.float64)).astype(np.int64)) for i, label, v in rows
              if None not in (i, label, v) and None not in v and np.isfinite(np.array(v, np.float64)).all()]
    found = []
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        others = sorted((-int(vector @ v), i, other == label) for i, other, v in usable
                        if i != anchor and len(v) == len(vector))
        for score, positive, _ in [o for o in others if o[2]][:5]:
            near = [o for o in others if not o[2] and 80 * -score <= 100 * -o[0] <= 100 * -score][:5]
            found += [(anchor, positive, k + 1, o[1], -score, -o[0]) for k, o in enumerate(near)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 37)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 4)
    draw = random.Random(3)
    schema = "id long, label int, embedding array<float>, score string"
    # Few distinct values, so that many scores are equal; odd rows follow.
    rows = [(i, draw.randint(0, 3), [draw.choice([-0.25, 0.0, 0.5, 0.75]) for _ in range(6)]) for i in range(300)]
    rows += [(300, None, [1.0] * 6), (310, 1, None), (320, 1, [None] + [1.0] * 5), (330, 1, [float("nan")] * 6),
             (340, 2, [float("inf")] * 6), (350, 1, [1.0, 2.0]), (351, 1, [1.0, 1.0]), (352, 2, [1.0, 1.0]), (360, 1, []),
             (None, 1, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "clash") for r in [*rows, rows[0], rows[7]]], schema).repartition(4)
    got = hard_negatives.mine(table, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows)
    assert hard_negatives.mine(table.limit(0), F.col("id") % 10 == 0).count() == 0
