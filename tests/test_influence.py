"""Page influence equals a plain walk that is solved anew without each page (small logs made up for the tests)."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.operators.influence import page_sale_influence
from shoplens.plans import queries, warehouse
from shoplens.sources import tables
from tests.conftest import sf_dir

NOON = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
TYPED = "session_id string, page_id bigint, action_time timestamp, action_seq bigint, kind string"


def sale_chance(moves, without=None):
    """Solve the walk's linear equations."""
    states = sorted({a for a, _ in moves}, key=str)
    place = {s: i for i, s in enumerate(states)}
    total = Counter()
    for (a, _), n in moves.items():
        total[a] += n
    matrix, sale = np.eye(len(states)), np.zeros(len(states))
    for (a, b), n in moves.items():
        if b == "sale":
            sale[place[a]] += n / total[a]
        elif b != "exit" and b != without:
            matrix[place[a], place[b]] -= n / total[a]
    return np.linalg.solve(matrix, sale)[place["start"]]


def plain(rows):
    sessions = defaultdict(list)
    for session, page, time, seq, kind in rows:
        sessions[session].append((time, seq, page, kind))
    moves, seen = Counter(), Counter()
    for actions in sessions.values():
        path, end = ["start"], "exit"
        for _, _, page, kind in sorted(actions, key=lambda a: a[:2]):
            path.append(page)
            if kind == "pay":
                end = "sale"
                break
        moves.update(zip(path, [*path[1:], end]))
        seen.update(set(path[1:]))
    return {page: (n, sale_chance(moves), sale_chance(moves, page)) for page, n in seen.items()}


def check(got, rows):
    got, want = {r.page_id: tuple(r)[1:] for r in got.collect()}, plain(rows)
    assert got.keys() == want.keys()
    for page, values in want.items():
        assert got[page] == pytest.approx(values, abs=1e-9)
        assert got[page][2] <= got[page][1]


@pytest.mark.parametrize("sessions", [
    ["1 2 3$", "1 2", "4 2 2 2 5$ 1 6$", "7"],  # a page again and again, and actions after the payment
    ["1$"],
    ["1 2 1 2 1"],                              # no sale at all
    ["1 " * 3000 + "2$", "2 1"],                # a crawler that hardly leaves its page, over several hours
])
def test_equals_a_walk_without_each_page(spark, sessions):
    rows = [(f"s{i}", int(step.rstrip("$")), NOON + dt.timedelta(seconds=n // 2 * 5), n, "pay" if step.endswith("$") else "click")
            for i, session in enumerate(sessions) for n, step in enumerate(session.split())]
    check(page_sale_influence(spark.createDataFrame(rows, TYPED)), rows)


def test_empty_log(spark):
    assert page_sale_influence(spark.createDataFrame([], TYPED)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_log(spark, scale):
    typed = warehouse.typed_actions(tables.actions(spark, sf_dir(scale)))
    rows = [tuple(r) for r in typed.select("session_id", "page_id", "action_time", "action_seq", "kind").collect()]
    check(queries.page_sale_influence(spark, sf_dir(scale)), rows)
