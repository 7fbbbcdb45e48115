"""Jobs without a single SQL statement: checked against brute force, exact
solutions, round trips or error bounds."""

from __future__ import annotations

import collections
import os
import tempfile

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from shoplens.operators import ads, graph, sequences, sketches
from shoplens.plans import offline, queries as q, warehouse
from shoplens.sources import tables
from tests.conftest import duck_over, rows_of_spark, sf_dir

BASE = sf_dir("sf0.001")


def test_hours_of_a_session_join_up(spark):
    actions = tables.actions(spark, sf_dir("sf0.01")).select("action_seq", "session_id", "page_id", "action_time")
    w = Window.partitionBy("session_id").orderBy("action_time", "action_seq")
    whole = actions.distinct().select(
        "action_seq", "session_id", "page_id", F.row_number().over(w).cast("bigint").alias("step"),
        F.lead("page_id").over(w).alias("next_page_id"), F.lead("action_seq").over(w).alias("next_action_seq"),
        F.lead("page_id", 2).over(w).alias("next2_page_id"))
    steps = sequences.session_steps(actions).select(*whole.columns)
    assert steps.exceptAll(whole).isEmpty() and whole.exceptAll(steps).isEmpty()


def test_typed_load_round_trip(spark):
    root = tempfile.mkdtemp(prefix="load-")
    raw = tables.actions(spark, sf_dir("odd"))
    typed = warehouse.load_actions(raw, f"{root}/t", f"{root}/q")
    again = warehouse.load_actions(raw, f"{root}/t", f"{root}/q")
    assert rows_of_spark(typed) == rows_of_spark(again)
    assert typed.count() == raw.select("action_seq").distinct().count() - \
        warehouse.quarantined_actions(raw).select("action_seq").distinct().count()
    assert typed.where(F.col("click_category_id") == -1).count() == 0
    days = sorted(r[0] for r in warehouse.clean_actions(raw).select("date").distinct().collect())[:2]
    # made-up leftovers: half of the chosen days' rows, and a day that the log no longer has
    old = warehouse.typed_actions(raw)
    gone = old.where(F.col("date") == days[0]).withColumn("date", F.lit("1999-01-01").cast("date"))
    stale = old.where("action_seq % 2 = 0 or not date in ({})".format(", ".join(f"date'{d}'" for d in days if d)))
    warehouse.write_days(stale.unionByName(gone), f"{root}/days")
    # a made-up row of a chosen day whose time is no time
    broken = raw.limit(1).withColumn("date", F.lit(days[0])).withColumn("action_time", F.lit("noon"))
    for _ in range(2):
        reloaded = warehouse.reload_days(raw.unionByName(broken), [*days, "1999-01-01"], f"{root}/days", f"{root}/bad")
        assert rows_of_spark(reloaded) == rows_of_spark(old)
        assert offline.read_current(spark, f"{root}/bad").where("action_time = 'noon'").count() == 1


def test_sketch_error_bounds(spark):
    base = sf_dir("sf0.01")
    con = duck_over(base)
    est = {(r[0], r[1]): r[2] for r in q.approx_daily_ad_unique_users(spark, base).collect()}
    exact = dict(((d, a), n) for d, a, n in con.execute(
        ads.duck_ads_with() + "SELECT day, adid, count(DISTINCT userid) FROM accepted GROUP BY ALL").fetchall())
    assert set(est) == set(exact)
    errs = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert all(abs(est[k] - exact[k]) <= (2 if exact[k] < 20 else 0.1 * exact[k]) for k in exact)
    assert sum(errs) / len(errs) <= 0.03
    accepted = ads.accepted_clicks(ads.decode_clicks(tables.ads_log(spark, base)),
                                   tables.ad_blacklist(spark, base))
    left = sketches.user_sketches(accepted.where(F.col("kafka_offset") % 2 == 0), ["day", "adid"], "userid")
    right = sketches.user_sketches(accepted.where(F.col("kafka_offset") % 2 == 1), ["day", "adid"], "userid")
    merged = sketches.estimate(sketches.merge_sketches(left.unionByName(right), ["day", "adid"]), ["day", "adid"])
    assert {(r[0], r[1]): r[2] for r in merged.collect()} == est


def test_quantiles_and_heavy_products(spark):
    base = sf_dir("sf0.01")
    con = duck_over(base)
    lengths = collections.defaultdict(list)
    for day, n in con.execute("""SELECT CAST(substr(min(action_time), 1, 10) AS DATE), count(*) FROM
            (SELECT DISTINCT * FROM user_visit_action) a GROUP BY session_id""").fetchall():
        lengths[day].append(n)
    for r in q.approx_session_length_quantiles(spark, base).collect():
        values = sorted(lengths[r.day])
        assert r.sessions == len(values)
        for qq, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(p - qq * len(values)) <= 0.01 * len(values) + 1 for p in positions)
    heavy = {(r.area, r.product_id) for r in q.approx_area_heavy_products(spark, base).collect()}
    counts = con.execute("""SELECT c.area, a.click_product_id, count(*), sum(count(*)) OVER (PARTITION BY c.area)
        FROM (SELECT DISTINCT * FROM user_visit_action) a JOIN city_info c USING (city_id)
        WHERE a.click_product_id IS NOT NULL AND a.click_product_id <> -1 GROUP BY 1, 2""").fetchall()
    for area, pid, n, total in counts:
        if n >= 0.01 * total:
            assert (area, pid) in heavy
        if n < 0.005 * total:
            assert (area, pid) not in heavy


def test_count_min_bans_never_miss(spark):
    base = sf_dir("sf0.01")
    exact = {r.userid for r in q.ad_click_blacklist(spark, base).collect()}
    approx = {r.userid for r in q.approx_ad_click_blacklist(spark, base).collect()}
    seed = {r.userid for r in tables.ad_blacklist(spark, base).collect()}
    assert exact <= approx and not (approx & seed)
    low = {r.userid for r in sketches.count_min_bans(ads.decode_clicks(tables.ads_log(spark, base)),
                                                     tables.ad_blacklist(spark, base), threshold=5).collect()}
    assert {r.userid for r in ads.detect_bans(ads.decode_clicks(tables.ads_log(spark, base)),
                                              tables.ad_blacklist(spark, base), 5).collect()} <= low


def test_pagerank_and_hops(spark):
    jumps = q.page_jumps(spark, BASE)
    edges = [tuple(r) for r in jumps.collect()]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    p = np.where(out > 0, m / np.where(out > 0, out, 1), 1.0 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * p, np.full(n, 0.15 / n))
    exact /= exact.sum()
    got = {r.page_id: r.rank for r in graph.pagerank(jumps).collect()}
    assert max(abs(got[v] - exact[idx[v]]) for v in nodes) < 1e-8
    adj = collections.defaultdict(set)
    for a, b, w in edges:
        adj[a].add(b)
    dist, frontier = {1: 0}, [1]
    while frontier:
        nxt = []
        for v in frontier:
            for u in adj[v]:
                if u not in dist:
                    dist[u] = dist[v] + 1
                    nxt.append(u)
        frontier = nxt
    assert {r.page_id: r.hops for r in graph.reachability_hops(jumps, 1).collect()} == dist
    assert graph.reachability_hops(jumps, 10 ** 9).count() == 0
