"""Visits, profiles, audiences and the topic audit on small logs made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import ads, audience, topic_audit, visits
from shoplens.schemas import ADS_LOG
from tests.conftest import rows_of_spark

DAY = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
TYPED = "user_id bigint, session_id string, page_id bigint, action_time timestamp, action_seq bigint, kind string"


def actions_at(spark, *minutes, user=1):
    """One click at each minute of the day, in two sessions by turns."""
    return spark.createDataFrame([(user, f"s{i % 2}", i, DAY + dt.timedelta(minutes=m), i, "click")
                                  for i, m in enumerate(minutes)], TYPED)


@pytest.mark.parametrize("minutes, spans", [
    ([5], [(5, 5, 0, 0, 1, 1)]),
    ([0, 29.5, 59], [(0, 59, 0, 2, 3, 2)]),
    # Exactly the limit apart: a new visit.
    ([0, 30, 59.5], [(0, 0, 0, 0, 1, 1), (30, 59.5, 1, 2, 2, 2)]),
    # Across midnight, and a long pause with empty slots.
    ([1430, 1450, 3000], [(1430, 1450, 0, 1, 2, 2), (3000, 3000, 2, 2, 1, 1)]),
])
def test_visits_end_after_the_idle_limit(spark, minutes, spans):
    got = visits.user_visits(actions_at(spark, *minutes)).orderBy("visit_start").collect()
    since = lambda t: (t.astimezone(dt.timezone.utc) - DAY).total_seconds() / 60
    assert [(since(r.visit_start), since(r.visit_end), r.entry_page, r.exit_page, r.actions, r.sessions) for r in got] == spans


def test_visits_of_an_empty_log(spark):
    assert visits.user_visits(spark.createDataFrame([], TYPED)).count() == 0
    with pytest.raises(ValueError):
        visits.user_visits(actions_at(spark, 1), idle_minutes=0)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_topic_audit_joins_blocks_up(spark, block):
    click = f"{int(DAY.timestamp() * 1000)},North,Fennmoor,1,1"
    at = lambda s: DAY + dt.timedelta(seconds=s)
    log = spark.createDataFrame([
        (0, 2, at(5), click), (0, 2, at(5), click), (0, 3, at(6), "bad"), (0, 3 + 4, at(7), click), (0, 9, at(8), None),
        (1, 0, at(1), click), (1, 1, at(9), click + "1"), (2, 8, at(9), "")], ADS_LOG)
    # partition, records, redelivered, first, last, missing, gaps, rejected, resent
    assert rows_of_spark(topic_audit.topic_audit(log, block)) == [
        (0, 4, 1, 2, 9, 4, 2, 2, 2), (1, 2, 0, 0, 1, 0, 0, 0, 0), (2, 1, 0, 8, 8, 0, 0, 1, 0)]


def test_reach_counts_each_user_once(spark):
    day = DAY.date()
    later = day + dt.timedelta(days=1)
    accepted = spark.createDataFrame([(1, 7, day), (1, 7, day), (1, 7, later), (1, 8, later), (2, 7, later)],
                                     "adid bigint, userid bigint, day date")
    assert rows_of_spark(ads.ad_reach_growth(accepted)) == sorted(
        [(1, day, 1, 1, 2), (1, later, 1, 2, 4), (2, later, 1, 1, 1)], key=repr)


def test_profile_of_users_known_from_one_table_only(spark):
    typed = actions_at(spark, 1, 2, 3, 4, user=1).selectExpr(
        "*", "case when page_id = 0 then 9L when page_id = 3 then null else page_id end as click_category_id")
    users = spark.createDataFrame([(2, None, "clerk", "F"), (2, None, "clerk", "F")],
                                  "user_id bigint, age int, professional string, gender string")
    clicks = spark.createDataFrame([(3,), (3,), (4,)], "userid bigint")
    bans = spark.createDataFrame([(5,), (4,)], "userid bigint")
    got = {r.user_id: r for r in audience.user_profiles(typed, users, clicks, clicks.where("userid = 3"), bans).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    # Three categories with one click each: the smallest id is the favourite.
    assert (got[1].sessions, got[1].clicks, got[1].top_category) == (2, 4, 1)
    assert (got[2].professional, got[2].age, got[2].first_seen, got[2].clicks) == ("clerk", None, None, 0)
    assert [(got[i].ad_clicks, got[i].banned) for i in (3, 4, 5)] == [(2, False), (0, True), (0, True)]
