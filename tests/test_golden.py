"""Small hand-worked cases: the four batch reports and the ad-click analyses.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import ads, areas, sequences
from shoplens.schemas import AD_BLACKLIST, ADS_LOG, CITY_INFO, PRODUCT_INFO, USER_INFO, USER_VISIT_ACTION

ACTIONS = [
    # seq, session, user, time, page, click cat, click prod, order cats, pay cats, city
    (1, "s1", 1, "2019-03-20 10:00:00", 1, 1, 1, None, None, 1),
    (2, "s1", 1, "2019-03-20 10:00:01", 2, 1, 1, None, None, 1),
    (3, "s1", 1, "2019-03-20 10:00:02", 3, -1, -1, "1,2", None, 1),
    (4, "s1", 1, "2019-03-20 10:00:03", 1, -1, -1, None, "1", 1),
    (5, "s2", 2, "2019-03-20 11:00:00", 1, 2, 1, None, None, 2),
    (6, "s2", 2, "2019-03-20 11:00:01", 5, -1, -1, None, None, 2),
    (7, "s2", 2, "2019-03-20 11:00:02", 2, 2, 1, None, None, 3),
    (8, "s2", 2, "2019-03-20 11:00:03", 3, -1, -1, "2,2,3", None, 2),
    (9, "s3", 3, "2019-03-21 09:00:00", 1, 1, 9, "3", None, 1),
    (10, "s3", 3, "2019-03-21 09:00:00", 2, 2, 9, None, None, 1),
    (11, "s4", 9, "2019-03-21 12:00:00", 1, 3, 2, None, None, 1),
    (12, "s4", 9, "2019-03-21 12:00:01", 2, 3, 3, None, None, 2),
    (13, "s4", 9, "2019-03-21 12:00:02", 2, 3, 2, None, None, 4),
]


@pytest.fixture(scope="module")
def batch(spark):
    rows = [(t[:10], u, s, p, t, None, cc, cp, oc, None, pc, None, c, seq)
            for seq, s, u, t, p, cc, cp, oc, pc, c in ACTIONS]
    # an exact copy of row 1 counts once everywhere
    rows.append(rows[0])
    actions = spark.createDataFrame(rows, USER_VISIT_ACTION)
    users = spark.createDataFrame([(1, "u1", "U1", 20, None, None), (2, "u2", "U2", 35, None, None),
                                   (3, "u3", "U3", 60, None, None)], USER_INFO)
    cities = spark.createDataFrame([(1, "A", "North"), (2, "B", "North"), (3, "C", "North"),
                                    (4, "D", "South")], CITY_INFO)
    products = spark.createDataFrame([(1, "p1", "x"), (2, "p2", "x"), (3, "p3", "x")], PRODUCT_INFO)
    return actions, users, cities, products


def test_page_conversion(batch):
    actions, users, _, _ = batch
    got = sorted(tuple(r) for r in sequences.page_conversion(actions, users, flow=[1, 2, 3]).collect())
    assert got == [("1->2", 2, 4, "50.00%"), ("2->3", 2, 3, "66.67%")]


def test_page_conversion_bounds(batch):
    actions, users, _, _ = batch
    young = sequences.page_conversion(actions, users, flow=[1, 2, 3], start_age=20, end_age=35)
    assert sorted(r.page_jump for r in young.collect()) == ["1->2", "2->3"]
    late = sequences.page_conversion(actions, users, flow=[1, 2], start_date="2019-03-21")
    assert [tuple(r) for r in late.collect()] == [("1->2", 1, 1, "100.00%")]
    assert sequences.page_conversion(actions, users, flow=[1]).count() == 0


def test_area_top_products(batch):
    actions, _, cities, products = batch
    got = sorted(tuple(r) for r in areas.area_top_products(actions, cities, products).collect())
    assert got == [("North", 1, "p1", 4, "(A,50.00%),(B,25.00%),(其他,25.00%)"),
                   ("North", 2, "p2", 1, "(A,100.00%)"),
                   ("South", 2, "p2", 1, "(D,100.00%)")]


BASE_MS = 1553076000000  # 2019-03-20 10:00:00 UTC

CLICKS = [
    # batch, seconds after 10:00, area, city, user, ad
    (0, 1, "North", "A", 1, 1), (0, 2, "North", "A", 1, 1), (0, 3, "North", "B", 2, 1),
    (0, 4, "North", "A", 2, 2),
    (1, 61, "North", "A", 1, 1), (1, 62, "North", "A", 1, 1), (1, 63, "North", "A", 3, 2),
    (1, 64, "North", "A", 3, 3), (1, 65, "North", "B", 3, 4),
    (2, 121, "North", "A", 1, 2), (2, 122, "South", "D", 2, 1),
]
MALFORMED = ["1,N,A", "x,N,A,2,3", "1,N,A,2,3,9", "", None]


def ad_records(spark, with_copies=True):
    arrival = dt.datetime(2019, 3, 20, 12, 0, 0, tzinfo=dt.timezone.utc)
    rows = []
    for offset, (b, sec, area, city, user, ad) in enumerate(CLICKS):
        rows.append((0, offset, arrival + dt.timedelta(seconds=b, milliseconds=offset),
                     f"{BASE_MS + sec * 1000},{area},{city},{user},{ad}"))
    for i, value in enumerate(MALFORMED):
        rows.append((1, i, arrival + dt.timedelta(milliseconds=i), value))
    if with_copies:
        rows.append(rows[0])
    return spark.createDataFrame(rows, ADS_LOG)


def test_decode_and_rejects(spark):
    log = ad_records(spark)
    assert ads.decode_clicks(log).count() == len(CLICKS)
    reasons = sorted((r.kafka_offset, r.reason) for r in ads.reject_records(log).collect())
    assert reasons == [(0, "field_count"), (1, "bad_number"), (2, "field_count"), (3, "empty"),
                       (4, "null_value")]


def test_bans_and_totals(spark):
    clicks = ads.decode_clicks(ad_records(spark))
    seed = spark.createDataFrame([], AD_BLACKLIST)
    bans = ads.detect_bans(clicks, seed, threshold=3).collect()
    assert [(r.userid, r.adid) for r in bans] == [(1, 1)]
    accepted = ads.accepted_clicks(clicks, seed, threshold=3)
    assert accepted.count() == 10
    totals = sorted(tuple(r)[1:] for r in ads.daily_city_ad_clicks(accepted).collect())
    assert totals == [("North", "A", 1, 4), ("North", "A", 2, 2), ("North", "A", 3, 1),
                      ("North", "B", 1, 1), ("North", "B", 4, 1), ("South", "D", 1, 1)]
    top = sorted((r.area, r.adid, r.click_count, r.rank)
                 for r in ads.daily_area_top_ads(ads.daily_city_ad_clicks(accepted)).collect())
    assert top == [("North", 1, 5, 1), ("North", 2, 2, 2), ("North", 3, 1, 3), ("South", 1, 1, 1)]
    js = {r.area: r.top_ads for r in ads.top_ads_json(ads.daily_area_top_ads(ads.daily_city_ad_clicks(accepted))).collect()}
    assert js == {"North": '[{"1":5},{"2":2},{"3":1}]', "South": '[{"1":1}]'}


def test_hour_trend(spark):
    accepted = ads.accepted_clicks(ads.decode_clicks(ad_records(spark)),
                                   spark.createDataFrame([], AD_BLACKLIST), threshold=3)
    trend = sorted((r.adid, r.minute.strftime("%H:%M"), r.click_count)
                   for r in ads.last_hour_ad_trend(accepted).collect())
    assert trend == [(1, "10:00", 3), (1, "10:01", 2), (1, "10:02", 1), (2, "10:00", 1),
                     (2, "10:01", 1), (3, "10:01", 1), (4, "10:01", 1)]
    later = ads.last_hour_ad_trend(accepted, end=dt.datetime(2019, 3, 20, 11, 1, tzinfo=dt.timezone.utc))
    assert sorted(r.minute.strftime("%H:%M") for r in later.collect()) == ["10:01"] * 4 + ["10:02"]
    text = {r.adid: r.trend for r in ads.trend_json(ads.minute_series(ads.last_hour_ad_trend(accepted))).collect()}
    assert text[1] == '[{"10:00":3},{"10:01":2},{"10:02":1}]'


def test_seed_ban_covers_all_ads(spark):
    clicks = ads.decode_clicks(ad_records(spark))
    seed = spark.createDataFrame([(3, None)], AD_BLACKLIST)
    kept = ads.drop_listed_users(clicks, seed)
    assert kept.where("userid = 3").count() == 0
    assert kept.count() == len(CLICKS) - 3
