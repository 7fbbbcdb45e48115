"""Lifted bans give exactly the dropped clicks back, once (records as in test_golden)."""

from __future__ import annotations

import pytest

from shoplens.operators import ads
from shoplens.plans import restatement
from shoplens.plans.restatement import AdStore, lift_bans
from shoplens.schemas import AD_BLACKLIST
from tests.conftest import rows_of_spark
from tests.test_golden import ad_records


def users(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "userid bigint")


def filled(spark, root):
    """User 3 is banned from the start, user 1 by the clicks; user 2 is not banned."""
    clicks = ads.decode_clicks(ad_records(spark))
    store = AdStore.at(spark, str(root))
    store.fill(clicks, spark.createDataFrame([(3, None)], AD_BLACKLIST), threshold=3)
    return clicks, store


def test_totals_equal_those_without_the_bans(spark, tmp_path):
    clicks, store = filled(spark, tmp_path)
    old = {r[:4]: r[4] for r in rows_of_spark(store.totals.read())}
    changed = rows_of_spark(lift_bans(store, clicks, users(spark, 1, 1, 2, 3, 99), update_id=1))
    want = ads.daily_city_ad_clicks(clicks)
    assert rows_of_spark(store.totals.read()) == rows_of_spark(want)
    assert rows_of_spark(store.top_ads.read()) == rows_of_spark(ads.daily_area_top_ads(want))
    assert changed == [(*r[:4], old.get(r[:4], 0), r[4]) for r in rows_of_spark(want) if old.get(r[:4], 0) != r[4]]
    assert store.bans.read().count() == 0
    # Lifted already, and not banned at all: nothing changes.
    folders = store.totals.day_folders()
    assert lift_bans(store, clicks, users(spark, 1, 2), update_id=2).count() == 0
    assert store.totals.day_folders() == folders


def test_lifting_goes_on_after_a_crash(spark, tmp_path, monkeypatch):
    clicks, store = filled(spark, tmp_path)
    crash = monkeypatch.context
    with crash() as broken, pytest.raises(RuntimeError):
        def fail(*args):
            raise RuntimeError("made up for the test")
        broken.setattr(restatement.ads, "daily_area_top_ads", fail)
        lift_bans(store, clicks, users(spark, 3), update_id=1)
    first = rows_of_spark(lift_bans(store, clicks, users(spark, 3), update_id=1))
    assert sum(new - old for *_, old, new in first) == clicks.where("userid = 3").count()
    assert [r.userid for r in store.bans.read().collect()] == [1]
    assert rows_of_spark(store.top_ads.read()) == rows_of_spark(ads.daily_area_top_ads(store.totals.read()))
    assert rows_of_spark(lift_bans(store, clicks, users(spark, 3), update_id=1)) == first
