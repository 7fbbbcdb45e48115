"""Erased users are gone from every stored table and file; everybody else's rows stay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.plans.erasure import UserTables, erase_users
from shoplens.sources import tables
from tests.conftest import rows_of_spark, sf_dir

IDS = [1, 2, 2, None, 10 ** 12]


def stored_rows(store):
    return {"users": (store.users, "user_id"), "actions": (store.actions, "user_id"),
            "quarantine": (store.quarantine, "user_id"), "clicks": (store.clicks, "userid")}


@pytest.fixture
def filled(spark, tmp_path):
    base = sf_dir("odd")
    raw = tables.actions(spark, base)
    # A row of an erased and one of another user whose times are no times, made up for the test.
    broken = raw.limit(2).withColumn("action_time", F.lit("noon")).withColumn("user_id", F.col("action_seq") * 0 + 1)
    broken = broken.union(broken.withColumn("user_id", F.lit(3).cast("long")))
    store = UserTables.at(spark, str(tmp_path))
    store.fill(tables.users(spark, base), raw.unionByName(broken), tables.ads_log(spark, base))
    return store


def test_only_the_users_rows_go(spark, tmp_path, filled):
    erased = spark.createDataFrame([(i,) for i in IDS], "user_id bigint")
    before = {name: rows_of_spark(t.read()) for name, (t, _) in stored_rows(filled).items()}
    want = {name: rows_of_spark(t.read().where(~F.coalesce(F.col(user).isin(1, 2), F.lit(False))))
            for name, (t, user) in stored_rows(filled).items()}
    assert all(len(want[name]) < len(before[name]) for name in want)
    result, left = erase_users(filled, erased)
    assert left == []
    assert {name: rows_of_spark(t.read()) for name, (t, _) in stored_rows(filled).items()} == want
    size = lambda stored, name: (name, len(before[stored]) - len(want[stored]), len(want[stored]))
    first = rows_of_spark(result)
    assert first == sorted([size("users", "user_info"), size("actions", "visit_action"), size("clicks", "ad_clicks")])
    # No file of any version holds the users any more.
    for t, user in stored_rows(filled).values():
        files = spark.read.option("recursiveFileLookup", True).schema(t.schema).parquet(t.dir)
        assert files.where(F.col(user).isin(1, 2)).count() == 0
    # A second run deletes nothing more.
    again, _ = erase_users(filled, erased)
    assert rows_of_spark(again) == [(name, 0, kept) for name, _, kept in first]


def test_files_of_another_process_are_named_and_stay(spark, tmp_path, filled):
    store = UserTables.at(spark, str(tmp_path))  # as after a restart: it has written nothing itself
    erased = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    _, left = erase_users(store, erased)
    for t, user in stored_rows(store).values():
        old = [folder for folder in left if folder.startswith(t.dir + "/")]
        assert old and spark.read.schema(t.schema).parquet(*old).where(F.col(user).isin(1, 2)).count() > 0
        assert t.read().where(F.col(user).isin(1, 2)).count() == 0
