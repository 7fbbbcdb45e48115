"""Erase users who ask for it from the stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import ads
from shoplens.operators.joins import checked_join
from shoplens.plans import warehouse
from shoplens.plans.sinks import DailyTable, VersionedTable
from shoplens.schemas import AD_CLICK, TYPED_ACTION, USER_INFO, USER_VISIT_ACTION
from shoplens.sources.tables import bind_schema

RESULT = "table_name string, removed_rows bigint, kept_rows bigint"


@dataclass
class UserTables:
    """The stored tables that say something about single users."""
    users: VersionedTable
    actions: DailyTable
    quarantine: VersionedTable
    clicks: DailyTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> UserTables:
        return cls(VersionedTable(spark, root, "user_info", USER_INFO),
                   DailyTable(spark, root, "visit_action", TYPED_ACTION, day_column="date"),
                   VersionedTable(spark, root, "visit_action_quarantine", USER_VISIT_ACTION),
                   DailyTable(spark, root, "ad_clicks", AD_CLICK))

    def fill(self, users: DataFrame, actions: DataFrame, ads_log: DataFrame, update_id: int = 0) -> None:
        """Write all tables from the raw ones."""
        self.users.replace(bind_schema(users, USER_INFO).distinct(), update_id)
        self.actions.replace_days(warehouse.typed_actions(actions), [], update_id)
        self.quarantine.replace(warehouse.quarantined_actions(actions), update_id)
        self.clicks.replace_days(ads.decode_clicks(ads_log), [], update_id)


def erase_from_days(table: DailyTable, erased: DataFrame, user: str) -> int:
    """Rewrite the days on which ``erased`` users have rows, without these; returns how many rows went."""
    ids = erased.withColumnRenamed("user_id", user)
    day = F.col(table.day_column).cast("string").alias("day")
    touched = checked_join(table.read(), ids, user, "left_semi").groupBy(day).count().collect()  # one row per day
    days = [r["day"] for r in touched]
    if days:
        table.replace_days(checked_join(table.read(days), ids, user, "left_anti"), days, table.absorbed() + 1)
    return sum(r["count"] for r in touched)


def erase_from_versions(table: VersionedTable, erased: DataFrame) -> int:
    """Write the table anew without the rows of ``erased`` users, if it has any; returns how many went."""
    removed = checked_join(table.read(), erased, "user_id", "left_semi").count()
    if removed:
        table.replace(checked_join(table.read(), erased, "user_id", "left_anti"), table.absorbed() + 1)
    return removed


def erase_users(tables: UserTables, erased: DataFrame) -> tuple[DataFrame, list[str]]:
    """Delete every stored row of the users in ``erased`` (``user_id``).

    Returns the rows removed and kept of each table, and the folders of older
    versions that other processes wrote.  Those may still hold the users' rows,
    but only their owner may delete them; older versions that this process
    wrote are deleted here.  Ids may repeat; unknown and null ones delete nothing.

    Each table is switched to its new version as a whole.  If the job stops
    halfway, running it again completes it.
    """
    erased = erased.select("user_id").where("user_id is not null").distinct()
    removed = {"user_info": erase_from_versions(tables.users, erased),
               "visit_action": erase_from_days(tables.actions, erased, "user_id"),
               "ad_clicks": erase_from_days(tables.clicks, erased, "userid")}
    erase_from_versions(tables.quarantine, erased)
    stored = {"user_info": tables.users, "visit_action": tables.actions, "ad_clicks": tables.clicks}
    left = [folder for table in (*stored.values(), tables.quarantine) for folder in table.forget_history()]
    rows = [(name, removed[name], table.read().count()) for name, table in stored.items()]
    return erased.sparkSession.createDataFrame(rows, RESULT), left
