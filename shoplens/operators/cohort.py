"""Report cohorts: actions in a load-date range by users in an age range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.actions import ISO_DATE_MARK, distinct_actions, is_marked


def _as_date(value):
    if value is None or value == "":
        return None
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _as_age(value):
    if value is None:
        return None
    value = int(value)
    return value if value > 0 else None


def select_cohort(actions: DataFrame, users: DataFrame, start_date=None, end_date=None,
                  start_age=None, end_age=None, dedupe: bool = True, cols=None) -> DataFrame:
    """Actions whose load date and acting user's age lie in the bounds.

    Both ranges are inclusive; a ``None``/empty date or an age ``<= 0`` leaves
    that end open.  Users without a ``user_info`` row never belong to a cohort,
    and a null age fails an active age bound.  The user side is a semi-join, so
    repeated user rows never repeat actions; adaptive execution splits the hot
    crawler user's partition if the join is shuffled.  ``cols`` limits the
    returned columns (``action_seq`` always kept) so the scan is pruned.
    """
    lo, hi = _as_date(start_date), _as_date(end_date)
    amin, amax = _as_age(start_age), _as_age(end_age)
    iso = is_marked(actions, "date", ISO_DATE_MARK)
    if cols is not None:
        actions = actions.select(*dict.fromkeys(["action_seq", "date", "user_id", *cols]))
    if dedupe:
        actions = distinct_actions(actions, actions.columns)
    # On a clean table every date is yyyy-MM-dd text, where text order is date
    # order: comparing the text keeps the bound a partition filter.
    load_day = F.col("date") if iso else F.col("date").try_cast("date")
    if lo is not None:
        actions = actions.where(load_day >= F.lit(lo.isoformat() if iso else lo))
    if hi is not None:
        actions = actions.where(load_day <= F.lit(hi.isoformat() if iso else hi))
    eligible = users.select("user_id", "age")
    if amin is not None:
        eligible = eligible.where(F.col("age") >= amin)
    if amax is not None:
        eligible = eligible.where(F.col("age") <= amax)
    kept = actions.join(eligible.select("user_id"), "user_id", "left_semi")
    return kept.select(*actions.columns)


USER_COHORT_COLUMNS = ["action_seq", "date", "user_id", "session_id", "page_id", "action_time",
                       "search_keyword", "click_category_id", "click_product_id",
                       "order_category_ids", "order_product_ids", "pay_category_ids",
                       "pay_product_ids", "city_id"]


def user_cohort(actions: DataFrame, users: DataFrame, **bounds) -> DataFrame:
    """The cohort with the action log's columns, ``action_seq`` first."""
    return select_cohort(actions, users, **bounds).select(*USER_COHORT_COLUMNS)


def duck_cohort(start_date=None, end_date=None, start_age=None, end_age=None) -> str:
    """DuckDB form of the cohort over the views ``user_visit_action`` and ``user_info``."""
    conds = []
    if _as_date(start_date):
        conds.append(f"TRY_CAST(a.date AS DATE) >= DATE '{_as_date(start_date)}'")
    if _as_date(end_date):
        conds.append(f"TRY_CAST(a.date AS DATE) <= DATE '{_as_date(end_date)}'")
    ages = []
    if _as_age(start_age):
        ages.append(f"u.age >= {_as_age(start_age)}")
    if _as_age(end_age):
        ages.append(f"u.age <= {_as_age(end_age)}")
    user_cond = " AND ".join(ages) or "TRUE"
    conds.append(f"a.user_id IN (SELECT u.user_id FROM user_info u WHERE {user_cond})")
    return f"(SELECT DISTINCT a.* FROM user_visit_action a WHERE {' AND '.join(conds)})"


# The default report parameters used by the registered cohort queries.
DEFAULT_BOUNDS = {"start_date": None, "end_date": None, "start_age": None, "end_age": None}

USER_COHORT_SQL = f"SELECT {', '.join(USER_COHORT_COLUMNS)} FROM {duck_cohort()} c"
