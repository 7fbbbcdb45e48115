"""Row-level views of the action log: de-duplication, kinds and category touches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import action_kind, id_list, known_id


KIND_COLUMNS = ("click_category_id", "order_category_ids", "pay_category_ids", "search_keyword")

# Column metadata set by the clean-table reader: ``action_seq`` is already
# unique, and ``date`` holds only valid ``yyyy-MM-dd`` text.
UNIQUE_MARK = "shoplens.unique"
ISO_DATE_MARK = "shoplens.iso_date"


def is_marked(df: DataFrame, column: str, mark: str) -> bool:
    """True when ``column`` of ``df`` carries the metadata flag ``mark``."""
    if column not in df.columns:
        return False
    return bool(df.schema[column].metadata.get(mark))


def distinct_actions(raw: DataFrame, cols=None) -> DataFrame:
    """One row per ``action_seq``, optionally projected onto ``cols``.

    Rows equal in ``action_seq`` are exact copies, so a plain ``distinct`` over
    any projection that keeps ``action_seq`` is exact.  Projecting first lets
    the scan read only those columns, and the de-duplication is a hash
    aggregate with map-side partial de-duplication.  The shuffle key includes
    the near-unique ``action_seq``, so it cannot skew.
    """
    if is_marked(raw, "action_seq", UNIQUE_MARK):
        return raw if cols is None else raw.select(*dict.fromkeys(["action_seq", *cols]))
    if cols is None:
        return raw.dropDuplicates(["action_seq"])
    cols = list(dict.fromkeys(["action_seq", *cols]))
    return raw.select(*cols).distinct()


def classify_actions(actions: DataFrame) -> DataFrame:
    """``(action_seq, kind)``; kind is click, order, pay, search or none."""
    return distinct_actions(actions, KIND_COLUMNS).select("action_seq", action_kind().alias("kind"))


def category_touches(actions: DataFrame, keep=("action_seq",)) -> DataFrame:
    """One row per category an action touches, with the kind of touch.

    A click touches its ``click_category_id``; an order every id of its
    ``order_category_ids``; a payment every id of ``pay_category_ids``
    (repeats count again).  Searches touch nothing.  ``actions`` should already
    be de-duplicated.  One ``explode`` over the array chosen by kind, so the
    log is scanned once for all three counts.
    """
    kind = action_kind()
    ids = (F.when(kind == "click", F.array(F.col("click_category_id")))
           .when(kind == "order", id_list("order_category_ids"))
           .when(kind == "pay", id_list("pay_category_ids")))
    return (actions.select(*keep, kind.alias("kind"), ids.alias("ids"))
            .where(F.col("kind").isin("click", "order", "pay"))
            .select(*keep, F.explode("ids").alias("category_id"), "kind"))


def category_action_explode(actions: DataFrame) -> DataFrame:
    """``(action_seq, category_id, kind)`` over distinct actions."""
    return category_touches(distinct_actions(actions, KIND_COLUMNS)).select(
        "action_seq", "category_id", "kind")


def product_clicks(actions: DataFrame) -> DataFrame:
    """Actions that clicked a product (``click_product_id`` known)."""
    return actions.where(known_id("click_product_id"))


ACTION_KIND_CLASSIFY_SQL = """
SELECT DISTINCT action_seq,
       CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
            WHEN order_category_ids IS NOT NULL THEN 'order'
            WHEN pay_category_ids IS NOT NULL THEN 'pay'
            WHEN search_keyword IS NOT NULL THEN 'search'
            ELSE 'none' END AS kind
FROM user_visit_action
"""

# Shared DuckDB fragments: distinct actions with their kind, and parsed lists.
DUCK_KIND = """CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
            WHEN order_category_ids IS NOT NULL THEN 'order'
            WHEN pay_category_ids IS NOT NULL THEN 'pay'
            WHEN search_keyword IS NOT NULL THEN 'search'
            ELSE 'none' END"""


def duck_id_list(col: str) -> str:
    """DuckDB expression parsing a comma-joined id list the same way as ``id_list``."""
    return (f"list_filter(list_transform(string_split({col}, ','), "
            f"lambda t: CASE WHEN regexp_full_match(trim(t), '-?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END), "
            f"lambda v: v IS NOT NULL)")


DUCK_DISTINCT_ACTIONS = f"(SELECT DISTINCT *, {DUCK_KIND} AS kind FROM user_visit_action)"

DUCK_CATEGORY_TOUCHES = f"""(
  SELECT action_seq, click_category_id AS category_id, kind FROM {DUCK_DISTINCT_ACTIONS} a WHERE kind = 'click'
  UNION ALL
  SELECT action_seq, unnest({duck_id_list('order_category_ids')}) AS category_id, kind
    FROM {DUCK_DISTINCT_ACTIONS} a WHERE kind = 'order'
  UNION ALL
  SELECT action_seq, unnest({duck_id_list('pay_category_ids')}) AS category_id, kind
    FROM {DUCK_DISTINCT_ACTIONS} a WHERE kind = 'pay'
)"""

CATEGORY_ACTION_EXPLODE_SQL = f"SELECT action_seq, category_id, kind FROM {DUCK_CATEGORY_TOUCHES} t"
