"""What leads to purchases, and what purchases have in common.

Actions are those of the typed log (``plans.warehouse.typed_view``).  Questions
about the latest earlier event look it up in stretches of an hour: inside an hour
by a running maximum, before it from a small table with the maximum of each
hour.  So no user's or session's whole history sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timecols import MS_DAY, MS_HOUR, epoch_ms, floor_ms
from shoplens.operators.actions import DUCK_DISTINCT_ACTIONS, duck_id_list
from shoplens.operators.activity import EDGE_SPACE
from shoplens.operators.ads import duck_ads_with


def latest_before(rows: DataFrame, key: str, order, mark) -> DataFrame:
    """``rows`` with ``latest``, the greatest ``mark`` up to and including each row.

    ``order`` is an expression that begins with a time in milliseconds (``at``),
    and marks grow in that order; rows without one have a null mark.
    """
    rows = rows.withColumns({"_mark": mark, "_hour": floor_ms("at", MS_HOUR)})
    inside = F.max("_mark").over(Window.partitionBy(key, "_hour").orderBy(order))
    by_hour = rows.groupBy(key, "_hour").agg(F.max("_mark").alias("_most"))
    before = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    by_hour = by_hour.select(key, "_hour", F.max("_most").over(before).alias("_before"))
    return (rows.withColumn("_inside", inside).join(by_hour, [key, "_hour"])
            .withColumn("latest", F.coalesce("_inside", "_before")).drop("_mark", "_hour", "_inside", "_before"))


def ad_purchase_attribution(typed: DataFrame, accepted: DataFrame, window_ms: int = 7 * MS_DAY) -> DataFrame:
    """Per ad: its accepted clicks, and the purchases and buyers whose last click it was.

    A purchase counts for the latest click of its buyer up to ``window_ms`` before
    it, of equal ones for the smallest ad; others count for the null ad.
    """
    pays = typed.where("kind = 'pay'").select("user_id", epoch_ms("action_time").alias("at"), F.lit(True).alias("paid"),
                                              F.lit(None).cast("bigint").alias("ad"))
    clicks = accepted.select(F.col("userid").alias("user_id"), epoch_ms("event_ts").alias("at"), F.lit(False).alias("paid"),
                             F.col("adid").alias("ad"))
    # Marks differ by the descending id, so that the greatest has the smallest ad.
    mark = F.when(~F.col("paid"), F.struct("at", (-F.col("ad")).alias("ad")))
    credited = latest_before(pays.unionByName(clicks), "user_id", F.col("at"), mark).where("paid")
    in_time = F.col("at") - F.col("latest.at") <= window_ms
    earned = (credited.select("user_id", F.when(in_time, -F.col("latest.ad")).alias("adid")).groupBy("adid")
              .agg(F.count(F.lit(1)).alias("purchases"), F.countDistinct("user_id").alias("buyers")))
    counts = accepted.groupBy("adid").agg(F.count(F.lit(1)).alias("clicks"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return counts.join(earned, "adid", "full").select("adid", zero("clicks"), zero("purchases"), zero("buyers"))


def search_keyword_outcomes(typed: DataFrame) -> DataFrame:
    """Per keyword: its searches, and how many led to a click, order or payment before the session's next search."""
    keyword = F.lower(F.regexp_replace("search_keyword", EDGE_SPACE, ""))
    rows = typed.select("session_id", "kind", "action_seq", epoch_ms("action_time").alias("at"),
                        F.when(F.col("kind") == "search", keyword).alias("keyword"))
    place = F.struct("at", "action_seq")
    found = latest_before(rows, "session_id", place, F.when(F.col("kind") == "search", F.struct("at", "action_seq", "keyword")))
    has = lambda kind: F.max((F.col("kind") == kind).cast("int"))
    searches = (found.where("latest.keyword != ''").groupBy("latest.action_seq", "latest.keyword")
                .agg(has("click").alias("clicked"), has("order").alias("ordered"), has("pay").alias("paid")))
    return searches.groupBy("keyword").agg(F.count(F.lit(1)).alias("searches"), *(F.sum(c).alias(c) for c in ("clicked", "ordered", "paid")))


def unpaid_orders(typed: DataFrame) -> DataFrame:
    """Ordered products that their buyer never paid for later, in any session."""
    items = lambda kind, ids: (typed.where(F.col("kind") == kind)
                               .select("user_id", "action_seq", "action_time", F.explode(F.array_distinct(ids)).alias("product_id")))
    place = F.struct("action_time", "action_seq")
    paid = items("pay", "pay_product_ids").groupBy("user_id", "product_id").agg(F.max(place).alias("last_paid"))
    open_ = items("order", "order_product_ids").join(paid, ["user_id", "product_id"], "left").where(
        F.col("last_paid").isNull() | (F.col("last_paid") <= place))
    return open_.select("action_seq", "product_id", "user_id", F.col("action_time").alias("ordered_at"))


def products_bought_together(typed: DataFrame) -> DataFrame:
    """Pairs of products in one payment, and how much more often than by chance they meet.

    A basket's pairs are written out one product at a time, so a large basket
    never makes a large row.
    """
    baskets = (typed.where("kind = 'pay'").select(F.array_distinct("pay_product_ids").alias("ids"))
               .where(F.size("ids") > 0))
    single = baskets.select(F.explode("ids").alias("product_a"), "ids")
    counts = single.groupBy(F.col("product_a").alias("product")).agg(F.count(F.lit(1)).alias("n"))
    pairs = (single.select("product_a", F.explode(F.filter("ids", lambda b: b > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"{side}_baskets")), f"product_{side}")
    total = baskets.agg(F.count(F.lit(1))).scalar()
    lift = F.col("baskets").cast("double") * total / (F.col("a_baskets").cast("double") * F.col("b_baskets"))
    return pairs.select("product_a", "product_b", "baskets", "a_baskets", "b_baskets", lift.alias("lift"))


def user_repeat_purchase_gap(typed: DataFrame, users: DataFrame) -> DataFrame:
    """Per profession: days between a user's successive paying sessions, as quartiles and the 90th percentile.

    Gaps are whole days, so how often each occurs is a small summary from which
    the quantiles follow exactly.  Sessions of one day are only counted; a user
    then has at most one row a day.
    """
    sessions = typed.where("kind = 'pay'").groupBy("user_id", "session_id").agg(F.min("action_time").alias("paid_at"))
    days = sessions.groupBy("user_id", F.floor(epoch_ms("paid_at") / MS_DAY).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = days.withColumn("before", F.lag("day").over(Window.partitionBy("user_id").orderBy("day")))
    gaps = days.select("user_id", F.explode(F.array(
        F.struct(F.lit(0).cast("bigint").alias("gap"), (F.col("n") - 1).alias("n")),
        F.struct((F.col("day") - F.col("before")).alias("gap"), F.lit(1).cast("bigint").alias("n")))).alias("g")).select("user_id", "g.*")
    who = users.groupBy("user_id").agg(F.min("professional").alias("professional"))
    counts = (gaps.where("gap is not null and n > 0").join(who, "user_id", "left")
              .groupBy("professional", "gap").agg(F.sum("n").alias("n")))
    group = Window.partitionBy("professional")
    upto = counts.withColumns({"upto": F.sum("n").over(group.orderBy("gap")), "gaps": F.sum("n").over(group)})
    quantile = lambda q: F.min(F.when(F.col("upto") >= q * F.col("gaps"), F.col("gap")))
    return upto.groupBy("professional").agg(F.first("gaps").alias("gaps"), *(quantile(q / 100).alias(f"p{q}") for q in (25, 50, 75, 90)))


# ---- DuckDB statements of the same results -------------------------------------------

_TYPED = f"""typed_rows AS (SELECT *, TRY_CAST(action_time AS TIMESTAMP) AS done_at FROM {DUCK_DISTINCT_ACTIONS} d
  WHERE TRY_CAST(date AS DATE) IS NOT NULL AND TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL)"""

AD_PURCHASE_ATTRIBUTION_SQL = duck_ads_with() + f""", {_TYPED},
credit AS (SELECT p.action_seq, p.user_id,
                  (SELECT c.adid FROM accepted c WHERE c.userid = p.user_id AND c.event_ts <= p.done_at
                     AND c.event_ts >= p.done_at - INTERVAL 7 DAY ORDER BY c.event_ts DESC, c.adid LIMIT 1) AS adid
           FROM typed_rows p WHERE kind = 'pay'),
earned AS (SELECT adid, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM credit GROUP BY adid),
counted AS (SELECT adid, count(*) AS clicks FROM accepted GROUP BY adid)
SELECT coalesce(c.adid, e.adid) AS adid, coalesce(clicks, 0) AS clicks, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers
FROM counted c FULL JOIN earned e ON c.adid = e.adid"""

SEARCH_KEYWORD_OUTCOMES_SQL = f"""WITH {_TYPED},
numbered AS (SELECT *, count(*) FILTER (kind = 'search') OVER (PARTITION BY session_id ORDER BY done_at, action_seq) AS turn FROM typed_rows),
turns AS (SELECT lower(regexp_replace(max(search_keyword) FILTER (kind = 'search'), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS keyword,
                 bool_or(kind = 'click') AS c, bool_or(kind = 'order') AS o, bool_or(kind = 'pay') AS p
          FROM numbered WHERE turn > 0 GROUP BY session_id, turn)
SELECT keyword, count(*) AS searches, count(*) FILTER (c) AS clicked, count(*) FILTER (o) AS ordered, count(*) FILTER (p) AS paid
FROM turns WHERE keyword <> '' GROUP BY keyword"""

UNPAID_ORDERS_SQL = f"""WITH {_TYPED},
ordered AS (SELECT DISTINCT action_seq, user_id, done_at, unnest({duck_id_list('order_product_ids')}) AS product_id FROM typed_rows WHERE kind = 'order'),
paid AS (SELECT action_seq, user_id, done_at, unnest({duck_id_list('pay_product_ids')}) AS product_id FROM typed_rows WHERE kind = 'pay')
SELECT action_seq, product_id, user_id, done_at AS ordered_at FROM ordered o
WHERE NOT EXISTS (SELECT 1 FROM paid p WHERE p.user_id = o.user_id AND p.product_id = o.product_id AND (p.done_at, p.action_seq) > (o.done_at, o.action_seq))"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {_TYPED},
items AS (SELECT DISTINCT action_seq, unnest({duck_id_list('pay_product_ids')}) AS product FROM typed_rows WHERE kind = 'pay'),
counts AS (SELECT product, count(*) AS n FROM items GROUP BY product),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets
          FROM items a JOIN items b ON a.action_seq = b.action_seq AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, baskets, a.n AS a_baskets, b.n AS b_baskets,
       baskets::DOUBLE * (SELECT count(DISTINCT action_seq) FROM items) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN counts a ON a.product = product_a JOIN counts b ON b.product = product_b"""

USER_REPEAT_PURCHASE_GAP_SQL = f"""WITH {_TYPED},
sessions AS (SELECT user_id, session_id, min(done_at) AS done_at FROM typed_rows WHERE kind = 'pay' GROUP BY ALL),
gaps AS (SELECT user_id, done_at::DATE - lag(done_at::DATE) OVER (PARTITION BY user_id ORDER BY done_at) AS gap FROM sessions),
who AS (SELECT user_id, min(professional) AS professional FROM user_info GROUP BY user_id)
SELECT professional, count(*) AS gaps, quantile_disc(gap, 0.25) AS p25, quantile_disc(gap, 0.5) AS p50,
       quantile_disc(gap, 0.75) AS p75, quantile_disc(gap, 0.9) AS p90
FROM gaps LEFT JOIN who USING (user_id) WHERE gap IS NOT NULL GROUP BY professional"""
