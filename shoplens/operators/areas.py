"""Area reports over product clicks: enrichment, counts, city shares, top products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import OTHER_LABEL, known_id, top_two_share
from shoplens.operators.actions import DUCK_DISTINCT_ACTIONS, distinct_actions
from shoplens.operators.joins import bounded_broadcast, checked_join
from shoplens.operators.ranking import top_k, top_k_per_group


def city_click_enrich(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct product clicks with the city's name and area; unknown cities drop.

    The city dimension is broadcast after a size check.
    """
    clicks = (distinct_actions(actions, ["click_product_id", "city_id"])
              .where(known_id("click_product_id")))
    return checked_join(clicks, cities.select("city_id", "city_name", "area"), "city_id") \
        .select("action_seq", "click_product_id", "city_id", "city_name", "area")


def area_product_clicks(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks per (area, product) with no ranking and no names."""
    return (city_click_enrich(actions, cities)
            .groupBy("area", F.col("click_product_id").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("click_count")))


def share_by_name(rows: DataFrame, group_cols, name_col: str, count_col: str | None = None,
                  other_label: str = OTHER_LABEL) -> DataFrame:
    """Per group: total, and the top-two share string over ``name_col``.

    Counts per name are aggregated first (map-side partial aggregation), so
    the per-group list holds one entry per distinct name -- bounded by the
    name dimension, never by the number of rows.  ``count_col`` sums existing
    counts instead of counting rows.
    """
    weight = F.col(count_col) if count_col else F.lit(1)
    per_name = rows.groupBy(*group_cols, name_col).agg(F.sum(weight).cast("bigint").alias("n"))
    entries = F.struct((-F.col("n")).alias("neg_n"), F.col(name_col).alias("name"))
    grouped = per_name.groupBy(*group_cols).agg(
        F.sum("n").cast("bigint").alias("click_count"),
        F.count(F.lit(1)).alias("n_names"),
        F.array_sort(F.collect_list(entries)).alias("entries"))
    return grouped.select(*group_cols, "click_count",
                          top_two_share("entries", "click_count", "n_names", other_label)
                          .alias("city_share"))


def area_product_city_share(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Every (area, product) with its clicks and top-two city share string."""
    enriched = city_click_enrich(actions, cities).withColumnRenamed("click_product_id", "product_id")
    return share_by_name(enriched, ["area", "product_id"], "city_name")


def area_top_products(actions: DataFrame, cities: DataFrame, products: DataFrame,
                      k: int = 3) -> DataFrame:
    """Each area's ``k`` most clicked products with their city share.

    Clicks are counted once per (area, product, city name); product totals,
    the ranking and the share strings all derive from those small counts, so
    the action log is scanned and de-duplicated once.  The ranked rows (at
    most ``k`` per area of the city dimension) are then collected and their
    product ids pushed into the product scan as an ``IN`` filter.  Ranking
    happens before the product lookup, so a ranked product with no dimension
    row drops out and is not replaced.
    """
    enriched = city_click_enrich(actions, cities).withColumnRenamed("click_product_id", "product_id")
    per_name = enriched.groupBy("area", "product_id", "city_name").agg(F.count(F.lit(1)).alias("n"))
    counts = per_name.groupBy("area", "product_id").agg(F.sum("n").cast("bigint").alias("click_count"))
    ranked = top_k_per_group(counts, ["area"], [F.desc("click_count"), F.asc("product_id")], k) \
        .select("area", "product_id", "click_count")
    top_names = per_name.join(bounded_broadcast(ranked.select("area", "product_id")),
                              ["area", "product_id"], "left_semi")
    shares = share_by_name(top_names, ["area", "product_id"], "city_name", count_col="n") \
        .drop("click_count")
    rows = ranked.join(shares, ["area", "product_id"]).collect()
    spark = actions.sparkSession
    schema = "area string, product_id bigint, click_count bigint, city_share string"
    top = spark.createDataFrame(rows, schema) if rows else spark.createDataFrame([], schema)
    ids = sorted({r["product_id"] for r in rows})
    named = products.select("product_id", "product_name").where(F.col("product_id").isin(ids))
    return (named.join(bounded_broadcast(top), "product_id")
            .select("area", "product_id", "product_name", "click_count", "city_share"))


def product_click_ranking(actions: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by clicks overall, then the names of those that have one.

    The ranking (at most ``k`` rows) is computed first and its ids are pushed
    into the product scan as an ``IN`` filter, so a large product dimension
    is read only where those ids can be (Parquet row-group statistics),
    instead of scanned whole for ``k`` names.
    """
    counts = (distinct_actions(actions, ["click_product_id"]).where(known_id("click_product_id"))
              .groupBy(F.col("click_product_id").alias("product_id"))
              .agg(F.count(F.lit(1)).alias("click_count")))
    ranked = top_k(counts, [F.desc("click_count"), F.asc("product_id")], k).collect()
    spark = actions.sparkSession
    top = spark.createDataFrame(ranked, "product_id bigint, click_count bigint, rank int") if ranked \
        else spark.createDataFrame([], "product_id bigint, click_count bigint, rank int")
    ids = [r["product_id"] for r in ranked]
    named = products.select("product_id", "product_name", "extend_info").where(F.col("product_id").isin(ids))
    return (named.join(bounded_broadcast(top), "product_id")
            .select("rank", "product_id", "product_name", "extend_info", "click_count"))


# ---- DuckDB statements of the same results -------------------------------------------

_DUCK_ENRICH = f"""(SELECT a.action_seq, a.click_product_id, a.city_id, c.city_name, c.area
  FROM {DUCK_DISTINCT_ACTIONS} a JOIN city_info c ON a.city_id = c.city_id
  WHERE a.click_product_id IS NOT NULL AND a.click_product_id <> -1)"""

CITY_CLICK_ENRICH_SQL = f"SELECT * FROM {_DUCK_ENRICH} e"

AREA_PRODUCT_CLICKS_SQL = f"""SELECT area, click_product_id AS product_id, CAST(count(*) AS BIGINT) AS click_count
FROM {_DUCK_ENRICH} e GROUP BY 1, 2"""


def _duck_pct(n: str, d: str) -> str:
    bp = f"((20000 * ({n}) + ({d})) // (2 * ({d})))"
    return f"printf('%d.%02d%%', {bp} // 100, {bp} % 100)"


def duck_share(source: str, group_cols: list[str], name_col: str, weight: str = "1") -> str:
    g = ", ".join(group_cols)
    return f"""(SELECT {g}, CAST(sum(n) AS BIGINT) AS click_count,
       array_to_string(list_transform(list_slice(list(struct_pack(n := n, name := name)
                                                  ORDER BY n DESC, name), 1, 2),
                                      lambda x: '(' || x.name || ',' || {_duck_pct('x.n', 'sum_total')} || ')'), ',')
       || CASE WHEN count(*) > 2 THEN ',({OTHER_LABEL},' ||
            {_duck_pct('sum_total - list_sum(list_transform(list_slice(list(n ORDER BY n DESC, name), 1, 2), lambda y: y))', 'sum_total')}
            || ')' ELSE '' END AS city_share
  FROM (SELECT {g}, {name_col} AS name, CAST(sum({weight}) AS BIGINT) AS n,
               sum(sum({weight})) OVER (PARTITION BY {g}) AS sum_total
        FROM {source} s GROUP BY {g}, {name_col}) p
  GROUP BY {g}, sum_total)"""


AREA_PRODUCT_CITY_SHARE_SQL = f"""SELECT area, product_id, click_count, city_share FROM
{duck_share(f"(SELECT area, click_product_id AS product_id, city_name FROM {_DUCK_ENRICH} e)",
            ["area", "product_id"], "city_name")} s"""

AREA_TOP_PRODUCTS_SQL = f"""SELECT r.area, r.product_id, p.product_name, r.click_count, s.city_share
FROM (SELECT area, click_product_id AS product_id, count(*) AS click_count,
             row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, click_product_id) AS rn
      FROM {_DUCK_ENRICH} e GROUP BY 1, 2) r
JOIN product_info p ON p.product_id = r.product_id
JOIN {duck_share(f"(SELECT area, click_product_id AS product_id, city_name FROM {_DUCK_ENRICH} e)",
                 ["area", "product_id"], "city_name")} s
  ON s.area = r.area AND s.product_id = r.product_id
WHERE r.rn <= 3"""

PRODUCT_CLICK_RANKING_SQL = f"""SELECT r.rank, r.product_id, p.product_name, p.extend_info, r.click_count
FROM (SELECT click_product_id AS product_id, CAST(count(*) AS BIGINT) AS click_count,
             CAST(row_number() OVER (ORDER BY count(*) DESC, click_product_id) AS INTEGER) AS rank
      FROM {DUCK_DISTINCT_ACTIONS} a
      WHERE click_product_id IS NOT NULL AND click_product_id <> -1 GROUP BY 1) r
JOIN product_info p ON p.product_id = r.product_id
WHERE r.rank <= 10"""
