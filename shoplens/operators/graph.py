"""Graph analyses over the observed page-to-page jumps.

Both are iterative DataFrame jobs: every iteration is a join of the current
values with the edge table and a grouped sum, materialised before the next
one; lineage is cut with ``checkpoint()`` into the session's checkpoint
folder, so a lost executor recomputes at most a few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from shoplens.session import checkpoint_root

DAMPING = 0.85


def _materialise(df: DataFrame, step: int, every: int) -> DataFrame:
    if step % every == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def pagerank(jumps: DataFrame, damping: float = DAMPING, tol: float = 1e-10,
             max_iter: int = 300, check_every: int = 5) -> DataFrame:
    """Weighted PageRank of the jump graph; ranks are positive and sum to 1.

    ``jumps`` has ``from_page, to_page, jump_count``.  Rank held by pages with
    no out-edges is spread evenly over all pages.  Iterates until the L1
    change falls below ``tol``.
    """
    edges = jumps.select(F.col("from_page").alias("src"), F.col("to_page").alias("dst"),
                         F.col("jump_count").cast("double").alias("w"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    norm = _materialise(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")),
                        1, 1)
    nodes = _materialise(edges.select(F.col("src").alias("page_id"))
                         .union(edges.select(F.col("dst").alias("page_id"))).distinct(), 1, 1)
    n = nodes.count()
    if n == 0:
        return nodes.select("page_id", F.lit(0.0).alias("rank")).limit(0)
    checkpoint_root(jumps.sparkSession)
    sinks = _materialise(nodes.join(out_w.select(F.col("src").alias("page_id")), "page_id", "left_anti"), 1, 2)
    ranks = nodes.select("page_id", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    for step in range(1, max_iter + 1):
        dangling = ranks.join(sinks, "page_id", "left_semi").agg(F.coalesce(F.sum("rank"), F.lit(0.0)))
        contrib = (norm.join(ranks.select(F.col("page_id").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("page_id")).agg(F.sum(F.col("rank") * F.col("p")).alias("_c")))
        base = F.lit((1.0 - damping) / n) + F.lit(damping / n) * dangling.scalar()
        new = (nodes.join(contrib, "page_id", "left")
               .select("page_id", (base + damping * F.coalesce("_c", F.lit(0.0))).alias("rank")))
        # Checkpointing every step keeps each step's plan a single leaf, so the
        # scalar subquery never nests earlier steps.
        new = new.checkpoint(eager=True)
        if step % check_every == 0:
            delta = (new.join(ranks.withColumnRenamed("rank", "_old"), "page_id")
                     .agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0])
            if delta < tol:
                ranks = new
                break
        ranks = new
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("page_id", (F.col("rank") / total).alias("rank"))


def reachability_hops(jumps: DataFrame, start: int = 1, max_hops: int | None = None,
                      checkpoint_every: int = 10) -> DataFrame:
    """Fewest jumps from ``start`` to every reachable page (breadth-first).

    Each round joins the frontier with the edges and removes pages already
    reached; it stops when no new page is found.  Empty if ``start`` is not
    in the graph.
    """
    edges = jumps.where(F.col("jump_count") >= 1).select(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst")).distinct()
    edges = _materialise(edges, 1, 1)
    in_graph = edges.where((F.col("src") == start) | (F.col("dst") == start)).limit(1).count() > 0
    spark = jumps.sparkSession
    if not in_graph:
        return spark.createDataFrame([], "page_id bigint, hops int")
    reached = _materialise(spark.createDataFrame([(start, 0)], "page_id bigint, hops int"), 1, 1)
    frontier = reached
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        nxt = (frontier.join(edges, frontier.page_id == edges.src).select(F.col("dst").alias("page_id"))
               .distinct().join(reached, "page_id", "left_anti")
               .select("page_id", F.lit(hops).cast("int").alias("hops")))
        nxt = _materialise(nxt, hops, checkpoint_every)
        if nxt.isEmpty():
            break
        reached = _materialise(reached.unionByName(nxt), hops, checkpoint_every)
        frontier = nxt
    return reached
