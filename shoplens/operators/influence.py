"""How much each page adds to the chance that a session ends in a sale.

Sessions are read as a random walk over pages that ends in a sale or an exit.
What a page adds is what the chance of a sale loses if every move into that
page leads to an exit instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.joins import checked_join
from shoplens.operators.sequences import session_steps
from shoplens.session import checkpoint_root

# The walk is followed until less than this share of it is still under way from any page.
STILL_WALKING = 1e-15
MAX_DOUBLINGS = 60


def sale_paths(typed: DataFrame) -> DataFrame:
    """The actions of each session up to its first payment, all if it has none, and whether it has one (``sold``)."""
    place = F.struct("action_time", "action_seq")
    sales = typed.where("kind = 'pay'").groupBy("session_id").agg(F.min(place).alias("sale"))
    return (checked_join(typed, sales, "session_id", "left")
            .where(F.col("sale").isNull() | (place <= F.col("sale")))
            .select("session_id", "page_id", "action_seq", F.col("action_time").cast("string").alias("action_time"),
                    F.col("sale").isNotNull().alias("sold")))


def expected_visits(moves: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``visits``: how often a walk from one page is expected to be on another, its start included.

    ``moves`` has ``src``, ``dst`` and ``share``.  Each step doubles the length
    of the walks that are summed up, so a few joins of the page-by-page table
    with itself follow walks of any length.  That table grows with pages, not
    with the log.
    """
    checkpoint_root(moves.sparkSession)
    pages = moves.select("src").union(moves.select("dst")).distinct()
    # ahead: where a walk is after n moves; visits: how often it was anywhere before that.
    walk = (moves.select("src", "dst", F.col("share").alias("ahead"), F.lit(0.0).alias("visits"))
            .union(pages.select("src", F.col("src").alias("dst"), F.lit(0.0), F.lit(1.0)))
            .groupBy("src", "dst").agg(F.sum("ahead").alias("ahead"), F.sum("visits").alias("visits")).checkpoint())
    for _ in range(MAX_DOUBLINGS):
        under_way = walk.groupBy("src").agg(F.sum("ahead").alias("ahead")).agg(F.max("ahead")).first()[0]
        if (under_way or 0.0) < STILL_WALKING:
            return walk.select("src", "dst", "visits")
        first = walk.where("ahead > 0").select("src", F.col("dst").alias("via"), F.col("ahead").alias("reach"))
        then = walk.select(F.col("src").alias("via"), "dst", "ahead", "visits")
        further = first.join(then, "via").select("src", "dst", (F.col("reach") * F.col("ahead")).alias("ahead"),
                                                 (F.col("reach") * F.col("visits")).alias("visits"))
        walk = (further.union(walk.select("src", "dst", F.lit(0.0), "visits"))
                .groupBy("src", "dst").agg(F.sum("ahead").alias("ahead"), F.sum("visits").alias("visits")).checkpoint())
    raise ArithmeticError("sessions are too long for the walk to end within double precision")


def page_sale_influence(typed: DataFrame) -> DataFrame:
    """Per page: sessions with it on their way, the chance of a sale, and that chance without the page.

    A walk that loses a page loses the sales of all walks that reach it.  How
    many reach it is its visits a session, over the visits that a walk pays to
    it once it is there.  So the pages need no walk each.
    """
    path = sale_paths(typed)
    steps = session_steps(path)
    last = F.col("next_page_id").isNull()
    checkpoint_root(typed.sparkSession)
    counts = steps.groupBy(F.col("page_id").alias("src"), F.col("next_page_id").alias("dst"),
                           (last & F.col("sold")).alias("sale")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sessions, sales = counts.where("dst is null").agg(F.sum("n"), F.sum(F.when(F.col("sale"), F.col("n")))).first()
    chance = (sales or 0) / (sessions or 1)
    pages = counts.groupBy("src").agg(F.sum("n").alias("times"), F.sum(F.when(F.col("sale"), F.col("n")).otherwise(0)).alias("sales"))
    moves = counts.where("dst is not null").join(pages, "src").select("src", "dst", (F.col("n") / F.col("times")).alias("share"))
    selling = pages.select(F.col("src").alias("dst"), (F.col("sales") / F.col("times")).alias("sells"))
    alone = pages.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("share"))  # pages that only end sessions
    from_page = expected_visits(moves.union(alone)).join(selling, "dst").groupBy("src").agg(
        F.sum(F.col("visits") * F.col("sells")).alias("sale_from_here"),
        F.max(F.when(F.col("src") == F.col("dst"), F.col("visits"))).alias("returns"))
    reached = F.col("times") / F.lit(sessions or 1) / F.col("returns")
    without = F.greatest(F.lit(chance) - reached * F.col("sale_from_here"), F.lit(0.0))
    with_page = path.groupBy("page_id").agg(F.count_distinct("session_id").alias("sessions"))
    return (with_page.join(pages.join(from_page, "src").withColumnRenamed("src", "page_id"), "page_id")
            .select("page_id", "sessions", F.lit(chance).alias("sale_chance"), without.alias("sale_chance_without")))
