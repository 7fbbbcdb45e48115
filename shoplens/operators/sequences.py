"""Session order: each action's position and the actions that follow it.

The natural plan is one window partitioned by ``session_id``.  That breaks
when one session is huge (a crawler session recurring across the whole log
holds a tenth of all actions), because a window group is one task.  So every
session is ordered hour by hour, and a small table with each hour's row count
and first two rows joins positions and successors up across the hours.

Exact copies of a row are adjacent in the window order, so they are dropped
in the same pass (``lag``) without a separate de-duplication shuffle.  The
action rows are shuffled once, on session and hour; the small table is joined
back on the same keys, so the large side keeps its partitioning and sort order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import int_div, percent_text
from shoplens.operators.actions import distinct_actions
from shoplens.operators.cohort import duck_cohort, select_cohort

# Sessions are ordered in stretches of this many characters of the action time: one hour each.
HOUR_CHARS = len("yyyy-MM-dd HH")


def session_steps(actions: DataFrame, group_cols=(), copies=None) -> DataFrame:
    """Distinct actions with their order in the session.

    Adds ``step`` (1-based position by ``action_time`` then ``action_seq``),
    ``next_page_id``, ``next_action_seq`` and ``next2_page_id`` (the page two
    actions ahead); successors are null past the session's end.  ``actions``
    may hold exact copies; they count once.  ``group_cols`` order sessions
    separately per group (for instance per report task).  ``copies`` makes each
    group's rows out of ``actions``, once these are dealt out by session and hour,
    so that they are shuffled once and not once for each group.

    Every session is ordered hour by hour, and the hours are then joined up at
    their ends.  So a crawler's endless session is spread over as many tasks as
    it has hours, and no session needs to be singled out.
    """
    group_cols = list(group_cols)
    rows = actions.withColumn("bucket", F.coalesce(F.substring("action_time", 1, HOUR_CHARS), F.lit("")))
    if copies:
        rows = copies(rows.repartition("session_id", "bucket"))
    keys = [*group_cols, "session_id", "bucket"]
    w = Window.partitionBy(*keys).orderBy("action_time", "action_seq")
    rows = (rows.withColumn("_prev_seq", F.lag("action_seq").over(w))
            .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("action_seq")))
            .drop("_prev_seq"))
    rows = (rows.withColumn("_pos", F.row_number().over(w))
            .withColumn("_n1", F.lead("page_id", 1).over(w))
            .withColumn("_s1", F.lead("action_seq", 1).over(w))
            .withColumn("_n2", F.lead("page_id", 2).over(w)))

    heads = (rows.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_cnt"),
                  F.max(F.when(F.col("_pos") == 1, F.col("page_id"))).alias("_h1"),
                  F.max(F.when(F.col("_pos") == 1, F.col("action_seq"))).alias("_h1s"),
                  F.max(F.when(F.col("_pos") == 2, F.col("page_id"))).alias("_h2")))
    wb = Window.partitionBy(*group_cols, "session_id").orderBy("bucket")
    edges = heads.select(
        *keys,
        F.coalesce(F.sum("_cnt").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lead("_h1", 1).over(wb).alias("_nb1"),
        F.lead("_h1s", 1).over(wb).alias("_nb1s"),
        F.when(F.lead("_cnt", 1).over(wb) >= 2, F.lead("_h2", 1).over(wb))
         .otherwise(F.lead("_h1", 2).over(wb)).alias("_nb2"))

    if copies:
        edges = edges.repartition("session_id", "bucket")
    out = rows.join(edges, keys, "left")
    return (out.withColumn("step", (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("bigint"))
            .withColumn("next_page_id", F.coalesce("_n1", "_nb1"))
            .withColumn("next_action_seq", F.coalesce("_s1", "_nb1s"))
            .withColumn("next2_page_id",
                        F.when(F.col("_n2").isNotNull(), F.col("_n2"))
                        .when(F.col("_n1").isNotNull(), F.col("_nb1"))
                        .otherwise(F.col("_nb2")))
            .drop("_pos", "_n1", "_s1", "_n2", "_offset", "_nb1", "_nb1s", "_nb2", "bucket"))


def session_next_page(actions: DataFrame) -> DataFrame:
    """For every distinct action: its step and the next page and action."""
    return session_steps(actions.select("action_seq", "session_id", "page_id", "action_time")) \
        .select("action_seq", "session_id", "page_id", "step", "next_page_id", "next_action_seq")


def page_jumps(actions: DataFrame) -> DataFrame:
    """Counts of every (page, next page) transition within sessions."""
    steps = session_steps(actions.select("action_seq", "session_id", "page_id", "action_time"))
    return (steps.where(F.col("next_page_id").isNotNull())
            .groupBy(F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("jump_count")))


def session_page_paths(actions: DataFrame, run_length: int = 4096) -> DataFrame:
    """Each session's ordered page path.

    Steps are gathered per session in two levels: sorted runs of up to
    ``run_length`` consecutive steps, then the runs in order, so no single
    task sorts a whole huge session.
    """
    steps = session_steps(actions.select("action_seq", "session_id", "page_id", "action_time"))
    runs = (steps.groupBy("session_id", int_div(F.col("step") - 1, F.lit(run_length)).alias("run"))
            .agg(F.array_sort(F.collect_list(F.struct("step", "page_id"))).alias("items"))
            .select("session_id", "run", F.transform("items", lambda i: i["page_id"]).alias("pages")))
    paths = (runs.groupBy("session_id")
             .agg(F.array_sort(F.collect_list(F.struct("run", "pages"))).alias("runs")))
    path = F.flatten(F.col("runs.pages"))
    return paths.select("session_id", F.size(path).cast("bigint").alias("length"), path.alias("path"))


def frequent_page_trigrams(actions: DataFrame, min_sessions: int = 10) -> DataFrame:
    """Three-page paths followed in at least ``min_sessions`` sessions.

    Occurrences are first counted per (trigram, session) -- partial
    aggregation keeps the crawler's session from becoming a hot key.
    """
    steps = session_steps(actions.select("action_seq", "session_id", "page_id", "action_time"))
    per_session = (steps.where(F.col("next2_page_id").isNotNull())
                   .groupBy(F.col("page_id").alias("p1"), F.col("next_page_id").alias("p2"),
                            F.col("next2_page_id").alias("p3"), "session_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_session.groupBy("p1", "p2", "p3")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("n").cast("bigint").alias("occurrences"))
            .where(F.col("sessions") >= min_sessions))


def page_views(actions: DataFrame) -> DataFrame:
    """Views per page: every distinct action counts, whatever its kind."""
    return (distinct_actions(actions.select("action_seq", "page_id"))
            .groupBy("page_id").agg(F.count(F.lit(1)).alias("views")))


DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def flow_steps(flow) -> list[tuple[int, int]]:
    """Distinct adjacent (from, to) steps of a page flow, in flow order."""
    flow = [int(p) for p in flow]
    seen, out = set(), []
    for a, b in zip(flow, flow[1:]):
        if (a, b) not in seen:
            seen.add((a, b))
            out.append((a, b))
    return out


def conversion_of(steps: DataFrame, flow) -> DataFrame:
    """Single-hop conversion of each flow step from session-ordered rows.

    One small aggregate over the flow's source pages gives both numerator
    (pairs equal to a step) and denominator (every view of the source page,
    session exits included).
    """
    pairs = flow_steps(flow)
    if not pairs:
        return steps.sparkSession.createDataFrame(
            [], "page_jump string, jump_count bigint, page_views bigint, conversion_rate string")
    sources = sorted({a for a, _ in pairs})
    agg = (steps.where(F.col("page_id").isin(sources))
           .groupBy("page_id", "next_page_id").agg(F.count(F.lit(1)).alias("n")))
    views = agg.groupBy("page_id").agg(F.sum("n").cast("bigint").alias("page_views"))
    is_step = F.lit(False)
    for a, b in pairs:
        is_step = is_step | ((F.col("page_id") == a) & (F.col("next_page_id") == b))
    jumps = agg.where(is_step).select("page_id", "next_page_id", F.col("n").alias("jump_count"))
    return (jumps.join(views, "page_id")
            .select(F.concat_ws("->", F.col("page_id").cast("string"),
                                F.col("next_page_id").cast("string")).alias("page_jump"),
                    "jump_count", "page_views",
                    percent_text("jump_count", "page_views").alias("conversion_rate")))


def page_conversion(actions: DataFrame, users: DataFrame, flow=DEFAULT_FLOW, **bounds) -> DataFrame:
    """Conversion rate of each adjacent step of ``flow`` within a cohort.

    Pairs are formed over all cohort actions before the flow filter, so a
    1,5,2 path holds no 1->2 jump.  Copies are dropped inside the session
    window, so the cohort needs no separate de-duplication shuffle.
    """
    cohort = select_cohort(actions, users, dedupe=False, **bounds) \
        .select("action_seq", "session_id", "page_id", "action_time")
    return conversion_of(session_steps(cohort), flow)


def page_exit_rates(actions: DataFrame) -> DataFrame:
    """Per page: views, session exits (last actions) and the exit rate text."""
    steps = session_steps(actions.select("action_seq", "session_id", "page_id", "action_time"))
    per_page = steps.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("next_page_id").isNull()).alias("exits"))
    return per_page.select("page_id", "views", "exits", percent_text("exits", "views").alias("exit_rate"))


def daily_page_exit_rates(actions: DataFrame) -> DataFrame:
    """Per load day and page: views, session exits and the exit rate text."""
    steps = session_steps(actions.select("action_seq", "session_id", "page_id", "action_time", "date"))
    per_page = steps.groupBy(F.col("date").try_cast("date").alias("date"), "page_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("next_page_id").isNull()).alias("exits"))
    return per_page.select("date", "page_id", "views", "exits",
                           percent_text("exits", "views").alias("exit_rate"))


# ---- DuckDB statements of the same results -------------------------------------------

_DUCK_STEPS = """(SELECT action_seq, session_id, page_id,
        row_number() OVER w AS step,
        lead(page_id) OVER w AS next_page_id,
        lead(action_seq) OVER w AS next_action_seq,
        lead(page_id, 2) OVER w AS next2_page_id
 FROM (SELECT DISTINCT action_seq, session_id, page_id, action_time FROM user_visit_action) a
 WINDOW w AS (PARTITION BY session_id ORDER BY action_time, action_seq))"""

SESSION_NEXT_PAGE_SQL = f"""SELECT action_seq, session_id, page_id, CAST(step AS BIGINT) AS step,
       next_page_id, next_action_seq FROM {_DUCK_STEPS} s"""

PAGE_JUMPS_SQL = f"""SELECT page_id AS from_page, next_page_id AS to_page, CAST(count(*) AS BIGINT) AS jump_count
FROM {_DUCK_STEPS} s WHERE next_page_id IS NOT NULL GROUP BY 1, 2"""

SESSION_PAGE_PATHS_SQL = """SELECT session_id, CAST(count(*) AS BIGINT) AS length,
       list(page_id ORDER BY action_time, action_seq) AS path
FROM (SELECT DISTINCT action_seq, session_id, page_id, action_time FROM user_visit_action) a
GROUP BY session_id"""

FREQUENT_PAGE_TRIGRAMS_SQL = f"""SELECT page_id AS p1, next_page_id AS p2, next2_page_id AS p3,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions, CAST(count(*) AS BIGINT) AS occurrences
FROM {_DUCK_STEPS} s WHERE next2_page_id IS NOT NULL GROUP BY 1, 2, 3
HAVING count(DISTINCT session_id) >= 10"""

PAGE_VIEWS_SQL = """SELECT page_id, CAST(count(*) AS BIGINT) AS views
FROM (SELECT DISTINCT action_seq, page_id FROM user_visit_action) a GROUP BY page_id"""


def duck_page_conversion(flow=DEFAULT_FLOW, **bounds) -> str:
    pairs = flow_steps(flow)
    if not pairs:
        return ("SELECT NULL::VARCHAR AS page_jump, NULL::BIGINT AS jump_count, "
                "NULL::BIGINT AS page_views, NULL::VARCHAR AS conversion_rate WHERE FALSE")
    values = ", ".join(f"({a}, {b})" for a, b in pairs)
    steps = f"""(SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, action_seq)
                 AS next_page_id FROM {duck_cohort(**bounds)} c)"""
    bp = "((20000 * j.jump_count + v.page_views) // (2 * v.page_views))"
    return f"""SELECT j.a || '->' || j.b AS page_jump, j.jump_count, v.page_views,
       printf('%d.%02d%%', {bp} // 100, {bp} % 100) AS conversion_rate
FROM (SELECT f.a, f.b, CAST(count(*) AS BIGINT) AS jump_count
      FROM {steps} s JOIN (VALUES {values}) f(a, b) ON s.page_id = f.a AND s.next_page_id = f.b
      GROUP BY 1, 2) j
JOIN (SELECT page_id, CAST(count(*) AS BIGINT) AS page_views FROM {duck_cohort(**bounds)} c GROUP BY 1) v
  ON v.page_id = j.a"""


PAGE_CONVERSION_SQL = duck_page_conversion()

PAGE_EXIT_RATES_SQL = f"""SELECT page_id, CAST(count(*) AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE next_page_id IS NULL) AS BIGINT) AS exits,
  printf('%d.%02d%%', ((20000 * count(*) FILTER (WHERE next_page_id IS NULL) + count(*)) // (2 * count(*))) // 100,
         ((20000 * count(*) FILTER (WHERE next_page_id IS NULL) + count(*)) // (2 * count(*))) % 100) AS exit_rate
FROM {_DUCK_STEPS} s GROUP BY page_id"""

DAILY_PAGE_EXIT_RATES_SQL = """SELECT TRY_CAST(date AS DATE) AS date, page_id, CAST(count(*) AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE next_page_id IS NULL) AS BIGINT) AS exits,
  printf('%d.%02d%%', ((20000 * count(*) FILTER (WHERE next_page_id IS NULL) + count(*)) // (2 * count(*))) // 100,
         ((20000 * count(*) FILTER (WHERE next_page_id IS NULL) + count(*)) // (2 * count(*))) % 100) AS exit_rate
FROM (SELECT date, page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS next_page_id
      FROM (SELECT DISTINCT action_seq, session_id, page_id, action_time, date FROM user_visit_action) a) s
GROUP BY 1, 2"""
