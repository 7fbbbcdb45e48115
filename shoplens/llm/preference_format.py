"""Chat formatting of preference pairs.

A pair is two conversations, a chosen and a rejected one, that begin alike.
Their longest common run of first turns is the prompt and is rendered once;
the rest of each is a completion.  A completion carries a mask: the character
ranges that the assistant wrote, which alone count in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def conversation(turns: DataFrame, name: str) -> DataFrame:
    """One row per ``pair_id`` with its turns in order, each as ``role`` and ``text``.

    Turns with the same number are ordered by role and text; exact repeats of a
    turn count once.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("pair_id").agg(F.array_sort(F.collect_set(turn)).alias("turns")).select(
        "pair_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias(name))


def rendered(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), turn.role, F.lit(after), turn.text, F.lit(TURN_END))


def render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, rendered), "")


def learned_ranges(turns: Column) -> Column:
    """Start and end, in characters of the rendered turns, of what the assistant wrote, end marker included."""
    header = len(TURN_START.format(role=""))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("ranges"))

    def step(state: Column, turn: Column) -> Column:
        start = state.at + header + F.char_length(turn.role)
        end = start + F.char_length(turn.text) + len(TURN_END)
        ranges = F.when(turn.role == LEARNED_ROLE, F.concat(state.ranges, F.array(F.struct(start.alias("start"), end.alias("end")))))
        return F.struct(end.alias("at"), ranges.otherwise(state.ranges).alias("ranges"))

    return F.aggregate(turns, empty, step, lambda state: state.ranges)


def format_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Prompt and two masked completions for every ``pair_id`` of either side.

    Both inputs have one row per turn: ``pair_id``, ``turn``, ``role``, ``text``;
    other columns are ignored.  A null role or text counts as empty.  A pair that
    lacks a side, or whose sides are alike, keeps its row with an empty
    completion and ``usable`` false; so does one whose completions the assistant
    has no part in.  Pairs without an id are one pair.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    a, b = conversation(chosen, "chosen"), conversation(rejected, "rejected").withColumnRenamed("pair_id", "other_id")
    pairs = a.join(b, a.pair_id.eqNullSafe(b.other_id), "full").select(
        F.coalesce("pair_id", "other_id").alias("pair_id"),
        F.coalesce("chosen", none).alias("chosen"), F.coalesce("rejected", none).alias("rejected"))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    alike = F.zip_with(F.slice("chosen", 1, shorter), F.slice("rejected", 1, shorter), lambda x, y: x == y)
    first_other = F.array_position(alike, False).cast("int")
    pairs = pairs.withColumn("shared", F.when(first_other > 0, first_other - 1).otherwise(shorter))
    rest = lambda side: F.slice(side, F.col("shared") + 1, F.size(side))
    pairs = pairs.select("pair_id", F.col("shared").alias("prompt_turns"),
                         render(F.slice("chosen", 1, F.col("shared"))).alias("prompt"),
                         *(c for side in ("chosen", "rejected") for c in
                           (render(rest(side)).alias(side), learned_ranges(rest(side)).alias(f"{side}_mask"))))
    return pairs.withColumn("usable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0))
