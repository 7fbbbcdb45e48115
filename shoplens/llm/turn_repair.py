"""Repair of conversations whose turns are damaged.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, ending with the assistant.  The cheapest edits
that lead there are a lightest derivation: an item says that so many turns are
settled and which role came last, and each edit deduces an item from another.
The agenda pops items by cost and then by the edits so far, in alphabetical
order.  Every edit adds to both, so an item is final when it is popped, and the
search ends with the first item that settles all turns soundly.  Items of equal
cost never have edits of which one begins with the other, so comparing edits so
far also decides for all that follow.

Long conversations are settled in stretches: the items at the end of one are
where the next begins.  All passes read sorted rows as they come, so no
conversation's texts are held together.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.work import saved

# Keep as it is, change the role, delete, insert an empty turn; and a turn kept though it breaks off.
COST = {"K": 0, "R": 3, "D": 4, "I": 3}
BROKEN_OFF = 3
# Turns settled at a time.
STRETCH = 1024

WHITE_SPACE = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}
# The roles that may follow the last one, of which only the first letter counts.
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}

FAULTS = ["blank", "duplicate", "truncated"]
COUNTS = ["gaps", *FAULTS, "illegal", "cost"]


@lru_cache(maxsize=50_000)
def lightest(turns: str, starts: tuple[tuple[int, str], ...], last: bool) -> list[tuple[int, str, str]]:
    """Cost, edits and last role of the items that settle all ``turns``; with ``last``, only of the best sound one.

    A turn is the first letter of its role (``x`` for none that can stay), in
    upper case if it breaks off, or ``-`` if it must go.  ``starts`` holds cost
    and last role of the items before these turns, in the order of their edits;
    the edits returned begin with the number of the start.
    """
    agenda = [(cost, str(k), 0, role) for k, (cost, role) in enumerate(starts)]
    heapify(agenda)
    final, ends = set(), []
    while agenda:
        cost, edits, at, role = heappop(agenda)
        if (at, role) in final:
            continue
        final.add((at, role))
        if at == len(turns) and (not last or role in ("", "a")):
            ends.append((cost, edits, role))
            if last:
                break
            continue
        wanted = "a" if role == "u" else "u"
        heappush(agenda, (cost + COST["I"], edits + "I", at, wanted))
        if at == len(turns):
            continue
        turn = turns[at]
        heappush(agenda, (cost + COST["D"], edits + "D", at + 1, role))
        if turn != "-":
            more = BROKEN_OFF if turn.isupper() else 0
            heappush(agenda, (cost + more + COST["R"], edits + "R", at + 1, wanted))
            if turn.lower() in MAY_FOLLOW[role]:
                heappush(agenda, (cost + more, edits + "K", at + 1, turn.lower()))
    return ends


class Conversation:
    """Turns of one conversation as they come, and the items that settle them."""

    def __init__(self):
        self.waiting: list[str] = []
        self.starts, self.edits = ((0, ""),), [None]

    def add(self, turn: str):
        if len(self.waiting) == STRETCH:
            self.settle(last=False)
        self.waiting.append(turn)

    def settle(self, last: bool):
        ends = sorted(lightest("".join(self.waiting), self.starts, last), key=lambda end: end[1])
        least = min(cost for cost, _, _ in ends)
        self.edits = [(self.edits[int(edits[0])], edits[1:]) for _, edits, _ in ends]
        self.starts = tuple((cost - least, role) for cost, _, role in ends)
        self.waiting = []

    def all_edits(self) -> str:
        self.settle(last=True)
        parts, link = [], self.edits[0]
        while link:
            link, part = link
            parts.append(part)
        return "".join(reversed(parts))


def examined(turns: DataFrame) -> DataFrame:
    """The turns with their first fault, together by conversation.

    Both sorts and the numbering of repeats work within the partitions of one
    shuffle by conversation.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    return (rows.repartition("conv_id").withColumn("repeat", repeat)
            .withColumn("fault", F.when(end == "", "blank").when(F.col("repeat"), "duplicate")
                        .when(~F.right(end, F.lit(1)).isin(*".!?"), "truncated"))
            .drop("repeat"))


def with_edits(batches):
    """Pass the turns on, and for each conversation a row that only has its edits."""
    current, conversation, done, kinds = None, None, [], []

    def edits():
        columns = {"conv_id": [i for i, _ in done], "edits": [e for _, e in done]}
        made = [pa.array(columns[name], kind) if name in columns else pa.nulls(len(done), kind) for name, kind in kinds]
        done.clear()
        return pa.RecordBatch.from_arrays(made, [name for name, _ in kinds])

    for batch in batches:
        kinds = [*((f.name, f.type) for f in batch.schema), ("edits", pa.string())]
        for conv_id, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
            if conversation is None or conv_id != current:
                if conversation:
                    done.append((current, conversation.all_edits()))
                current, conversation = conv_id, Conversation()
            turn = role[:1] if role[:1] in ("s", "u", "a") else "x"
            conversation.add("-" if fault in ("blank", "duplicate") else turn.upper() if fault else turn)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.nulls(batch.num_rows, pa.string())], [k for k, _ in kinds])
        yield edits()
    if conversation:
        done.append((current, conversation.all_edits()))
        yield edits()


def edited(batches):
    """Apply to each conversation the edits that come before its turns."""
    names, kinds = [], []
    conv_id, edits, at, place, role = None, "", 0, 0, ""
    rows = []

    def put(edit, turn, fault, was, text):
        nonlocal at, place, role
        new = was
        if edit in "RI":
            new = ROLES["a" if role == "u" else "u"]
        if edit != "D":
            role = new[:1]
        rows.append((conv_id, place, edit, turn, fault, was, new, text))
        at, place = at + 1, place + 1

    def inserts():
        while at < len(edits) and edits[at] == "I":
            put("I", None, None, None, "")

    def batch_of():
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    for batch in batches:
        field = lambda name: batch.schema.field(name).type
        names = ["conv_id", "place", "edit", "turn", "fault", "old_role", "role", "text"]
        kinds = [field("conv_id"), pa.int64(), pa.string(), field("turn"), *[pa.string()] * 4]
        for x in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edits", "turn", "fault", "role", "text"))):
            if x[1] is not None:
                inserts()
                conv_id, edits, at, place, role = x[0], x[1], 0, 0, ""
            else:
                inserts()
                put(edits[at], *x[2:])
        yield batch_of()
        rows.clear()
    inserts()
    if rows:
        yield batch_of()


def repair(turns: DataFrame) -> DataFrame:
    """The turns of every conversation with the cheapest edits that make it sound.

    ``place`` numbers a conversation's edits from 0.  ``edit`` is K (kept),
    R (another role), D (deleted) or I (an empty turn put in); the repaired
    conversation is all rows but the deleted ones.  ``fault`` is the turn's
    first fault: ``blank``, ``duplicate`` (role and text were there before) or
    ``truncated`` (no end of a sentence).  Blank and duplicate turns always go.

    Turns are taken by ``turn``, null first, and equal ones by role and text.  A
    null role or text counts as one space, so such a text is blank and such a
    role can't stay.  A null ``conv_id`` is a conversation of its own, other
    columns are not read, and an empty table gives an empty one.
    """
    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}
    given = f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, fault string"
    # Of equal turns, the one that isn't a repeat comes first.
    in_order = ["turn", "role", "text", F.col("fault").eqNullSafe("duplicate")]
    planned = (examined(turns).sortWithinPartitions("conv_id", *in_order)
               .mapInArrow(with_edits, f"{given}, edits string"))
    return (planned.sortWithinPartitions("conv_id", F.col("edits").desc_nulls_last(), *in_order)
            .mapInArrow(edited, f"conv_id {kinds['conv_id']}, place long, edit string, turn {kinds['turn']}, "
                                "fault string, old_role string, role string, text string"))


def reported(batches):
    """One row per conversation from its sorted edits; texts only pass through the digest."""
    kind, current, report, done = None, None, None, []

    def start():
        return {**dict.fromkeys(COUNTS, 0), "audit": [], "digest": hashlib.sha256(), "first": None, "last": None, "turns": 0,
                "before": None, "sound": 0}

    def finish():
        gaps = report["last"] - report["first"] + 1 - report["turns"] if report["turns"] else 0
        done.append((current, gaps, *(report[c] for c in COUNTS[1:]), "".join(report["audit"]), report["digest"].hexdigest()))

    def rows():
        kinds = [kind, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()]
        columns = list(zip(*done)) or [()] * len(kinds)
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                          ["conv_id", *COUNTS, "audit", "repaired_sha256"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        columns = ("conv_id", "edit", "turn", "fault", "old_role", "role", "text")
        for conv_id, edit, turn, fault, old_role, role, text in zip(*(batch.column(c).to_pylist() for c in columns)):
            if report is None or conv_id != current:
                if report:
                    finish()
                current, report = conv_id, start()
            report["audit"].append(edit)
            report["cost"] += COST[edit] + (BROKEN_OFF if fault == "truncated" and edit != "D" else 0)
            if fault:
                report[fault] += 1
            if turn is not None and turn != report["last"]:
                report["first"] = turn if report["first"] is None else report["first"]
                report["last"], report["turns"] = turn, report["turns"] + 1
            if edit != "I":
                if report["before"] is not None:
                    report["illegal"] += report["before"] + old_role[:1] not in ("su", "ua", "au")
                report["before"] = old_role[:1]
            if edit != "D":
                report["digest"].update(f"{chr(10) if report['sound'] else ''}{role}:{text}".encode())
                report["sound"] += 1
        yield rows()
    if report:
        finish()
        yield rows()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: its faults, the cost and edits of its repair, and a digest.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbouring turns
    whose roles may not follow each other.  ``audit`` has the edits in order,
    ``repaired_sha256`` digests the repaired conversation's ``role:text`` lines.
    A conversation without turns has zeros and the digest of an empty text.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    found = (saved(repair(turns), "repaired_turns").repartition("conv_id").sortWithinPartitions("conv_id", "place")
             .mapInArrow(reported, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string"))
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    return (ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
