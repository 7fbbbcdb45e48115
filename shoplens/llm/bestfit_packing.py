"""Best-fit packing planned on the length histogram.

Training sequences have a fixed length; documents are laid end to end into as
few of them as possible.  The plan needs only how many pieces have each
length, at most one number per length, so it is made on the driver in a moment
for any number of documents.  It says where the r-th piece of each length goes.
Pieces get their rank within their length from running counts kept while they
are written, so that even a length shared by most documents is never sorted or
gathered in one task.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.encoding import encoder, tokenizer_json
from shoplens.llm.textarrays import slices, text_bytes
from shoplens.llm.work import saved
from shoplens.operators.joins import checked_join

SEQUENCE_TOKENS = 4096
END_ID = 1


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Best-fit decreasing over counts of equal lengths.

    Returns rows (length, rank, sequence, offset, together): from that rank on,
    pieces of that length fill ``together`` places in each of the sequences that
    follow ``sequence``, the first at ``offset``.  Rows are ordered by length and
    rank.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    room: list[int] = []  # free space of sequences that have some, ascending
    having: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free space: first sequence, how many
    used = 0

    def keep(free: int, first: int, many: int):
        if many and free:
            if not having[free]:
                insort(room, free)
            having[free].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(room, length)
            if at < len(room):
                free = room[at]
                first, many = having[free].pop()
                if not having[free]:
                    room.pop(at)
            else:
                free, first, many = capacity, used, -(-left // (capacity // length))
                used += many
            together = min(free // length, left)
            filled = min(many, left // together)
            plan.append((length, rank, first, capacity - free, together))
            keep(free - together * length, first, filled)
            keep(free, first + filled, many - filled)
            rank, left = rank + filled * together, left - filled * together
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer_path: str, kind: str = "word", end_id: int = END_ID,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of at most ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers.  ``part`` and ``nth``
    number the pieces of a length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def tokenize(batches):
        ready, part, seen = encoder(shared.value, kind), TaskContext.get().partitionId(), defaultdict(int)
        for batch in slices(batches, "text"):
            found, bounds = ready.encode(*text_bytes(batch.column("text")))
            found = np.insert(found, bounds[1:], end_id).astype("<u4")
            data, bounds = memoryview(found).cast("B"), bounds + np.arange(len(bounds))
            pieces = -(-np.diff(bounds) // capacity)
            document = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, np.diff(bounds)[document] - start)
            nth = np.empty(len(length), np.int64)
            for j, n in enumerate(length.tolist()):
                nth[j] = seen[n]
                seen[n] += 1
            begin = 4 * (bounds[document] + start)
            runs = [data[b:b + 4 * n] for b, n in zip(begin.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(length), pa.array([bytes(r) for r in runs], pa.binary()),
                 pa.array(np.full(len(length), part, np.int32)), pa.array(nth)],
                names)

    names = ["doc_id", "piece", "start", "length", "ids", "part", "nth"]
    types = [docs.schema["doc_id"].dataType.simpleString(), "int", "long", "long", "binary", "int", "long"]
    return docs.select("doc_id", "text").mapInArrow(tokenize, ", ".join(map(" ".join, zip(names, types))))


def pack(docs: DataFrame, tokenizer_path: str, kind: str = "word", end_id: int = END_ID,
         capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its ``ids``, its ``sequence_id`` and ``offset`` there.

    A null or empty text is packed as its end id alone.  Repeated rows are packed
    as often as they occur.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = saved(token_pieces(docs, tokenizer_path, kind, end_id, capacity), "token_pieces")
    parts = saved(pieces.groupBy("length", "part").agg((F.max("nth") + 1).alias("many")), "piece_counts")
    histogram = {r.length: r.many for r in parts.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    plan = spark.sparkContext.broadcast(plan_sequences(histogram, capacity))
    before = parts.select("length", "part", (F.sum("many").over(
        Window.partitionBy("length").orderBy("part")) - F.col("many")).alias("before"))

    def take_places(batches):
        lengths, ranks, sequences, offsets, together = plan.value.T
        keys = (lengths << 48) + ranks
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            over = rank - ranks[row]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequences[row] + over // together[row]),
                 pa.array(offsets[row] + over % together[row] * length)], [*kept, "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("part", "nth")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name in kept)
    return (checked_join(pieces, before, ["length", "part"])
            .select(*kept, (F.col("before") + F.col("nth")).alias("rank"))
            .mapInArrow(take_places, f"{schema}, sequence_id long, offset long"))
