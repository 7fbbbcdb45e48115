"""Hard negatives for contrastive training.

An anchor's positives are its nearest rows of the same label.  A hard negative
is a row of another label that scores nearly as high as a positive, but not
higher.  Scores are integer inner products, so that equal ones are equal on
every machine.

Anchors and rows are packed into blocks, and every block of rows meets every
block of anchors.  From such a meeting only scores go on that can still matter:
the best few of the block for each anchor, as further ones lose to these.  Each
score becomes a key (anchor, descending score, id).  The keys are dealt out by
anchor and sorted, and one pass over them opens a window at each positive and
gives it the negatives that follow, so no anchor's scores are ever held
together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.work import saved

# Rows and anchors in a block: their scores take 16 MB.
ROWS = 4096
ANCHORS = 512
# Whole numbers below this are exact as doubles, and so are sums of them.
EXACT = 2.0 ** 53

PAIR = "anchor long, place long, id long, score long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that can be compared; of rows with one id, the least."""
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select("id", F.col("label").cast("long").alias("label"),
                        F.transform(vector, lambda x: x.cast("double")).alias("vector"))
            .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & whole)
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
            .select("id", "row.label", "row.vector"))


def blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed by ``size``: ids, labels and whole-number vectors as bytes, with the vectors' length.

    ``floors`` holds the scores of an anchor's positives, where the rows have any.
    """
    with_floors = "floors" in rows.columns

    def pack(batches):
        for batch in batches:
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(sizes):
                at = np.flatnonzero(sizes == width)
                whole = np.floor(256 * vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)).reshape(len(at), width)
                short = (whole ** 2).sum(1) < EXACT
                at, whole = at[short], whole[short]
                numbers = [batch.column(c).to_numpy(zero_copy_only=False).astype("<i8") for c in ("id", "label")]
                if with_floors:
                    numbers.append(np.array(batch.column("floors").to_pylist(), "<i8").reshape(batch.num_rows, -1))
                for i in range(0, len(at), size):
                    part = at[i:i + size]
                    packed = [*(n[part].tobytes() for n in numbers), whole[i:i + size].tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([int(width)]), *(pa.array([x]) for x in packed)],
                                                     ["width", "ids", "labels", *["floors"] * with_floors, "vectors"])

    floors = "floors binary, " if with_floors else ""
    return rows.mapInArrow(pack, f"width long, ids binary, labels binary, {floors}vectors binary")


def best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and row numbers of each anchor's ``count`` highest allowed scores, equal ones by smaller id."""
    left = np.where(allowed, scores, -np.inf)
    if left.shape[1] > count:
        least = np.partition(left, -count, axis=1)[:, -count]
        allowed = allowed & (left >= least[:, None])
    anchor, row = np.nonzero(allowed)
    order = np.lexsort((ids[row], -scores[anchor, row], anchor))
    anchor, row = anchor[order], row[order]
    place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    return anchor[place < count], row[place < count]


def meet(rows: DataFrame, anchors: DataFrame, choose) -> DataFrame:
    """The scores that ``choose`` picks from each meeting of a block of anchors and a block of rows."""
    def score(batches):
        for batch in batches:
            for x in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if x["width"] != x["a_width"]:
                    continue
                ids, a_ids, labels, a_labels = (np.frombuffer(x[c], "<i8") for c in ("ids", "a_ids", "labels", "a_labels"))
                vectors, a_vectors = (np.frombuffer(x[c], "<f8").reshape(len(i), -1)
                                      for c, i in (("vectors", ids), ("a_vectors", a_ids)))
                floors = np.frombuffer(x["a_floors"], "<i8").reshape(len(a_ids), -1) if "a_floors" in x else None
                scores = a_vectors @ vectors.T
                anchor, row, negative = choose(scores, ids, a_ids, a_labels[:, None] == labels, floors)
                value = scores[anchor, row].astype(np.int64)
                # One number orders by descending score, and puts positives before negatives of their score.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a) for a in (a_ids[anchor], -2 * value + negative, ids[row], value)],
                    ["anchor", "place", "id", "score"])

    named = anchors.select(*(F.col(c).alias(f"a_{c}") for c in anchors.columns))
    return rows.crossJoin(named).mapInArrow(score, PAIR)


def windows(keys: Iterator[pa.RecordBatch], negatives: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Read sorted keys once; each positive opens a window, and negatives go to all open windows."""
    anchor, open_windows = None, []
    for batch in keys:
        found = []
        for a, place, i, score in zip(*(batch.column(c).to_pylist() for c in ("anchor", "place", "id", "score"))):
            if a != anchor:
                anchor, open_windows = a, []
            if place % 2 == 0:
                open_windows.append([i, score, 0])
                continue
            open_windows = [w for w in open_windows if w[2] < negatives and 100 * score >= percent * w[1]]
            for w in open_windows:
                if score <= w[1]:
                    w[2] += 1
                    found.append((a, w[0], w[2], i, w[1], score))
        columns = list(zip(*found)) or [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 3]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                         [f.split()[0] for f in FOUND.split(", ")])


def mine(rows: DataFrame, is_anchor: Column, vector: str = "embedding",
         positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and positive, the highest-scoring negatives between ``percent`` of its score and its score.

    ``rows`` has ``id``, ``label`` and an array column ``vector``; other columns
    are not read.  Each component x counts as floor(256 x).  A row takes no part
    if its id, label, vector or a component is null, a component is not finite,
    or its vector is so long that scores would not be exact.  Of rows that share
    an id, the one with the least label and vector counts.  Vectors of unequal
    length are not compared.  Equal scores are ordered by smaller id.  An anchor
    without positives, or a positive without negatives, gives no row; so does an
    empty table.
    """
    rows = saved(usable(rows, vector), "vectors")
    anchors = rows.filter(is_anchor)
    parts = max(1, -(-anchors.count() // ANCHORS))
    packed = saved(blocks(rows, ROWS), "vector_blocks")

    def same_label(scores, ids, a_ids, same, _):
        anchor, row = best(scores, ids, same & (a_ids[:, None] != ids), positives)
        return anchor, row, np.zeros(len(row), np.int64)

    def below_a_positive(scores, ids, _, same, floors):
        chosen = [best(scores, ids, ~same & (scores <= f) & (100 * scores >= percent * f), negatives)
                  for f in (floors[:, [k]] for k in range(positives))]
        pairs = np.unique(np.concatenate([a * len(ids) + r for a, r in chosen]))
        return pairs // len(ids), pairs % len(ids), np.ones(len(pairs), np.int64)

    first = Window.partitionBy("anchor").orderBy("place", "id")
    near = meet(packed, saved(blocks(anchors.repartition(parts, "id"), ANCHORS), "anchor_blocks"), same_label)
    near = saved(near.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= positives).drop("n"), "positives")

    # The scores at which windows open; an anchor with fewer positives repeats its last.
    floors = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list("score"), asc=False).alias("floors"))
    filled = F.concat("floors", F.array_repeat(F.element_at("floors", -1), positives - F.size("floors")))
    ready = anchors.join(floors, "id").withColumn("floors", filled).repartition(parts, "id")
    far = meet(packed, saved(blocks(ready, ANCHORS), "ready_anchors"), below_a_positive)

    keys = near.unionByName(far).repartition("anchor").sortWithinPartitions("anchor", "place", "id")
    return keys.mapInArrow(lambda batches: windows(batches, negatives, percent), FOUND)
