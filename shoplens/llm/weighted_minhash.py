"""Near duplicates by consistent weighted sampling.

A document is the bag of its runs of five words, each weighted by how often it
has the run and by how few other documents do.  Samples drawn by improved
consistent weighted sampling agree between two documents as often as their
weighted Jaccard similarity says, so bands of samples bring similar documents
into the same bucket.

Within a bucket documents meet one leader, not each other: work stays in
proportion to the documents however large a group of copies grows.  Every few
bands choose leaders in the same order, so that a group of copies has few of
them.  Finer buckets made of several bands have leaders too, so that similar
documents in a crowd still meet.

Where a leader turns out to be unlike its followers, as among documents that
share a long template, two of these may still be alike.  Such crowds are searched
again by their rarest runs: texts as similar as asked for share one among the
first few of each, in any order that all texts use alike.  Where many texts share
such a run, the most typical of them joins those that are like it, and the others
meet them all.

Every pair that a class rests on is verified on the whole texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.textarrays import ALPHANUMERIC, dense_codes, slices, split_words, sums_by_document, text_bytes
from shoplens.llm.work import saved
from shoplens.operators.joins import checked_join, shuffled_join

WORDS, SIMILARITY = 5, 0.8
BANDS, ROWS = 16, 3
# Bands in a finer bucket, and the step between the bands at which such buckets begin.
FINER = ((3, 2), (6, 2))
# A run in every document weighs this much, one in hardly any weighs 1.  The span is narrow so that
# an edit in one of many copies, being rare, does not outweigh what the copies share.
COMMON_WEIGHT = 0.8
# Orders in which buckets choose their leaders.
ORDERS = 4
# In a crowd, texts that share a rare run all meet at once if they are no more than this.
FEW = 32
# Document frequencies are kept for hashed runs.  Runs share cells, which blurs frequencies
# below about (runs in a document / CELLS) of all documents, at any size of the corpus.
CELLS = 1 << 18
CELL_BITS = 18
# Random variates come from tables of this many entries for each sample.
DRAWS, DRAW_BITS = 4096, 12
SEED = 11
MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly."""
    keys = (keys ^ keys >> np.uint64(30)) * np.uint64(MIX[1])
    keys = (keys ^ keys >> np.uint64(27)) * np.uint64(MIX[2])
    return keys ^ keys >> np.uint64(31)


def word_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different runs of five words of each text: their hashes, how often each occurs, and where texts begin.

    A shorter text is one run; a text without words has none.
    """
    words = split_words(*text_bytes(texts), ALPHANUMERIC, lower=True)
    n = len(words.codes)
    hashes = pd.util.hash_array(words.vocabulary.to_numpy(zero_copy_only=False), categorize=False)[words.codes] if n else np.zeros(0, np.uint64)
    last = np.repeat(words.first[1:], np.diff(words.first))
    keys = np.zeros(n, np.uint64)
    for i in range(WORDS):
        factor = np.uint64(MIX[0] * (2 * i + 1) & (1 << 64) - 1)
        inside = np.arange(i, n) < last[:n - i] if n > i else np.zeros(0, bool)
        keys[:max(n - i, 0)] += np.where(inside, hashes[i:] * factor, np.uint64(0))
    place = np.arange(n)
    document = words.documents
    starts = (place + WORDS <= last) | (place == words.first[document])
    keys, document = mixed(keys[starts]), document[starts]
    codes, many = dense_codes(keys ^ mixed(document.astype(np.uint64) + np.uint64(1)))
    seen = np.zeros(many, np.int64)
    seen[codes[::-1]] = np.arange(len(codes))[::-1]  # where each first occurs
    return keys[seen], np.bincount(codes, minlength=many), np.searchsorted(document[seen], np.arange(len(texts) + 1))


def run_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """How many documents have runs of each cell, and how many have runs at all."""
    def count(batches):
        total, documents = np.zeros(CELLS, np.int64), 0
        for batch in slices(batches, "text"):
            keys, _, first = word_runs(batch.column("text"))
            total += np.bincount((keys >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=CELLS)
            documents += int((np.diff(first) > 0).sum())
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(total[seen], documents))], ["cell", "n"])

    rows = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells, counts = rows["cell"].to_numpy(), rows["n"].to_numpy()
    found = np.zeros(CELLS, np.int64)
    found[cells[cells >= 0]] = counts[cells >= 0]
    return found, int(counts[cells < 0].sum())


def frequency_levels(docs: DataFrame) -> np.ndarray:
    """For each cell of hashed runs a level from 0, in all documents, to 3, in hardly any."""
    counts, documents = run_frequencies(docs)
    share = np.clip(counts, 1, max(documents, 1)) / max(documents, 1)
    # Each level stands for a factor of five in frequency.
    return np.clip(np.round(-np.log(share) / np.log(5)), 0, 3).astype(np.uint8)


def weights(keys: np.ndarray, times: np.ndarray, levels: np.ndarray) -> np.ndarray:
    level = levels[(keys >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
    return times * (COMMON_WEIGHT + (1 - COMMON_WEIGHT) * level / 3)


def ranked(weight: np.ndarray, r: np.ndarray, c: np.ndarray, b: np.ndarray) -> np.ndarray:
    """What the smallest is sought of, above a mark of the sampled share of the weight."""
    t = np.floor(np.log(weight) / r + b)
    rank = np.log(c) - r * (t - b) - r
    scaled = np.clip((rank + 64) / 128, 0, 1 - 2 ** -32) * 2 ** 32
    return scaled.astype(np.uint64) << np.uint64(32) | mixed((t + 2 ** 20).astype(np.uint64)) >> np.uint64(32)


def sample_tables() -> list[tuple[np.ndarray, np.ndarray]]:
    """For each sample its variates, and their ranks for a run that occurs once, at the four frequency levels."""
    random = np.random.default_rng(SEED)
    once = COMMON_WEIGHT + (1 - COMMON_WEIGHT) * np.arange(4) / 3
    tables = []
    for _ in range(BANDS * ROWS):
        variates = np.stack([random.gamma(2, 1, DRAWS), random.gamma(2, 1, DRAWS), random.random(DRAWS)])
        tables.append((variates, ranked(once[:, None], *variates).ravel()))
    return tables


_TABLES: list[list[tuple[np.ndarray, np.ndarray]]] = []


def bands(texts: pa.Array, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which texts have words, and one hash for each of their bands."""
    if not _TABLES:
        _TABLES.append(sample_tables())
    keys, times, first = word_runs(texts)
    filled = np.flatnonzero(np.diff(first) > 0)
    found = np.zeros((len(filled), BANDS), np.uint64)
    if not len(filled):
        return filled, found
    level = levels[(keys >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
    row = level.astype(np.int64) * DRAWS
    often = np.flatnonzero(times > 1)
    weight = weights(keys[often], times[often], levels)
    low = keys & np.uint64(0xFFFFFFFF)
    for k, (variates, table) in enumerate(_TABLES[0]):
        draw = (keys * np.uint64(MIX[0] + 2 * k & (1 << 64) - 1) >> np.uint64(64 - DRAW_BITS)).astype(np.int64)
        rank = table[row + draw]
        rank[often] = ranked(weight, *variates[:, draw[often]])
        least = np.minimum.reduceat(rank ^ low, first[:-1][filled])
        found[:, k // ROWS] = mixed(found[:, k // ROWS] * np.uint64(MIX[1]) + (least & np.uint64(0xFFFFFFFF)) + np.uint64(k))
    return filled, found


def similarity(left: pa.Array, right: pa.Array, levels: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts."""
    sides = []
    for texts in (left, right):
        keys, times, first = word_runs(texts)
        pair = np.repeat(np.arange(len(texts)), np.diff(first))
        sides.append((keys ^ mixed(pair.astype(np.uint64)), weights(keys, times, levels), pair))
    codes, many = dense_codes(np.concatenate([sides[0][0], sides[1][0]]))
    n = len(sides[0][0])
    by_side = np.stack([np.bincount(codes[:n], sides[0][1], many), np.bincount(codes[n:], sides[1][1], many)])
    pair = np.zeros(many, np.int64)
    pair[codes] = np.concatenate([sides[0][2], sides[1][2]])
    both, either = (np.bincount(pair, f(by_side, axis=0), len(left)) for f in (np.min, np.max))
    return both / np.maximum(either, 1e-9)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``row``, written so that the numbers stay."""
    return saved(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")


def candidates(hashed: DataFrame) -> DataFrame:
    """``leader``, ``row`` and ``shared``: each text with the leaders of its buckets, and how many buckets agree."""
    keys = [F.struct(F.lit(i).alias("band"), F.xxhash64(F.lit(i), F.col("bands")[i]).alias("bucket")) for i in range(BANDS)]
    for wide, step in FINER:
        keys += [F.struct(F.lit(i).alias("band"), F.xxhash64(F.lit(wide * BANDS + i), *(
            F.col("bands")[(i + j) % BANDS] for j in range(wide))).alias("bucket")) for i in range(0, BANDS, step)]
    spread = hashed.select("row", F.explode(F.array(*keys)).alias("k")).select("row", "k.bucket", F.xxhash64("row", F.col("k.band") % ORDERS).alias("order"))
    leaders = (spread.groupBy("bucket").agg(F.min_by("row", "order").alias("leader"), F.count("*").alias("many"))
               .filter("many > 1").select("bucket", "leader"))
    return (shuffled_join(spread, leaders, "bucket").filter("row != leader")
            .groupBy(F.least("row", "leader").alias("leader"), F.greatest("row", "leader").alias("row"))
            .agg(F.count("*").alias("shared")))


def verified(pairs: DataFrame, texts: DataFrame, levels, least: float) -> DataFrame:
    """The pairs whose texts are similar enough."""
    def check(batches):
        for batch in batches:
            for part in slices([batch], "text"):
                alike = similarity(part.column("text"), part.column("other"), levels.value) >= least
                yield pa.RecordBatch.from_arrays([part.column("leader").filter(pa.array(alike)),
                                                  part.column("row").filter(pa.array(alike))], ["leader", "row"])

    other = texts.select(F.col("row").alias("leader"), F.col("text").alias("other"))
    return (shuffled_join(shuffled_join(pairs.select("leader", "row"), texts, "row"), other, "leader")
            .select("leader", "row", "text", "other").mapInArrow(check, "leader long, row long"))


def rarest_runs(crowd: DataFrame, levels, least: float) -> DataFrame:
    """The first runs of each text, from the rarest in the crowd on, that decide whether it can have a similar one.

    If two texts share none of their first runs, what is left of either is too
    little for the similarity.  ``core`` marks those that suffice for a text that
    is not the heavier of the two.  ``rest`` is the weight from the run on, and
    ``common`` how often the text's runs occur in the crowd on average.
    """
    order = crowd.sparkSession.sparkContext.broadcast(run_frequencies(crowd)[0])

    def first_runs(batches):
        for batch in slices(batches, "text"):
            keys, times, first = word_runs(batch.column("text"))
            text = np.repeat(np.arange(batch.num_rows), np.diff(first))
            weight = weights(keys, times, levels.value)
            often = order.value[(keys >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
            by_rarity = np.lexsort((keys, often, text))
            total = sums_by_document(weight, first)
            common = sums_by_document(weight * often, first) / np.maximum(total, 1e-9)
            keys, weight = keys[by_rarity], weight[by_rarity]
            before = np.cumsum(weight) - weight
            before -= np.repeat(before[first[:-1][np.diff(first) > 0]], np.diff(first)[np.diff(first) > 0])
            total = total[text]
            kept = np.flatnonzero(before <= (1 - least) * total + 1e-6)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(text[kept])), pa.array(keys[kept].view(np.int64)),
                 pa.array(before[kept] <= (1 - 2 * least / (1 + least)) * total[kept] + 1e-6),
                 pa.array(total[kept]), pa.array((total - before)[kept]), pa.array(common[text[kept]])],
                ["row", "run", "core", "total", "rest", "common"])

    return crowd.select("row", "text").mapInArrow(
        first_runs, "row long, run long, core boolean, total double, rest double, common double")


def shared_runs(runs: DataFrame) -> DataFrame:
    """``run``, ``many`` and ``leader`` of the runs that several texts have among their first.

    The leader is the text most like the crowd.  Edited copies of one text are
    often unlike each other but like the original, so few of them are left over.
    """
    return (runs.groupBy("run").agg(F.count("*").alias("many"), F.max_by("row", F.struct("common", "row")).alias("leader"))
            .filter("many > 1"))


def may_be_alike(least: float) -> Column:
    """Whether two texts with a run in common can be similar, if it is the first that they share.

    One side's columns are those of ``rarest_runs``, the other's have ``other_`` before their names.
    """
    enough = F.least("rest", "other_rest") + 1e-6 >= least / (1 + least) * (F.col("total") + F.col("other_total"))
    return (F.col("core") | F.col("other_core")) & enough


def other_side(runs: DataFrame) -> DataFrame:
    return runs.select("run", *(F.col(c).alias(f"other_{c}") for c in runs.columns if c != "run"))


def ordered_pair(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("leader"), F.greatest(one, other).alias("row")]


def crowd_candidates(runs: DataFrame, shared: DataFrame, least: float) -> DataFrame:
    """``leader`` and ``row`` of texts that share a rare run and may be similar.

    All texts with a run meet if they are few; many meet the run's leader, and
    ``stray_candidates`` are what that leaves out.
    """
    few = shuffled_join(runs, shared.filter(F.col("many") <= FEW).select("run"), "run")
    met = shuffled_join(few, other_side(few), "run").filter((F.col("row") > F.col("other_row")) & may_be_alike(least))
    led = shuffled_join(runs, shared.filter(F.col("many") > FEW), "run").filter("row != leader")
    return met.select(*ordered_pair("row", "other_row")).union(led.select(*ordered_pair("row", "leader"))).distinct()


def stray_candidates(runs: DataFrame, shared: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """``leader`` and ``row`` of texts that share a run with many others and may be similar, but are in no class together.

    Of two such texts at least one is a stray, not in the class of the run's
    leader, so strays meet all texts that have the run.
    """
    side = lambda name: classes.select(F.col("row").alias(name), F.col("class").alias(f"{name}_class"))
    led = shuffled_join(runs, shared.filter(F.col("many") > FEW).select("run", "leader"), "run")
    led = shuffled_join(shuffled_join(led, side("row"), "row", "left"), side("leader"), "leader", "left")
    led = saved(led.select("run", "row", "core", "total", "rest", F.coalesce("row_class", "row").alias("class"),
                           F.coalesce("leader_class", "leader").alias("led_class")), "led")
    strays = led.filter("class != led_class").drop("led_class")
    met = shuffled_join(led.drop("led_class"), other_side(strays), "run").filter((F.col("class") != F.col("other_class")) & may_be_alike(least))
    return met.select(*ordered_pair("row", "other_row")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``row`` and ``class``, the smallest row that it is linked to through any others."""
    edges = saved(links.select("row", F.col("leader").alias("other")).union(links.select("leader", "row")).distinct(), "links")
    found = saved(edges.groupBy("row").agg(F.least("row", F.min("other")).alias("class")), "classes")
    while True:
        near = shuffled_join(edges, found.select(F.col("row").alias("other"), "class"), "other").groupBy("row").agg(F.min("class").alias("near"))
        step = shuffled_join(found, near, "row").select("row", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        above = step.select(F.col("row").alias("class"), F.col("class").alias("top"))
        step = saved(shuffled_join(step, above, "class").select("row", "old", F.least("class", "top").alias("class")), "classes")
        found = step.select("row", "class")
        if step.filter("class != old").isEmpty():
            return found


def apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose texts are not in one class yet."""
    side = lambda name: classes.select(F.col("row").alias(name), F.col("class").alias(f"{name}_class"))
    return (shuffled_join(shuffled_join(pairs.select("leader", "row"), side("leader"), "leader", "left"), side("row"), "row", "left")
            .filter("leader_class is null or row_class is null or leader_class != row_class").select("leader", "row"))


def near_duplicates(rows: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``row``, ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row of a ``numbered`` table.

    Rows are in one class if their texts are equal, or linked through texts that
    are similar.  ``class_id`` is the smallest ``doc_id`` of the class, and of each
    class the first row with that id is kept.  A null text counts as empty; texts
    without words are alike only if equal.
    """
    shared = rows.sparkSession.sparkContext.broadcast(frequency_levels(rows))

    def sample(batches):
        for batch in slices(batches, "text"):
            filled, found = bands(batch.column("text"), shared.value)
            lists = np.zeros(batch.num_rows + 1, np.int32)
            lists[filled + 1] = BANDS
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("key"),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(lists, dtype=np.int32)), pa.array(found.ravel().view(np.int64)))],
                ["row", "key", "bands"])

    key = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("key")
    sampled = saved(rows.select("row", key, "text").mapInArrow(sample, "row long, key binary, bands array<long>"), "bands")
    # Equal texts go on as the first of them.
    firsts = saved(sampled.groupBy("key").agg(F.min_by("bands", "row").alias("bands"), F.min("row").alias("row"),
                                              F.count("*").alias("many")), "different_texts")
    pairs = saved(candidates(firsts.filter("size(bands) > 0")), "pairs")
    needed = pairs.select(F.explode(F.array("leader", "row")).alias("row")).distinct()
    texts = saved(checked_join(rows.select("row", "text"), needed, "row", "left_semi"), "texts")
    # First each text's most promising pair; then the pairs that would still join two classes.
    best = pairs.groupBy("row").agg(F.max_by("leader", "shared").alias("leader"))
    links = saved(verified(best, texts, shared, least), "verified")
    classes = components(links)
    rest = saved(apart(shuffled_join(pairs, best, ["leader", "row"], "left_anti"), classes), "pairs")
    links = saved(links.union(verified(rest, texts, shared, least)), "verified")
    # Where a leader was unlike a text, all that met either of them are searched again.
    nodes = lambda found: found.select(F.explode(F.array("leader", "row")).alias("row")).distinct()
    tried = best.select("leader", "row").union(rest.select("leader", "row"))
    unlike = saved(nodes(shuffled_join(tried, links, ["leader", "row"], "left_anti")), "unlike")
    around = shuffled_join(pairs, unlike, "row", "left_semi").select("leader", "row").union(
        shuffled_join(pairs, unlike.withColumnRenamed("row", "leader"), "leader", "left_semi").select("leader", "row"))
    classes = components(links)
    if not unlike.isEmpty():
        crowd = saved(checked_join(texts, saved(nodes(around), "crowd"), "row", "left_semi"), "crowd_texts")
        runs = saved(rarest_runs(crowd, shared, least), "rarest_runs")
        many = saved(shared_runs(runs), "shared_runs")
        runs = runs.drop("common")
        for search in (lambda: apart(crowd_candidates(runs, many, least), classes), lambda: stray_candidates(runs, many, classes, least)):
            again = saved(search(), "pairs")
            if not again.isEmpty():
                links = saved(links.union(verified(again, texts, shared, least)), "verified")
                classes = components(links)
    copied = firsts.filter("many > 1").select("key", F.col("row").alias("first"))
    first = shuffled_join(sampled.select("row", "key"), copied, "key", "left").select("row", F.coalesce("first", "row").alias("first"))
    grouped = (shuffled_join(first, classes.withColumnRenamed("row", "first"), "first", "left")
               .select("row", F.coalesce("class", "first").alias("class")))
    grouped = saved(shuffled_join(grouped, rows.select("row", "doc_id"), "row"), "grouped")
    # Only classes of several rows have anything to tell them, and these are few enough to go where the rows are.
    sizes = grouped.groupBy("class").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("many"),
                                         F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias("stays"))
    sizes = saved(sizes.filter("many > 1"), "class_sizes")
    return (checked_join(grouped, sizes, "class", "left")
            .select("row", "doc_id", F.when(F.col("many").isNull(), F.col("doc_id")).otherwise(F.col("least_id")).alias("class_id"),
                    F.coalesce("many", F.lit(1)).alias("class_size"), (F.col("row") == F.coalesce("stays", "row")).alias("kept")))


def without_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class."""
    # Numbered names leave room for columns of this module's own.
    names = [c if c in ("doc_id", "text") else f"column {i}" for i, c in enumerate(docs.columns)]
    rows = numbered(docs.toDF(*names))
    dropped = near_duplicates(rows, least).filter("not kept").select("row")
    return checked_join(rows, saved(dropped, "dropped"), "row", "left_anti").select(*names).toDF(*docs.columns)
