"""Quality rules judged together by an isolation forest.

Each document gets the statistics that quality rules look at: length, words,
symbols, repeated lines and phrases, letter case.  Instead of one limit for
each, a forest of random splits measures how few splits set a document apart:
junk, which is odd in some respect, ends on short paths.  Where short begins is
read from labelled rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.textarrays import NOT_SPACE, cut, dense_codes, slices, split_words, sums_by_document, text_bytes
from shoplens.llm.work import saved

# Each tree splits SAMPLE rows; as many as all trees need are drawn from all documents.
TREES, SAMPLE, SEED = 200, 256, 7
# A good document lost counts as much as this many bad ones kept.
GOOD_WEIGHT = 10

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars", "n_upper", "n_marks", "n_lines"]
MARKS = np.isin(np.arange(256), list(b"!?.,:;-_=+/\\()[]{}\"'@^~`"))
FEATURES = ["symbols", "duplicates", "repeats", "word_length", "upper", "marks", "symbols_a_word", "no_letters"]


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of COUNTS for each text."""
    data, bounds = text_bytes(texts)
    words = split_words(data, bounds, NOT_SPACE)
    begins_char = (data & 0xC0) != 0x80
    per_byte = lambda flags: sums_by_document(flags.astype(np.int64), bounds)
    n_words = np.diff(words.first)
    # Lines: pieces that begin after a line end; those without a word don't count.
    line = np.zeros(len(data), bool)
    line[1:] = data[:-1] == 10
    inside = data != 10
    lines = cut(data, bounds, inside, inside & line)
    worded = np.fromiter((bool(s.strip("\t\n\v\f\r ")) for s in lines.vocabulary.to_pylist()),
                         bool, len(lines.vocabulary))[lines.codes] if len(lines.codes) else np.zeros(0, bool)
    document = lines.documents
    codes, _ = dense_codes(document * (len(lines.vocabulary) + 1) + lines.codes)
    _, first_at = np.unique(codes, return_index=True)
    again = worded.copy()
    again[first_at] = False
    return np.stack([n_words, per_byte(NOT_SPACE[data] & begins_char), per_byte(SYMBOLS[data]),
                     sums_by_document(again.astype(np.int64), lines.first), repeated_words(words), per_byte(begins_char),
                     per_byte((data >= 65) & (data <= 90)), per_byte(MARKS[data]), np.diff(lines.first)], 1)


def repeated_words(words) -> np.ndarray:
    """Words of each text that lie in a run of three words which the text has twice or more."""
    codes, n = words.codes, len(words.codes)
    if n < 3:
        return np.zeros(len(words.first) - 1, np.int64)
    document, size = words.documents, len(words.vocabulary)
    pair, pairs = dense_codes(codes[:-2] * size + codes[1:-1])
    triple, triples = dense_codes(pair * size + codes[2:])
    own, many = dense_codes(document[:-2] * triples + triple)
    whole = document[:-2] == document[2:]
    often = whole & (np.bincount(own, weights=whole, minlength=many) > 1)[own]
    hit = np.zeros(n, bool)
    for shift in range(3):
        hit[shift:n - 2 + shift] |= often
    return sums_by_document(hit.astype(np.int64), words.first)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and COUNTS of every document; a null text has no words."""
    def count(batches):
        for batch in slices(batches, "text"):
            rows = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in rows.T)], ["doc_id", *COUNTS])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS))


def features(stats: DataFrame) -> DataFrame:
    """Statistics as shares, which don't depend on a document's length."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")
    return stats.withColumns({
        "symbols": share("n_symbols", "word_chars"), "duplicates": share("n_dup_lines", "n_lines"),
        "repeats": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words"),
        "upper": share("n_upper", "word_chars"), "marks": share("n_marks", "word_chars"),
        "symbols_a_word": share("n_symbols", "n_words"),
        "no_letters": F.coalesce(F.try_divide(F.col("n_symbols") + F.col("n_marks"), F.col("word_chars")), F.lit(0.0)).cast("double")})


def path_scale(n) -> np.ndarray:
    """Mean path length to a row among n, the unit of path lengths."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n == 2)


def grow_forest(rows: np.ndarray, trees: int = TREES, sample: int = SAMPLE, seed: int = SEED) -> list[np.ndarray]:
    """Trees as tables of (feature, split, left, right, path length); leaves have feature -1."""
    draw = np.random.default_rng(seed)

    def grow(part: np.ndarray, depth: int, table: list) -> int:
        at = len(table)
        table.append(None)
        low, high = part.min(0), part.max(0)
        open_ = np.flatnonzero(high > low)
        if depth >= limit or len(part) < 2 or not len(open_):
            table[at] = (-1, 0.0, at, at, depth + float(path_scale(len(part))))
            return at
        f = draw.choice(open_)
        split = draw.uniform(low[f], high[f])
        left = part[:, f] <= split
        table[at] = (f, split, grow(part[left], depth + 1, table), grow(part[~left], depth + 1, table), 0.0)
        return at

    forest = []
    for _ in range(trees if len(rows) else 0):
        part = rows[draw.permutation(len(rows))[:sample]]
        limit = int(np.ceil(np.log2(max(len(part), 2))))
        table: list = []
        grow(part, 0, table)
        forest.append(np.array(table, float))
    return forest


def anomaly(forest: list[np.ndarray], rows: np.ndarray, sample: int) -> np.ndarray:
    """Between 0 and 1; the shorter the paths, the higher."""
    total = np.zeros(len(rows))
    for tree in forest:
        at, index = np.zeros(len(rows), np.int64), np.arange(len(rows))
        feature, split, left, right, length = tree[:, 0].astype(int), tree[:, 1], tree[:, 2].astype(int), tree[:, 3].astype(int), tree[:, 4]
        while (feature[at] >= 0).any():
            low = rows[index, np.maximum(feature[at], 0)] <= split[at]
            at = np.where(low, left[at], right[at])
        total += length[at]
    return 2.0 ** (-total / max(len(forest), 1) / max(float(path_scale(sample)), 1e-9))


def calibrate(scored: DataFrame, labels: DataFrame, good_weight: float = GOOD_WEIGHT) -> float:
    """The anomaly above which labelled documents are bad, at the least weighted loss on both sides."""
    level = F.ceil(F.col("anomaly") * 1000).cast("int").alias("level")
    marked = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality is not null")
    rows = scored.join(marked, "doc_id").groupBy(level, (F.col("quality") == 1).alias("good")).count().collect()
    share = np.zeros((2, 1002))
    for r in rows:
        share[int(r.good), r.level] += r["count"]
    if not share.sum(1).all():
        return 1.0
    share = np.cumsum(share / share.sum(1, keepdims=True), 1)
    return int(np.argmin(share[0] + good_weight * (1 - share[1]))) / 1000


def judge(docs: DataFrame, labels: DataFrame, trees: int = TREES, sample: int = SAMPLE,
          good_weight: float = GOOD_WEIGHT) -> DataFrame:
    """COUNTS, ``anomaly`` and ``odd`` for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); a document is odd if
    its anomaly exceeds the threshold that tells these apart best.  Without
    labelled rows of both kinds nothing is odd.
    """
    spark = docs.sparkSession
    stats = features(saved(document_statistics(docs), "rule_statistics"))
    worded = stats.filter("n_words > 0").withColumn("draw", F.xxhash64(F.lit(SEED), "doc_id", *FEATURES))
    # Few more than needed take part in the sort.
    share = min(1.0, 1.2 * trees * sample / max(worded.count(), 1))
    drawn = (worded.filter(F.abs(F.col("draw") / 2.0 ** 63) <= share).orderBy("draw").limit(trees * sample)
             .select(*FEATURES).toArrow())
    drawn = np.stack([drawn[f].to_numpy() for f in FEATURES], 1)
    forest = spark.sparkContext.broadcast((grow_forest(drawn, trees, sample), min(sample, len(drawn))))

    def score(batches):
        for batch in batches:
            rows = np.stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FEATURES], 1)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(anomaly(forest.value[0], rows, forest.value[1]))],
                                             [*kept, "anomaly"])

    kept = ["doc_id", *COUNTS]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS) + ", anomaly double"
    scored = saved(stats.select(*kept, *FEATURES).mapInArrow(score, schema), "rule_scores")
    return scored.withColumn("odd", F.col("anomaly") > calibrate(scored, labels, good_weight))
