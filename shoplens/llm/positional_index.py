"""Benchmark passages in training text, found through a positional index.

The index has one row for each segment of a few megabytes of documents: where
its documents begin, and for each term the list of its positions.  A passage of
ten words is looked up from its rarest word: the positions of that word, moved
back by its place in the passage, are where the passage may begin, and the
lists of the other words, moved likewise, leave those where it does.  Besides
exact passages, the search reports items whose rarest words stand close
together.

Segments are searched side by side, each on its own.  Benchmark items are sent
to them in blocks of bounded size, and what the blocks find is put together.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.textarrays import ALPHANUMERIC, gather_runs, slices, split_words, sums_by_document, text_bytes
from shoplens.llm.work import write_rows
from shoplens.session import work_dir

PHRASE_WORDS = 10
# Items are near a text if this many of their rarest words stand within so many words of it.
NEAR_TERMS, NEAR_SPAN = 5, 20
# Text in one segment of the index, in bytes.
SEGMENT_BYTES = 4 << 20
# Text of benchmark items in one block, in bytes, and starting places looked at together.
BLOCK_BYTES = 16 << 20
CHUNK = 4 << 20


def words_of(texts: pa.Array):
    return split_words(*text_bytes(texts), ALPHANUMERIC, lower=True)


def write_index(docs: DataFrame, path: str, vocabulary: DataFrame | None = None) -> None:
    """Store the positions of every term, or of those in ``vocabulary`` (column ``term``, one block's words)."""
    terms = docs.sparkSession.sparkContext.broadcast(
        None if vocabulary is None else pa.array([r.term for r in vocabulary.collect()], pa.large_string()))

    def index(batches):
        part = TaskContext.get().partitionId()
        for segment, batch in enumerate(slices(batches, "text", SEGMENT_BYTES)):
            words = words_of(batch.column("text"))
            asked = np.ones(len(words.vocabulary), bool) if terms.value is None else pc.is_in(
                words.vocabulary, terms.value).to_numpy(zero_copy_only=False)
            at = np.flatnonzero(asked[words.codes])
            order = at[np.argsort(words.codes[at], kind="stable")].astype("<u4")
            known = np.flatnonzero(asked)
            counts = np.bincount(words.codes[at], minlength=len(asked))[known]
            ends = 4 * np.concatenate([[0], np.cumsum(counts)])
            positions = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(known), [
                None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(order)]).cast(pa.binary())
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([segment], pa.int32()), one(batch.column("doc_id")),
                 one(pa.array(words.first)), one(words.vocabulary.take(pa.array(known)).cast(pa.string())),
                 one(pa.array(counts)), one(positions)],
                ["part", "segment", "doc_ids", "first", "terms", "counts", "positions"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    write_rows(docs.select("doc_id", "text").mapInArrow(
        index, f"part int, segment int, doc_ids array<{id_type}>, first array<long>, terms array<string>, "
               "counts array<long>, positions array<binary>"), path)


def phrases(items: list[tuple[str, str]], size: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The items' words, every run of ``size`` of them (padded with -1 in shorter items), and each run's item."""
    words = words_of(pa.array([t for _, t in items], pa.string()))
    runs, owners = [], []
    for i, (first, last) in enumerate(zip(words.first[:-1], words.first[1:])):
        codes = words.codes[first:last]
        if 0 < len(codes) < size:
            codes = np.pad(codes, (0, size - len(codes)), constant_values=-1)
        if len(codes):
            runs.append(np.lib.stride_tricks.sliding_window_view(codes, size))
            owners.append(np.full(len(runs[-1]), i))
    if not runs:
        return words.vocabulary, np.zeros((0, size), np.int64), np.zeros(0, np.int64)
    return words.vocabulary, np.concatenate(runs), np.concatenate(owners)


class Segment:
    """The postings of one segment, for the terms of a benchmark block."""

    def __init__(self, vocabulary: pa.Array, row: dict):
        self.first = np.array(row["first"], np.int64)
        known = pc.fill_null(pc.index_in(pa.array(row["terms"], pa.large_string()), vocabulary), -1).to_numpy(zero_copy_only=False)
        self.postings = {t: np.frombuffer(p, "<u4").astype(np.int64) for t, p in zip(known.tolist(), row["positions"]) if t >= 0}
        self.counts = np.zeros(len(vocabulary) + 1, np.int64)
        terms = np.array(list(self.postings), np.int64)
        lists = list(self.postings.values())
        self.counts[terms] = [len(p) for p in lists]
        self.flat = np.concatenate([*lists, np.zeros(0, np.int64)])
        self.starts = np.zeros(len(vocabulary) + 1, np.int64)
        self.starts[terms] = np.cumsum(self.counts[terms]) - self.counts[terms]
        self.term_at = np.full(self.first[-1] + 1, -2, np.int64)
        self.term_at[self.flat] = np.repeat(terms, self.counts[terms])

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, "right") - 1

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of a run: its number and where it begins."""
        rarity = np.where(runs >= 0, self.counts[runs], np.iinfo(np.int64).max)
        alive = np.flatnonzero(rarity.min(1, initial=np.iinfo(np.int64).max) > 0)
        rarity = rarity[alive]
        order = np.argsort(rarity, 1)
        found = []
        least = rarity.min(1, initial=np.iinfo(np.int64).max)
        begins = np.cumsum(least) - least
        for low in range(0, int(least.sum()), CHUNK):
            some = np.flatnonzero((begins >= low) & (begins < low + CHUNK))
            terms = runs[alive[some], order[some, 0]]
            run = np.repeat(some, self.counts[terms])
            begin = gather_runs(self.flat, self.starts[terms], self.counts[terms]) - order[run, 0]
            for k in range(1, runs.shape[1]):
                term = runs[alive[run], order[run, k]]
                at = begin + order[run, k]
                stay = (term < 0) | (at >= 0) & (at < self.first[-1]) & (self.term_at[np.clip(at, 0, self.first[-1])] == term)
                run, begin = run[stay], begin[stay]
            size = (runs[alive[run]] >= 0).sum(1)
            inside = (begin >= 0) & (self.document(begin) == self.document(begin + size - 1))
            found.append((alive[run[inside]], begin[inside]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([r for r, _ in found]), np.concatenate([b for _, b in found])

    def near(self, terms: np.ndarray, span: int) -> np.ndarray:
        """Documents where all terms stand within ``span`` words.

        The smallest such stretch ends at a position of some term, so from each
        position the last one of every term up to there is looked up.
        """
        lists = [self.postings[t] for t in terms]
        # Only documents with every term can match; the rarest term leaves few.
        inside = np.unique(self.document(lists[0]))
        for there in lists[1:]:
            inside = inside[np.searchsorted(there, self.first[inside]) < np.searchsorted(there, self.first[inside + 1])]
        if not len(inside):
            return inside
        lists = [gather_runs(there, low, np.searchsorted(there, self.first[inside + 1]) - low)
                 for there in lists for low in [np.searchsorted(there, self.first[inside])]]
        ends = np.concatenate(lists)
        begins = ends
        for there in lists:
            last = np.searchsorted(there, ends, "right") - 1
            begins = np.minimum(begins, np.where(last >= 0, there[last], -span))
        document = self.document(ends)
        return np.unique(document[(ends - begins < span) & (begins >= self.first[document])])


MATCHES = "spans array<struct<start:int,end:int>>, items array<string>, near array<string>"


def search_block(index: DataFrame, items: list[tuple[str, str]], size: int) -> DataFrame:
    """What one block of items has in each document."""
    vocabulary, runs, owners = phrases(items, size)
    asked = index.sparkSession.createDataFrame([(w,) for w in vocabulary.to_pylist()], "term string")
    totals = {r.term: r.n for r in index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
              .groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("n"))
              .join(F.broadcast(asked), "term", "left_semi").collect()} if len(runs) else {}
    frequency = np.array([totals.get(w, 0) for w in vocabulary.to_pylist()] + [0], np.int64)
    rare = {}
    for i in np.unique(owners).tolist():
        terms = np.unique(runs[owners == i])
        terms = terms[(terms >= 0) & (frequency[terms] > 0)]
        if len(terms) >= NEAR_TERMS:
            rare[i] = terms[np.argsort(frequency[terms], kind="stable")[:NEAR_TERMS]]
    names = np.array([i for i, _ in items] + [""], object)
    shared = index.sparkSession.sparkContext.broadcast((vocabulary, runs, owners, rare, names))

    def search(batches):
        vocabulary, runs, owners, rare, names = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                segment = Segment(vocabulary, {c: one.column(c)[0].as_py() for c in ("first", "terms", "positions")})
                n = len(segment.first) - 1
                run, begin = segment.find(runs)
                change = np.zeros(segment.first[-1] + 1, np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + (runs[run] >= 0).sum(1), -1)
                hit = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
                edges = np.diff(hit.astype(np.int8))
                cuts = segment.first[1:-1]
                joint = cuts[hit[cuts] & hit[cuts + 1]]  # a hit in the last word of one text and the first of the next
                starts = np.sort(np.concatenate([np.flatnonzero(edges == 1), joint]))
                ends = np.sort(np.concatenate([np.flatnonzero(edges == -1), joint]))
                owner = segment.document(starts)
                spans = pa.StructArray.from_arrays([pa.array(starts - segment.first[owner], pa.int32()),
                                                    pa.array(ends - segment.first[owner], pa.int32())], ["start", "end"])
                found = np.unique(np.stack([segment.document(begin), owners[run]], 1), axis=0)
                present = [i for i, terms in rare.items() if segment.counts[terms].all()]
                near = [(d, i) for i in present for d in segment.near(rare[i].tolist(), NEAR_SPAN).tolist()]
                near = np.array(sorted(set(near) - set(map(tuple, found.tolist()))), np.int64).reshape(-1, 2)
                lists = lambda documents, values: pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(documents, np.arange(n + 1)), pa.int32()), values)
                same = lambda name: pa.array(np.full(n, one.column(name)[0].as_py(), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [same("part"), same("segment"), pa.array(np.arange(n, dtype=np.int32)), one.column("doc_ids").flatten(),
                     pa.array(np.diff(segment.first)), lists(owner, spans),
                     lists(found[:, 0], pa.array(names[found[:, 1]].tolist(), pa.string())),
                     lists(near[:, 0], pa.array(names[near[:, 1]].tolist(), pa.string()))],
                    ["part", "segment", "nth", "doc_id", "n_words", "spans", "items", "near"])

    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    return index.select("part", "segment", "doc_ids", "first", "terms", "positions").mapInArrow(
        search, f"part int, segment int, nth int, doc_id {id_type}, n_words long, {MATCHES}")


def covered(spans):
    """Words in at least one span."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    step = lambda s, x: F.struct(F.greatest(s.end, x.end).alias("end"),
                                 (s.n + F.greatest(x.end - F.greatest(s.end, x.start), F.lit(0))).alias("n"))
    return F.aggregate(F.array_sort(spans), start, step, lambda s: s.n)


def find_benchmarks(docs: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every document: ``n_words``, ``n_hit`` (words in a benchmark passage), ``spans``, ``items`` and ``near``.

    ``benchmark`` has ``item_id`` and ``text``.  A passage is ``size`` consecutive
    words of an item, or all words of a shorter one.  ``items`` are the ids, as
    text, of items with a passage in the document, ``near`` those that only come
    close.  Null texts have no words; items without words match nothing; repeated
    documents each keep their row.
    """
    spark = docs.sparkSession
    items = benchmark.filter("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    path = work_dir(spark, "positional_index", fresh=True)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = items.select(F.explode(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")).alias("term")).filter("term != ''").distinct()
    write_index(docs, path, terms if blocks == 1 else None)
    index = spark.read.parquet(path)
    found = [search_block(index, [tuple(r) for r in items.filter(
        F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()], size) for b in range(blocks)]
    matches = reduce(DataFrame.unionAll, found)
    if blocks > 1:
        matches = matches.groupBy("part", "segment", "nth").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            *(F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near")))
    items = F.array_distinct("items")
    return matches.select("doc_id", "n_words", covered(F.col("spans")).alias("n_hit"), "spans", items.alias("items"),
                          F.array_except("near", items).alias("near"))
