"""Token ids on disk as small grammars.

Documents in ascending id order are encoded and cut into shards of a few
megabytes of text.  In each shard, frequent pairs of ids are replaced by new
symbols, again and again; the shard stores the remaining symbols, the pair
behind each new symbol and how many ids it stands for.  Those lengths let a
reader find and expand one document without expanding the shard.

A store is a Parquet folder with one row per shard: its place (``part``,
``shard``), its documents (``doc_ids``, ``doc_tokens``) and three runs of
little-endian unsigned numbers: ``pairs`` (32-bit, two per new symbol),
``expansion`` (32-bit, ids behind each new symbol) and ``symbols`` (16-bit if
``wide`` is false, else 32-bit).
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.encoding import encoder, tokenizer_json
from shoplens.llm.textarrays import gather_runs, slices, text_bytes

END_ID = 2
# Passes over a shard, and how often a pair must occur to be worth a rule.  Both only trade size for time.
PASSES = 6
# Text in one shard, in bytes.
SHARD_BYTES = 4 << 20
LEAST_PAIRS = 24
NARROW = 1 << 16


def compress(ids: np.ndarray, first_new: int, passes: int = PASSES,
             least: int = LEAST_PAIRS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, the pair behind each new symbol, numbered from ``first_new``, and how many ids each of these stands for."""
    symbols, pairs, new = ids.astype(np.uint64), [], first_new
    lengths = np.ones(first_new, np.int64)
    for _ in range(passes):
        if len(symbols) < 2:
            break
        keys = symbols[:-1] << np.uint64(32) | symbols[1:]
        # Rough counts by hash first, so that only pairs that may be frequent are counted exactly.
        hashed = (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int32)
        at = np.flatnonzero((np.bincount(hashed, minlength=1 << 20) >= least)[hashed])
        coded = pa.array(keys[at]).dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        counts = np.bincount(codes, minlength=len(coded.dictionary))
        chosen = np.flatnonzero(counts >= least)
        if first_new < NARROW:  # as many as keep symbols at 16 bits, the most frequent first
            chosen = chosen[np.argsort(-counts[chosen], kind="stable")[:NARROW - new]]
        if not len(chosen):
            break
        symbol = np.zeros(len(counts), np.uint64)
        symbol[chosen] = new + np.arange(len(chosen), dtype=np.uint64)
        hit = symbol[codes] > 0
        at, put = at[hit], symbol[codes[hit]]
        # Where chosen pairs overlap, every other one of the run counts.
        place = np.arange(len(at))
        starts = np.where(np.diff(at, prepend=-2) == 1, 0, place)
        free = (place - np.maximum.accumulate(starts)) % 2 == 0
        symbols[at[free]] = put[free]
        gone = np.ones(len(symbols), bool)
        gone[at[free] + 1] = False
        symbols = symbols[gone]
        keys = coded.dictionary.to_numpy(zero_copy_only=False)[chosen]
        pairs.append(np.stack([keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)], 1).astype("<u4"))
        lengths = np.concatenate([lengths, lengths[pairs[-1]].sum(1)])
        new += len(chosen)
    return symbols, np.concatenate([np.zeros((0, 2), "<u4"), *pairs]), lengths[first_new:]


def expansions(pairs: np.ndarray, first_new: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each symbol stands for: the ids of all in a row, and each one's start and length."""
    flat = np.arange(first_new, dtype=np.uint32)
    starts, lengths = np.arange(first_new), np.ones(first_new, np.int64)
    highest, done = pairs.max(1, initial=0), 0
    while done < len(pairs):
        # As many as rest on what is known; symbols of one pass never rest on each other.
        ready = len(pairs) if (highest[done:] < len(lengths)).all() else done + int(np.argmax(highest[done:] >= len(lengths)))
        both = pairs[done:ready].ravel()
        more = lengths[both].reshape(-1, 2).sum(1)
        starts = np.concatenate([starts, len(flat) + np.cumsum(more) - more])
        flat = np.concatenate([flat, gather_runs(flat, starts[both], lengths[both])])
        lengths = np.concatenate([lengths, more])
        done = ready
    return flat, starts, lengths


def write_store(docs: DataFrame, path: str, tokenizer_path: str, kind: str = "byte", end_id: int = END_ID) -> None:
    """Encode every document, each with an end id, and write the store.

    A null or empty text becomes its end id alone.  Documents without an id come
    first; rows with the same id are ordered by text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def encode(batches):
        ready, part = encoder(shared.value, kind), TaskContext.get().partitionId()
        first_new = ready.tokenizer.get_vocab_size()
        for shard, batch in enumerate(slices(batches, "text", SHARD_BYTES)):
            ids, bounds = ready.encode(*text_bytes(batch.column("text")))
            symbols, pairs, lengths = compress(np.insert(ids, bounds[1:], end_id), first_new)
            wide = first_new + len(pairs) > NARROW
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([first_new], pa.int32()),
                 pa.array([wide]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(batch.column("doc_id").type)),
                 pa.array([np.diff(bounds) + 1], pa.list_(pa.int64())), pa.array([pairs.tobytes()], pa.binary()),
                 pa.array([lengths.astype("<u4").tobytes()], pa.binary()),
                 pa.array([symbols.astype("<u4" if wide else "<u2").tobytes()], pa.binary())],
                ["part", "shard", "first_new", "wide", "doc_ids", "doc_tokens", "pairs", "expansion", "symbols"])

    order = ["doc_id", F.xxhash64("text")]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, f"part int, shard int, first_new int, wide boolean, doc_ids array<{id_type}>, "
                         "doc_tokens array<long>, pairs binary, expansion binary, symbols binary")
     .write.parquet(path))


class Shard:
    """One stored shard, open for reading."""

    def __init__(self, first_new: int, wide: bool, doc_tokens, pairs: bytes, expansion: bytes, symbols: bytes):
        self.first_new = first_new
        self.symbols = np.frombuffer(symbols, "<u4" if wide else "<u2").astype(np.int64)
        self.pairs = np.frombuffer(pairs, "<u4").reshape(-1, 2)
        self.starts = np.concatenate([[0], np.cumsum(np.asarray(doc_tokens, np.int64))])
        self.expansion = np.frombuffer(expansion, "<u4").astype(np.int64)

    def document(self, k: int) -> np.ndarray:
        """The ids of the k-th document, without expanding the others."""
        lengths = np.concatenate([np.ones(self.first_new, np.int64), self.expansion])[self.symbols]
        ends = np.cumsum(lengths)
        first, last = np.searchsorted(ends, [self.starts[k], self.starts[k + 1] - 1], "right")
        found, stack = [], self.symbols[first:last + 1][::-1].tolist()
        while stack:
            symbol = stack.pop()
            if symbol < self.first_new:
                found.append(symbol)
            else:
                stack.extend(self.pairs[symbol - self.first_new][::-1].tolist())
        skip = self.starts[k] - (ends[first] - lengths[first])
        return np.array(found[skip:skip + self.starts[k + 1] - self.starts[k]], np.uint32)

    def documents(self) -> np.ndarray:
        """The ids of all documents in a row."""
        flat, starts, lengths = expansions(self.pairs, self.first_new)
        return gather_runs(flat, starts[self.symbols], lengths[self.symbols])


def read_store(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32`` and ``ids``."""
    stored = spark.read.parquet(path)

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(*(row[c] for c in ("first_new", "wide", "doc_tokens", "pairs", "expansion", "symbols")))
                data = memoryview(shard.documents().astype("<u4")).cast("B")
                runs = [data[4 * a:4 * b] for a, b in zip(shard.starts[:-1].tolist(), shard.starts[1:].tolist())]
                n = len(runs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["shard"]] * n, pa.int32()),
                     pa.array(row["doc_ids"], id_arrow), pa.array(shard.starts[:-1]), pa.array(np.diff(shard.starts)),
                     pa.array([zlib.crc32(r) for r in runs], pa.int64()),
                     *([pa.array([bytes(r) for r in runs], pa.binary())] if ids else [])],
                    ["part", "shard", "doc_id", "within", "n_tokens", "ids_crc32", *(["ids"] if ids else [])])

    from pyspark.sql.pandas.types import to_arrow_type
    id_type = stored.schema["doc_ids"].dataType.elementType
    id_arrow = to_arrow_type(id_type)
    sizes = stored.select("part", "shard", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("many"))
    parts = sizes.groupBy("part").agg(F.sum("many").alias("part_many"))
    # One row for each part meets in the window without a key; shards are summed within their part.
    parts = parts.select("part", (F.sum("part_many").over(Window.orderBy("part")) - F.col("part_many")).alias("part_start"))
    begins = (sizes.withColumn("begin", F.sum("many").over(Window.partitionBy("part").orderBy("shard")) - F.col("many"))
              .join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("begin")).alias("begin")))
    return (stored.mapInArrow(decode, f"part int, shard int, doc_id {id_type.simpleString()}, within long, "
                                      "n_tokens long, ids_crc32 long" + ", ids binary" * ids)
            .join(begins, ["part", "shard"])
            .select("doc_id", (F.col("begin") + F.col("within")).alias("start"), "n_tokens", "ids_crc32",
                    *(["ids"] if ids else [])))
