"""Token counts of whole texts without a shuffle.

Counting needs no ids, only how many each piece of text has.  Two tables
answer that inside the task that reads the text: a broadcast one with the
corpus's most frequent pieces, and the worker's cache, which asks the tokenizer
once for every other piece.  The first table comes from a pass over all
documents in which each task names only its own most frequent pieces, so the
pieces themselves are never shuffled.  Its size is fixed, whatever the corpus
holds; a piece that it lacks costs time, not correctness.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.encoding import encoder, tokenizer_json
from shoplens.llm.textarrays import lengths_in_bytes, slices, sums_by_document, text_bytes

CONTEXT_TOKENS = 2048
# Pieces in the broadcast table, and the bytes of the longest.
FREQUENT, LONGEST = 1 << 15, 64


def most_frequent(counts: pa.Table, many: int = FREQUENT) -> pa.Table:
    """Sum ``n`` for each ``piece`` and keep the ``many`` largest."""
    summed = counts.group_by("piece").aggregate([("n", "sum")]).rename_columns(["piece", "n"])
    return summed.take(pc.select_k_unstable(summed, min(many, len(summed)), [("n", "descending"), ("piece", "ascending")]))


def frequent_pieces(docs: DataFrame, tokenizer_path: str, kind: str = "word") -> pa.Array:
    """The pieces that occur most often in all texts; very long ones are left to the workers' caches."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def count(batches):
        ready, found = encoder(shared.value, kind), []
        for batch in slices(batches, "text"):
            pieces = ready.pieces(*text_bytes(batch.column("text")))
            times = np.bincount(pieces.codes, minlength=len(pieces.vocabulary))
            short = pc.less_equal(pc.binary_length(pieces.vocabulary), LONGEST)
            found.append(pa.table({"piece": pieces.vocabulary, "n": times}).filter(short))
            if sum(map(len, found)) > 8 * FREQUENT:  # rare pieces go, so that a task's memory does not follow its words
                found = [most_frequent(pa.concat_tables(found), 4 * FREQUENT)]
        if found:
            yield from most_frequent(pa.concat_tables(found)).cast(pa.schema({"piece": pa.string(), "n": pa.int64()})).to_batches()

    counted = docs.select("text").mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "piece").limit(FREQUENT).select("piece").toArrow()
    return top["piece"].combine_chunks().cast(pa.large_string())


def count_tokens(docs: DataFrame, tokenizer_path: str, kind: str = "word",
                 limit: int = CONTEXT_TOKENS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document.

    A null text counts as empty, an empty text has no tokens, repeated rows stay
    repeated, and columns other than ``doc_id`` and ``text`` are not read.
    """
    definition = tokenizer_json(tokenizer_path)
    frequent = frequent_pieces(docs, tokenizer_path, kind)
    lengths = encoder(definition, kind).count(frequent.to_pylist()).astype(np.uint16)
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent, lengths))

    def count(batches):
        definition, frequent, known = shared.value
        ready = encoder(definition, kind)
        for batch in slices(batches, "text"):
            pieces = ready.pieces(*text_bytes(batch.column("text")))
            found = pc.fill_null(pc.index_in(pieces.vocabulary, frequent), -1).to_numpy(zero_copy_only=False)
            lengths = np.where(found >= 0, known[found] if len(known) else 0, 0).astype(np.int64)
            missed = np.flatnonzero(found < 0)
            lengths[missed] = ready.count(pieces.vocabulary.take(pa.array(missed)).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths_in_bytes(batch.column("text"))),
                 pa.array(sums_by_document(lengths[pieces.codes], pieces.first))],
                ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text")
            .mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
