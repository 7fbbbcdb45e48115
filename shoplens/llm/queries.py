"""Each operator applied to the tables of a folder.

Every function takes the Spark session and a folder with one Parquet dataset
per table.  Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (bestfit_packing, grammar_store, positional_index, prefix_bpe, rule_forest,
                          secret_scan, token_counts, virtual_slots, weighted_minhash)
from shoplens.session import work_dir
from shoplens.sources.tables import table_path

SHARDS = 24


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.count_tokens(table(spark, base_dir, "documents"), tokenizer("word_bpe_49k.json"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the base kinds, and the spans of all kinds."""
    found = secret_scan.find_secrets(table(spark, base_dir, "documents"))
    base = [r.kind for r in secret_scan.BASE_RULES]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base),
                        F.sha2(secret_scan.span_text(F.col("secrets"), base).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("secrets")).alias("spans"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard of 24, balanced by bytes over virtual slots, and its place there."""
    placed = virtual_slots.shard(table(spark, base_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents laid into sequences of 4096 tokens: each piece's sequence and place."""
    packed = bestfit_packing.pack(table(spark, base_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of all documents as grammars, read them back, and return each document's place and checksum."""
    path = work_dir(spark, "token_store", fresh=True)
    grammar_store.write_store(table(spark, base_dir, "documents"), path, tokenizer("byte_bpe_50k.json"))
    return grammar_store.read_store(spark, path, ids=False)


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule statistics of every document, the fixed limits on them, and the forest's verdict."""
    judged = rule_forest.judge(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~F.col("odd")).alias("kept"), "anomaly")


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the documents labelled as good and harmless."""
    return table(spark, base_dir, "labels").filter("quality = 1 and toxic = 0").select("doc_id")


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item, and a digest of those items."""
    found = positional_index.find_benchmarks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near").cast("long").alias("n_near"))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of equal and similar texts that each document belongs to, and which one stays."""
    rows = weighted_minhash.numbered(table(spark, base_dir, "documents").select("doc_id", "text"))
    return weighted_minhash.near_duplicates(rows).drop("row")


def round_trip_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ids of every document by its prefixes' last tokens, and the text they decode to, as digests."""
    path = tokenizer("byte_bpe_50k.json")
    decoded = prefix_bpe.decode(prefix_bpe.encode(table(spark, base_dir, "documents"), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
