"""Token counts, packing and the token store against the tokenizers library."""

from __future__ import annotations

import os
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplens.llm import bestfit_packing, grammar_store, prefix_bpe, token_counts
from shoplens.llm.encoding import encoder, tokenizer_json
from shoplens.llm.textarrays import text_bytes

FILES = {"word": "word_bpe_49k.json", "byte": "byte_bpe_50k.json"}
# Texts made up for the tests, with odd white space, special strings and repeats.
TEXTS = ["", None, "a  b", " lead", "trail ", "x \n y", "a\n\n b", "one two\nthree.", "<|endoftext|> x<|ENDOFTEXT|>", "é é ́x",
         "a b", "\x00 a\x1cb", "İstanbul ΣΑΣ. Don't I'LL", "same text", "same text", "word " * 3000, "z" * 5000]
SCHEMA = "doc_id long, text string, n_tokens string"


def path(kind: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], FILES[kind])


@cache
def library(kind: str) -> Tokenizer:
    return Tokenizer.from_file(path(kind))


def ids_of(kind: str, text: str | None) -> list[int]:
    return library(kind).encode(text or "", add_special_tokens=False).ids


def documents(spark, texts=TEXTS):
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + ([(None, "no id", None), (3, texts[3], "clash")] if texts else [])
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("kind", FILES)
@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab Zé.,'!1\n\t|<>  ſK中") | st.characters(exclude_categories=["Cs"]), max_size=30), max_size=4))
def test_ids_equal_the_librarys(kind, texts):
    ids, bounds = encoder(tokenizer_json(path(kind)), kind).encode(*text_bytes(pa.array(texts, pa.string())))
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == ids_of(kind, text)


def test_token_counts(spark):
    rows, docs = documents(spark)
    got = token_counts.count_tokens(docs, path("word")).collect()
    want = [(i, len((t or "").encode()), n := len(ids_of("word", t)), n > 2048) for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(docs.limit(0), path("word")).count() == 0


def test_broadcast_pieces_are_the_most_frequent(spark):
    # Made-up words: each occurs as often as it has letters, and one is too long for the table.
    texts = [" ".join(["a" * n] * n) for n in range(1, 60)] + ["b" * 200] * 3 + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts * 2], "text string").repartition(3)
    found = token_counts.frequent_pieces(docs, path("word")).to_pylist()
    assert found == ["a" * n for n in range(59, 0, -1)]
    counts = pa.table({"piece": ["x", "y", "x", "z"], "n": [1, 2, 3, 2]})
    assert token_counts.most_frequent(counts, 2).to_pydict() == {"piece": ["x", "y"], "n": [4, 2]}


def test_packing_keeps_every_token_in_few_sequences(spark):
    rows, docs = documents(spark)
    got = bestfit_packing.pack(docs, path("word"), capacity=64).collect()
    want = sorted(ids_of("word", t) + [1] for _, t, _ in rows)
    pieces = {}
    for r in sorted(got, key=lambda r: r.piece):
        pieces.setdefault((r.doc_id, r.start - r.piece * 64), []).append(r)
    joined = sorted(np.frombuffer(b"".join(bytes(r.ids) for r in got), "<u4").tolist())
    assert joined == sorted(i for ids in want for i in ids)
    by_sequence = {}
    for r in got:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 64
    assert len(by_sequence) <= -(-len(joined) // 64) + 1
    assert bestfit_packing.pack(docs.limit(0), path("word")).count() == 0


def test_plan_covers_every_rank_once():
    draw = random.Random(1)
    for _ in range(50):
        counts = {draw.randint(1, 40): draw.randint(1, 200) for _ in range(draw.randint(1, 12))}
        plan, taken = bestfit_packing.plan_sequences(counts, 40), {}
        for i, (length, rank, sequence, offset, together) in enumerate(plan.tolist()):
            last = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else counts[length]
            for r in range(last - rank):
                place = offset + r % together * length
                taken.setdefault(sequence + r // together, []).append((place, place + length))
        assert sum(map(len, taken.values())) == sum(counts.values())
        for places in taken.values():
            places.sort()
            assert all(a[1] <= b[0] for a, b in zip(places, places[1:])) and places[-1][1] <= 40


def test_store_round_trip_and_random_access(spark, tmp_path):
    rows, docs = documents(spark)
    where = str(tmp_path / "store")
    grammar_store.write_store(docs, where, path("byte"))
    got = sorted(grammar_store.read_store(spark, where).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in got) == sorted(ids_of("byte", t) + [2] for _, t, _ in rows)
    ends = np.cumsum([r.n_tokens for r in got])
    assert [r.start for r in got] == [0, *ends[:-1].tolist()]
    by_start = {r.start: r for r in got}
    begin = 0
    for row in spark.read.parquet(where).orderBy("part", "shard").collect():
        shard = grammar_store.Shard(row.first_new, row.wide, row.doc_tokens, row.pairs, row.expansion, row.symbols)
        for k in range(len(row.doc_tokens)):
            assert shard.document(k).astype("<u4").tobytes() == bytes(by_start[begin].ids)
            begin += row.doc_tokens[k]


@pytest.mark.parametrize("ids", [[], [5], [7] * 1000, [1, 2, 3] * 300, list(range(100)) * 40])
def test_grammar_expands_to_the_same_ids(ids):
    symbols, pairs, stored = grammar_store.compress(np.array(ids, np.uint32), 200)
    flat, starts, lengths = grammar_store.expansions(pairs, 200)
    assert lengths[200:].tolist() == stored.tolist()
    back = [x for s in symbols.astype(int) for x in flat[starts[s]:starts[s] + lengths[s]]]
    assert back == ids
    assert len(ids) < 500 or len(symbols) < len(ids) / 2


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab Zé.,'!1\n\t|<>  ſK中") | st.characters(exclude_categories=["Cs"]), max_size=30), max_size=4))
def test_ids_by_prefixes_equal_the_librarys(texts):
    ids, bounds = prefix_bpe.prefix_encoder(tokenizer_json(path("byte"))).encode(*text_bytes(pa.array(texts, pa.string())))
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == ids_of("byte", text)


def test_ids_by_prefixes_decode_to_the_text(spark):
    rows, docs = documents(spark)
    encoded = prefix_bpe.encode(docs, path("byte"))
    got = prefix_bpe.decode(encoded, path("byte")).collect()
    assert sorted((str(r.doc_id), r.n_tokens, bytes(r.ids), r.text) for r in got) == sorted(
        (str(i), len(ids := ids_of("byte", t)), np.array(ids, "<u4").tobytes(), t or "") for i, t, _ in rows)
    assert prefix_bpe.decode(prefix_bpe.encode(docs.limit(0), path("byte")), path("byte")).count() == 0


def test_decoding_ids_that_are_no_text(spark):
    cut = ids_of("byte", "中")[:1]
    rows = [(1, np.array(cut + [50256, 11], "<u4").tobytes()), (2, None), (3, np.array([4_000_000], "<u4").tobytes())]
    got = prefix_bpe.decode(spark.createDataFrame(rows, "id int, ids binary"), path("byte")).collect()
    assert {r.id: r.text for r in got} == {1: library("byte").decode(cut + [50256, 11], skip_special_tokens=False), 2: "", 3: ""}
