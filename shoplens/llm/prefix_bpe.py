"""Byte-level BPE by the last token of every prefix.

The ids of a text end in one certain token, and so do the ids of each of its
prefixes.  Going through a word from left to right, an automaton over the
vocabulary names the tokens that end at each place.  A token is the last one of
that prefix if it may follow the last token of the prefix before it, which two
tokens alone decide: merging the bytes of both together must leave both whole.
Exactly one token passes.  Following the stored tokens back from the end of the
word gives its ids, in time that grows with its length, however long it is.

Decoding puts the bytes of the ids in a row; bytes that are no UTF-8 become
U+FFFD, as the tokenizer does it.
"""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.encoding import BYTE_LETTERS, PieceEncoder, tokenizer_json
from shoplens.llm.textarrays import gather_runs, slices, text_bytes

# Answers about pairs of tokens that a worker remembers.
REMEMBERED_PAIRS = 1 << 19

LETTER_BYTES = {letter: chr(b) for b, letter in BYTE_LETTERS.items()}
_READY: dict[str, PrefixEncoder] = {}


def byte_string(token: str) -> str:
    """The bytes of a token as Latin-1 text."""
    return "".join(LETTER_BYTES[c] for c in token)


class PrefixEncoder(PieceEncoder):
    """Asks the tokenizer only where words end; the ids come from the prefixes."""

    def __init__(self, definition: str):
        import ahocorasick
        super().__init__(definition, "byte")
        parts = json.loads(definition)
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        vocabulary = parts["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
        self.rank = {(vocabulary[a], vocabulary[b]): at for at, (a, b) in enumerate(merges)}
        self.halves = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in reversed(merges)}
        self.special = special
        self.at_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.follows: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if token not in special and (i not in self.halves or self.may_follow(*self.halves[i], self.rank[self.halves[i]])):
                text = byte_string(token)
                self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that lie at one end of a token while it is merged, each with the merge that ends it."""
        found = self.edges.get((token, side))
        if found is None:
            found, until = [], math.inf
            inner = token
            while True:
                found.append((inner, until))
                if inner not in self.halves:
                    break
                until = self.rank[self.halves[inner]]
                inner = self.halves[inner][side]
            self.edges[token, side] = found
        return found

    def may_follow(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether no merge earlier than ``before`` joins the end of ``left`` to the start of ``right``.

        Such a merge happens if it comes before the ones that take its two
        tokens away.  Of equal merges, the one further left comes first.
        """
        for a, a_until in self.edge(left, 1):
            for b, b_until in self.edge(right, 0):
                at = self.rank.get((a, b))
                if at is not None and at < a_until and at <= b_until and at < before:
                    return False
        return True

    def word(self, text: str) -> list[int]:
        """The ids of one word, given as one character for each byte."""
        last, follows = [(0, 0)] * (len(text) + 1), self.follows
        filled = 0
        for end, found in self.automaton.iter(text):
            if end < filled:
                continue  # this prefix has its token
            token, size = found
            start = end + 1 - size
            if start:
                pair = last[start][0], token
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self.may_follow(*pair)
                if not fits:
                    continue
            last[end + 1] = found
            filled = end + 1
        if len(follows) > REMEMBERED_PAIRS:
            follows.clear()
        ids, at = [], len(text)
        while at:
            token, size = last[at]
            ids.append(token)
            at -= size
        return ids[::-1]

    def _ask(self, piece: str) -> list[int]:
        if self.plain.fullmatch(piece):
            return [i for part in self.part.findall(piece) for i in self.word(part.encode().decode("latin-1"))]
        ids = []
        for part in self.at_special.split(piece) if self.at_special else [piece]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                    ids += self.word(byte_string(word))
        return ids


def prefix_encoder(definition: str) -> PrefixEncoder:
    """This worker's encoder, kept between tasks."""
    if definition not in _READY:
        _READY.clear()
        _READY[definition] = PrefixEncoder(definition)
    return _READY[definition]


def token_bytes(definition: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and where those of each id start and how many they are."""
    parts = json.loads(definition)
    texts = {i: byte_string(t).encode("latin-1") for t, i in parts["model"]["vocab"].items()}
    texts |= {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
    in_order = [texts.get(i, b"") for i in range(max(texts) + 1)]
    sizes = np.array([len(t) for t in in_order], np.int64)
    return np.frombuffer(b"".join(in_order), np.uint8), np.cumsum(sizes) - sizes, sizes


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every document: little-endian unsigned 32-bit numbers.

    A null text counts as empty, an empty text has no ids, repeated rows stay
    repeated, an empty table gives an empty one, and columns other than
    ``doc_id`` and ``text`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def ids_of(batches):
        ready = prefix_encoder(shared.value)
        for batch in slices(batches, "text"):
            ids, bounds = ready.encode(*text_bytes(batch.column("text")))
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), batch.num_rows,
                [None, pa.py_buffer(4 * bounds.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), packed.cast(pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(ids_of, f"doc_id {id_type}, n_tokens long, ids binary")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows of ``encoded`` with the ``text`` that their ``ids`` stand for; null ids give an empty text.

    Ids that the tokenizer doesn't know stand for nothing.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(token_bytes(tokenizer_json(tokenizer_path)))

    def texts_of(batches):
        data, starts, sizes = shared.value
        for batch in slices(batches, "ids"):
            packed = [x or b"" for x in batch.column("ids").to_pylist()]
            ids = np.frombuffer(b"".join(packed), "<u4").astype(np.int64)
            known = ids < len(sizes)
            ids = np.where(known, ids, 0)
            lengths = np.where(known, sizes[ids], 0)
            flat = gather_runs(data, starts[ids], lengths).tobytes()
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0] + [len(x) // 4 for x in packed])].tolist()
            texts = [flat[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(texts_of, f"{fields}, text string")
