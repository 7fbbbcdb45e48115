"""Exact token ids at array speed.

A tokenizer that never joins text across a word boundary gives a text the ids
of its pieces in a row.  Most pieces repeat, so each Python worker keeps the
ids of pieces it has met and asks the tokenizer only for new ones.  Pieces are
cut only where the tokenizer always cuts: between letters and punctuation, and

* ``word``: at ASCII white space, which this kind of tokenizer drops;
* ``byte``: before a space that a visible character follows, and around a line
  end between visible characters.

Other white space stays inside a piece, and the tokenizer decides.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain

import numpy as np

from shoplens.llm.textarrays import NOT_SPACE, Words, cut, gather_runs, sums_by_document

# Pieces that a worker remembers; beyond that the rarer half goes.  Long pieces are not kept.
REMEMBERED = 200_000
LONGEST_KEPT = 64

# Letters that normalising leaves as they are, and punctuation that starts no contraction.
LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ſ]+"
MARKS = r"[!-&(-/:-@\[-`{-~]+"
LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
MARK = np.array([bool(re.match(MARKS, chr(b))) for b in range(256)])
# Bytes that begin a character which is surely no white space.
VISIBLE = np.array([32 < b < 127 or 0xC3 <= b <= 0xDF for b in range(256)])
PLAIN = {
    "word": re.compile(f"(?:{LETTERS})?(?:{MARKS})?"),
    "byte": re.compile(f" ?{LETTERS}(?:{MARKS})?(?:\n{LETTERS}(?:{MARKS})?)*"),
}
PART = {"word": re.compile(f"{LETTERS}|{MARKS}"), "byte": re.compile(f" ?{LETTERS}|{MARKS}|\n")}

# Merges are stated over one printable letter for each byte: printable Latin-1
# stands for itself, the other bytes for the letters from U+0100 on, in order.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: chr(b) for b in PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
IN_BYTES = {chr(c): "".join(BYTE_LETTERS[b] for b in chr(c).encode()) for c in range(0x180)}.__getitem__

# How a byte-level tokenizer splits text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_READY: dict[tuple[str, str], PieceEncoder] = {}


def tokenizer_json(path: str) -> str:
    """The tokenizer's definition, read on the driver and sent to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoder(definition: str, kind: str) -> PieceEncoder:
    """This worker's encoder, kept between tasks."""
    key = (definition, kind)
    if key not in _READY:
        _READY.clear()
        _READY[key] = PieceEncoder(definition, kind)
    return _READY[key]


def by_rank(definition: str) -> Callable[[str], list[int]] | None:
    """A quicker encoder of ordinary text, for vocabularies whose ids follow the order of their merges."""
    import tiktoken
    model = json.loads(definition)["model"]
    made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if made != list(range(256, 256 + len(made))):
        return None
    letter_bytes = {letter: b for b, letter in BYTE_LETTERS.items()}
    ranks = {bytes(map(letter_bytes.get, token)): i for token, i in model["vocab"].items() if i < 256 + len(made)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class PieceEncoder:
    def __init__(self, definition: str, kind: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = kind
        self.model = self.tokenizer.model
        self.plain, self.part = PLAIN[kind], PART[kind]
        self.definition = definition
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts, self.lengths, self.seen = (np.zeros(1 << 16, np.int64) for _ in range(3))
        self.used = self.filled = 0

    @cached_property
    def quick(self) -> Callable[[str], list[int]] | None:
        return by_rank(self.definition) if self.kind == "byte" else None

    def _forget(self):
        """Keep the half of the pieces that the most slices had, and no ids of others."""
        pieces, places = list(self.known), np.fromiter(self.known.values(), np.int64, len(self.known))
        stay = np.sort(np.argsort(-self.seen[places], kind="stable")[:REMEMBERED // 2])
        places = places[stay]
        self.known = {pieces[i]: at for at, i in enumerate(stay.tolist())}
        self.ids = gather_runs(self.ids, self.starts[places], self.lengths[places])
        self.lengths, self.seen = self.lengths[places], self.seen[places]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.used, self.filled = len(self.ids), len(places)

    def _ask(self, piece: str) -> list[int]:
        """The tokenizer's ids of one piece.

        In pieces of Latin letters and ASCII punctuation its normalising changes
        only case and its splits are plain, so just the merges are asked for,
        which is several times faster.
        """
        if self.plain.fullmatch(piece):
            if self.quick:
                return self.quick(piece)
            merge = self.model.tokenize
            if self.kind == "word":
                piece = piece.lower()
                if piece.isascii() and piece.isalpha():
                    return [t.id for t in merge(piece)]
            return [t.id for part in self.part.findall(piece) for t in merge("".join(map(IN_BYTES, part)))]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def place(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of each piece are kept, after asking for the unknown ones."""
        if self.filled > REMEMBERED:
            self._forget()
        known = self.known
        places = np.fromiter((known.get(p, -1) for p in pieces), np.int64, len(pieces))
        new = np.flatnonzero(places < 0)
        asked = [pieces[i] for i in new]
        places[new] = self._store([self._ask(p) for p in asked])
        known.update((p, at) for p, at in zip(asked, places[new].tolist()) if len(p) <= LONGEST_KEPT)
        self.seen[places] += 1
        return places

    def count(self, pieces: list[str]) -> np.ndarray:
        """How many ids each piece has."""
        places = self.place(pieces)
        return self.lengths[places]

    def _store(self, found: list[list[int]]) -> np.ndarray:
        """Keep lists of ids; returns their places."""
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        total, filled = int(lengths.sum()), self.filled + len(found)
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + total, np.uint32)])
        if filled > len(self.starts):
            more = np.zeros(filled, np.int64)
            self.starts, self.lengths, self.seen = (
                np.concatenate([x, more]) for x in (self.starts, self.lengths, self.seen))
        self.ids[self.used:self.used + total] = np.fromiter(chain.from_iterable(found), np.uint32, total)
        self.starts[self.filled:filled] = self.used + np.cumsum(lengths) - lengths
        self.lengths[self.filled:filled] = lengths
        self.seen[self.filled:filled] = 0
        places = np.arange(self.filled, filled)
        self.used, self.filled = self.used + total, filled
        return places

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offset at which each text begins and ends."""
        pieces = self.pieces(data, bounds)
        places, first = self.place(pieces.vocabulary.to_pylist())[pieces.codes], pieces.first
        lengths = self.lengths[places]
        bounds = np.concatenate([[0], np.cumsum(sums_by_document(lengths, first))])
        return gather_runs(self.ids, self.starts[places], lengths), bounds

    def pieces(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        """Cut texts where the tokenizer cuts whatever stands around, and drop what it drops."""
        before, letter, mark = np.zeros(len(data), np.uint8), LETTER[data], MARK[data]
        before[1:] = data[:-1]
        # é and its like end a word too: two bytes, of which the first is 0xC3.
        ends = letter.copy()
        ends[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        begins = np.zeros(len(data), bool)
        begins[1:] = ends[:-1] & mark[1:] | mark[:-1] & letter[1:]
        if self.kind == "word":
            plain = data.tobytes().find(b"<|") < 0  # else it may hold a special token, in which case matters
            inside = NOT_SPACE[data]
            begins = begins & plain | inside & ~NOT_SPACE[before]
            return cut(data, bounds, inside, begins, lower=plain)
        if data.tobytes().find(b"<|") >= 0:
            begins[:] = False
        visible = VISIBLE[data]
        begins[:-1] |= (data[:-1] == 32) & visible[1:]
        line = np.flatnonzero((data[1:-1] == 10) & (visible[:-2] & (data[:-2] < 128)) & visible[2:]) + 1
        begins[line] = begins[line + 1] = True
        return cut(data, bounds, np.ones(len(data), bool), begins)
