"""Vectorised text splitting over Arrow batches.

Operators that look at every word of every document work on slices of a few
megabytes: the UTF-8 bytes of a slice become one numpy array, word boundaries
are found for all its documents at once, and equal words share one code.  No
Python object is made per word, and memory follows the slice, not the task.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Small enough that the arrays made from a slice fit the processor's caches.
SLICE_BYTES = 1 << 20


# Worker processes live on after a task; the C library keeps what they free unless told otherwise.
TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory():
    """Give memory that is no longer used back to the machine."""
    pa.default_memory_pool().release_unused()
    if TRIM:
        TRIM(0)


def slices(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(lengths_in_bytes(batch.column(column)))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last
        pa.default_memory_pool().release_unused()
    release_memory()


def lengths_in_bytes(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; null counts as empty."""
    import pyarrow.compute as pc
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the offset at which each text begins and ends."""
    import pyarrow.compute as pc
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """The words of a slice: ``codes`` index ``vocabulary``; document i has codes[first[i]:first[i + 1]]."""
    vocabulary: pa.Array
    codes: np.ndarray
    first: np.ndarray

    @property
    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray,
                lower: bool = False) -> Words:
    """Maximal runs of word bytes in each text.

    ``is_word`` says for each of the 256 byte values whether it belongs to words;
    all bytes from 0x80 must agree, so that no character is split.  ``lower``
    folds A-Z.
    """
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    return cut(data, bounds, inside, begins, lower)


def cut(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray, begins: np.ndarray,
        lower: bool = False) -> Words:
    """The pieces that begin where ``begins`` holds, or where a text does, without the bytes outside."""
    if not len(data):
        return Words(pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64))
    heads = bounds[:-1][np.diff(bounds) > 0]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    kept = data[inside]
    if lower:
        kept = LOWER[kept]
    places = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])
    offsets = np.append(places[starts], len(kept)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept))
    coded = pieces.dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64),
                 np.searchsorted(starts, bounds).astype(np.int64))


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes of words that end at ASCII white space (tab to carriage return, and space).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

# Bytes of words made of letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def dense_codes(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Number equal integers alike, from 0; and how many different ones there are."""
    coded = pa.array(values).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), len(coded.dictionary)


def sums_by_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each document, given where each document's values begin."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def gather_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate flat[starts[i]:starts[i] + lengths[i]] for all i."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]
