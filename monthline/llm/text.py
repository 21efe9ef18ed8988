"""Whole-column text work in NumPy: words, their hashes and block vocabularies.

Spark hands each task Arrow batches of documents. The functions here cut a batch
into blocks of about half a megabyte of text and look at all bytes of a block at once,
so no Python object is made for a word that was seen before in the block.

Words are runs of bytes outside space, tab, newline, vertical tab, form feed and
carriage return; A-Z count as a-z where a function says it folds case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20090101).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash multiplier and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_MULTIPLIER, _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that nearby inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums of values[i] * multiplier**i before each position, from which any run is hashed."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_tables(len(values))[0][: len(values)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of values; equal runs give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


@dataclass
class TextBlock:
    """Some consecutive texts as one run of UTF-8 bytes.

    first: row of the first text in its batch; offsets: where each text begins in
    data, with the end of the last one appended.
    """

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end byte of every word; a word never crosses two texts."""
        n = len(self.data)
        gap = np.ones(n + 2, bool)
        gap[1:-1] = _SPACE[self.data]
        text_start = np.zeros(n + 1, bool)
        text_start[self.offsets] = True
        inside = ~gap[1:-1]
        starts = np.flatnonzero(inside & (gap[:-2] | text_start[:-1]))
        ends = np.flatnonzero(inside & (gap[2:] | text_start[1:])) + 1
        return starts, ends

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """For each text the index of its first word, with the number of words appended."""
        return np.searchsorted(self.word_spans[0], self.offsets)

    @cached_property
    def folded_sums(self) -> np.ndarray:
        return running_sums(_FOLDED_VALUES[self.data])

    @cached_property
    def exact_sums(self) -> np.ndarray:
        return running_sums(_BYTE_VALUES[self.data])

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
        """64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere."""
        return run_hashes(self.folded_sums if fold_case else self.exact_sums, starts, ends)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """Hash of each word, A-Z folded to a-z."""
        return self.span_hashes(*self.word_spans)

    def spans_as_bytes(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def utf8_blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES, most_texts: int = 4096,
                lower: bool = False) -> Iterator[TextBlock]:
    """Cut a string or binary column into blocks of about `limit` bytes; null counts as empty text.

    With `lower` all letters are in lower case, not only A-Z.

    A text is never cut, so one longer than the limit is a block of its own.
    """
    for first, part in _chunks(column):
        part = pc.fill_null(part, "") if part.null_count else part
        part = (pc.utf8_lower(part) if lower else part).cast(pa.large_binary())
        ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        raw = part.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(part):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
            stop = min(stop, row + most_texts)
            yield TextBlock(first + row, ends[row : stop + 1] - ends[row], data[ends[row] : ends[stop]])
            row = stop


def _chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    first = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if len(part):
            yield first, part
        first += len(part)


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start+1, ... of every (start, length) run, one run after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


class SpanTranslator:
    """Replaces spans of bytes by number sequences, working each distinct span out once.

    `translate` maps distinct spans to the bytes of their sequence. Results of short
    spans are kept between blocks, and between tasks where Spark reuses the Python
    worker, until `max_kept` are held; then the memory starts anew.
    """

    def __init__(self, translate, dtype, max_kept: int = 600_000, max_length: int = 64):
        self._translate, self._dtype = translate, np.dtype(dtype)
        self._max_kept, self._max_length = max_kept, max_length
        self._known: dict[bytes, bytes] = {}

    def __call__(self, keys: list[bytes], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequences of keys[which[0]], keys[which[1]], ... joined, and each one's length."""
        known = self._known
        if len(known) > self._max_kept:
            known.clear()
        missing = [k for k in dict.fromkeys(keys) if k not in known]
        if missing:
            known.update(zip(missing, self._translate(missing)))
        found = [known[k] for k in keys]
        for k in missing:
            if len(k) > self._max_length:
                del known[k]
        flat = np.frombuffer(b"".join(found), self._dtype)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // self._dtype.itemsize
        starts = np.cumsum(lengths) - lengths
        return flat[ragged_positions(starts[which], lengths[which])], lengths[which]


def binary_column(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per text from joined values; ends: where each text's values end."""
    edges = np.concatenate([[0], ends]).astype(np.int64) * values.dtype.itemsize
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(edges), pa.py_buffer(data)]).cast(pa.binary())
