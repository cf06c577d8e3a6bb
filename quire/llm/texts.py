"""Array views of text columns: bytes, words and hashes of substrings.

A column of texts is handled as one byte array with document bounds, so whole
texts are processed by a few array operations and never row by row.  White
space is ASCII space and the controls 9 to 13; in UTF-8 these bytes occur in no
other character, so words can be cut on bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_EXACT = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``rows`` texts and ``limit`` text bytes, or one text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        low = 0
        while low < batch.num_rows:
            before = total[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(total, before + limit, side="right")))
            high = min(high, low + rows)
            yield batch.slice(low, high - low)
            low = high


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's bounds in them; null is empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's bounds in the word list."""
    inside = _IS_WORD[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | cut[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values over the whole word."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    return values


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in plain else next(spare)) for byte in range(256)]


class SubstringHashes:
    """64-bit hashes of any substrings of a byte array, from prefix sums.

    Equal substrings have equal hashes wherever they stand.  With ``fold`` the
    letters A to Z count as a to z.
    """

    def __init__(self, data: np.ndarray, fold: bool = False):
        size = len(data) + 1
        if len(_powers[0]) < size:
            steps = np.full(size, _BASE, np.uint64)
            steps[0] = 1
            _powers[0] = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(_BASE, -1, 1 << 64)
            _powers[1] = np.cumprod(steps, dtype=np.uint64)
        self._sums = np.zeros(size, np.uint64)
        sums = self._sums[1:]  # all steps in place: a batch's largest arrays are made here
        np.take(_FOLDED if fold else _EXACT, data, out=sums, mode="clip")
        np.multiply(sums, _powers[0][:size - 1], out=sums)
        np.cumsum(sums, out=sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * _powers[1][starts])
