"""Fingerprints of every stretch of a text, computed for whole Arrow batches with NumPy.

A sequence of symbols (bytes, or words already hashed to 64 bits) gets a polynomial prefix sum
modulo 2**64. The fingerprint of any stretch then costs one subtraction and one multiplication,
so the repeat finders never hash a window symbol by symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(
    0, 1 << 64, size=256, dtype=np.uint64)
# Positions share a 64-bit word with the k-gram hash while the smallest one is looked for.
_POSITION_BITS = 20
BLOCK = (1 << _POSITION_BITS) - (1 << 12)
# Texts are worked on this many bytes at a time, which bounds a worker's memory.
SLICE_BYTES = 1 << 21

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << _POSITION_BITS), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that order and low bits look random."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


class Stretches:
    """Constant-time fingerprints of the stretches of one symbol sequence."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers_of(_BASE, len(values)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        inverse = _powers_of(_BASE_INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * inverse[start])


class Batch(NamedTuple):
    """The bytes of a batch of texts end to end; text ``i`` is ``[offsets[i], offsets[i + 1])``."""

    data: np.ndarray
    offsets: np.ndarray


def batch_bytes(column: pa.Array) -> Batch:
    """View a string or binary column as bytes without copying; NULL counts as an empty text."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or
                                  pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Batch(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[slice, Batch]]:
    """The texts of a column a few megabytes at a time; a longer text comes alone."""
    whole = batch_bytes(column)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(whole.offsets, whole.offsets[low] + limit, "right")) - 1
        high = min(max(high, low + 1), len(column))
        offsets = whole.offsets[low:high + 1]
        yield slice(low, high), Batch(whole.data[offsets[0]:offsets[-1]], offsets - offsets[0])
        low = high


def row_slices(rows: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """A record batch in pieces whose texts (column ``text``) hold a few megabytes."""
    for part, _ in text_slices(rows.column(text)):
        yield rows.slice(part.start, part.stop - part.start)


def word_spans(batch: Batch, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the word range of every text.

    ``in_word`` tells for each of the 256 byte values whether it belongs to words. Words never
    cross texts.
    """
    inside = in_word[batch.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = batch.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, batch.offsets)


def word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit value for every word, equal for equal words in any text."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(int(np.searchsorted(ends, low + BLOCK, "right")), at + 1)
        piece = Stretches(_BYTE_VALUES[data[low:ends[to - 1]]])
        out[at:to] = piece.of(starts[at:to] - low, ends[at:to] - low)
        at = to
    return out


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


class Runs(NamedTuple):
    """Neighbouring windows that share an anchor: ``count`` windows from ``start`` on.

    ``anchor`` fingerprints the k-gram that all windows of the run contain, chosen by content
    alone, so equal windows always carry equal anchors. ``hull`` fingerprints everything the
    run's windows cover.
    """

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    hull: np.ndarray


def window_runs(values, offsets: np.ndarray, window: int, gram: int) -> Iterator[Runs]:
    """Cut the windows of every text into runs by their smallest k-gram.

    ``values(low, high)`` returns the symbol values of a range; ``offsets`` bounds the texts.
    About two anchors fall on every ``window - gram`` symbols, so the runs are far fewer than
    the windows. Long inputs are read block by block, with an overlap of one window.
    """
    total = int(offsets[-1])
    reach = window - gram + 1
    for low in range(0, total, BLOCK):
        high = min(low + BLOCK + window - 1, total)
        n = high - low - window + 1
        if n <= 0:
            continue
        stretches = Stretches(values(low, high))
        at = np.arange(n + reach - 1)
        grams = stretches.of(at, at + gram)
        place = np.uint64((1 << _POSITION_BITS) - 1)
        least = (grams & ~place) | at.astype(np.uint64)
        span = 1
        while span * 2 <= reach:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < reach:
            least = np.minimum(least[:len(least) - (reach - span)], least[reach - span:])
        chosen = (least[:n] & place).astype(np.int64)
        texts = np.searchsorted(offsets, np.arange(low, low + n), "right") - 1 \
            if len(offsets) > n else _texts_of(offsets, low, n)
        fits = offsets[texts + 1] - (low + np.arange(n)) >= window
        new = np.ones(n, bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (texts[1:] != texts[:-1])
        first = np.flatnonzero(new & fits)
        if not len(first):
            continue
        stop = np.flatnonzero(np.r_[new[1:] | ~fits[1:], True] & fits) + 1
        yield Runs(texts[first], low + first - offsets[texts[first]], stop - first,
                   grams[chosen[first]], stretches.of(first, stop + window - 1))


def _texts_of(offsets: np.ndarray, low: int, n: int) -> np.ndarray:
    """The text index of each position of a range, by counting the texts that start before it."""
    inner = offsets[(offsets > low) & (offsets < low + n)] - low
    steps = np.bincount(inner, minlength=n)
    steps[0] += np.searchsorted(offsets, low, "right") - 1
    return np.cumsum(steps)


def merge_ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of ranges as maximal disjoint ranges; touching ranges become one."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.r_[True, start[1:] > end[:-1]]
    return start[new], end[np.r_[np.flatnonzero(new)[1:] - 1, len(end) - 1]]
