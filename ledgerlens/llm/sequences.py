"""Vectorised fingerprints of words and bytes for whole Arrow batches of texts.

Texts are handled in slices of a few megabytes, so a task's memory follows the slice
size (or one text, when that is longer), not the batch or the partition.

Fingerprints are 64-bit polynomial hashes over random values per byte. They are equal
for equal content and depend on nothing else, so every task computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(0xFFFFFFFF00000000)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# ASCII characters other than letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (self._series(b, size) for b in (_BASE, pow(_BASE, -1, 2**64)))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _series(base: int, size: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Fingerprints:
    """Fingerprints of any ranges of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        up, self._down = _POWERS.upto(len(values) + 1)
        self._prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._prefix[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._prefix[stop] - self._prefix[start]) * self._down[start]
                   + (stop - start).astype(np.uint64))

    def of_length(self, length: int) -> np.ndarray:
        """Fingerprints of every range of ``length`` values."""
        n = len(self._prefix) - length
        return mix((self._prefix[length:] - self._prefix[:n]) * self._down[:n] + np.uint64(length))


@dataclass
class Slice:
    """Some consecutive texts of a batch: rows ``first`` to ``last``, their bytes, and
    the offsets of each text in them."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def byte_values(self) -> np.ndarray:
        return _BYTE_VALUES[self.data]

    def words(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit value for each word (bytes between ASCII white space) and the
        offsets of each text's words. ``lower`` lower-cases A to Z first."""
        prints, starts, stops = self.word_bounds(lower, WHITE_SPACE)
        return prints.of(starts, stops), np.searchsorted(starts, self.offsets)

    def word_bounds(self, lower: bool, separators: np.ndarray) -> tuple[Fingerprints, np.ndarray, np.ndarray]:
        """Where each word between separator bytes starts and stops, and fingerprints of the
        bytes."""
        data = _LOWER[self.data] if lower else self.data
        inside = ~separators[data]
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        filled = self.offsets[:-1] < self.offsets[1:]
        before[self.offsets[:-1][filled]] = False
        after[self.offsets[1:][filled] - 1] = False
        starts, stops = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        return Fingerprints(_BYTE_VALUES[data]), starts, stops


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a column of texts into slices of about ``limit`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def window_starts(offsets: np.ndarray, window: int) -> np.ndarray:
    """Where a window of ``window`` values can start without leaving its text."""
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    return np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (width - span)], x[width - span:]) if span < width else x


@dataclass
class Runs:
    """Runs of consecutive windows that have the same anchor. ``text`` is the text's
    place in the slice; ``start`` and ``count`` say which windows of it."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def anchored_runs(values: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> Runs:
    """Split the windows of every text into runs by their anchor.

    A window's anchor is its ``gram``-long part with the smallest fingerprint, the first
    one on ties. That depends on the window's content alone, so equal windows anywhere
    in a corpus have equal anchors: comparing runs with the same anchor finds every
    repeated window, while there is only one run for many windows."""
    starts = window_starts(offsets, window)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none, none)
    prints = Fingerprints(values)
    grams = prints.of_length(gram)
    ranked = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64)
    at = (_sliding_min(ranked, window - gram + 1)[starts] & _LOW).astype(np.int64)
    cut = np.flatnonzero(at[1:] != at[:-1]) + 1
    first, last = np.append(0, cut), np.append(cut - 1, len(at) - 1)
    text = np.searchsorted(offsets, starts[first], "right") - 1
    return Runs(text, starts[first] - offsets[text], last - first + 1, grams[at[first]].view(np.int64),
                prints.of(starts[first], starts[last] + window).view(np.int64))


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges as separate ranges in order; touching ranges become one."""
    if not len(starts):
        return starts, stops
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]
