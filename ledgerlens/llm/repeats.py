"""Steps shared by the operators that remove passages repeated in a corpus.

A passage counts as repeated when a window of fixed length occurs more than once. Most
windows are settled in runs (see ``sequences.anchored_runs``); where two occurrences
differ near a window, its fingerprint is compared by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.sequences import Fingerprints, Slice, anchored_runs, merged, slices

RANGES = "array<struct<start:int,count:int>>"


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` words or bytes, anchored by their parts of length ``gram``."""

    length: int
    gram: int
    words: bool

    def values(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        return part.words() if self.words else (part.byte_values(), part.offsets)


def texts_of(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def runs(docs: DataFrame, windows: Windows) -> DataFrame:
    """One row per run of windows with the same anchor: doc_id, first window, number of
    windows, and fingerprints of the anchor and of the text that the run covers."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                r = anchored_runs(*windows.values(part), windows.length, windows.gram)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(r.text + part.first)), pa.array(r.start, pa.int32()),
                     pa.array(r.count, pa.int32()), pa.array(r.anchor, pa.int64()),
                     pa.array(r.content, pa.int64())],
                    names=["doc_id", "start", "count", "anchor", "content"])

    return texts_of(docs).where("doc_id is not null and text is not null").mapInArrow(
        scan, "doc_id long, start int, count int, anchor long, content long")


def by_document(ranges: DataFrame) -> DataFrame:
    """The ranges of each document in one array, which its length bounds."""
    return ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("ranges"))


def window_prints(docs: DataFrame, ranges: DataFrame, windows: Windows) -> DataFrame:
    """A fingerprint for each window in the given ranges (doc_id, start, count)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                text, first, count = flat_ranges(batch.column(2).slice(part.first, part.last - part.first))
                if not len(text):
                    continue
                values, offsets = windows.values(part)
                prints = Fingerprints(values)
                at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                text = np.repeat(text, count)
                where = at + offsets[text]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + part.first)), pa.array(at, pa.int32()),
                     pa.array(prints.of(where, where + windows.length).view(np.int64))],
                    names=["doc_id", "start", "print"])

    # A left join, as in without_repeats, so that Spark can shuffle the texts once for both.
    return texts_of(docs).join(by_document(ranges), "doc_id", "left").mapInArrow(
        scan, "doc_id long, start int, print long")


def flat_ranges(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a column of range arrays: the row, start and count of every range."""
    flat = column.flatten()
    sizes = np.diff(column.offsets.to_numpy()) if not column.null_count else \
        column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return (np.repeat(np.arange(len(column)), sizes), flat.field(0).to_numpy(zero_copy_only=False).astype(np.int64),
            flat.field(1).to_numpy(zero_copy_only=False).astype(np.int64))


def without_repeats(docs: DataFrame, ranges: DataFrame, windows: Windows) -> DataFrame:
    """Cut what the windows in ``ranges`` cover out of each document.

    Returns doc_id, kept (the rest: words joined by one space, or the bytes), n_total,
    n_removed and removed (maximal spans, counted in words or bytes)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                n = part.last - part.first
                text, first, count = flat_ranges(batch.column(2).slice(part.first, n))
                limits = np.searchsorted(text, np.arange(n + 1))
                rows = [_cut(part.text(i), windows, first[a:b], count[a:b])
                        for i, (a, b) in enumerate(zip(limits[:-1], limits[1:]))]
                kept, total, removed, spans = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, n), pa.array(kept, pa.binary()), pa.array(total, pa.int64()),
                     pa.array(removed, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("count", pa.int32())])))],
                    names=["doc_id", "kept", "n_total", "n_removed", "removed"])

    return texts_of(docs).join(by_document(ranges), "doc_id", "left").mapInArrow(
        cut, f"doc_id long, kept binary, n_total long, n_removed long, removed {RANGES}")


def _cut(text: bytes, windows: Windows, first: np.ndarray, count: np.ndarray) -> tuple[bytes, int, int, list]:
    units = text.split() if windows.words else text
    starts, stops = merged(first, first + count + windows.length - 1)
    kept, at = [], 0
    for start, stop in zip(starts.tolist(), stops.tolist()):
        kept.append(units[at:start])
        at = stop
    kept.append(units[at:])
    rest = b" ".join(w for part in kept for w in part) if windows.words else b"".join(kept)
    spans = [{"start": a, "count": b - a} for a, b in zip(starts.tolist(), stops.tolist())]
    return rest, len(units), int((stops - starts).sum()), spans
