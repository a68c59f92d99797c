"""Score documents for quality from the statistics of their text.

A Gaussian kernel compares a document with every labelled one, which no cluster can afford.
Random Fourier features approximate it: cosines of random projections, whose products have
the kernel as their mean. On them a ridge regression is enough. It needs only sums over the
labelled documents, so each task adds up its own, and the tasks' sums are added in turn.
Isotonic regression then turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.repeats import texts_of
from ledgerlens.llm.sequences import WHITE_SPACE, Fingerprints, Slice, slices, window_starts
from ledgerlens.llm.storage import stored

STATISTICS = ["word_size", "capitals", "digits", "marks", "symbols", "lone_symbols", "same_as_last",
              "distinct_triples", "line_words", "distinct_lines"]
FEATURES = 256
WIDTH = 3.0
# Statistics further from the mean, in standard deviations, count as this far.
LIMIT = 4.0
RIDGE = 1e-3
# One labelled document in so many is kept from the regression, to calibrate its scores.
CALIBRATION_SHARE = 4
BINS = 500

_CAPITALS, _DIGITS, _MARKS, _SYMBOLS = (np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for chars in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"()-", b"#*$%&|<>{}[]=+_~^@/\\"))
_LINE_ENDS = np.arange(256) == 0x0A


def _distinct(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many different values each text has. The low bits make room for the text's place."""
    bits = np.uint64(max(n, 2) - 1).item().bit_length()
    mask = np.uint64((1 << bits) - 1)
    return np.bincount((np.unique((values & ~mask) | text.astype(np.uint64)) & mask).astype(np.int64), minlength=n)


def statistics(part: Slice) -> np.ndarray:
    """One row for each text. All are shares or means, so that length decides nothing."""
    n = part.last - part.first
    prints, starts, stops = part.word_bounds(False, WHITE_SPACE)
    words, offsets = prints.of(starts, stops), np.searchsorted(starts, part.offsets)
    text = np.repeat(np.arange(n), np.diff(offsets))
    count = np.diff(offsets)

    def within(found: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(found))
        return np.diff(total[part.offsets]).astype(float)

    some, size = np.maximum(count, 1), np.maximum(np.diff(part.offsets), 1)
    characters = within((part.data & 0xC0) != 0x80)
    last = np.append(False, (words[1:] == words[:-1]) & (text[1:] == text[:-1])) if len(words) else np.zeros(0, bool)
    lone = (stops - starts == 1) & _SYMBOLS[part.data[starts]]
    triples = window_starts(offsets, 3)
    triple_text = text[triples]
    grams = Fingerprints(words).of_length(3)[triples] if len(triples) else np.zeros(0, np.uint64)
    # A line is the run of words between two line ends.
    line = np.cumsum(_LINE_ENDS[part.data])[starts] if len(starts) else starts
    opens = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (text[1:] != text[:-1]))) if len(line) else line
    closes = np.append(opens[1:], len(words))
    lines = np.bincount(text[opens], minlength=n)
    line_prints = Fingerprints(words).of(opens, closes) if len(opens) else np.zeros(0, np.uint64)
    columns = [np.log1p(characters / some), within(_CAPITALS[part.data]) / size,
               within(_DIGITS[part.data]) / size, within(_MARKS[part.data]) / some, within(_SYMBOLS[part.data]) / some,
               np.bincount(text, lone, n) / some, np.bincount(text, last, n) / some,
               _distinct(grams, triple_text, n) / np.maximum(np.bincount(triple_text, minlength=n), 1),
               np.log1p(count / np.maximum(lines, 1)), _distinct(line_prints, text[opens], n) / np.maximum(lines, 1)]
    return np.stack(columns, axis=1)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and x, the statistics of each text. Null and empty texts have no words."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = statistics(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(found)), _lists(found)], names=["doc_id", "x"])

    return texts_of(docs).mapInArrow(scan, "doc_id long, x array<double>")


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class KernelModel:
    """Scores of standardised statistics, and the calibration as points of a rising curve."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(17)
        directions = rng.normal(0, 1 / WIDTH, (len(STATISTICS), FEATURES))
        waves = np.cos(np.clip((x - self.mean) / self.spread, -LIMIT, LIMIT) @ directions + rng.uniform(0, 2 * np.pi, FEATURES))
        return np.hstack([np.ones((len(x), 1)), waves * np.sqrt(2 / FEATURES)])

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.scores(x), self.raw, self.probability)


def _normal_equations(examples: DataFrame, model: KernelModel) -> np.ndarray:
    """Sums of the features' products with each other and, in the last column, with the
    labels. Each task makes one matrix; its rows are then added up separately."""
    width = FEATURES + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                z = model.features(_matrix(part.column(0), len(STATISTICS)))
                total += z.T @ np.column_stack([z, part.column(1).to_numpy()])
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), _lists(total)], names=["at", "sums"])

    def merge(table: pa.Table) -> pa.Table:
        total = _matrix(table.column("sums").combine_chunks(), width + 1).sum(axis=0, keepdims=True)
        return pa.table({"at": table.column("at").slice(0, 1), "sums": _lists(total)})

    form = "at long, sums array<double>"
    rows = examples.select("x", "y").mapInArrow(add, form).groupBy("at").applyInArrow(merge, form).toArrow()
    total = np.zeros((width, width + 1))
    if rows.num_rows:
        total[rows.column("at").to_numpy()] = _matrix(rows.column("sums").combine_chunks(), width + 1)
    return total


def isotonic(label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The rising sequence closest to ``label``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for y, w in zip(label, weight):
        pools.append([y, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            y2, w2, n2 = pools.pop()
            y1, w1, n1 = pools.pop()
            pools.append([(y1 * w1 + y2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _calibrate(examples: DataFrame, model: KernelModel) -> None:
    """Count labels in narrow bins of the raw score and fit the rising curve through them."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(model.scores(_matrix(batch.column(0), len(STATISTICS))), -0.5, 1.5)
            yield pa.RecordBatch.from_arrays([pa.array(np.rint(raw * BINS).astype(np.int64)), batch.column(1)], names=["bin", "y"])

    bins = (examples.select("x", "y").mapInArrow(score, "bin long, y double").groupBy("bin")
            .agg(F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("bin").toArrow())
    if bins.num_rows:
        model.raw = bins.column("bin").to_numpy() / BINS
        model.probability = isotonic(bins.column("y").to_numpy(), bins.column("n").to_numpy())


def train(examples: DataFrame) -> KernelModel:
    """Learn from ``examples`` (doc_id, x and y, the label from 0 to 1). All of them are used.
    The driver gets sums and counts whose size does not depend on their number."""
    columns = [F.get("x", F.lit(i)) for i in range(len(STATISTICS))]
    found = examples.agg(F.avg("y"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    share, moments = 0.5 if found[0] is None else found[0], np.array([m or 0.0 for m in found[1:]]).reshape(2, -1)
    model = KernelModel(moments[0], np.maximum(moments[1], 1e-3), np.zeros(FEATURES + 1),
                        np.zeros(1), np.full(1, share))
    if not 0 < share < 1:
        return model
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE)) == 0
    sums = _normal_equations(examples.where(~aside), model)
    n = sums[0, 0]
    if n:
        model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * n * np.diag([1e-6] + [1.0] * FEATURES) / FEATURES, sums[:, -1])
        _calibrate(examples.where(aside), model)
    return model


def score(measured: DataFrame, model: KernelModel) -> DataFrame:
    """doc_id and score: the probability that a document is labelled 1."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.probabilities(_matrix(batch.column(1), len(STATISTICS)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["doc_id", "score"])

    return measured.select("doc_id", "x").mapInArrow(scan, "doc_id long, score double")


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of the id, for measuring the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of each document by a model that never saw the labels of held-out ones:
    doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality; other columns are ignored.
    There is one row per row of ``docs``. Null and empty texts get the score of a text without
    words. Null labels count for nothing, several of one document as their mean. Without
    labels of both kinds, every score is the share of 1 among them, or 0.5 if there are none."""
    measured = stored(text_statistics(docs), "text-statistics")
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("y"))
             .dropna().where(~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.avg("y").alias("y")))
    model = train(stored(measured.join(known, "doc_id"), "labelled-statistics"))
    return score(measured, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
