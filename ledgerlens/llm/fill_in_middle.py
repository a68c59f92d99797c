"""Turn documents into fill-in-the-middle examples for training.

A text is cut at two random characters, and its middle moves to the end, behind both of its
neighbours. Cuts are counted in characters, but texts are bytes. So each slice of texts gets
a set of the bytes at which characters begin, and the set's n-th member is where a cut of n
characters falls.

The set is built like a Roaring bitmap. Every 65,536 bytes have a container of their own,
which holds its members in whichever of three forms is the smallest: a sorted array, a
bitmap, or runs of neighbours. Sums of the containers' sizes tell which one holds the n-th
member, so a cut looks into one container only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.repeats import texts_of
from ledgerlens.llm.sequences import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPAN = 1 << 16
BITMAP_BYTES = SPAN // 8


class ArrayContainer:
    """Members one by one, for few of them."""

    def __init__(self, members: np.ndarray) -> None:
        self.members = members.astype(np.uint16)

    def select(self, n: np.ndarray) -> np.ndarray:
        return self.members[n].astype(np.int64)

    def rank(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, at)


class BitmapContainer:
    """One bit for each byte, with the number of members before every 64 of them."""

    def __init__(self, members: np.ndarray) -> None:
        bits = np.zeros(SPAN, np.uint8)
        bits[members] = 1
        self.words = np.packbits(bits, bitorder="little").reshape(-1, 8)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words).sum(axis=1, dtype=np.int64)))

    def _bits(self, word: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.words[word], axis=1, bitorder="little")

    def select(self, n: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, n, "right") - 1
        upto = np.cumsum(self._bits(word), axis=1)
        return word * 64 + np.argmax(upto > (n - self.before[word])[:, None], axis=1)

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at // 64
        return self.before[word] + np.where(np.arange(64) < (at % 64)[:, None], self._bits(word), 0).sum(axis=1)


class RunContainer:
    """First member of each run of neighbours, with the number of members before it."""

    def __init__(self, members: np.ndarray) -> None:
        first = np.flatnonzero(np.append(True, np.diff(members) != 1))
        self.starts, self.before = members[first], np.append(first, len(members))

    def select(self, n: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, n, "right") - 1
        return self.starts[run] + n - self.before[run]

    def rank(self, at: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, at, "right") - 1
        return np.where(run < 0, 0, np.minimum(self.before[run] + at - self.starts[run], self.before[run + 1]))


def container(members: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest form: two bytes a member, two numbers a run, or one bit a place."""
    runs = 1 + np.count_nonzero(np.diff(members) != 1)
    if 4 * runs <= min(2 * len(members), BITMAP_BYTES):
        return RunContainer(members)
    return ArrayContainer(members) if 2 * len(members) <= BITMAP_BYTES else BitmapContainer(members)


class BoundarySet:
    """The bytes of some UTF-8 text at which characters begin."""

    def __init__(self, data: np.ndarray) -> None:
        begins = (data & 0xC0) != 0x80
        members = [np.flatnonzero(begins[i:i + SPAN]) for i in range(0, len(data), SPAN)]
        self.containers = [container(m) for m in members]
        self.before = np.append(0, np.cumsum([len(m) for m in members], dtype=np.int64))
        self.end = len(data)

    def _ask(self, method: str, which: np.ndarray, inside: np.ndarray) -> np.ndarray:
        found = np.zeros(len(which), np.int64)
        for i in np.unique(which):
            chosen = which == i
            found[chosen] = getattr(self.containers[i], method)(inside[chosen])
        return found

    def select(self, n: np.ndarray) -> np.ndarray:
        """The byte at which character ``n`` begins; past the last one, where the text ends."""
        out = np.full(len(n), self.end, np.int64)
        known = n < self.before[-1]
        which = np.searchsorted(self.before, n[known], "right") - 1
        out[known] = which * SPAN + self._ask("select", which, n[known] - self.before[which])
        return out

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many characters begin before byte ``at``."""
        out = np.full(len(at), self.before[-1], np.int64)
        known = at < self.end
        which = at[known] // SPAN
        out[known] = self.before[which] + self._ask("rank", which, at[known] % SPAN)
        return out


def _draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    """Four numbers that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def fill_in_middle(docs: DataFrame, rate: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Rearrange ``rate`` percent of all texts, of these ``suffix_first`` percent with the
    suffix before the prefix.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per input row:
    doc_id, n (characters), form, prefix_chars, middle_chars and text. Form "psm" is
    <P>prefix<S>suffix<M>middle, "spm" is <S>suffix<P>prefix<M>middle, and "plain" is the text
    as it was. Texts that hold one of the marks stay plain, and so do empty ones; null counts
    as empty. Plain texts have no prefix_chars and middle_chars. Rows with equal ids are cut
    by the same random numbers. A text of any length is cut as a whole."""
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                ids = batch.column(0).slice(part.first, part.last - part.first)
                draws = np.array([_draws(seed, i) for i in ids.to_pylist()], np.int64)
                boundaries = BoundarySet(part.data)
                before = boundaries.rank(part.offsets)
                n = np.diff(before)
                cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
                first, second = (boundaries.select(before[:-1] + cuts[:, i]) for i in (0, 1))
                forms, texts = [], []
                for i, (a, b) in enumerate(zip(first - part.offsets[:-1], second - part.offsets[:-1])):
                    text = part.text(i)
                    if not text or draws[i, 2] % 100 >= rate or any(m in text for m in marks):
                        forms.append("plain")
                        texts.append(text)
                        continue
                    forms.append("spm" if draws[i, 3] % 100 < suffix_first else "psm")
                    ends = [marks[0] + text[:a], marks[1] + text[b:]]
                    texts.append(b"".join([*(ends[::-1] if forms[-1] == "spm" else ends), marks[2], text[a:b]]))
                plain = np.array([form == "plain" for form in forms])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n), pa.array(forms), pa.array(cuts[:, 0], mask=plain),
                     pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return texts_of(docs).mapInArrow(
        scan, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string")


def restored(form: Column, text: Column) -> Column:
    """The original text of an example. Only the marks that it was given can stand in it, so
    they show where its parts begin."""
    parts = F.split(text, "<[PSM]>")
    order = F.when(form == "psm", F.array(*map(F.lit, (1, 3, 2)))).otherwise(F.array(*map(F.lit, (2, 3, 1))))
    return F.when(form == "plain", text).otherwise(F.concat(*[F.get(parts, F.get(order, F.lit(i))) for i in range(3)]))


def middle_report(docs: DataFrame) -> DataFrame:
    """How each document was cut, with digests of the example and of the text rebuilt from it."""
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("text")), 256).alias("restored_sha256"))
