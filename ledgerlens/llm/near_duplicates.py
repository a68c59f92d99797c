"""Groups of near-duplicate documents by MinHash signatures, confirmed on whole sets.

Documents with equal sets of shingles are taken together first, so exact copies cost one
comparison. Each remaining set posts itself under its signature's coordinate-value pairs.
Similar sets agree in most coordinates, hence share one of the pairs that are left when
the most frequent ones are skipped; long postings of common phrases are never merged.

The set with the smallest part of its own, which lies nearest to the others, is the hub of
a posting. Each set is first compared with one hub only, the one it meets most often. That
joins a group of thousands of near copies without comparing them all; what it leaves apart
is then compared with the rest by small sketches of the sets, which never miss a link.
Every link is decided on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.repeats import texts_of
from ledgerlens.llm.sequences import Fingerprints, Slice, mix, slices, window_starts
from ledgerlens.llm.storage import stored

COORDINATES = 32
# Coordinates in which two signatures must agree. For sets of similarity 0.8, fewer than
# this many of 32 agree in about one pair of ten million.
LEAST_MATCHES = 13
# 64-bit words of a sketch. Each shingle flips one bit of its set's sketch.
SKETCH_WORDS = 16

_FACTORS = np.random.default_rng(7).integers(1, 2**62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(part: Slice, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted fingerprints. A text of fewer than
    ``size`` words has its whole sequence as one; a text without words has none."""
    words, offsets = part.words(lower=True)
    prints = Fingerprints(words)
    whole = prints.of(offsets[:-1], offsets[1:])
    starts = window_starts(offsets, size)
    shingles = prints.of(starts, starts + size)
    counts = np.diff(offsets)
    ends = np.cumsum(np.maximum(counts - size + 1, 0))
    return [np.unique(shingles[end - n + size - 1:end]) if n >= size else whole[i:i + 1][:n]
            for i, (n, end) in enumerate(zip(counts.tolist(), ends.tolist()))]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, bits that say whether an odd number of its shingles fell on them."""
    flipped = np.zeros(len(sets) * SKETCH_WORDS, np.uint64)
    if sets:
        values = mix(np.concatenate(sets))
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        word = (values >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
        np.bitwise_xor.at(flipped, row * SKETCH_WORDS + word.astype(np.int64),
                          np.uint64(1) << (values & np.uint64(63)))
    return flipped


def _lists(values: np.ndarray, width: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, width, dtype=np.int32), pa.array(values))


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, n_shingles, two sums that identify the set, its MinHash signature and sketch."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingle_sets(part, shingle)
                sizes = np.array([len(s) for s in sets])
                filled = np.flatnonzero(sizes)
                signature = np.zeros((len(sets), COORDINATES), np.int32)
                sums = np.zeros((2, len(sets)), np.uint64)
                if len(filled):
                    values = np.concatenate([sets[i] for i in filled])
                    at = np.cumsum(sizes[filled]) - sizes[filled]
                    sums[0, filled] = np.add.reduceat(mix(values), at)
                    sums[1, filled] = np.add.reduceat(mix(values ^ _FACTORS[0]), at)
                    for c, factor in enumerate(_FACTORS):
                        x = values * factor
                        least = np.minimum.reduceat(x ^ (x >> np.uint64(32)), at)
                        signature[filled, c] = (mix(least) >> np.uint64(33)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(sets)), pa.array(sizes, pa.int64()),
                     *(pa.array(s.view(np.int64)) for s in sums), _lists(signature.ravel(), COORDINATES),
                     _lists(sketches(sets).view(np.int64), SKETCH_WORDS)],
                    names=["doc_id", "n_shingles", "sum1", "sum2", "signature", "sketch"])

    return texts_of(docs).mapInArrow(
        scan, "doc_id long, n_shingles long, sum1 long, sum2 long, signature array<int>, sketch array<long>")


def full_sets(docs: DataFrame, shingle: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = [s.view(np.int64) for s in shingle_sets(part, shingle)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(sets)),
                                                  pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    return docs.mapInArrow(scan, "doc_id long, shingles array<long>")


def postings(sets: DataFrame) -> DataFrame:
    """Each set under its coordinate-value pairs, rarest first, but for the most frequent
    ones: sets that agree in LEAST_MATCHES pairs still meet in one of those that stay."""
    pairs = sets.select("doc_id", F.posexplode("signature").alias("coordinate", "value"))
    shared = pairs.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (pairs.join(shared, ["coordinate", "value"]).groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("n", "coordinate", "value"))).alias("pairs"))
              .where(F.size("pairs") >= LEAST_MATCHES))
    return (ranked.select("doc_id", F.explode(F.expr(f"slice(pairs, 1, size(pairs) - {LEAST_MATCHES - 1})")).alias("p"))
            .select("doc_id", "p.coordinate", "p.value"))


def shared_sizes(whole: DataFrame) -> DataFrame:
    """How many shingles of each set any other set has as well: doc_id and shared."""
    private = (whole.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
               .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
               .groupBy("doc_id").agg(F.count("*").alias("private")))
    return whole.join(private, "doc_id", "left").select(
        "doc_id", (F.size("shingles") - F.coalesce("private", F.lit(0))).alias("shared"))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets, given by their columns' prefixes, may be similar enough.

    They cannot be if even all that each shares with any set would not do, nor if their
    sketches differ in more bits than similar sets have differences: a shingle that both
    have flips the same bit in both. These two tests never rule out a link. In a large
    group of copies, each changed in its own places, they leave little but links. Sketches
    of sets with many thousand shingles say less; there the signatures decide."""
    sizes = F.col(f"{a}n_shingles") + F.col(f"{b}n_shingles")
    both = F.least(f"{a}shared", f"{b}shared")
    differences = reduce(add, (F.bit_count(F.col(f"{a}sketch")[i].bitwiseXOR(F.col(f"{b}sketch")[i]))
                               for i in range(SKETCH_WORDS)))
    matches = F.expr(f"size(filter(zip_with({a}signature, {b}signature, (x, y) -> x = y), same -> same))")
    return ((100 * both >= percent * (sizes - both))
            & ((100 + percent) * differences <= (100 - percent) * sizes) & (matches >= LEAST_MATCHES))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the similarity."""
    one, two = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(one, "a").join(two, "b")
            .where(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``shingle``-word shingles have a Jaccard similarity of
    ``percent`` or more, and follow the links.

    ``docs`` needs doc_id and text; other columns are ignored. Words lie between ASCII
    white space, with A to Z lower-cased. Returns one row per input row: doc_id,
    n_shingles (size of its set) and component_id (the smallest doc_id reachable, its own
    included). Null, empty and blank texts have no shingles and no links. Rows without
    doc_id get no component."""
    signed = stored(signatures(docs, shingle), "signatures")
    identity = ["n_shingles", "sum1", "sum2"]
    classes = signed.where("n_shingles > 0").groupBy(*identity).agg(F.min("doc_id").alias("first"))
    members = signed.select("doc_id", *identity).join(classes, identity, "left")
    sets = signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    posted = stored(postings(sets.select("doc_id", "signature")), "postings")
    candidates = posted.select("doc_id").distinct()
    whole = stored(full_sets(texts_of(docs).join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"]), shingle),
                   "shingle-sets")
    signed_candidates = stored(sets.select("doc_id", "n_shingles", "signature", "sketch").join(shared_sizes(whole), "doc_id")
                               .where(100 * F.col("shared") >= percent * F.col("n_shingles")), "signed-candidates")

    def alike(pairs: DataFrame) -> DataFrame:
        one, two = (signed_candidates.select(*(F.col(c).alias(f"{x}_{c}") for c in signed_candidates.columns))
                    for x in "ab")
        near = (pairs.join(one, F.col("a") == F.col("a_doc_id")).join(two, F.col("b") == F.col("b_doc_id"))
                .where(_may_link("a_", "b_", percent)).select("a", "b"))
        return confirmed(near, whole, percent)

    place = ["coordinate", "value"]
    able = posted.join(signed_candidates.select("doc_id", (1 - F.col("shared") / F.col("n_shingles")).alias("own")), "doc_id")
    hubs = able.groupBy(*place).agg(F.min(F.struct("own", "doc_id")).alias("hub")).select(
        *place, F.col("hub.doc_id").alias("hub"), F.col("hub.own").alias("hub_own"))
    nearest = (able.drop("own").join(hubs, place).where("hub != doc_id")
               .groupBy("doc_id", "hub", "hub_own").agg(F.count("*").alias("n"))
               .groupBy("doc_id").agg(F.max_by("hub", F.struct("n", -F.col("hub_own"), "hub")).alias("hub")))
    links = stored(alike(nearest.select(F.least("hub", "doc_id").alias("a"), F.greatest("hub", "doc_id").alias("b"))
                         .distinct()), "near-links")
    groups = components(links)

    apart = posted.join(signed_candidates.select("doc_id"), "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *place, "doc_id", F.coalesce("component", "doc_id").alias("component"))
    per_place = apart.groupBy(*place, "component").agg(F.count("*").alias("n")).groupBy(*place).agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    apart = stored(apart.join(per_place, place).join(signed_candidates, "doc_id"), "near-apart")
    a, b = apart.where("component != main").alias("a"), apart.alias("b")
    missed = (a.join(b, [F.col("a.coordinate") == F.col("b.coordinate"), F.col("a.value") == F.col("b.value"),
                         F.col("a.component") != F.col("b.component"),
                         (F.col("b.component") == F.col("b.main")) | (F.col("a.doc_id") < F.col("b.doc_id")),
                         _may_link("a.", "b.", percent)])
              .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())
    more = stored(confirmed(missed, whole, percent), "near-links")
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    return (members.join(groups, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")))


def group_report(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups at 85 % of shared three-word shingles; the first document of
    each group is the one to keep."""
    return near_duplicate_groups(docs, shingle=3, percent=85).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
