"""Remove byte passages that occur more than once anywhere in a corpus.

The corpus is indexed in batches by a family of hash tables. A table holds fingerprints of
the text around each sample point, so that equal text meets when tables are merged.
Samples are chosen by content, and every window contains one. A new batch gets
a table of its own; tables of equal level merge into one of the next level, so n batches
leave at most log2(n) tables and each entry is rewritten log2(n) times at most.

Tables hold one entry for all occurrences of the same text, with their number. A very
frequent passage is therefore as small as a rare one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.repeats import Windows, runs, window_prints, without_repeats
from ledgerlens.llm.storage import drop, stored


def _merge(entries: DataFrame) -> DataFrame:
    return entries.groupBy("anchor", "content").agg(F.sum("n").alias("n"), F.min("place").alias("place"))


@dataclass
class SuffixFamily:
    """Hash tables of sampled text, of geometrically growing levels, newest last. A table is
    deleted once it is merged into the next, so the family takes the space of one index."""

    levels: list[tuple[int, DataFrame]] = field(default_factory=list)

    def add(self, batch: DataFrame) -> None:
        """Index the runs of a new batch, merging arrays while the last two are level."""
        array, level = _merge(batch.select("anchor", "content", F.lit(1).cast("long").alias("n"),
                                           F.struct("doc_id", "start", "count").alias("place"))), 0
        merged = []
        while self.levels and self.levels[-1][0] == level:
            merged.append(self.levels.pop()[1])
            array, level = _merge(array.unionByName(merged[-1])), level + 1
        self.levels.append((level, stored(array, f"suffix-level-{level}")))
        drop(*merged)

    def long_matches(self) -> DataFrame:
        """Merge all levels: the entries whose anchor occurs more than once, with
        ``varied`` where the text around it differs between occurrences."""
        array = self.levels[0][1]
        for _, other in self.levels[1:]:
            array = array.unionByName(other)
        array = _merge(array) if len(self.levels) > 1 else array
        repeated = (array.groupBy("anchor").agg(F.sum("n").alias("total"), F.count("*").alias("texts"))
                    .where("total > 1").select("anchor", (F.col("texts") > 1).alias("varied")))
        return array.join(repeated, "anchor")

    def drop(self) -> None:
        drop(*(array for _, array in self.levels))
        self.levels.clear()


def duplicate_ranges(docs: DataFrame, windows: Windows, batches: int) -> DataFrame:
    """Ranges of windows (doc_id, start, count) that also start somewhere else."""
    found = stored(runs(docs, windows).withColumn("batch", F.pmod(F.hash("doc_id"), F.lit(batches))),
                   "suffix-runs", "batch")
    family = SuffixFamily()
    for batch in range(batches):
        family.add(found.where(F.col("batch") == batch))
    matches = stored(family.long_matches(), "suffix-matches")
    family.drop()
    whole = stored(found.join(matches.where("n > 1").select("anchor", "content"), ["anchor", "content"])
                   .select("doc_id", "start", "count"), "suffix-repeats")
    drop(found)

    prints = window_prints(docs, matches.where("varied").select("place.*"), windows)
    known = prints.groupBy("print").count().where("count > 1").select("print")
    single = prints.join(known, "print").select("doc_id", "start", F.lit(1).alias("count"))
    return whole.unionByName(single)


def remove_repeated_bytes(docs: DataFrame, window: int = 400, gram: int = 256, batches: int = 4) -> DataFrame:
    """Remove every byte covered by ``window`` bytes that also start anywhere else, in the
    same document or another; overlapping occurrences count. Strings are judged on the
    input, and matches never cross documents.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per input
    row: doc_id, kept (bytes, which may begin or end inside a character), n_total and
    n_removed (bytes) and removed (maximal spans). A null text is empty. Rows without
    doc_id are kept whole and not indexed. Repeated rows of a document are copies of each
    other, so long ones are removed."""
    windows = Windows(window, gram, words=False)
    return without_repeats(docs, duplicate_ranges(docs, windows, batches), windows)


def suffix_report(docs: DataFrame) -> DataFrame:
    """What is left of each document after repeated strings of 400 bytes were removed."""
    return remove_repeated_bytes(docs).select(
        "doc_id", F.col("n_total").alias("n_bytes"), "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
