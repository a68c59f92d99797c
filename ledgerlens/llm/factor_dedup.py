"""Remove word passages that an earlier document already holds.

Documents are parsed against the corpus before them, as in relative Lempel-Ziv
compression. The index has a block for every anchor, with the passages around it and the
first document of each. A document's parse looks up its runs of windows in the blocks:
runs found whole in an earlier document join into long factors. Where a factor ends, the
windows across its boundary are looked up one by one, since another document may hold
them. What the windows cover is a duplicate span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.repeats import Windows, runs, window_prints, without_repeats
from ledgerlens.llm.storage import stored


def shared_runs(docs: DataFrame, windows: Windows) -> DataFrame:
    """The runs of windows whose anchor occurs in more than one document."""
    found = runs(docs, windows)
    blocks = (found.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("anchor"))
    return found.join(blocks, "anchor")


def duplicate_ranges(docs: DataFrame, windows: Windows) -> DataFrame:
    """Ranges of windows (doc_id, start, count) that also start in an earlier document."""
    shared = stored(shared_runs(docs, windows), "factor-runs")
    sources = shared.groupBy("anchor", "content").agg(F.min("doc_id").alias("source"))
    varied = sources.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1").select("anchor")
    parsed = shared.join(sources, ["anchor", "content"])
    inside = parsed.where("source < doc_id").select("doc_id", "start", "count")
    boundary = parsed.where("source = doc_id").join(varied, "anchor", "left_semi").select("doc_id", "start", "count")

    prints = window_prints(docs, boundary, windows)
    known = (prints.groupBy("print").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
             .where("source < last").select("print", "source"))
    across = prints.join(known, "print").where("source < doc_id").select("doc_id", "start", F.lit(1).alias("count"))
    return inside.unionByName(across)


def remove_repeated_passages(docs: DataFrame, window: int = 13, gram: int = 5) -> DataFrame:
    """Remove every word covered by ``window`` words in a row that also occur in a document
    with a smaller doc_id. Windows are judged on the input, so a passage stays exactly
    once wherever it comes first.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per input
    row: doc_id, kept (UTF-8, words joined by one space), n_total and n_removed (words)
    and removed (spans of words). A null text has no words. A row without doc_id has no
    place in the order: it is kept whole and is no source for others. Repeated rows of a
    document are treated alike."""
    windows = Windows(window, gram, words=True)
    return without_repeats(docs, duplicate_ranges(docs, windows), windows)


def factor_report(docs: DataFrame) -> DataFrame:
    """What is left of each document after passages of 13 words were removed, as a digest."""
    return remove_repeated_passages(docs).select(
        "doc_id", F.col("n_total").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
