"""Find benchmark passages in a corpus.

A benchmark item is cut into windows of consecutive words. A document holds a window only
if it holds all of its words, so it is enough to look for the rarest: each window is
posted under that word alone, with its offset. Where a document has the word, its
position says where the window would have to start; the bounds of the document are
checked, and then the words themselves.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import plain_words

# Windows that are sent to all executors at once. A larger benchmark goes over the corpus
# in several blocks.
BLOCK_WINDOWS = 200_000


def item_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """The distinct windows of all items: window (words) and items (those that have it).
    An item of fewer than ``length`` words is one window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("w"))
    windows = items.where("size(w) > 0 and item is not null").select("item", F.explode(F.expr(
        f"transform(sequence(1, greatest(size(w) - {length - 1}, 1)), i -> slice(w, i, {length}))")).alias("window"))
    return windows.groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))


def rarest_word_index(windows: DataFrame) -> DataFrame:
    """Post every window under its rarest word: word, place (of the word in the window),
    window and items. The benchmark's own counts decide, longer words first among equals;
    any word would give the same hits, a rare one leaves less to check."""
    words = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return (words.join(counts, "word").groupBy("window", "items")
            .agg(F.min(F.struct("n", (-F.length("word")).alias("length"), "word", "place")).alias("rarest"))
            .select("rarest.word", "rarest.place", "window", "items"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Where documents hold ``length`` words in a row of a benchmark item, or the whole of a
    shorter item.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Words are lower-case letters and digits; punctuation does not count. Returns
    one row per doc_id: n_words, n_hit (words inside any such window), spans (maximal runs
    of them) and items (ids as sorted strings). Null and empty texts have no words, hence
    no hits; items without words or id match nothing. Rows that share a doc_id, or have
    none, count as one document."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain_words(F.col("text")).alias("words"))
    windows = stored(item_windows(benchmark, length), "benchmark-windows")
    blocks = max(1, ceil(windows.count() / BLOCK_WINDOWS))
    hits = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.hash("window"), F.lit(blocks)) == block) if blocks > 1 else windows
        found = _scan(texts, stored(rarest_word_index(part), "benchmark-index"))
        hits = found if hits is None else hits.unionByName(found)
    return (hits.groupBy("doc_id").agg(
                F.max("n_words").cast("long").alias("n_words"), F.sort_array(F.collect_set("hit")).alias("windows"),
                F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select("doc_id", "n_words", F.expr(_JOINED).alias("spans"), "items")
            .select("doc_id", "n_words", F.expr("aggregate(spans, 0L, (n, s) -> n + s.count)").alias("n_hit"),
                    "spans", "items"))


def _scan(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Look every word up. The first word of a document leaves a row in any case, so that
    documents without hits stay; outer forms also keep Spark from cutting words twice."""
    return (texts.select("doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
            .join(F.broadcast(index), "word", "left").where("place is not null or at = 0 or at is null")
            .select("doc_id", F.size("words").alias("n_words"), (F.col("at") - F.col("place")).alias("start"), "window",
                    "items", F.expr("slice(words, greatest(at - place, 0) + 1, size(window)) = window").alias("held"))
            .select("doc_id", "n_words", F.expr("if(held and start >= 0, struct(start, size(window) as count), null)")
                    .alias("hit"), F.expr("if(held and start >= 0, items, null)").alias("items")))


# Sorted windows as maximal spans: the last span grows while the next window touches it.
_JOINED = """
coalesce(aggregate(windows,
    struct(array() :: array<struct<start: int, count: int>> as done, -1 as start, -1 as stop),
    (a, w) -> case
        when a.stop >= w.start then struct(a.done as done, a.start as start, greatest(a.stop, w.start + w.count) as stop)
        when a.stop < 0 then struct(a.done as done, w.start as start, w.start + w.count as stop)
        else struct(concat(a.done, array(struct(a.start as start, a.stop - a.start as count))) as done,
                    w.start as start, w.start + w.count as stop) end,
    a -> concat(a.done, array(struct(a.start as start, a.stop - a.start as count)))),
  array() :: array<struct<start: int, count: int>>)"""


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stems from the benchmark, and which items it holds."""
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
