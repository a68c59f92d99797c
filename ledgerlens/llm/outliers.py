"""Reject documents whose statistics do not fit their language and source.

Counts of words, symbols and repeats are brought to a comparable scale. For each language
and source, the minimum covariance determinant gives a centre and a spread that outliers
cannot distort: the half of the documents with the smallest Mahalanobis distance defines
both, and the steps repeat until they settle. Documents far from the centre are rejected.

Quantiles come from counts of narrow bins, so they are the same however the data are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import spaced_words

SYMBOLS = "#*$%&|<>"
VECTOR = ["length", "word_size", "symbols", "lines", "repeats"]
# Differences below these steps say nothing about a document, so no spread is taken to be
# smaller. That also keeps a covariance regular when a group never has, say, symbols.
STEPS = {"length": 0.5, "word_size": 0.1, "symbols": 0.4, "lines": 1.5, "repeats": 1.5}

CORE = 0.75
ROUNDS = 3
# Median of the squared distance in five normal dimensions; a group's own is scaled to it.
NORMAL_MEDIAN = 4.351
# Tables with one row of figures for each group are copied to all tasks up to so many groups
# (about 300 bytes each). Beyond that, no group is large enough to fill a task.
MOST_COPIED = 50_000
BIN = 0.02


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and counts for each text: n_words, word_chars (characters in
    words), n_symbols, n_lines (with a word), n_dup_lines (equal to an earlier one) and
    n_repeat_words (words in three-word windows that the text has more than once)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    cut = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                      F.col("source").cast("string").alias("source"), text.alias("text"), spaced_words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != "")
    symbols = sum(F.octet_length("text") - F.octet_length(F.replace("text", F.lit(s))) for s in SYMBOLS)
    hashes = F.expr("transform(slice(words, 1, greatest(size(words) - 2, 0)), "
                    "(w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))")
    # Most texts repeat nothing. In the others, equal windows are neighbours once sorted.
    windows = F.expr("if(size(array_distinct(hashes)) = size(hashes), array(), "
                     "sort_array(transform(hashes, (h, i) -> struct(h, i))))")
    repeated = F.expr("transform(filter(windows, (w, k) -> w.h <=> get(windows, k - 1).h or w.h <=> get(windows, k + 1).h), "
                      "w -> w.i)")
    covered = F.expr("size(array_distinct(concat(repeated, transform(repeated, i -> i + 1), transform(repeated, i -> i + 2))))")
    return (cut.withColumn("lines", lines).withColumn("hashes", hashes).withColumn("windows", windows).withColumn("repeated", repeated)
            .select("doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"), symbols.cast("long").alias("n_symbols"),
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    covered.cast("long").alias("n_repeat_words")))


def vectors(statistics: DataFrame) -> DataFrame:
    """The statistics on scales on which ordinary texts are spread evenly."""
    per_100 = lambda part, whole: F.log1p(100 * F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return statistics.select(
        "*", F.log1p("n_words").alias("length"),
        F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))).alias("word_size"),
        per_100("n_symbols", "n_words").alias("symbols"), per_100("n_dup_lines", "n_lines").alias("lines"),
        per_100("n_repeat_words", "n_words").alias("repeats"))


def quantile(rows: DataFrame, value: Column, share: float) -> DataFrame:
    """For each group, the upper end of the bin in which ``share`` of the values is reached."""
    counts = rows.groupBy("group", F.ceil(value / BIN).alias("bin")).agg(F.count("*").alias("n"))
    upto = Window.partitionBy("group").orderBy("bin")
    whole = Window.partitionBy("group")
    return (counts.select("group", "bin", F.sum("n").over(upto).alias("upto"), F.sum("n").over(whole).alias("all"))
            .where(F.col("upto") >= share * F.col("all")).groupBy("group").agg((F.min("bin") * BIN).alias("q")))


def _triangle(spread: DataFrame) -> DataFrame:
    """Cholesky factor of each group's covariance, in columns c_row_column."""
    for i, a in enumerate(VECTOR):
        for j, b in enumerate(VECTOR[:i + 1]):
            rest = F.col(f"v_{a}_{b}") - sum((F.col(f"c_{i}_{k}") * F.col(f"c_{j}_{k}") for k in range(j)), F.lit(0.0))
            spread = spread.withColumn(f"c_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"c_{j}_{j}"))
    return spread


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution."""
    solved: list[Column] = []
    for i, a in enumerate(VECTOR):
        rest = F.col(a) - F.col(f"m_{a}") - sum((F.col(f"c_{i}_{k}") * solved[k] for k in range(i)), F.lit(0.0))
        solved.append(rest / F.col(f"c_{i}_{i}"))
    return sum((s * s for s in solved), F.lit(0.0))


def _fit(core: DataFrame) -> DataFrame:
    """Centre and spread of each group's core."""
    ridge = lambda a, b: F.lit(STEPS[a] ** 2 if a == b else 0.0)
    return stored(_triangle(core.groupBy("group").agg(
        *(F.avg(a).alias(f"m_{a}") for a in VECTOR),
        *((F.covar_pop(a, b) + ridge(a, b)).alias(f"v_{a}_{b}") for i, a in enumerate(VECTOR) for b in VECTOR[:i + 1]))),
        "outlier-spread")


def robust_distances(rows: DataFrame) -> DataFrame:
    """Add ``distance`` to rows of VECTOR and ``group``: the Mahalanobis distance by the
    group's minimum covariance determinant, scaled so that normal data would fit."""
    groups = rows.select("group").distinct().count()
    near_rows = F.broadcast if groups <= MOST_COPIED else lambda table: table
    start = None
    for a in VECTOR:
        middle = quantile(rows, F.col(a), 0.5).withColumnRenamed("q", f"q_{a}")
        start = middle if start is None else start.join(middle, "group")
    near = sum((F.pow((F.col(a) - F.col(f"q_{a}")) / STEPS[a], 2) for a in VECTOR), F.lit(0.0))
    measured = rows.join(near_rows(start), "group").withColumn("d", near)
    for _ in range(ROUNDS):
        limit = quantile(measured, F.log1p("d"), CORE)
        fit = _fit(measured.join(near_rows(limit), "group").where(F.log1p("d") <= F.col("q")))
        measured = rows.join(near_rows(fit), "group").withColumn("d", _distance())
    middle = quantile(measured, F.log1p("d"), 0.5)
    return measured.join(near_rows(middle), "group").select(
        *rows.columns, F.sqrt(F.col("d") * NORMAL_MEDIAN / F.greatest(F.expm1("q"), F.lit(NORMAL_MEDIAN / 4))).alias("distance"))


def judge_quality(docs: DataFrame, limit: float = 12.0) -> DataFrame:
    """Which documents to keep, with their statistics.

    A document fails without further look if it has fewer than 50 words or if more than
    half of them lie in repeated three-word windows. The others are rejected when their
    distance from the centre of their language and source exceeds ``limit``. That holds for
    groups of any size: no spread is taken to be smaller than STEPS, so in a small group only
    documents far from all others are rejected, and a single one is kept.

    ``docs`` needs doc_id, text, lang and source; other columns are ignored. Returns one
    row per input row: doc_id, the statistics, base_failed, distance (null for failed ones)
    and kept. Null and empty texts have no words and fail. A missing language or source
    counts as one of its own. Repeated rows are judged alike."""
    rows = stored(vectors(text_statistics(docs)).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))), "statistics")
    grouped = rows.where("not base_failed").withColumn("group", F.to_json(F.struct("lang", "source")))
    judged = robust_distances(grouped).withColumn("kept", F.col("distance") <= limit)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, "distance", "kept").unionByName(
        rows.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))


def quality_report(docs: DataFrame) -> DataFrame:
    """Statistics of each document and whether it is kept."""
    return judge_quality(docs)
