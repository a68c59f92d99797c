"""Passages that differ stay, also where the upper halves of their fingerprints are equal."""

from ledgerlens.llm import factor_dedup, suffix_index


def _removed(spark, report, texts):
    return [r.n_removed for r in report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()]


def test_words_that_occur_once_stay(spark):
    tail = " ".join(f"w{i}" for i in range(12))
    assert _removed(spark, factor_dedup.factor_report, [f"x{i} {tail}" for i in (21394, 227457, 4691, 57872)]) == [0] * 4


def test_bytes_that_occur_once_stay(spark):
    tail = "".join(f"w{i} " for i in range(200))[:392]
    assert _removed(spark, suffix_index.suffix_report, [f"{i:08d}{tail}" for i in (61910, 150687, 168709, 176946)]) == [0] * 4
