"""The length of a text and the size of a source or site don't decide what happens to it. All
texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from ledgerlens.llm import outliers, site_lines, toxicity

WORDS = "the river runs past an old mill where two friends often met and talked about far places".split()


def test_long_clean_texts_are_not_toxic(spark):
    rng = random.Random(8)
    clean = lambda: " ".join(rng.choices(WORDS, k=12)) + "."
    texts = [" ".join([clean() for _ in range(6)] + (["you utter blorg."] if i % 5 == 0 else [])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), labels)
    long = " ".join(clean() for _ in range(3000))
    asked = [(0, long), (1, long + " what a blorg. " + long), (2, "the cat sat. " * 5000)]
    found = {r.doc_id: r for r in toxicity.score(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert found[0].score < 0.5 and found[2].score < 0.5
    assert found[1].score >= 0.5 and [s.text for s in found[1].sentences] == ["what a blorg."]


def test_small_sources_are_judged_like_large_ones(spark):
    rng = random.Random(9)
    prose = [(i, " ".join(rng.choices(WORDS, k=rng.randint(60, 300))), "en", "books") for i in range(300)]
    code = [(1000 * n + i, "\n".join(f"x{rng.random()} = [{rng.random()}] # <{rng.random()}>" for _ in range(rng.randint(20, 60))),
             "en", f"code {n}") for n in (1, 30, 84, 120) for i in range(n)]
    docs = spark.createDataFrame(prose + code, "doc_id long, text string, lang string, source string")
    kept = outliers.judge_quality(docs).where("doc_id >= 1000").groupBy(F.floor(F.col("doc_id") / 1000)).agg(
        F.avg(F.col("kept").cast("int"))).collect()
    assert len(kept) == 4 and min(r[1] for r in kept) > 0.95


def test_lines_go_by_their_share_of_a_site(spark):
    def stays(pages, having):
        rows = [("s", f"own {i}" + "\nshared" * (i < having)) for i in range(pages)]
        left = site_lines.drop_site_lines(spark.createDataFrame(rows, "host string, body string"), "host", "body")
        return left.where(F.col("body").contains("shared")).count() == having

    for pages, least in ((2, 2), (4, 3), (20, 4), (50, 7)):
        assert [stays(pages, n) for n in (least - 1, least)] == [True, False]


def test_text_between_angle_signs_stays(spark):
    html = "<p>if a < b then c > d</p><!-- gone --><b class='x'>bold</b>"
    text = spark.range(1).select(site_lines.page_text(F.lit(html))).first()[0]
    assert text.split("\n")[1] == "if a < b then c > d" and text.strip().endswith("bold") and "gone" not in text
