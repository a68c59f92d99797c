"""Line removal where a source holds many copies of a text."""

from collections import Counter

import corpus_pipeline
from ledgerlens.llm import site_lines


def test_one_of_many_copies_stays_whole(spark):
    # Made-up documents: copies and changed copies of one text are most of the source.
    body = [f"line {i} of a text that was copied often" for i in range(10)]
    texts = ["\n".join(body)] * 20 + ["\n".join([*body[:9], f"changed {i}"]) for i in range(20)]
    texts += [f"menu\nown text {i}" for i in range(20)] + ["\n".join(body[:9])] * 3
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_boilerplate_lines(spark, docs, "").collect()}
    assert left[0] == texts[0] and all(left[i] == texts[i] for i in (60, 61, 62))
    assert {line for t in texts for line in t.split("\n")} == {line for t in left.values() for line in t.split("\n")}
    assert left[40] == texts[40] and all(left[i] == f"own text {i - 40}" for i in range(41, 60))


def test_copies_of_a_page_do_not_make_its_lines_common(spark):
    pages = [("a", "menu\ncopied")] * 30 + [("a", f"menu\nown {i}") for i in range(20)]
    table = spark.createDataFrame(pages, "host string, body string")
    left = Counter(r.body for r in site_lines.drop_site_lines(table, "host", "body").collect())
    assert left == Counter({"copied": 30} | {f"own {i}": 1 for i in range(20)})


def test_small_sites_lose_their_menus(spark):
    pages = [("a", f"menu\nown {i}") for i in range(4)] + [("b", "x\nshared"), ("b", "y\nshared"), ("b", "z"), ("b", "w")]
    table = spark.createDataFrame(pages, "host string, body string")
    left = {r.body for r in site_lines.drop_site_lines(table, "host", "body").collect()}
    assert left == {f"own {i}" for i in range(4)} | {"x\nshared", "y\nshared", "z", "w"}
