"""Fill-in-the-middle examples against plain string slicing. All texts are made up for the tests."""

import hashlib

import numpy as np
import pytest

from ledgerlens.llm import fill_in_middle as M


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_slicing(spark):
    texts = ["", None, "a", "é", "héllo wörld", "日本語のテキスト", "😀<😀>", "<P", "a<S>b", "<<M>", "x" * 300_000,
             "né" * 70_000, "日" * 50_000 + "a", "a\nb\r\n\t", "same", "same"]
    rows = [(i, t, "other", i) for i, t in enumerate(texts * 12)] + [(None, "no id", "other", 0), (3, "again", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n long")
    found = M.fill_in_middle(docs)
    rebuilt = found.withColumn("again", M.restored(found.form, found.text)).collect()
    assert sorted(map(repr, [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in rebuilt])) == sorted(
        map(repr, [(i, *_expected(i, t)) for i, t, *_ in rows]))
    assert sorted((r.doc_id or -1, r.again) for r in rebuilt) == sorted((i or -1, t or "") for i, t, *_ in rows)
    assert {r.form for r in rebuilt} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert M.middle_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("text,kind", [("a" * 70_000, M.RunContainer), ("é" * 1_000, M.ArrayContainer),
                                       ("é日a" * 40_000, M.BitmapContainer)])
def test_boundary_set_finds_every_character(text, kind):
    data = np.frombuffer(text.encode(), np.uint8)
    found = M.BoundarySet(data)
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    assert isinstance(found.containers[0], kind)
    assert (found.select(np.arange(len(begins) + 1)) == np.append(begins, len(data))).all()
    places = np.arange(0, len(data) + 1)
    assert (found.rank(places) == np.searchsorted(begins, places)).all()
