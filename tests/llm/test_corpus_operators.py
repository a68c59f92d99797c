"""Each corpus operator against a plain computation over small, odd tables."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import (byte_bpe, chat_format, contamination, factor_dedup, licenses, near_duplicates, outliers,
                            site_lines, suffix_index, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, words string, start int"
SPACED, PLAIN = re.compile("[^\x20\x09-\x0D]+"), re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _texts():
    """Made-up texts: random words, copies, changed copies, shared passages and odd cases."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 6))) for _ in range(400)]
    plain = [" ".join(pick.choices(vocabulary, k=pick.randint(60, 260))) for _ in range(12)]
    changed = [plain[0].replace(" a", " b", 1) + " end", plain[1][:300], plain[2] + "\n" + plain[2], "x " + plain[3]]
    odd = [None, "", " \n\t ", "one", "a b", "A" * 3000, "ab " * 500, "Straße \U0001F600 " * 60, ". All Rights reserved!"]
    return plain + [plain[4]] * 3 + changed + [plain[5][200:900] + " tail " + plain[6][100:800]] + odd


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else "en", "s", "clash", i) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _result(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def _sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_passages_of_earlier_documents_go(docs, empty, rows):
    words, first = {i: SPACED.findall(t or "") for i, t in rows}, {}
    for i, w in words.items():
        for s in range(len(w) - 12):
            first.setdefault(tuple(w[s:s + 13]), i)
    want = {}
    for i, w in words.items():
        gone = {x for s in range(len(w) - 12) if first[tuple(w[s:s + 13])] < i for x in range(s, s + 13)}
        want[i] = (len(w), len(gone), _sha(" ".join(x for j, x in enumerate(w) if j not in gone)))
    assert sum(x[1] for x in want.values()) > 500
    assert _result(factor_dedup.factor_report(docs)) == want
    assert factor_dedup.factor_report(empty).count() == 0


def test_repeated_strings_go_everywhere(docs, empty, rows):
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(b[s:s + 400] for b in data.values() for s in range(len(b) - 399))
    want = {}
    for i, b in data.items():
        gone = {x for s in range(len(b) - 399) if seen[b[s:s + 400]] > 1 for x in range(s, s + 400)}
        want[i] = (len(b), len(gone), sum(x - 1 not in gone for x in gone),
                   _sha(bytes(x for j, x in enumerate(b) if j not in gone)))
    assert sum(x[1] for x in want.values()) > 5000
    assert _result(suffix_index.suffix_report(docs)) == want
    assert suffix_index.suffix_report(empty).count() == 0


def test_benchmark_passages_are_found(spark, docs, empty, rows):
    items = [("a", rows[0][1][20:200]), ("b", "ONE"), ("c", None), ("d", "..."), ("e", rows[5][1][300:420])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        w = PLAIN.findall(_lower(text))
        for s in range(max(len(w) - 9, min(len(w), 1))):
            windows.setdefault(tuple(w[s:s + 10]), set()).add(item)
    want = {}
    for i, t in rows:
        w, hit, held = PLAIN.findall(_lower(t)), set(), set()
        for window, names in windows.items():
            for s in range(len(w) - len(window) + 1):
                if tuple(w[s:s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    held |= names
        want[i] = (len(w), len(hit), len(held), _sha(",".join(sorted(held))), bool(hit))
    assert sum(x[4] for x in want.values()) >= 3
    assert _result(contamination.leak_report(docs, benchmark)) == want
    assert contamination.leak_report(empty, benchmark).count() == 0
    assert not any(x[4] for x in _result(contamination.leak_report(docs, benchmark.limit(0))).values())


def test_tokens_equal_those_of_another_library(spark, docs, empty, rows):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path),
                              special_tokens={})
    want = {}
    for i, t in rows:
        ids = other.encode_ordinary(t or "")
        want[i] = (len(ids), _sha(b"".join(x.to_bytes(4, "little") for x in ids)), _sha(t or ""))
    assert _result(byte_bpe.round_trip_report(docs, path)) == want
    assert byte_bpe.round_trip_report(empty, path).count() == 0
    rare = spark.createDataFrame([(1, "a\U00010348b")], "doc_id long, text string")
    offsets = byte_bpe.encode(rare, path, offsets=True).first().offsets
    assert len(offsets) > 3 and set(offsets) == {0, 1, 2}  # several tokens share the rare character


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_are_grouped(docs, empty, rows, size, percent):
    sets = {}
    for i, t in rows:
        w = SPACED.findall(_lower(t))
        sets[i] = {tuple(w[s:s + size]) for s in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert len(set(group.values())) < len(group)
    assert _result(near_duplicates.near_duplicate_groups(docs, size, percent)) == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(empty, size, percent).count() == 0


def test_site_lines_go(spark):
    pages = [("a", f"menu\nown {i}\n\n menu ") for i in range(8)] + [("b", "menu\nmore")] * 2 + [(None, None), ("a", "")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "host string, body string, lines string")
    left = Counter(tuple(r) for r in site_lines.drop_site_lines(table, "host", "body").collect())
    assert left == Counter([("a", f"own {i}\n", "x") for i in range(8)] + [("b", "menu\nmore", "x")] * 2
                           + [(None, None, "x"), ("a", "", "x")])
    assert site_lines.drop_site_lines(table.limit(0), "host", "body").count() == 0


def test_licence_phrases(docs, spark, empty):
    texts = ["Licensed under CC BY-NC 4.0.", "cc by, CC-BY and the General Public License", None,
             "Released under the MIT License. All rights reserved"]
    got = _result(licenses.licence_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert got[0][:6] == (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0")
    assert got[1][:5] == (9, 3, 0, 6, "cc-by,gpl")
    assert got[2] == (0, 0, None, None, "", "", 0.0)
    assert got[3][:6] == (8, 1, 5, 5, "reserved", "mit,reserved")
    assert licenses.licence_report(docs).count() == docs.count()
    assert licenses.licence_report(empty).count() == 0


def test_text_statistics_and_outliers(spark, docs, empty, rows):
    got = {r.doc_id: r for r in outliers.text_statistics(docs).collect()}
    for i, t in rows:
        w = SPACED.findall(t or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        again = {x for s, k in enumerate(zip(w, w[1:], w[2:])) if seen[k] > 1 for x in range(s, s + 3)}
        lines = [x for x in (t or "").split("\n") if SPACED.search(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == \
            (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again)), i
    assert outliers.quality_report(docs).count() == len(rows) and outliers.quality_report(empty).count() == 0
    pick = random.Random(1)
    usual = [(i, " ".join(str(pick.random()) for _ in range(pick.randint(60, 400))), "en", "s") for i in range(300)]
    junk = [(1000 + i, " | ".join(str(pick.random()) for _ in range(100)), "en", "s") for i in range(20)]
    kept = {r.doc_id for r in outliers.judge_quality(
        spark.createDataFrame(usual + junk, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert kept == set(range(300))


def test_toxic_documents_and_sentences(spark, docs, empty):
    # Made-up texts in which one made-up word makes a document toxic.
    pick = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    texts, toxic = [], []
    for i in range(600):
        sentences = [" ".join(pick.choices(words, k=8)) for _ in range(10)]
        toxic.append(int(i % 5 == 0))
        if toxic[-1]:
            sentences[pick.randrange(10)] += f" vile{pick.choice('abc')}"
        texts.append(". ".join(sentences))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    model = toxicity.train(table.where("doc_id < 400"), labels)
    found = toxicity.score(table.where("doc_id >= 400"), model).collect()
    assert sum((r.score >= 0.5) == toxic[r.doc_id] for r in found) >= 0.97 * len(found)
    assert all("vile" in s.text for r in found for s in r.sentences)
    assert {r.score for r in toxicity.score(docs.where("text is null or text = ''"), model).collect()} == {0.0}
    assert toxicity.toxicity_report(empty, labels).count() == 0


def test_conversations_survive_formatting(spark):
    # Made-up turns, some with the template's own control strings.
    odd = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", None, "", "a\n\nb<", "|im_end|>"]
    chats = [(1, t, ["system", "user", "assistant"][min(t, 1 + t % 2)], f"{t} " * (t % 90)) for t in range(700)]
    chats += [(2, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(odd)] + [(3, None, None, "x"), (3, 1, "user", "y")] * 2
    table = spark.createDataFrame(chats, "conv_id long, turn int, role string, text string")
    got = _result(chat_format.format_report(table))
    for conv in (1, 2, 3):
        turns = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in chats if c == conv)
        learned = "".join(x for _, r, x in turns if r == "assistant")
        assert got[conv][:4] == (len(turns), _sha("".join(f"{r}\n{x}\n" for _, r, x in turns)), len(learned), _sha(learned))
    windows = [r for r in chat_format.format_windows(table).collect() if r.conv_id == 1]
    assert len(windows) > 5 and all(w.text.startswith("<|im_start|>system\n") for w in windows)
    assert chat_format.format_report(table.limit(0)).count() == 0


def test_many_changed_copies_are_grouped_by_their_links(spark):
    pick = random.Random(11)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(50):  # made-up copies of one text, each changed in up to five places
        words = list(base)
        for place in pick.sample(range(120), i % 6):
            words[place] = f"x{pick.randrange(40)}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[s:s + 3]) for s in range(118)} for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.group_report(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {i: r[1] for i, r in _result(found).items()} == group


def test_sketches_never_show_more_differences_than_there_are():
    values = np.random.default_rng(3).integers(0, 2**63, 5000, dtype=np.uint64)
    sets = [values[:0], values[:1], values[:148], values[20:160], values[:3000], values[1000:]]
    words = near_duplicates.sketches(sets).reshape(len(sets), -1)
    for one, a in zip(sets, words):
        for two, b in zip(sets, words):
            bits = int(np.bitwise_count(a ^ b).sum())
            differences = len(np.setxor1d(one, two))
            assert bits <= differences and (bits >= 0.8 * differences or differences > 200)
