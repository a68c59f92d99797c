"""The quality classifier on small made-up texts, and its parts against plain versions."""

import random

import numpy as np
import pyarrow as pa

from ledgerlens.llm import quality_scores as Q
from ledgerlens.llm.sequences import slices

WORDS = "the river runs past an old mill where two friends often met and talked about far places".split()


def _good(rng):
    return "\n".join(" ".join(rng.choices(WORDS, k=rng.randint(5, 15))).capitalize() + "." for _ in range(rng.randint(2, 8)))


def _poor(rng):
    return rng.choice([lambda: " ".join([rng.choice(WORDS)] * rng.randint(20, 60)),
                       lambda: " ".join(w.upper() + "!!" for w in rng.choices(WORDS, k=40)),
                       lambda: " | ".join(rng.choices(WORDS, k=40))])()


def test_held_out_documents_get_the_right_side(spark):
    rng = random.Random(3)
    rows = [(i, _good(rng) if i % 4 else _poor(rng), int(i % 4 > 0), "extra") for i in range(600)]
    long = "\n".join(_good(rng) for _ in range(300))
    odd = [(1000, None, None, ""), (1001, "", None, ""), (1002, long, None, ""), (None, "no id", None, ""), (1003, "\n" * 9, 1, "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int, score string")
    found = {r.doc_id: r for r in Q.quality_scores(docs.drop("quality"), docs.select("doc_id", "quality", "text")).collect()}
    assert len(found) == len(rows + odd) and all(0 <= r.score <= 1 for r in found.values())
    asked = [(found[i], q) for i, _, q, _ in rows if found[i].held_out]
    assert len(asked) > 150 and np.mean([r.predicted == q for r, q in asked]) > 0.97
    assert found[1002].predicted == 1
    assert found[1000].score == found[1001].score


def test_one_kind_of_label_or_none(spark):
    docs = spark.createDataFrame([(i, "a b c") for i in range(9)], "doc_id long, text string")
    for label, expected in ((1, 1.0), (0, 0.0), (None, 0.5)):
        labels = spark.createDataFrame([(i, label) for i in range(9)], "doc_id long, quality int")
        assert {r.score for r in Q.quality_scores(docs, labels).collect()} == {expected}
    assert Q.quality_scores(docs.limit(0), labels).count() == 0


def test_statistics_equal_plain_counts():
    rng = random.Random(4)
    texts = [_good(rng) if i % 2 else _poor(rng) for i in range(40)] + ["", "one", "a a\na a\na a\n\n", "é É 1 # #"]
    found = np.vstack([Q.statistics(part) for part in slices(pa.array(texts), 700)])
    for text, row in zip(texts, found):
        words, lines = text.split(), [tuple(line.split()) for line in text.split("\n") if line.split()]
        triples = list(zip(words, words[1:], words[2:]))
        plain = dict(zip(Q.STATISTICS, row))
        assert np.isclose(plain["distinct_triples"], len(set(triples)) / max(len(triples), 1))
        assert np.isclose(plain["distinct_lines"], len(set(lines)) / max(len(lines), 1))
        assert np.isclose(plain["same_as_last"], sum(map(str.__eq__, words, words[1:])) / max(len(words), 1))
        assert np.isclose(plain["lone_symbols"], sum(w in set("#|&%$*<>") for w in words) / max(len(words), 1))
        assert np.isclose(plain["word_size"], np.log1p(len(text) / max(len(words), 1)))


def test_isotonic_fit_is_the_closest_rising_sequence():
    rng = np.random.default_rng(1)
    for _ in range(50):
        y, w = rng.random(7), rng.integers(1, 5, 7).astype(float)
        # The closest one is a maximum over starts of minima over ends of weighted means.
        mean = lambda i, j: (y[i:j + 1] * w[i:j + 1]).sum() / w[i:j + 1].sum()
        expected = [max(min(mean(i, j) for j in range(k, 7)) for i in range(k + 1)) for k in range(7)]
        assert np.allclose(Q.isotonic(y, w), expected)
