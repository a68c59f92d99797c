"""Score documents for toxicity and point to the sentences that cause it.

Only whole documents are labelled, so this is multiple-instance learning: a document is
toxic if at least one of its sentences is. Each sentence gets a probability from its
words, and noisy-or combines them. Training pushes the label through that combination to
the sentences, which is why the model can name them afterwards.

Long texts must not be toxic for their length alone. So only sentences with a telling word
carry any risk, and of those that are probably harmless, a score counts the worst one only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.repeats import texts_of
from ledgerlens.llm.sequences import PUNCTUATION, Slice, slices
from ledgerlens.llm.storage import stored

FEATURES = 1 << 18
STEMS = (4, 6)
# Only features that toxic documents have clearly more often get a weight: in at least so
# many documents, and so many standard deviations above the mean. Others would name single
# documents.
LEAST_DOCUMENTS = 5
LEAST_EXCESS = 6.0
# Sentences with a smaller probability don't add up.
HARMLESS = 0.3
SENTENCE_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


def sentence_words(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features and the sentence of each; then for each sentence its text and the byte at
    which it starts. Only sentences with words count.

    A word gives itself and its first four and six bytes as features, since languages
    inflect the ends of words."""
    prints, starts, stops = part.word_bounds(True, PUNCTUATION)
    text = np.searchsorted(part.offsets, starts, "right") - 1
    ends = np.cumsum(SENTENCE_ENDS[part.data])[starts] if len(starts) else starts
    new = np.ones(len(starts), bool)
    new[1:] = (ends[1:] != ends[:-1]) | (text[1:] != text[:-1])
    features = np.stack([prints.of(starts, np.minimum(stops, starts + size)) + np.uint64(size)
                         for size in STEMS] + [prints.of(starts, stops)], axis=1)
    return ((features.ravel() % np.uint64(FEATURES)).astype(np.int32), np.repeat(np.cumsum(new) - 1, len(STEMS) + 1),
            text[new], starts[new])


@dataclass
class SentenceModel:
    weights: np.ndarray
    bias: float

    def sentence_scores(self, words: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
        """Log-odds of each sentence; minus infinity for those without a telling word."""
        weights = self.weights[words]
        told = np.bincount(sentence, weights != 0, n) > 0
        return np.where(told, np.bincount(sentence, weights, n) + self.bias, -np.inf)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(words: np.ndarray, sentence: np.ndarray, document: np.ndarray, label: np.ndarray,
        steps: int = 80, rate: float = 0.25, decay: float = 1e-4) -> SentenceModel:
    """Fit word weights by Adam on the noisy-or likelihood of the document labels. Both
    classes weigh the same, since toxic documents are rare."""
    model = SentenceModel(np.zeros(FEATURES), -5.0)
    if not len(words) or label.min() == label.max():
        return model
    model.weights[words] = 1e-9  # marks the telling words
    share = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean())) / len(label)
    first, second = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, steps + 1):
        z = model.sentence_scores(words, sentence, len(document))
        clean = np.exp(np.maximum(np.bincount(document, -np.logaddexp(0, z), len(label)), -40))
        pull = np.where(label == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * share
        slope = pull[document] * _sigmoid(z)
        gradient = np.append(np.bincount(words, slope[sentence], FEATURES) + decay * model.weights, slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)
        model.weights -= move[:-1]
        model.bias -= move[-1]
    return model


def telling_features(labelled: DataFrame) -> np.ndarray:
    """Which features occur in toxic documents clearly more often than chance allows."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                features, sentence, text, _ = sentence_words(part)
                owner, feature = np.divmod(np.unique(text[sentence].astype(np.int64) * FEATURES + features), FEATURES)
                yield pa.RecordBatch.from_arrays([batch.column(2).take(pa.array(owner + part.first)),
                                                  pa.array(feature, pa.int32())], names=["toxic", "feature"])

    documents, toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    mean = (toxic or 0) / max(documents, 1)
    excess = F.col("toxic") - F.col("n") * mean
    found = (labelled.mapInArrow(scan, "toxic int, feature int").groupBy("feature")
             .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
             .where((F.col("n") >= LEAST_DOCUMENTS) & (excess >= LEAST_EXCESS * F.sqrt(F.col("n") * mean * (1 - mean))))
             .select("feature").toArrow())
    known = np.zeros(FEATURES, bool)
    known[found.column(0).to_numpy()] = True
    return known


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 12_000) -> SentenceModel:
    """Learn from ``labels`` (doc_id and toxic). At most ``most_documents`` labelled
    documents are used, chosen by a hash of their id. The driver only gets their number of
    sentences and the telling features in them."""
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents))
    labelled = stored(texts_of(docs).join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    known = telling_features(labelled)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                features, sentence, text, _ = sentence_words(part)
                n = part.last - part.first
                features, sentence = features[known[features]], sentence[known[features]]
                first = np.searchsorted(text, np.arange(n + 1))
                cut = np.searchsorted(sentence, first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).slice(part.first, n), pa.array(np.diff(first), pa.int32()),
                     *(pa.array([x[a:b].astype("<i4").tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary())
                       for x in (features, sentence - np.repeat(first[:-1], np.diff(cut))))],
                    names=["toxic", "sentences", "features", "sentence"])

    rows = labelled.mapInArrow(scan, "toxic int, sentences int, features binary, sentence binary").toArrow()
    counts = rows.column("sentences").to_numpy().astype(np.int64)
    features, sentence = ([np.frombuffer(x, "<i4") for x in rows.column(c).to_pylist()] for c in ("features", "sentence"))
    none = np.zeros(0, np.int64)
    return fit(np.concatenate(features or [none]),
               np.concatenate([s + n for s, n in zip(sentence, np.cumsum(counts) - counts)] or [none]),
               np.repeat(np.arange(len(counts)), counts), rows.column("toxic").to_numpy())


def score(docs: DataFrame, model: SentenceModel, offending: float = 0.5) -> DataFrame:
    """Score every text: doc_id, score (0 to 1) and sentences (those with a probability of
    ``offending`` or more, in order, with it).

    ``docs`` needs doc_id and text; other columns are ignored. There is one row per input
    row. Null and empty texts have no sentences and score 0."""
    weights, bias = model.weights.astype(np.float32), model.bias

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SentenceModel(weights, bias)
        for batch in batches:
            for part in slices(batch.column(1)):
                words, sentence, text, starts = sentence_words(part)
                z, n = own.sentence_scores(words, sentence, len(text)), part.last - part.first
                found = [[] for _ in range(n)]
                p = _sigmoid(z)
                weak, safe = p < HARMLESS, -np.logaddexp(0, z)
                worst = np.zeros(n)
                np.minimum.at(worst, text[weak], safe[weak])
                scores = -np.expm1(np.bincount(text, np.where(weak, 0, safe), n) + worst)
                for i in np.flatnonzero(p >= offending):
                    found[text[i]].append({"text": _sentence(part, starts[i]), "score": float(p[i])})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, n), pa.array(np.clip(scores, 0, 1) + 0.0),
                     pa.array(found, pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())])))],
                    names=["doc_id", "score", "sentences"])

    return texts_of(docs).mapInArrow(scan, "doc_id long, score double, sentences array<struct<text:string,score:double>>")


def _sentence(part: Slice, start: int) -> str:
    """The text of a sentence, from its first word to its end mark or the end of the text."""
    limit = part.offsets[np.searchsorted(part.offsets, start, "right")]
    ends = np.flatnonzero(SENTENCE_ENDS[part.data[start:limit]])
    return part.data[start:start + ends[0] + 1 if len(ends) else limit].tobytes().decode(errors="replace").strip()


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, for measuring the model."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of each document by a model that never saw the labels of held-out ones."""
    model = train(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
