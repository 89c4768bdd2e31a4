"""Toxicity of texts by a classifier that ignores which group is mentioned.

A logistic model scores the words a text contains and how they begin, which
also catches rare forms of an insult.  In each labelled text that
names a group of people, the names are also swapped for those of other groups;
training penalises the squared change of the score, so that neutral mentions of
a group that is often insulted are not taken for insults.

The model is small: it is fitted on the driver to a fixed sample of labelled
texts, of which only the chosen words are collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import text_arrays
from fareline.llm.language_id import held_out
from fareline.llm.tables import stored, table

#: Names of groups of people; names in one line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender", "nonbinary"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "straight", "queer"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf", "autistic"),
    ("old", "young", "elderly"),
)


_BEGINNING = 4


def _words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash followed by that of its beginning, and where each text's begin (and the end)."""
    buf, at = text_arrays.joined(texts)
    starts, ends = text_arrays.word_spans(buf, text_arrays.ALPHANUMERIC)
    beginning = text_arrays.hash_spans(buf, starts, np.minimum(ends, starts + _BEGINNING))
    return np.stack([text_arrays.hash_spans(buf, starts, ends), text_arrays.mix(beginning)], 1).ravel(), 2 * np.searchsorted(starts, at)


def _swaps() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the identity terms, and of the next name in each one's line and of its beginning."""
    one = lambda word: _words([word.encode()])[0]
    pairs = sorted((one(a)[0], *one(b)) for line in IDENTITY_TERMS for a, b in zip(line, line[1:] + line[:1]))
    return np.array([a for a, _, _ in pairs], np.uint64), np.array([b for _, *b in pairs], np.uint64)


def _present(hashes: np.ndarray, at: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and number of each (sorted) feature that a text has, once."""
    place = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    found = np.flatnonzero(features[place] == hashes)
    pairs = np.unique((np.searchsorted(at, found, "right") - 1) * len(features) + place[found])
    return pairs // len(features), pairs % len(features)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each word (by sorted hash) and of any text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        if not len(self.features):
            return np.full(len(texts), 1 / (1 + np.exp(-self.bias)))
        text, feature = _present(*_words(texts), self.features)
        return 1 / (1 + np.exp(-self.bias - np.bincount(text, self.weights[feature], len(texts))))


def _fit(x: np.ndarray, swapped: np.ndarray, y: np.ndarray, fairness: float, ridge: float) -> tuple[np.ndarray, float]:
    """Newton's method for the logistic loss, the ridge and the penalty on changes by swaps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    change = x[:, :-1] - swapped
    penalty = np.diag(np.append(np.full(x.shape[1] - 1, ridge), 1e-3))
    penalty[:-1, :-1] += 2 * fairness * (change.T @ change)
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty @ weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + penalty, slope)
        weights -= step * min(1.0, 5 / max(1e-9, float(np.abs(step).max())))
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_words: int = 512, telling_by: float = 8.0, fairness: float = 1.0, ridge: float = 0.1) -> ToxicityModel:
    """Learns ``labels.toxic`` of a fixed sample of about ``max_rows`` labelled documents.

    The words and beginnings are those that tell toxic texts from others best
    (by the log likelihood ratio of their document counts, ``telling_by`` at
    least), and the identity terms.  A
    document with several labels is toxic if one says so; null labels and
    labels without a document are left out.  Without any the score is 0.5.
    """
    spark = documents.sparkSession
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_rows / max(1, labels.count()))
    chosen = labels.where(F.expr(f"pmod(xxhash64(doc_id), 1000000) < {int(share * 1_000_000)}"))
    # At most about max_rows small rows, so they can be sent to every task.
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-sample")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_arrays.pieces(batches):
            toxic = batch.column("toxic").to_numpy() > 0
            hashes, at = _words(texts)
            distinct = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
            words, which = np.unique(np.concatenate(distinct), return_inverse=True)
            toxic = np.repeat(toxic, [len(d) for d in distinct])
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(np.bincount(which, toxic, len(words))), pa.array(np.bincount(which, ~toxic, len(words)))], ["word", "toxic", "clean"])

    every = sample.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    n_toxic, n_clean = float(every[every.index > 0].sum()), float(every[every.index <= 0].sum())
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0 if n_toxic == n_clean else (5.0 if n_toxic else -5.0))
    both, all_ = F.col("toxic") + F.col("clean"), n_toxic + n_clean
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    ratio = sum(part(n, e) for n, e in (
        (F.col("toxic"), both * n_toxic / all_), (F.col("clean"), both * n_clean / all_),
        (n_toxic - F.col("toxic"), (all_ - both) * n_toxic / all_), (n_clean - F.col("clean"), (all_ - both) * n_clean / all_)))
    telling = (sample.mapInArrow(counts, "word long, toxic double, clean double").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where(ratio >= telling_by).orderBy(F.desc(ratio), "word").limit(max_words).select("word").toArrow())
    terms, other = _swaps()
    features = np.unique(np.concatenate([telling["word"].to_numpy().view(np.uint64), terms]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_arrays.pieces(batches):
            hashes, at = _words(texts)
            pairs = hashes.reshape(-1, 2)
            place = np.minimum(np.searchsorted(terms, pairs[:, 0]), len(terms) - 1)
            named = terms[place] == pairs[:, 0]
            cuts, out = np.arange(len(texts) + 1), []
            for words in (hashes, np.where(named[:, None], other[place], pairs).ravel()):
                text, feature = _present(words, at, features)
                out.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(text, cuts), pa.int32()), pa.array(feature.astype(np.int32))))
            yield pa.record_batch([batch.column("toxic"), *out], ["toxic", "has", "swapped"])

    seen = sample.mapInArrow(rows, "toxic int, has array<int>, swapped array<int>").toArrow()
    x, swapped = np.zeros((2, seen.num_rows, len(features)), np.float32)
    for to, column in ((x, "has"), (swapped, "swapped")):
        lists = seen[column].combine_chunks()
        to[np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()] = 1
    return ToxicityModel(features, *_fit(x, swapped, (seen["toxic"].to_numpy() > 0).astype(float), fairness, ridge))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row of ``documents`` as the struct ``document``, with ``score`` from 0 to 1; null and blank texts get that of a text without known words."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_arrays.pieces(batches):
            yield text_arrays.with_columns(batch, score=pa.array(sent.value.scores(texts)))

    packed = documents.select(F.struct("*").alias("document"))
    return packed.mapInArrow(run, f"document {packed.schema['document'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(documents, table(spark, tables_dir, "labels").where(~held_out(5, 0)))
    return score_toxicity(documents, model).select(
        "document.doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")).select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")
