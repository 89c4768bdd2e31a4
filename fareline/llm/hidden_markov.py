"""Language-model scores of texts by a hidden Markov model over words.

A text is its words and one end token.  A latent state emits a word class, and
the class a word: ``p(word | state) = p(class | state) * p(word | class)``.
The class of a word is a bucket of its ending, so it needs no look-up; the
end token has a class of its own.

* Baum-Welch learns states from the class sequences of all training texts:
  each task sums expected counts over its whole texts, Spark adds up the tasks'.
* Word counts cover all training texts.  The most common words are sent to the
  tasks; the others are joined.
* Scores are exact: stretches become products of transition matrices at once,
  rescaled on the way, and are then multiplied in order, so a text of any
  length takes few steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import text_arrays
from fareline.llm.language_id import held_out
from fareline.llm.tables import stored, table

CLASSES, STRETCH = 2048, 64
_PARTS = 6
#: Most common words that tasks hold (16 bytes each).
_COMMON = 1 << 19
#: Distinct words whose counts a task gathers before it hands them on.
_GATHER = 1 << 20
_END = np.uint64(0)


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token, and where each text's tokens start (and the end)."""
    buf, at = text_arrays.joined(texts)
    starts, ends = text_arrays.word_spans(buf)
    hashes = np.maximum(text_arrays.hash_spans(buf, starts, ends), np.uint64(1))
    ending = np.zeros(len(starts), np.uint32)
    for back in (1, 2, 3):
        ending = ending << np.uint32(8) | buf[np.maximum(ends - back, starts)]
    classes = 1 + text_arrays.mix(ending.astype(np.uint64)) % np.uint64(CLASSES - 1)
    last = np.searchsorted(starts, at[1:])
    return np.insert(hashes, last, _END), np.insert(classes.astype(np.int64), last, 0), np.concatenate([[0], last + np.arange(1, len(texts) + 1)])


def _stretches(classes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of STRETCH classes (-1 after a text's end), the text of each row, and whether it begins the text."""
    rows = -(-np.diff(at) // STRETCH)
    text = np.repeat(np.arange(len(rows)), rows)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)
    places = at[text, None] + nth[:, None] * STRETCH + np.arange(STRETCH)
    inside = places < at[text + 1, None]
    return np.where(inside, classes[np.minimum(places, len(classes) - 1)], -1), text, nth == 0


@dataclass(frozen=True)
class StateModel:
    """Chances of the first state, of the next by state, and of classes by state (a last row of ones for padding)."""

    first: np.ndarray
    following: np.ndarray
    emits: np.ndarray

    def _products(self, rows: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of each row's classes and last state by the state before the row, scaled, and the logs of the scales."""
        states, logs = len(self.first), np.zeros(len(rows))
        # After a text's end states still follow each other, which leaves their sum as it is.
        emits, following = self.emits.astype(float), self.following.astype(float)
        following /= following.sum(1, keepdims=True)
        product = np.where(begins[:, None, None], np.eye(states), following) * emits[rows[:, 0]][:, None]
        for t in range(1, STRETCH):
            product = (product.reshape(-1, states) @ following).reshape(product.shape)
            product *= emits[rows[:, t]][:, None]
            if t % 8 == 7:
                top = product.max((1, 2))
                product /= top[:, None, None]
                logs += np.log(top)
        return product, logs

    def expected(self, rows: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Expected numbers of first states, transitions and emissions in whole texts, end to end.

        Forward and backward values go from row to row of a text first; all rows are then counted at once.
        """
        begin = np.flatnonzero(begins)
        length = np.diff(np.append(begin, len(rows)))
        begin = begin[np.argsort(-length, kind="stable")]
        length = -np.sort(-length)
        before, after = np.repeat(self.first[None].astype(float), len(rows), 0), np.ones((len(rows), len(self.first)))
        if length[0] > 1:
            product = self._products(rows, begins)[0]
            with_rows = [begin[: np.searchsorted(-length, -nth, "left")] + nth for nth in range(int(length[0]))]
            share = lambda x: x / x.sum(1, keepdims=True)
            for own in with_rows[1:]:
                before[own] = share(np.einsum("ni,nij->nj", before[own - 1], product[own - 1]))
            for own in reversed(with_rows[1:]):
                after[own - 1] = share(np.einsum("nij,nj->ni", product[own], after[own]))
        return sum(self._counts(rows[i : i + 1024], begins[i : i + 1024], before[i : i + 1024], after[i : i + 1024]) for i in range(0, len(rows), 1024))

    def _counts(self, rows: np.ndarray, begins: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The counts of ``rows``, given the states before them and the chances of what follows by the last state."""
        states, n = len(self.first), len(rows)
        before, columns = before.astype(np.float32), np.ascontiguousarray(rows.T)
        chance = self.emits[columns]
        ahead, scale = np.empty((STRETCH, n, states), np.float32), np.empty((STRETCH, n, 1), np.float32)
        now = np.where(begins[:, None], before, before @ self.following) * chance[0]
        for t in range(STRETCH):
            if t:
                now = (ahead[t - 1] @ self.following) * chance[t]
            np.dot(now, np.ones((states, 1), np.float32), out=scale[t])
            np.divide(now, scale[t], out=ahead[t])
        back, moves = (after / (ahead[-1] * after).sum(1, keepdims=True)).astype(np.float32), np.zeros((states, states))
        chance /= scale
        seen = np.empty((states, STRETCH, n), np.float32)
        for t in range(STRETCH - 1, -1, -1):
            seen[:, t] = (ahead[t] * back).T
            back *= chance[t]
            moves += (ahead[t - 1] if t else before).T @ (back * ((columns[t] >= 0) & (~begins | (t > 0)))[:, None])
            back = back @ self.following.T
        # Class -1 comes last and is dropped: there is no token.
        place = np.where(columns >= 0, columns, CLASSES).ravel()
        emitted = [np.bincount(place, own.ravel(), CLASSES + 1)[:-1] for own in seen]
        return np.concatenate([seen[:, 0, begins].sum(1), (moves * self.following).ravel(), *emitted])

    @staticmethod
    def of(counts: np.ndarray, states: int) -> StateModel:
        first, moves, emitted = counts[:states], counts[states : states * (states + 1)].reshape(states, states), counts[states * (states + 1) :].reshape(states, CLASSES)
        share = lambda x, more: (x + more) / (x + more).sum(-1, keepdims=True)
        overall = share(emitted.sum(0), 0.01)
        return StateModel(*(x.astype(np.float32) for x in (share(first, 0.1), share(moves, 0.1), np.vstack([share(emitted, 10 * overall).T, np.ones(states)]))))

    def log_chances(self, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each text's whole class sequence."""
        rows, text, begins = _stretches(classes, at)
        product, logs = self._products(rows, begins)
        first = self.first.astype(float)
        total, now = np.bincount(text, logs, len(at) - 1), np.repeat(first[None] / first.sum(), len(at) - 1, 0)
        begin = np.flatnonzero(begins)
        length = np.diff(np.append(begin, len(rows)))
        order = np.argsort(-length, kind="stable")
        for nth in range(int(length.max(initial=0))):
            own = order[: np.searchsorted(-length[order], -nth, "left")]
            now[own] = np.einsum("ni,nij->nj", now[own], product[begin[own] + nth])
            size = now[own].sum(1)
            now[own] /= size[:, None]
            total[own] += np.log(size)
        return total


def learn_states(texts: DataFrame, states: int = 6, sweeps: int = 2) -> StateModel:
    """Baum-Welch over all rows of ``texts`` (column ``text``), ``sweeps`` times.

    The texts are dealt into parts.  After each part its expected counts
    replace those of its last turn, and the model is made from the sum over
    parts, so it improves many times in one sweep.
    """

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own in text_arrays.pieces(batches):
            _, classes, at = _tokens(own)
            rows, text, begins = _stretches(classes, at)
            marked = np.hstack([begins[:, None], rows]).astype(np.int16)
            yield pa.record_batch([pa.array([marked[text % _PARTS == i].tobytes()], pa.binary()) for i in range(_PARTS)], names)

    names = [f"part_{i}" for i in range(_PARTS)]
    stretches = stored(texts.mapInArrow(sequences, ", ".join(f"{x} binary" for x in names)), "class-sequences")
    size = states * (states + 1 + CLASSES)
    # States start from classes dealt by a fixed rule, and stay with a text for long.
    lean = np.random.RandomState(7).gamma(2.0, size=(states, CLASSES))
    counts = np.concatenate([np.ones(states), (1000 * (np.eye(states) * 20 * states + 1)).ravel(), (1000 * lean).ravel()])
    latest: dict[str, np.ndarray] = {}
    for name in names * sweeps:
        sent = texts.sparkSession.sparkContext.broadcast(StateModel.of(counts, states))

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                for packed in batch.column(0):
                    # The first number of a row tells whether it begins a text.
                    rows = np.frombuffer(packed.as_buffer(), np.int16).reshape(-1, STRETCH + 1)
                    begin = np.flatnonzero(rows[:, 0])
                    cuts = np.unique(np.append(begin[np.searchsorted(begin, np.arange(0, begin[-1] + 1, 1024))], len(rows))) if len(rows) else []
                    for a, b in zip(cuts[:-1], cuts[1:]):
                        total += sent.value.expected(rows[a:b, 1:], rows[a:b, 0] > 0)
            there = np.flatnonzero(total)
            yield pa.record_batch([pa.array(there), pa.array(total[there])], ["place", "n"])

        summed = stretches.select(name).mapInArrow(count, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        latest[name] = np.zeros(size)
        latest[name][summed["place"].to_numpy()] = summed["n"].to_numpy()
        counts = sum(latest.values())
    return StateModel.of(counts, states)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (a hash; 0 for the end token), its ``class`` and its number ``n`` in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            words, classes, times = (np.concatenate(x) for x in zip(*held))
            words, first, which = np.unique(words, return_index=True, return_inverse=True)
            return words, classes[first], np.bincount(which, times, len(words)).astype(np.int64)

        def batch_of(words, classes, times) -> pa.RecordBatch:
            return pa.record_batch([pa.array(words.view(np.int64)), pa.array(classes.astype(np.int32)), pa.array(times)], ["word", "class", "n"])

        for _, own in text_arrays.pieces(batches):
            hashes, classes, _ = _tokens(own)
            words, first, times = np.unique(hashes, return_index=True, return_counts=True)
            held.append((words, classes[first], times))
            if sum(len(x[0]) for x in held) > _GATHER:
                held = [merged()]
                if len(held[0][0]) > _GATHER // 2:
                    yield batch_of(*held.pop())
        if held:
            yield batch_of(*merged())

    return texts.mapInArrow(run, "word long, class int, n long").groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


def score_texts(documents: DataFrame, training: Column, states: int = 6, sweeps: int = 2) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``documents``.

    The rows where ``training`` is true are learned from.  Scores are log10
    probabilities: ``base_score`` by single words with one added to each count
    and to that of all unknown words together, ``score`` by the hidden Markov
    model, with words in their classes smoothed alike.  ``n_known`` counts the
    tokens seen in training.  Words are runs of anything but ASCII white space,
    ASCII letters in lower case.  A null text is empty: its only token is the
    end.  Repeated rows are scored one by one, and other columns are ignored.
    """
    spark, texts = documents.sparkSession, documents.where(training).select("text")
    model = learn_states(texts, states, sweeps)
    counts = stored(count_words(texts), "word-counts")
    per_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    sizes = np.ones(CLASSES)
    sizes[per_class["class"].to_numpy()] += per_class["n"].to_numpy() + per_class["words"].to_numpy()
    tokens, words = int(sum(per_class["n"].to_pylist())), int(sum(per_class["words"].to_pylist()))
    common = counts.orderBy(F.desc("n"), "word").limit(_COMMON).select("word", "n").toArrow()
    known, times = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(known)
    sent = spark.sparkContext.broadcast((model, np.log10(sizes), known[order], times[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, class_logs, known, times = sent.value
        logs, row = np.log10(times + 1.0), TaskContext.get().partitionId() << 40
        for batch, own in text_arrays.pieces(batches):
            hashes, classes, at = _tokens(own)
            text = np.repeat(np.arange(len(own)), np.diff(at))
            distinct, which = np.unique(hashes, return_inverse=True)
            place = np.minimum(np.searchsorted(known, distinct), max(0, len(known) - 1))
            found = known[place] == distinct if len(known) else np.zeros(len(distinct), bool)
            gain = np.where(found, logs[place], 0.0) if len(known) else np.zeros(len(distinct))
            found = found[which]
            rare = np.flatnonzero(~found)
            per_text = lambda weights: np.bincount(text, weights, len(own))
            cuts = pa.array(np.searchsorted(text[rare], np.arange(len(own) + 1)), pa.int32())
            yield pa.record_batch([
                pa.array(row + np.arange(len(own))), batch.column("doc_id"), pa.array(np.diff(at)), pa.array(per_text(found).astype(np.int64)), pa.array(per_text(gain[which])),
                pa.array(model.log_chances(classes, at) / np.log(10) - per_text(class_logs[classes])), pa.ListArray.from_arrays(cuts, pa.array(hashes[rare].view(np.int64)))],
                ["row", "doc_id", "n_tokens", "n_common", "gain", "classes_score", "rare"])
            row += len(own)

    scored = stored(documents.select("doc_id", "text").mapInArrow(run, "row long, doc_id long, n_tokens long, n_common long, gain double, classes_score double, rare array<long>"), "word-scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_gain")))
    gain = F.col("gain") + F.coalesce("rare_gain", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (gain - F.col("n_tokens") * float(np.log10(tokens + words + 1))).alias("base_score"), (gain + F.col("classes_score")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document by a model of six sevenths of them."""
    scores = score_texts(table(spark, tables_dir, "documents"), ~held_out(7, 2))
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
