"""Language of texts by unigram pieces, summed over all segmentations.

The vocabulary is a fixed public one: the letter pieces of a tokenizer's rank
file.  Each language has its own probabilities for them.  A word's probability
in a language is the sum over all ways to cut it into pieces of the product of
their probabilities (the forward algorithm); a text's is the product over its
words, which are runs of letters.  Training counts pieces by their expected
number over all segmentations and repeats that ``passes`` times.

Tasks score each distinct word of a batch once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import text_arrays
from fareline.llm.tables import stored, table

#: Runs of letters are scored in stretches of so many bytes, the last values of one being the first of the next.
STRETCH_BYTES = 32
#: Words scored at once, times languages.
_BLOCK = 1 << 12
#: Scores of words that a task keeps, times languages (8 bytes each).
_KNOWN = 1 << 21
_TINY = 1e-300
#: Share of the background that is dealt evenly, for letters and pieces that no language has.
_UNSEEN = 0.1


def read_pieces(path: str) -> list[bytes]:
    """The letter pieces of a rank file (``base64 rank`` lines), most common first, and all single letter bytes."""
    with open(path, "rb") as lines:
        ranked = [base64.b64decode(line.split()[0]).lstrip(b" ").lower() for line in lines if line.strip()]
    letters = [bytes([b]) for b in range(256) if text_arrays.ALPHABETIC[b] and not 65 <= b <= 90]
    return [p for p in dict.fromkeys(letters + ranked) if p and text_arrays.ALPHABETIC[list(p)].all()]


class Vocabulary:
    """Piece numbers by a 64-bit hash of the pieces' bytes; 0 is no piece.

    A piece whose slot in the look-up table is taken has the next free one.
    """

    def __init__(self, pieces: list[bytes]):
        self.pieces = [b"", *pieces]
        self.sizes = np.array([len(p) for p in self.pieces])
        self.longest = int(self.sizes.max())
        self.keys = np.zeros(len(self.pieces), np.uint64)
        for size in np.unique(self.sizes[1:]):
            own = np.flatnonzero(self.sizes == size)
            self.keys[own] = self._hashes(np.frombuffer(b"".join(self.pieces[i] for i in own), np.uint8).reshape(-1, size).T)[-1][0]
        self.bits = 4 + len(self.pieces).bit_length()
        self.slots = np.zeros(1 << self.bits, np.int32)
        for number, slot in enumerate(self._slot(self.keys)[1:].tolist(), 1):
            while self.slots[slot]:
                slot = (slot + 1) % len(self.slots)
            self.slots[slot] = number

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _hashes(self, letters: np.ndarray) -> list[np.ndarray]:
        """For each size from 1 to that of the longest piece, the hashes of so many letters from each place of each word."""
        letters, out = letters.astype(np.uint64) + np.uint64(1), []
        for size in range(1, min(self.longest, len(letters)) + 1):
            ends = letters[size - 1 :]
            out.append(out[-1][:-1] * np.uint64(0x5851F42D4C957F2D) + ends if out else ends)
        return out

    def find(self, letters: np.ndarray) -> list[np.ndarray]:
        """For each size from 1, the numbers of the pieces that begin at each place."""
        found = []
        for keys in self._hashes(letters):
            slot = self._slot(keys)
            number = self.slots[slot]
            there = np.nonzero(number)
            while len(there[0]):
                other = self.keys[number[there]] != keys[there]
                there = tuple(t[other] for t in there)
                slot[there] = (slot[there] + 1) % len(self.slots)
                number[there] = self.slots[slot[there]]
                there = tuple(t[number[there] > 0] for t in there)
            found.append(number)
        return found


def _forward(found: list[np.ndarray], chance: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Probability of each word up to each place: (letters + 1, words, languages), of which ``before`` has the first."""
    width = len(found[0])
    total = np.zeros((width + 1, *before.shape[1:]))
    total[: len(before)] = before
    for end in range(len(before), width + 1):
        for size in range(1, min(len(found), end) + 1):
            number = found[size - 1][end - size]
            there = np.flatnonzero(number)
            if len(there):
                total[end, there] += total[end - size, there] * chance[number[there]]
    return total


@dataclass(frozen=True)
class _Words:
    """Runs of letters in ``buf``, longest first."""

    buf: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def letters(self, n: int, first: int, last: int) -> np.ndarray:
        """Letters ``first`` to ``last`` of the first ``n`` words; 0 after a word's end."""
        place = np.arange(first, min(last, int(self.sizes[0])))[:, None]
        return np.where(place < self.sizes[:n], self.buf[np.minimum(self.starts[:n] + place, len(self.buf) - 1)], 0)

    def stretches(self, vocabulary: Vocabulary, chance: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each stretch: where it begins, the values it begins with, what they were divided by, those up to each place, and the pieces there."""
        n, first, at = len(self.sizes), 0, 0
        before, scale = np.ones((1, n, chance.shape[1])), np.ones((n, chance.shape[1]))
        while n:
            found = vocabulary.find(self.letters(n, first, at + STRETCH_BYTES))
            total = _forward(found, chance, before)
            yield first, before, scale, total, found
            at += STRETCH_BYTES
            n = int(np.searchsorted(-self.sizes, -at, "left"))
            carried = total[-vocabulary.longest - 1 :, :n]
            scale = np.maximum(carried[-1], _TINY)
            before, first = carried / scale, at + 1 - len(carried)

    def log_chances(self, vocabulary: Vocabulary, chance: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability in each language."""
        logs = np.zeros((len(self.sizes), chance.shape[1]))
        for first, before, scale, total, _ in self.stretches(vocabulary, chance):
            n = len(scale)
            logs[:n] += np.log(scale)
            ended = np.flatnonzero(self.sizes[:n] - first < len(total))
            logs[ended] += np.log(np.maximum(total[self.sizes[ended] - first, ended], _TINY))
        return logs

    def expected(self, vocabulary: Vocabulary, chance: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected number of each piece in the words, which occur ``times``, in one language."""
        # Of all but the last stretch only the first values are held; the rest is worked out again on the way back.
        begun = []
        for first, before, scale, total, found in self.stretches(vocabulary, chance):
            begun.append((first, before, scale))
        total = total[:, :, 0]
        counts, carried = np.zeros(len(chance)), np.zeros((0, 0))
        for first, before, scale in reversed(begun):
            n = len(scale)
            if first != begun[-1][0]:
                found = vocabulary.find(self.letters(n, first, first + len(before) - 1 + STRETCH_BYTES))
                total = _forward(found, chance, before)[:, :, 0]
            after, numbers, shares = np.zeros(total.shape), [], []
            after[len(after) - len(carried) :, : carried.shape[1]] = carried
            ended = np.flatnonzero((self.sizes[:n] - first < len(total)) & (self.sizes[:n] - first >= len(before)))
            after[self.sizes[ended] - first, ended] = times[ended] / np.maximum(total[self.sizes[ended] - first, ended], _TINY)
            for end in range(len(total) - 1, len(before) - 1, -1):
                for size in range(1, min(len(found), end) + 1):
                    number = found[size - 1][end - size]
                    there = np.flatnonzero(number)
                    part = chance[number[there], 0] * after[end, there]
                    after[end - size, there] += part
                    if len(there):
                        numbers.append(number[there])
                        shares.append(part * total[end - size, there])
            counts += np.bincount(np.concatenate(numbers), np.concatenate(shares), len(chance)) if numbers else 0
            carried = after[: len(before)] / scale[:, 0]
        return counts


def _letter_runs(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in lower case, starts and ends of their runs of letters, and the text of each."""
    buf, at = text_arrays.joined(texts)
    starts, ends = text_arrays.word_spans(buf, text_arrays.ALPHABETIC)
    return buf, starts, ends, np.searchsorted(at, starts, "right") - 1


def _blocks(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray, languages: int) -> Iterator[tuple[np.ndarray, _Words]]:
    """The words in blocks of similar length, with their numbers."""
    order = np.argsort(starts - ends, kind="stable")
    for own in np.split(order, range(max(64, _BLOCK // languages), len(order), max(64, _BLOCK // languages))):
        if len(own):
            yield own, _Words(buf, starts[own], (ends - starts)[own])


@dataclass(frozen=True)
class LanguageModel:
    """``chance[piece, language]`` over ``vocabulary``, and the languages' names."""

    vocabulary: Vocabulary
    languages: list[str]
    chance: np.ndarray

    def log_chances(self, texts: list[bytes | None], known: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """Natural log of each text's probability in each language.

        ``known`` keeps the scores of words for the next call with the same dictionary.
        """
        buf, starts, ends, text = _letter_runs(texts)
        hashes, first, which = np.unique(text_arrays.hash_spans(buf, starts, ends), return_index=True, return_inverse=True)
        score, new = np.zeros((len(first), len(self.languages))), np.arange(len(first))
        if known:
            place = np.minimum(np.searchsorted(known["hashes"], hashes), len(known["hashes"]) - 1)
            old = known["hashes"][place] == hashes
            score[old], new = known["scores"][place[old]], np.flatnonzero(~old)
        for own, words in _blocks(buf, starts[first[new]], ends[first[new]], max(1, len(self.languages))):
            score[new[own]] = words.log_chances(self.vocabulary, self.chance)
        if known is not None and len(hashes):
            # All words so far, or only these once they would be too many.
            if known and (len(known["hashes"]) + len(new)) * len(self.languages) <= _KNOWN:
                at = np.searchsorted(known["hashes"], hashes[new])
                known.update(hashes=np.insert(known["hashes"], at, hashes[new]), scores=np.insert(known["scores"], at, score[new], 0))
            else:
                known.update(hashes=hashes, scores=score)
        return np.stack([np.bincount(text, score[which, k], len(texts)) for k in range(len(self.languages))], 1) if self.languages else np.zeros((len(texts), 0))

    def with_background(self) -> LanguageModel:
        """Adds, as the last language, one of single letters as common as in all languages together.

        Of longer pieces it has only those that no language has, and has them
        more often than any, so it explains a text better than a language only
        if the text has few of the language's own.
        """
        if not self.languages:
            return self
        pieces, sizes = self.vocabulary.pieces, self.vocabulary.sizes
        letters = np.bincount(np.frombuffer(b"".join(pieces), np.uint8), np.repeat(self.chance.mean(1), sizes), 256)
        single = np.flatnonzero(sizes == 1)
        often = letters[[pieces[i][0] for i in single]]
        unknown = (self.chance < 2 * self.chance[1:].min(0)).all(1) & (sizes > 0)
        background = np.where(unknown, np.maximum(2 * self.chance.max(1), _UNSEEN / len(pieces)), 0.0)[:, None]
        background[single, 0] = (1 - _UNSEEN) * often / often.sum() + _UNSEEN / len(single)
        return LanguageModel(self.vocabulary, [*self.languages, ""], np.hstack([self.chance, background]))


def _sample(labelled: DataFrame, max_rows: int) -> tuple[DataFrame, list[str]]:
    """About ``max_rows`` distinct rows of each language, all of a smaller one, and every language's name."""
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("doc_id", "text").alias("key"))
    sizes = stored(labelled.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")), "language-sizes")
    # Counts err by 5 %; a language that may be small enough is taken whole.
    share = F.when(F.col("n") <= 1.2 * max_rows, 1.0).otherwise(max_rows / F.col("n"))
    chosen = labelled.join(F.broadcast(sizes), "lang").where(F.shiftrightunsigned("key", 11) / float(1 << 53) < share)
    # Each pass over the sample takes long for its size, so it is dealt to all cores.
    rows = chosen.select("text", "lang", "key").distinct().select("text", "lang").repartition(labelled.sparkSession.sparkContext.defaultParallelism)
    return stored(rows, "language-sample"), sorted(r[0] for r in sizes.select("lang").collect())


def train(labelled: DataFrame, pieces_path: str, max_rows: int = 2_500, passes: int = 3) -> LanguageModel:
    """Learns every non-null ``lang`` of ``labelled`` from a fixed sample of its texts.

    About ``max_rows`` distinct rows (``doc_id`` and ``text``) of each language
    are used, and all rows of a language that has no more.
    """
    vocabulary = Vocabulary(read_pieces(pieces_path))
    sample, languages = _sample(labelled, max_rows)
    n = len(vocabulary.pieces)
    chance = np.repeat((30.0 ** -vocabulary.sizes)[:, None], len(languages), 1)
    chance[0] = 0
    for _ in range(passes):
        sent = sample.sparkSession.sparkContext.broadcast((vocabulary, languages, chance))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            vocabulary, languages, chance = sent.value
            counts = np.zeros(chance.shape)
            for batch, texts in text_arrays.pieces(batches):
                lang = batch.column("lang").to_pylist()
                for k in {languages.index(x) for x in lang}:
                    buf, starts, ends, _ = _letter_runs([t for t, x in zip(texts, lang) if x == languages[k]])
                    _, first, times = np.unique(text_arrays.hash_spans(buf, starts, ends), return_index=True, return_counts=True)
                    for own, words in _blocks(buf, starts[first], ends[first], 1):
                        counts[:, k] += words.expected(vocabulary, chance[:, k : k + 1], times[own])
            piece, language = np.nonzero(counts)
            yield pa.record_batch([pa.array(piece), pa.array(language), pa.array(counts[piece, language])], ["piece", "language", "times"])

        times = sample.mapInArrow(run, "piece long, language long, times double").groupBy("piece", "language").agg(F.sum("times").alias("times")).toArrow()
        counts = np.full((n, len(languages)), 0.1)
        counts[times["piece"].to_numpy(), times["language"].to_numpy()] += times["times"].to_numpy()
        counts[0] = 0
        chance = counts / counts.sum(0)
    return LanguageModel(vocabulary, languages, chance)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row of ``documents`` as the struct ``document``, with ``lang_pred``, ``score`` and ``explained``.

    ``score`` is the predicted language's share of the text's probability over
    all languages, which count alike beforehand.  A text that is null or has no
    letter is ``und`` with score 0, as is every text if no language was learned.
    Of equally likely languages the first by name is predicted.  ``explained``
    tells whether that language makes the text likelier than its letters alone
    do; texts in none of the learned languages are not explained.
    """
    sent = documents.sparkSession.sparkContext.broadcast((model.languages, model.with_background()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (languages, model), words = sent.value, {}
        for batch, texts in text_arrays.pieces(batches):
            logs, background = np.split(model.log_chances(texts, words), [len(languages)], 1)
            known = np.array([bool(t) and (bytes(t).isascii() and any(text_arrays.ALPHABETIC[list(set(t))]) or any(map(str.isalpha, set(t.decode())))) for t in texts], bool)
            if languages:
                best = logs.argmax(1)
                share = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
                explained = known & (logs.max(1) > background[:, 0])
            else:
                best, share, known = np.zeros(len(texts), int), np.zeros(len(texts)), known & False
                explained = known
            names = [languages[k] if ok else "und" for k, ok in zip(best, known)]
            yield text_arrays.with_columns(batch, lang_pred=pa.array(names, pa.string()), score=pa.array(np.where(known, share, 0.0)), explained=pa.array(explained))

    packed = documents.select(F.struct("*").alias("document"))
    return packed.mapInArrow(run, f"document {packed.schema['document'].dataType.simpleString()}, lang_pred string, score double, explained boolean")


def default_pieces() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def held_out(folds: int, fold: int):
    """Whether a document is kept from training: CRC-32 of its id's text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths of them."""
    documents = table(spark, tables_dir, "documents")
    model = train(documents.where(~held_out(5, 0)), default_pieces())
    return identify(documents.select("doc_id", "text"), model).select("document.doc_id", "lang_pred", "score").select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
