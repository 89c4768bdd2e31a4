"""Ranked lexical search of many queries in all documents, by matrix products.

A document's score for a query adds up, over the query's terms, the term's weight
times its impact in the document; both are whole numbers.  For a block of queries
that is a matrix product: the queries' weights (queries by terms) times the
documents' impacts (terms by documents).  Tasks multiply dense tiles of both with
BLAS: the terms of a tile are consecutive ones of the queries' vocabulary, its
queries those that have any of them, and its documents a few hundred at a time.

Floating-point numbers of 64 bits hold whole numbers exactly below ``2 ** 53``.  Tiles
are cut so that no sum within one can reach that, and their results are added up
as integers, so scores are exact whatever the order of additions.

Each task keeps the best documents of each query, ties included until the smaller
ids are known, and the final ranking is made from those.

The corpus is read twice for each block of queries: for counts, then for scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fareline.llm import text_arrays
from fareline.llm.tables import stored, table

#: Terms (repeats included) of the queries of one block.
_BLOCK = 1 << 15
#: Terms and documents of a tile.
_TERMS, _DOCUMENTS = 512, 256
#: No impact reaches this.
_MOST = 10**6
#: Whole numbers below this are exact in floating point.
_EXACT = 1 << 53


def _terms(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    return text_arrays.words(texts, text_arrays.ALPHANUMERIC)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted term hashes of each query that has any."""
    for batch, texts in text_arrays.pieces(batches, 1 << 18):
        hashes, at = _terms(texts)
        terms = [np.sort(hashes[a:b]).tobytes() or None for a, b in zip(at[:-1], at[1:])]
        found = pa.record_batch([batch.column("item_id"), pa.array(terms, pa.binary())], ["item_id", "terms"])
        yield found.filter(found.column("terms").is_valid())


class Vocabulary:
    """Sorted term hashes that are quickly found among many others."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.filter = np.zeros(1 << 20, bool)
        self.filter[hashes >> np.uint64(44)] = True

    def counts(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms in each text, and text, term and times of those of the vocabulary, by text."""
        hashes, at = _terms(texts)
        place = np.flatnonzero(self.filter[hashes >> np.uint64(44)])
        term = np.minimum(np.searchsorted(self.hashes, hashes[place]), len(self.hashes) - 1)
        known = self.hashes[term] == hashes[place]
        text = np.searchsorted(at, place[known], "right") - 1
        pairs, times = np.unique(text * len(self.hashes) + term[known], return_counts=True)
        return np.diff(at), *np.divmod(pairs, len(self.hashes)), times


@dataclass
class Tile:
    """Weights of some queries for the terms from ``first`` on, one column for each."""

    first: int
    queries: np.ndarray
    weights: np.ndarray


def tiles(query: np.ndarray, term: np.ndarray, weight: np.ndarray, size: int = _TERMS) -> list[Tile]:
    """Tiles of the weights, given as one entry for each pair of query and term.

    A tile ends after ``size`` terms, or before a query's weights could add up to an
    inexact score; a weight too large for any tile is divided over several.
    """
    out, most = [], (_EXACT - 1) // _MOST
    order = np.lexsort((query, term))
    query, term, weight = query[order], term[order], weight[order].astype(np.int64)
    while len(term):
        queries, row = np.unique(query, return_inverse=True)
        width = int(np.searchsorted(term, term[0] + size))
        dense = np.zeros((len(queries), size), np.int64)
        dense[row[:width], term[:width] - term[0]] = weight[:width]
        fits = max(1, int((np.cumsum(dense, 1) <= most).all(0).sum()))
        now = np.minimum(dense[:, :fits], most)
        used = now.any(1)
        out.append(Tile(int(term[0]), queries[used], now[used].astype(np.float64)))
        # What is left of a weight that was too large comes next.
        here = int(np.searchsorted(term, term[0] + fits))
        weight[:here] -= now[row[:here], term[:here] - term[0]]
        left = weight > 0
        query, term, weight = query[left], term[left], weight[left]
    return out


class Best:
    """The ``k`` best documents of each query so far: higher scores first, then smaller ids, null last."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.least = np.ones(queries, np.int64)
        self.rows = np.zeros((4, 0), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        """Scores above zero (queries by documents) that may belong to the best; ties with the last one do."""
        query, document = np.nonzero(scores >= self.least[:, None])
        if not len(query):
            return
        rows = np.concatenate([self.rows, np.stack([query, -scores[query, document], missing[document], ids[document]])], 1)
        rows = rows[:, np.lexsort(rows[::-1])]
        starts = np.searchsorted(rows[0], np.arange(len(self.least)))
        rank = np.arange(rows.shape[1]) - starts[rows[0]]
        self.rows = rows[:, rank < self.k]
        last = rank == self.k - 1
        self.least[rows[0, last]] = -rows[1, last]


def _statistics(documents: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each term of the vocabulary."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(sent.value)
        total = np.zeros(len(known.hashes) + 2, np.int64)
        for _, texts in text_arrays.pieces(batches):
            sizes, _, term, _ = known.counts(texts)
            total[:-2] += np.bincount(term, minlength=len(known.hashes))
            total[-2:] += (sizes > 0).sum(), sizes.sum()
        there = np.flatnonzero(total)
        yield pa.record_batch([pa.array(there), pa.array(total[there])], ["which", "n"])

    counted = documents.select("text").mapInArrow(run, "which long, n long").groupBy("which").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(vocabulary) + 2, np.int64)
    total[counted["which"].to_numpy()] = counted["n"].to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


def _scorer(block, k: int):
    """Best documents of each query in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, all_tiles, queries, n_documents, n_terms = block.value
        known, best = Vocabulary(hashes), Best(queries, k)
        for batch, texts in text_arrays.pieces(batches):
            ids = batch.column("doc_id")
            missing, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            sizes, text, term, times = known.counts(texts)
            length = 25 + 75 * sizes * n_documents // max(n_terms, 1)
            impact = 10**9 * times // (1000 * times + 8 * length[text])
            for start in range(0, len(texts), _DOCUMENTS):
                stop = min(start + _DOCUMENTS, len(texts))
                own = slice(*np.searchsorted(text, [start, stop]))
                dense = np.zeros((len(hashes) + _TERMS, stop - start))
                dense[term[own], text[own] - start] = impact[own]
                scores = np.zeros((queries, stop - start), np.int64)
                for tile in all_tiles:
                    part = tile.weights @ dense[tile.first : tile.first + tile.weights.shape[1]]
                    scores[tile.queries] += part.astype(np.int64)
                best.add(scores, ids[start:stop], missing[start:stop])
        query, score, missing, ids = best.rows
        yield pa.record_batch([pa.array(query), pa.array(ids, mask=missing.astype(bool)), pa.array(-score)], ["query", "doc_id", "score"])

    return run


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest score above 0 for each query.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    Terms are runs of ASCII letters (in lower case), digits and non-ASCII characters.
    Equal scores are ranked by ascending ``doc_id``, null last.  Texts without terms,
    null ones included, are never found and find nothing.  Repeated rows of
    ``documents`` are ranked each; queries that repeat both id and terms count
    once, and those that share only their id are ranked separately.
    """
    spark, documents = documents.sparkSession, documents.select(F.col("doc_id").cast("long"), "text")
    asked = stored(queries.select(F.col("item_id").cast("long"), "text").mapInArrow(_query_terms, "item_id long, terms binary").distinct(), "search-queries")
    blocks = (asked.agg(F.sum(F.length("terms"))).first()[0] or 0) // (8 * _BLOCK) + 1
    found = None
    for number in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == number).toArrow()
        terms = [np.frombuffer(t, np.uint64) for t in own["terms"].to_pylist()]
        vocabulary, term = np.unique(np.concatenate([*terms, np.zeros(0, np.uint64)]), return_inverse=True)
        if not len(vocabulary):
            continue
        n_documents, n_terms, holding = _statistics(documents, vocabulary)
        pairs, times = np.unique(np.repeat(np.arange(len(terms)), [len(t) for t in terms]) * len(vocabulary) + term, return_counts=True)
        query, term = np.divmod(pairs, len(vocabulary))
        weight = np.array([floor(1000 * log((2 * n_documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
        sent = spark.sparkContext.broadcast((vocabulary, tiles(query, term, times * weight[term]), len(terms), n_documents, n_terms))
        # Queries are known by their number and id from here on.
        names = spark.createDataFrame(pa.table({"query": np.arange(len(terms)), "item_id": own["item_id"]}))
        best = documents.mapInArrow(_scorer(sent, k), "query long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(names, "query").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.union(ranked)
    return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long") if found is None else found


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents of the whole corpus that match each benchmark item best."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
