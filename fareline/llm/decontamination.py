"""Benchmark passages in documents: which words repeat a benchmark item.

Every run of ``width`` consecutive words of an item is a window (a shorter item
is one window).  Documents and windows meet in a prefix-filtered set join:
a window's shingles are ordered by how often the documents have them, and as a
document that contains the window has all of them, it is enough to look for the
rarest.  Where that shingle occurs, its place in the window tells where the
window must begin; the words from there are compared one by one if the document
is long enough.

A benchmark of any size is handled in blocks of ``_BLOCK`` windows, each of which
is broadcast to the tasks that read the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import text_arrays
from fareline.llm.tables import stored, table

#: Windows of one block: at 10 words about 25 MB.
_BLOCK = 1 << 18
_SHINGLE = 3
_FILTER_BITS = 20
_NO_ID = -(1 << 63)


def _words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    return text_arrays.words(texts, text_arrays.ALPHANUMERIC)


def _windows(benchmark: DataFrame, width: int) -> DataFrame:
    """``item_id`` and the word hashes of each window, once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_arrays.pieces(batches, 1 << 18):
            hashes, at = _words(texts)
            ids, found = [], []
            for item, first, last in zip(batch.column("item_id").to_pylist(), at[:-1], at[1:]):
                own = {hashes[i : min(i + width, last)].tobytes() for i in range(first, max(first + 1, last - width + 1))} if last > first else ()
                ids += [item] * len(own)
                found += own
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["item_id", "words"])

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "item_id long, words binary").distinct()


class _Shingles:
    """Finds members of a set of hashes in long arrays of them."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``among``, and the index of the hash at each."""
        places = np.flatnonzero(self.filter[among >> np.uint64(64 - _FILTER_BITS)])
        index = np.minimum(np.searchsorted(self.hashes, among[places]), len(self.hashes) - 1)
        right = self.hashes[index] == among[places]
        return places[right], index[right]


def _occurrences(documents: DataFrame, shingles: dict[int, _Shingles]) -> dict[int, np.ndarray]:
    """How often the documents have each of the shingles, by the shingles' width."""
    sent = documents.sparkSession.sparkContext.broadcast(shingles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = {k: np.zeros(len(x.hashes), np.int64) for k, x in sent.value.items()}
        for _, texts in text_arrays.pieces(batches):
            hashes, _ = _words(texts)
            for k, x in sent.value.items():
                times[k] += np.bincount(x.find(text_arrays.runs_of(hashes, k))[1], minlength=len(x.hashes))
        for k, x in times.items():
            there = np.flatnonzero(x)
            yield pa.record_batch([pa.array(np.full(len(there), k, np.int32)), pa.array(there), pa.array(x[there])], ["width", "shingle", "times"])

    counted = documents.mapInArrow(run, "width int, shingle long, times long").groupBy("width", "shingle").agg(F.sum("times").alias("times")).toArrow().to_pydict()
    out = {k: np.zeros(len(x.hashes), np.int64) for k, x in shingles.items()}
    for k, shingle, times in zip(*(counted[c] for c in ("width", "shingle", "times"))):
        out[k][shingle] = times
    return out


def _join_index(documents: DataFrame, windows: pa.Table) -> list[tuple]:
    """For each window length: the windows' words, item ids, and their rarest shingles with the place in the window."""
    words, items = windows["words"].to_pylist(), np.array(windows["item_id"].fill_null(_NO_ID).to_pylist(), np.int64)
    sizes = np.array([len(w) // 8 for w in words], np.int64)
    parts, every = [], {}
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        rows = np.frombuffer(b"".join(words[i] for i in own), np.uint64).reshape(len(own), size)
        k = min(_SHINGLE, int(size))
        shingles = np.stack([text_arrays.runs_of(row, k) for row in rows])
        parts.append((rows, items[own], k, shingles))
        every.setdefault(k, []).append(shingles.ravel())
    known = {k: _Shingles(np.unique(np.concatenate(x))) for k, x in every.items()}
    times = _occurrences(documents, known)
    index = []
    for rows, own, k, shingles in parts:
        place = times[k][np.searchsorted(known[k].hashes, shingles)].argmin(1)
        rarest = shingles[np.arange(len(rows)), place]
        order = np.argsort(rarest, kind="stable")
        index.append((rows[order], own[order], k, place[order], rarest[order], _Shingles(np.unique(rarest))))
    return index


def _matches(hashes: np.ndarray, at: np.ndarray, index: list[tuple]) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray]]:
    """For each window length: text, first word, length and item of every occurrence."""
    for rows, items, k, place, rarest, shingles in index:
        found, which = shingles.find(text_arrays.runs_of(hashes, k))
        low, high = np.searchsorted(rarest, shingles.hashes[which]), np.searchsorted(rarest, shingles.hashes[which], "right")
        many = high - low
        window = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        found = np.repeat(found, many)
        text = np.searchsorted(at, found, "right") - 1
        first, size = found - place[window], rows.shape[1]
        fits = (first >= at[text]) & (first + size <= at[text + 1])
        text, first, window = text[fits], first[fits], window[fits]
        for word in range(size):
            same = hashes[first + word] == rows[window, word]
            text, first, window = text[same], first[same], window[same]
        yield text, first, size, items[window]


_RESULT = "n_words long, hits array<struct<first:long,last:long>>, items array<long>"


def _marker(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_arrays.pieces(batches):
            hashes, at = _words(texts)
            n, edges = len(texts), np.zeros(len(hashes) + 1, np.int64)
            before = batch.column("hits").to_pylist()
            for i, hits in enumerate(before):
                for hit in hits:
                    edges[at[i] + hit["first"]] += 1
                    edges[at[i] + hit["last"]] -= 1
            pairs = [np.array([[i, item] for i, items in enumerate(batch.column("items").to_pylist()) for item in items], np.int64).reshape(-1, 2)]
            for text, first, size, item in _matches(hashes, at, index.value):
                np.add.at(edges, first, 1)
                np.add.at(edges, first + size, -1)
                pairs.append(np.stack([text, item], 1)[item != _NO_ID])
            pairs = np.unique(np.concatenate(pairs), axis=0)
            hit = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
            # A run of hit words ends where its text does.
            starts = np.flatnonzero(hit[1:-1] & (~hit[:-2] | np.isin(np.arange(len(hashes)), at)))
            ends = np.flatnonzero(hit[1:-1] & (~hit[2:] | np.isin(np.arange(len(hashes)) + 1, at))) + 1
            text = np.searchsorted(at, starts, "right") - 1
            cuts = np.arange(n + 1)
            hits = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, cuts), pa.int32()), pa.StructArray.from_arrays([pa.array(starts - at[text]), pa.array(ends - at[text])], ["first", "last"]))
            items = pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], cuts), pa.int32()), pa.array(pairs[:, 1]))
            yield text_arrays.with_columns(batch, n_words=pa.array(np.diff(at)), hits=hits, items=items)

    return run


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Each row of ``documents`` as the struct ``document``, with ``n_words``, ``hits`` and ``items``.

    ``hits`` are the ranges of words (first, and one past the last) that lie in
    an occurrence of a window, and ``items`` the distinct ``item_id`` of those
    windows, ascending.  Words are runs of ASCII letters (in lower case), digits
    and non-ASCII characters.  A null or blank text has no words; items without
    words match nothing; items with a null id mark words but are not listed;
    repeated items count once.
    """
    spark = documents.sparkSession
    marked = documents.select(F.struct("*").alias("document")).selectExpr("document", "0L n_words", "cast(array() as array<struct<first:long,last:long>>) hits", "cast(array() as array<long>) items")
    schema = f"document {documents.select(F.struct('*').alias('document')).schema['document'].dataType.simpleString()}, {_RESULT}"
    windows = stored(_windows(benchmark, width), "benchmark-windows")
    blocks = max(1, -(-windows.count() // _BLOCK))
    for block in range(blocks):
        index = spark.sparkContext.broadcast(_join_index(documents.select("text"), windows.where(F.expr(f"pmod(xxhash64(words), {blocks}) = {block}")).toArrow()))
        marked = marked.mapInArrow(_marker(index), schema)
        if block + 1 < blocks:
            marked = stored(marked, "benchmark-hits")
    return marked


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and a digest of the items they come from."""
    found = benchmark_hits(table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["last"] - hit["first"])
    return found.select("document.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
