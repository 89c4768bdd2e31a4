"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

A document's 64-bit fingerprint is a majority vote over the hashes of its word
shingles; documents link when their fingerprints differ in few bits.

The fingerprints, each taken once, are dealt to shards.  Cut into
``radius + 2`` blocks of bits, two fingerprints within the radius agree on two
blocks at least, so for each choice of two blocks a shard holds the fingerprints
that agree on them, and linked ones meet in one shard.  A shard's fingerprints
form a BK-tree: a child hangs on its parent by their Hamming distance, and by the
triangle inequality a search at distance ``d`` follows only the edges from
``d - radius`` to ``d + radius``.  A shard that is too large for one task is cut into
several trees, each of which is sent to all parts of the shard.

A task reports which fingerprints hang together, never all pairs of them, so a
large group of near copies costs a row per fingerprint and shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import text_arrays
from fareline.llm.components import connected_components
from fareline.llm.tables import stored, table

#: Seed of the shingles' XXH64 hashes.
_SEED = 42
#: Shingles whose hashes are added up at once.
_STRETCH = 1 << 16
#: Fingerprints of one tree.
_TREE = 1 << 15
#: Pairs of fingerprint and node that a search may hold at once.
_PAIRS = 1 << 22
_BITS = 64


def fingerprint(text: bytes, width: int = 4) -> int:
    """SimHash of a text: bit ``b`` is set if over half its shingles' hashes have it.

    Words are runs of anything but ASCII white space, ASCII letters in lower
    case; shingles count as often as they occur.  A text of fewer words is one
    shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(width, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    votes = np.zeros(_BITS, np.int64)
    for at in range(0, len(starts), _STRETCH):
        hashes = [xxhash.xxh64_intdigest(line[a:b], _SEED) for a, b in zip(starts[at : at + _STRETCH], ends[at : at + _STRETCH])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, _BITS)
        votes += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes())


def fingerprints(documents: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_arrays.pieces(batches):
            prints = np.array([fingerprint(text or b"", width) for text in texts], np.uint64)
            yield text_arrays.with_columns(batch, fingerprint=pa.array(prints.view(np.int64)))

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


class Forest:
    """BK-trees over fingerprints: one tree for each run of equal ``tree`` numbers."""

    def __init__(self, prints: np.ndarray, tree: np.ndarray):
        n = len(prints)
        self.prints = prints
        parent, edge = np.full(n, -1), np.zeros(n, np.int64)
        rest, place = np.arange(n), tree
        self.roots: np.ndarray | None = None
        while len(rest):
            # The first fingerprint at each place becomes a node, the others move on to its children.
            order = np.argsort(place, kind="stable")
            rest, place = rest[order], place[order]
            new = np.concatenate([[True], place[1:] != place[:-1]])
            node = rest[new][np.cumsum(new) - 1]
            if self.roots is None:
                self.roots = rest[new]
            rest, node = rest[~new], node[~new]
            parent[rest], edge[rest] = node, np.bitwise_count(prints[rest] ^ prints[node])
            place = self._edge(node, edge[rest])
        self.children = np.argsort(self._edge(parent, edge), kind="stable")
        self.edges = self._edge(parent, edge)[self.children]

    @staticmethod
    def _edge(parent: np.ndarray, distance: np.ndarray) -> np.ndarray:
        return parent * (_BITS + 1) + distance

    def near(self, wanted: np.ndarray, root: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (index into ``wanted``, node) at most ``radius`` bits apart, each searched from its ``root``."""
        query, node = np.arange(len(wanted)), root
        while len(query):
            distance = np.bitwise_count(wanted[query] ^ self.prints[node]).astype(np.int64)
            close = distance <= radius
            yield query[close], node[close]
            low = np.searchsorted(self.edges, self._edge(node, np.maximum(distance - radius, 0)))
            high = np.searchsorted(self.edges, self._edge(node, np.minimum(distance + radius, _BITS)), "right")
            many = high - low
            query = np.repeat(query, many)
            node = self.children[np.arange(len(query)) - np.repeat(np.cumsum(many) - many - low, many)]


def _joined(heads: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``heads`` (the smallest member known of each point's group) after linking ``a`` with ``b``."""
    while True:
        x, y = heads[a], heads[b]
        apart = x != y
        if not apart.any():
            return heads
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(heads, np.maximum(x, y), np.minimum(x, y))
        while (further := heads[heads] != heads).any():
            heads[further] = heads[heads[further]]


def _linker(radius: int):
    """Links between the fingerprints of each row: ``tree`` with ``others``, or with itself if there are none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree, others = batch.column("tree"), batch.column("others")
            sizes, more = (x.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) for x in (tree, others))
            members, guests = (x.flatten().to_numpy(zero_copy_only=False).view(np.uint64) for x in (tree, others))
            row = np.arange(len(sizes))
            forest = Forest(members, np.repeat(row, sizes))
            # Trees without guests search for their own members.
            alone = np.repeat(more == 0, sizes)
            wanted = np.concatenate([members[alone], guests])
            home = np.concatenate([np.repeat(row, sizes)[alone], np.repeat(row, more)])
            point = np.concatenate([np.flatnonzero(alone), len(members) + np.arange(len(guests))])
            heads = np.arange(len(members) + len(guests))
            load = np.cumsum(sizes[home]) // _PAIRS
            for part in np.split(np.arange(len(wanted)), np.flatnonzero(np.diff(load)) + 1):
                for query, node in forest.near(wanted[part], forest.roots[home[part]], radius):
                    heads = _joined(heads, point[part][query], node)
            every = np.concatenate([members, guests]).view(np.int64)
            moved = heads != np.arange(len(heads))
            yield pa.record_batch([pa.array(every[moved]), pa.array(every[heads[moved]])], ["a", "b"])

    return run


def _block_masks(radius: int) -> list[int]:
    """For each choice of two among ``radius + 2`` blocks of bits, the mask of their bits."""
    cuts = [_BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _shards(prints: DataFrame, radius: int) -> DataFrame:
    """Rows of fingerprints that may link: arrays ``tree`` and ``others``."""
    masks = np.array(_block_masks(radius), np.uint64).view(np.int64).tolist()
    choices = F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in enumerate(masks)])
    dealt = prints.select("fingerprint", F.inline(choices))
    shard = ["blocks", "bits"]
    large = dealt.groupBy(*shard).count().where(F.col("count") > _TREE).select(*shard, F.ceil(F.col("count") / _TREE).cast("int").alias("parts"))
    parted = dealt.join(large, shard, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part: Column = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    # Part p gets its own tree (p, p), is searched for in those before it and searched by those after it.
    parted = parted.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    own = F.col("part") <= F.col("other")
    return (parted.groupBy(*shard, F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
            .agg(F.collect_list(F.when(own, F.col("fingerprint"))).alias("tree"), F.collect_list(F.when(~own, F.col("fingerprint"))).alias("others"))
            .where("size(tree) > 0 and size(tree) + size(others) > 1").select("tree", "others"))


def simhash_duplicates(documents: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included.  Null, empty and blank texts have fingerprint zero and link like any
    other; repeated rows are copies of each other; a null ``doc_id`` takes part but
    is never the smallest of a component with ids.  Other columns are ignored.
    """
    printed = stored(fingerprints(documents, width), "fingerprints")
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc"))
    links = _shards(distinct.select("fingerprint"), radius).mapInArrow(_linker(radius), "a long, b long")
    parts = connected_components(links)
    parted = distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "doc", F.coalesce("component", "fingerprint").alias("part"))
    heads = parted.join(parted.groupBy("part").agg(F.min("doc").alias("component_id")), "part").select("fingerprint", "component_id")
    return printed.join(heads, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint, as hexadecimal digits, and near-duplicate component of every document."""
    found = simhash_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
