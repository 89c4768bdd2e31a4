"""Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are grouped in sections.  A section's rows, in the order of their keys, are
the leaves of a binary hash tree; the sections' roots, in order, are the leaves of
another, whose root stands for the whole table.  A node is the SHA-256 of its two
children's digests as hexadecimal text; a child left alone is hashed by itself.

The tree is built in blocks: ``2 ** height`` neighbouring nodes and all levels above
them up to one node, which is a leaf of the next, much smaller tree of blocks.
Blocks are the rows of a table, so Spark spreads them over tasks whatever the size
of a section.

A changed leaf makes a new version of the tree.  As in any persistent tree, the
version copies only the leaf's ancestors and shares all other nodes with the
original: first within the leaf's own block, then along the path from that block
to the root, which each block's row gets by joins.  Versions never meet, so any
number of leaves may change.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fareline.llm.tables import stored, table

#: The other child at each level on the way to a root: its digest and whether it comes first.  An only child has none.
_PATH = "array<struct<digest:string,first:boolean>>"
Path = list[dict]


def digest(*parts: str) -> str:
    """SHA-256, as lower-case hexadecimal digits, of the parts written one after the other."""
    return sha256("".join(parts).encode()).hexdigest()


class Tree:
    """All levels above some leaves: ``height`` levels, or as many as it takes to one node."""

    def __init__(self, leaves: list[str], height: int | None = None):
        self.levels = [leaves]
        while len(self.levels) <= height if height is not None else len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([digest(*below[i : i + 2]) for i in range(0, len(below), 2)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def path(self, leaf: int) -> Path:
        """The other children on the way from a leaf to the root."""
        out = []
        for depth, level in enumerate(self.levels[:-1]):
            other = (leaf >> depth) ^ 1
            out.append({"digest": level[other] if other < len(level) else None, "first": other & 1 == 0})
        return out


def version(leaf: str, path: Path) -> str:
    """Root of the version whose ``leaf`` is new: its ancestors are made anew, the nodes on ``path`` are shared."""
    for other in path:
        if other["digest"] is None:
            leaf = digest(leaf)
        else:
            leaf = digest(other["digest"], leaf) if other["first"] else digest(leaf, other["digest"])
    return leaf


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``position``, counted from 0 in each section in the order of ``key`` and ``leaf``, and ``nodes``, the section's size.

    Rows are sorted by ranges; a task's rows are counted on from those of the tasks before it.
    """
    order = ["section", "key", "leaf", "row"]
    leaves = stored(leaves.withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    # Equal rows differ in their number, so any range can be cut.
    ordered = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).drop("row").withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    ordered = ordered.withColumn("task", F.shiftright("at", 33))
    section = Window.partitionBy("section")
    before = F.coalesce(F.sum("n").over(section.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = ordered.groupBy("section", "task").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    runs = runs.select(F.col("section").alias("s"), F.col("task").alias("t"), (before - F.col("start")).alias("shift"), F.sum("n").over(section).alias("nodes"))
    return (ordered.join(runs, F.col("section").eqNullSafe(F.col("s")) & (F.col("task") == F.col("t")))
            .withColumn("position", F.col("at") + F.col("shift")).drop("at", "task", "s", "t", "shift"))


def _in_blocks(nodes: DataFrame, height: int, *columns: str) -> DataFrame:
    """One row for each block: ``section, block``, its ``members`` in order, with ``position, leaf`` and the columns, and ``levels``.

    A section's only block has as many levels as it takes to one node (null), others have ``height``.
    """
    return (nodes.groupBy("section", F.shiftright("position", height).alias("block"), "nodes")
            .agg(F.sort_array(F.collect_list(F.struct("position", "leaf", *columns))).alias("members"))
            .withColumn("levels", F.when(F.col("nodes") > 1 << height, F.lit(height))))


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node above all members of each block."""
    for batch in batches:
        roots = [Tree(own.values.field("leaf").to_pylist(), levels).root for own, levels in zip(batch.column("members"), batch.column("levels").to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(roots, pa.string())], [*batch.schema.names[:3], "leaf"])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way from each member of a block to the root, given the block's own as ``rest``."""
    for batch in batches:
        for i, row in enumerate(batch.select(["levels", "rest", "root"]).to_pylist()):
            own = batch.column("members")[i].values
            tree = Tree(own.field("leaf").to_pylist(), row["levels"])
            paths = [tree.path(leaf) + row["rest"] for leaf in range(len(own))]
            yield pa.record_batch([pa.array([batch.column("section")[i].as_py()] * len(own), batch.schema.field("section").type), own.field("position"),
                                   pa.array(paths, pa.list_(pa.struct([("digest", pa.string()), ("first", pa.bool_())]))),
                                   pa.array([row["root"] or tree.root] * len(own), pa.string())], ["section", "position", "path", "root"])


def _with_rest(blocks: DataFrame, height: int) -> DataFrame:
    """``blocks`` with ``rest``, the way from each block's top node to its section's root, and that ``root``.

    The tops are put in blocks in turn, until each section has one.
    """
    section = f"section {blocks.schema['section'].dataType.simpleString()}"
    tops = stored(blocks.select("section", "block", "nodes", "levels", "members").mapInArrow(_tops, f"{section}, block long, nodes long, leaf string"), "manifest-tops")
    alone = F.col("nodes") <= 1 << height
    one = tops.where(alone).select("section", "block", F.array().cast(_PATH).alias("rest"), F.col("leaf").alias("root"))
    many = tops.where(~alone)
    if not many.isEmpty():
        above = many.select("section", F.col("block").alias("position"), "leaf", F.ceil(F.col("nodes") / (1 << height)).alias("nodes"))
        above = _with_rest(_in_blocks(above, height), height).select("section", "levels", "members", "rest", "root")
        one = one.union(above.mapInArrow(_paths, f"{section}, position long, path {_PATH}, root string"))
    one = one.toDF("s", "b", "rest", "root")
    return blocks.join(one, F.col("section").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).drop("s", "b")


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proof and new version of each member."""
    for batch in batches:
        for i, row in enumerate(batch.select(["levels", "rest", "subroot", "root"]).to_pylist()):
            own = batch.column("members")[i].values
            leaves, changed = own.field("leaf").to_pylist(), own.field("changed").to_pylist()
            tree = Tree(leaves, row["levels"])
            # The path above the block is the same for all its leaves.
            rest = "".join(other["digest"] or "" for other in row["rest"])
            proofs, roots, versions = [], [], {tree.root: version(tree.root, row["rest"])}
            for leaf, new in enumerate(changed):
                path = tree.path(leaf)
                proofs.append(digest(*(other["digest"] or "" for other in path), rest))
                top = version(new or leaves[leaf], path)
                if top not in versions:
                    versions[top] = version(top, row["rest"])
                roots.append(versions[top])
            n = len(own)
            yield pa.record_batch([own.field("key"), pa.array(leaves, pa.string()), pa.array([row["subroot"]] * n, pa.string()), pa.array([row["root"]] * n, pa.string()), pa.array(proofs, pa.string()), pa.array(roots, pa.string())],
                                  ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def manifest(leaves: DataFrame, height: int = 11) -> DataFrame:
    """``key, leaf, subroot, root, proof_sha256, folded_root`` for each row of ``leaves``.

    ``leaves`` has ``section``, ``key``, ``leaf`` (the row's digest, see ``row_digest``)
    and ``changed``: the digest of the row as it is found later, or null if it is
    unchanged.  ``subroot`` is the root of the row's section, and ``root`` that of the
    table, both from the original digests.  ``proof_sha256`` is the digest of all
    shared nodes on the leaf's way to the root, and ``folded_root`` the root of
    the version with the changed leaf; it equals ``root`` exactly if nothing changed.

    Sections are ordered with null first, keys likewise; rows that repeat a key are
    ordered by their digests.  An empty table has no roots and gives no rows.
    ``height`` sets the size of blocks, not the result.
    """
    blocks = stored(_in_blocks(_numbered(leaves.select("section", "key", "leaf", "changed")), height, "key", "changed"), "manifest-blocks")
    rooted = stored(_with_rest(blocks, height).withColumnRenamed("root", "subroot"), "manifest-sections")
    # The sections are the leaves of the uppermost tree; each takes part once.
    sections = rooted.where("block = 0").select(F.lit(0).alias("section"), F.col("section").alias("key"), F.col("subroot").alias("leaf"))
    tops = _with_rest(_in_blocks(_numbered(sections), height, "key"), height)
    keys = tops.select("section", "block", F.posexplode("members").alias("i", "member")).select("section", F.col("member.position").alias("position"), F.col("member.key").alias("of"))
    upper = tops.select("section", "levels", "members", "rest", "root").mapInArrow(_paths, f"section int, position long, path {_PATH}, root string")
    upper = upper.join(keys, ["section", "position"]).select("of", "path", "root")
    joined = rooted.join(upper, F.col("section").eqNullSafe(F.col("of"))).withColumn("rest", F.concat("rest", "path"))
    key = leaves.schema["key"].dataType.simpleString()
    return joined.select("levels", "members", "rest", "subroot", "root").mapInArrow(_checked, f"key {key}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; a null as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents, by language, with a check of each.

    Every seventh document, by a checksum of its id, is checked as if its length had
    been changed, which the check must notice.
    """
    documents = table(spark, tables_dir, "documents")
    before, after = ["doc_id", "source", "lang"], ["text"]
    row = lambda n_chars: row_digest(*(F.col(c) for c in before), n_chars, *(F.col(c) for c in after))
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, row(F.col("n_chars") + 1))
    found = manifest(documents.select(F.col("lang").alias("section"), F.col("doc_id").alias("key"), row(F.col("n_chars")).alias("leaf"), tampered.alias("changed")))
    return found.withColumnRenamed("key", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))
