"""Cross-site boilerplate: lines that many sites have.

A line's spread is the number of distinct sites it appears on.  HyperLogLog
sketches for each line's hash, merged by Spark's aggregation, estimate it in
little memory; lines whose estimate is near the threshold are counted exactly.
The longer a line, the fewer sites make it widespread: a short one may recur by
chance, a long passage does not.

The lines of a copied document spread too, but their neighbours spread with
them.  Each shared line has a first host, the shortest text with it.  Texts that
are mostly the same as the first host add nothing to the line's spread, so
copies stay whole, for near-duplicate detection to judge.  Widespread lines are
removed from every text, but for one occurrence in the first host.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import text_arrays
from fareline.llm.tables import stored, table

#: Sketches of 2^10 registers err by 3 %; estimates this far from the threshold are certain.
_SKETCH_BITS, _NEAR = 10, 0.25
#: Lines of up to so many characters need all of the sites; longer ones fewer in proportion, two at least.
_SHORT = 45
#: Texts are compared by their smallest hashes of word runs; from this similarity on they are copies.
_HASHES, _RUN_WORDS, _COPY = 64, 3, 0.5


def _lines(documents: DataFrame, min_sites: int) -> DataFrame:
    """``row`` (a hash of the text), its ``length``, ``site``, ``at``, ``line`` (a hash) and ``needed`` sites of each line that isn't blank."""
    lines = documents.select("row", "site", F.length("text").alias("length"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    needed = F.greatest(F.lit(min(2, min_sites)), F.ceil(min_sites * _SHORT / F.greatest(F.length("line"), F.lit(_SHORT)))).cast("int")
    return lines.where(F.btrim("line", F.lit(" \t\r\f\v")) != "").select("row", "length", "site", "at", F.xxhash64("line").alias("line"), needed.alias("needed"))


def widespread_lines(lines: DataFrame) -> DataFrame:
    """Hashes of the lines that ``needed`` distinct sites have; null is no site."""
    spread = lines.groupBy("line", "needed").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", _SKETCH_BITS)).alias("sites"))
    spread = stored(spread.where(F.col("sites") >= F.col("needed") * (1 - _NEAR)), "line-spread")
    sure = F.col("sites") > F.col("needed") * (1 + _NEAR)
    near = lines.join(spread.where(~sure).select("line"), "line", "left_semi")
    # Copies of a line on one site are merged before they are counted.
    exact = near.select("line", "needed", "site").where("site is not null").distinct().groupBy("line", "needed").agg(F.count("*").alias("sites"))
    return spread.where(sure).select("line").union(exact.where(F.col("sites") >= F.col("needed")).select("line"))


def _shared_lines(lines: DataFrame) -> DataFrame:
    """The lines that may be widespread, each with its first host: ``first``, its site and the line's place there."""
    host = F.min(F.struct("length", "row", F.col("site").isNull().alias("no_site"), "site", "at")).alias("host")
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", _SKETCH_BITS))
    shared = lines.groupBy("line", "needed").agg(host, sites.alias("sites")).where(F.col("sites") >= F.col("needed") * (1 - _NEAR))
    shared = shared.select("line", F.col("host.row").alias("first"), F.col("host.site").alias("first_site"), F.col("host.at").alias("first_at"))
    return lines.join(shared, "line").select("line", "needed", "row", "site", "at", "first", "first_site", "first_at").distinct()


def _text_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hashes of each text's runs of words."""
    for batch, texts in text_arrays.pieces(batches):
        words, at = text_arrays.words(texts)
        runs = (text_arrays.runs_of(own, min(_RUN_WORDS, max(1, len(own)))) >> np.uint64(1) for own in np.split(words, at[1:-1]))
        yield pa.record_batch([batch.column(0), pa.array([np.unique(r)[:_HASHES].astype(np.int64) for r in runs], pa.list_(pa.int64()))], ["row", "hashes"])


def _copies(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (``row``, ``first``) whose texts have most runs of words in common."""
    hashes = documents.where("text is not null").select("row", "text").mapInArrow(_text_hashes, "row long, hashes array<long>")
    hashes = stored(hashes.dropDuplicates(["row"]), "text-hashes")
    both = pairs.join(hashes, "row").join(hashes.select(F.col("row").alias("first"), F.col("hashes").alias("others")), "first")
    # Of the smallest hashes of both texts together, the share that both have.
    lowest = F.slice(F.array_sort(F.array_union("hashes", "others")), 1, _HASHES)
    common = F.array_intersect(lowest, F.array_intersect("hashes", "others"))
    return both.where(F.size(common) >= _COPY * F.size(lowest)).select("row", "first")


def remove_boilerplate(documents: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """Each row of ``documents`` as the struct ``document``, with ``clean_text``, ``n_lines`` and ``n_removed``.

    Lines end at a line feed and are equal if all their characters are; blank
    ones are never removed.  A short line is widespread if ``min_sites`` sites
    have it.  A null text stays null, without lines.  Equal texts are treated alike.
    """
    keyed = documents.select(F.struct("*").alias("document"), F.col("text").alias("text"), F.col(site).cast("string").alias("site"), F.xxhash64("text").alias("row"))
    shared = stored(_shared_lines(stored(_lines(keyed, min_sites), "text-lines")), "shared-lines")
    copies = stored(_copies(keyed, shared.where("row <> first").select("row", "first").distinct()), "copied-texts")
    others = shared.where("row <> first and not site <=> first_site").join(copies, ["row", "first"], "left_anti")
    spread = widespread_lines(others.select("line", "needed", "site").union(shared.where("site = first_site").select("line", "needed", "site")))
    marks = shared.where("row <> first or at <> first_at").join(spread, "line", "left_semi").groupBy("row").agg(F.collect_set("at").alias("marks"))
    split = keyed.join(marks, "row", "left").select("document", "text", "marks", F.split("text", "\n").alias("lines"))
    kept = F.when(F.col("marks").isNull(), F.col("text")).otherwise(F.array_join(F.filter("lines", lambda line, at: ~F.array_contains("marks", at)), "\n"))
    return split.select("document", kept.alias("clean_text"), F.greatest(F.coalesce(F.size("lines"), F.lit(0)), F.lit(0)).cast("long").alias("n_lines"),
                        F.greatest(F.coalesce(F.size("marks"), F.lit(0)), F.lit(0)).cast("long").alias("n_removed"))


def document_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without widespread lines."""
    cleaned = remove_boilerplate(table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return cleaned.select("document.doc_id", "n_lines", "n_removed", F.col("clean_text").alias("text"))
