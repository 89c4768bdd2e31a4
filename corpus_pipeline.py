"""Prepares a corpus for training: each stage takes what the one before has kept.

Stages are functions of ``(spark, docs, tables_dir)``.  ``docs`` has the columns
of ``documents`` (``doc_id, text, lang, source, n_chars``), and so has what a
stage returns; the last adds the copy's number.  Further columns are passed on,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.decontamination import benchmark_hits
from fareline.llm.language_id import default_pieces, identify, train
from fareline.llm.line_spread import remove_boilerplate
from fareline.llm.ngram_join import near_duplicates
from fareline.llm.source_mix import mix_sources
from fareline.llm.tables import FILTER_WORDS, id_filter, stored, table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters, in none of the labelled languages, or that no language explains better than all others together."""
    found = identify(docs, train(docs, default_pieces()))
    return found.where("explained and score >= 0.5").select("document.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that many sources have; no document goes, and null and empty texts stay as they are."""
    cleaned = remove_boilerplate(docs)
    text = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return cleaned.select(*(text.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, that with the smallest id (null last).

    Documents without words are no duplicates, unless they repeat both id and text.
    """
    # Ids may repeat or be null, so rows are told apart by id and text.
    keyed = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row"))
    groups = near_duplicates(keyed.select(F.col("row").alias("doc_id"), "document.text")).groupBy(F.col("doc_id").alias("row"), "component_id").agg(F.count("*").alias("times"))
    members = stored(groups.join(keyed.select("document.doc_id", "row").distinct(), "row"), "duplicate-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.row", F.lit(True).alias("kept"))
    doubtful = stored(members.join(kept, "row", "left").where("kept is null or times > 1").select("row", "kept"), "repeated-documents")

    # Most documents resemble no other.  A filter of fixed size lets them pass, so that only the others are dealt out anew.
    marked = F.expr(f"pmod(shiftright(row, 6), {FILTER_WORDS}) = word and shiftright(bits, cast(row & 63 as int)) & 1 = 1")
    marks = F.broadcast(id_filter(doubtful, "row"))
    once = keyed.join(marks, marked, "left_semi").dropDuplicates(["row"]).join(doubtful.where("kept is null"), "row", "left_anti")
    return keyed.join(marks, marked, "left_anti").unionByName(once.select("document", "row")).select("document.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that repeat a passage of the benchmark; null and empty texts repeat none."""
    return benchmark_hits(docs, table(spark, tables_dir, "benchmark")).where(F.size("hits") == 0).select("document.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their share; ``copy`` numbers a document's copies from 1.

    It takes the place of an earlier column of that name.  Null and empty texts have
    no words, so they add nothing to a source's share.
    """
    # Rows that repeat an id are taken equally often.
    taken = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    packed = docs.select(F.struct("*").alias("document"))
    copies = packed.join(taken, F.col("document.doc_id").eqNullSafe(F.col("doc_id")))
    return copies.select(*(F.col("document")[c].alias(c) for c in docs.columns if c != "copy"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table, each written and read again."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
