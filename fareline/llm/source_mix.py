"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source is wanted the same fractional number of times.  The
whole part is taken at once; the rest is a probability, and these are rounded
in pairs: words move at random from one document of a pair to the other until
one of the two is out or in for sure, and the other goes on to the next pair.
The expected number of copies of each document stays as wanted, while a
source's total misses its target by less than one document.

Pairs are formed inside blocks of a few hundred documents.  What is left open in
each block, one document, goes on to the next level's blocks: a reduction tree
in which no task sees more than a block at a time, however large a source is.

Rows of equal source, id and size are alike, so they need no pairs: as many as
their chances add up to are in, and one of them stands for what is left over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.tables import stored, table

_BLOCK = 200
#: Repeated rows are written out in runs of so many.
_RUN = 1000
_WORD = r"[^\x20\x09-\x0D]+"


def _targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target``: ``share`` of all words dealt by weight, none above ``most`` times a source's size."""
    # One row for each source, numbered by name.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = stored(sources.withColumn("number", F.row_number().over(order) - 1).withColumn("weight", weight), "source-weights")
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    full, level = -1, 0.0
    while True:
        # What a unit of weight gets once the sources that it overfills hold all they may.
        over = F.col("weight") * level >= most * F.col("source_size")
        now, held, open_ = sources.agg(F.count_if(over), F.sum(F.when(over, most * F.col("source_size")).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight")))).first()
        if now == full or not open_:
            break
        full, level = now, (wanted - held) / open_
    return sources.withColumn("target", F.least(F.col("weight") * level, most * F.col("source_size")) if open_ else most * F.col("source_size"))


def _uniform(*keys: Column) -> Column:
    """A number from 0 to 1 that depends on the keys only."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def _pair(state: Column, item: Column) -> Column:
    """Moves words between the block's open document and the next; one of them is then decided."""
    held, other = state["open"], item
    gone, room = held["chance"] * held["size"], (1 - other["chance"]) * other["size"]
    lack, there = (1 - held["chance"]) * held["size"], other["chance"] * other["size"]
    lose, gain = F.least(gone, room), F.least(lack, there)
    loses = _uniform(held["key"], other["key"]) * (lose + gain) < gain
    decided = F.when(loses, gone <= room).otherwise(lack <= there)
    moved = F.when(loses, -lose).otherwise(gain)
    fields = lambda of, chance: F.struct(*(of[c].alias(c) for c in ("key", "doc_id", "size")), chance.alias("chance"))
    end = lambda of, is_in: fields(of, F.when(is_in, 1.0).otherwise(0.0))
    return F.struct(
        F.when(decided, fields(other, other["chance"] - moved / other["size"])).otherwise(fields(held, held["chance"] + moved / held["size"])).alias("open"),
        F.concat(state["done"], F.array(F.when(decided, end(held, ~loses)).otherwise(end(other, loses)))).alias("done"))


def _each(rows: DataFrame) -> DataFrame:
    """``times`` rows for each of ``rows``, however many, over all tasks."""
    runs = rows.where("times > 0").withColumn("run", F.explode(F.expr(f"sequence(0, (times - 1) div {_RUN})")))
    # Runs go to tasks of their own before they are written out.
    runs = runs.repartition("number", "doc_id", "size", "chance", "run")
    return runs.withColumn("one", F.explode(F.expr(f"sequence(1, least({_RUN}, times - run * {_RUN}))"))).select("number", "doc_id", "size", "chance")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for each row of ``documents``.

    ``size`` is the text's number of words (null: 0), ``copies`` how often the
    mix takes the document, and ``taken`` the words in them.  Sources in order
    of their names, null last and a source of its own, get the ``weights`` in
    turn.  The draw depends on ``doc_id`` and size alone, so a second run gives the
    same; of repeated rows, as many are taken as their chances add up to.  Documents without words are
    taken as often as their source's others at least.
    """
    sized = stored(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size")).groupBy("source", "doc_id", "size").agg(F.count("*").alias("times")), "document-sizes")
    sources = _targets(sized.groupBy("source").agg(F.sum(F.col("size") * F.col("times")).alias("source_size"), F.count("*").alias("n")), weights, share, most)
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.select("number", "source", "source_size", "target", "n", F.floor(wanted).alias("whole"), (wanted - F.floor(wanted)).alias("chance"))
    numbered = sized.alias("d").join(sources.select("number", "source", "n", "chance").alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    rows = numbered.select("number", "doc_id", "size", "chance", "n", "times", F.xxhash64("doc_id", "size").alias("key"))
    settled = (F.col("chance") <= 0) | (F.col("size") == 0)
    whole = F.when(settled, 0).otherwise(F.floor(F.col("chance") * F.col("times")))
    rows = rows.withColumn("sure", F.least(whole, F.col("times") - 1)).withColumn("chance", F.when(settled, 0.0).otherwise(F.col("chance") * F.col("times") - F.col("sure")))
    alike = rows.where("times > 1")
    drawn = [rows.where(settled).select("number", "doc_id", "size", F.lit(0.0).alias("chance")),
             _each(alike.select("number", "doc_id", "size", F.lit(1.0).alias("chance"), F.col("sure").alias("times"))
                   .union(alike.select("number", "doc_id", "size", F.lit(0.0).alias("chance"), (F.col("times") - 1 - F.col("sure")).alias("times"))))]
    blocks = F.ceil(F.col("n") / _BLOCK)
    level = rows.where(~settled).select("number", blocks.alias("blocks"), F.expr("pmod(key, ceil(n / %d))" % _BLOCK).alias("block"), F.struct("key", "doc_id", F.col("size").cast("double").alias("size"), "chance").alias("item"))
    deepest = sources.agg(F.max(blocks)).first()[0] or 0
    while deepest:
        items = level.groupBy("number", "blocks", "block").agg(F.sort_array(F.collect_list("item")).alias("items"))
        nothing = F.slice("items", 1, 0)
        folded = stored(items.select("number", "blocks", "block", F.aggregate(F.slice("items", 2, F.size("items")), F.struct(F.element_at("items", 1).alias("open"), nothing.alias("done")), _pair).alias("state")), "mix-level")
        drawn.append(folded.select("number", F.explode("state.done").alias("item")).select("number", "item.doc_id", F.col("item.size").cast("long").alias("size"), "item.chance"))
        last = folded.where("blocks = 1").select("number", "state.open.*")
        drawn.append(last.select("number", "doc_id", F.col("size").cast("long").alias("size"), F.when(_uniform(F.col("key")) < F.col("chance"), 1.0).otherwise(0.0).alias("chance")))
        level = folded.where("blocks > 1").select("number", F.ceil(F.col("blocks") / _BLOCK).alias("blocks"), F.expr("pmod(block, ceil(blocks / %d))" % _BLOCK).alias("block"), F.col("state.open").alias("item"))
        deepest = 0 if deepest <= 1 else -(-deepest // _BLOCK)
    every = drawn[0]
    for more in drawn[1:]:
        every = every.union(more)
    copies = (F.col("whole") + F.col("d.chance")).cast("long")
    return every.alias("d").join(sources.alias("s"), "number").select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix_sources(table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", F.col("target").cast("double").alias("target"), "taken")
