"""Reading inputs and storing steps of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import session

#: 64-bit words of a filter on ids (4 MB of bits, whatever the number of ids).
FILTER_WORDS = 1 << 19


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the cluster's shared folder and
    read back: later steps read columns of it instead of repeating its work,
    and a lost executor loses none of it."""
    spark = df.sparkSession
    path = session.run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_filter(ids: DataFrame, name: str) -> DataFrame:
    """``word, bits``: a bit for each 64-bit id in column ``name``, by its lower bits; other ids may share it.

    It has at most ``FILTER_WORDS`` rows, so it may be sent to every task.
    """
    word = F.expr(f"pmod(shiftright({name}, 6), {FILTER_WORDS})").alias("word")
    return ids.groupBy(word).agg(F.expr(f"bit_or(shiftleft(1L, cast({name} & 63 as int)))").alias("bits"))
