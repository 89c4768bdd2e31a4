"""Reading stored folders that may not be there yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_stored(spark: SparkSession, path: str, schema: str | T.StructType, file_format: str = "parquet") -> DataFrame:
    """A table folder with a known schema; no rows if nothing was written yet."""
    try:
        return spark.read.schema(schema).format(file_format).load(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
