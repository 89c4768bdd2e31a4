"""Marked stretches of text: finding them in tasks, and writing them as text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm import text_arrays

#: Kind, start and end (exclusive) in code points.
Span = tuple[str, int, int]


def find_spans(documents: DataFrame, finder: Callable[[], Callable[[bytes], list[Span]]]) -> DataFrame:
    """Each row of ``documents`` as the struct ``document``, with ``spans``.

    ``finder()`` is called once in each task; what it returns gets each text as
    UTF-8 and returns its spans.  A null text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder()
        for batch, texts in text_arrays.pieces(batches):
            found = [find(t) if t else [] for t in texts]
            kinds, starts, ends = zip(*(s for spans in found for s in spans)) if any(found) else ((), (), ())
            spans = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["kind", "start", "end"])
            at = np.zeros(len(found) + 1, np.int32)
            np.cumsum([len(s) for s in found], out=at[1:])
            yield text_arrays.with_columns(batch, spans=pa.ListArray.from_arrays(pa.array(at), spans))

    packed = documents.select(F.struct("*").alias("document"))
    return packed.mapInArrow(run, f"document {packed.schema['document'].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long>>")


def count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def as_text(kinds: tuple[str, ...] | None = None) -> Column:
    """``kind:start:end`` of the spans (of these kinds) in their order, comma-joined."""
    spans = F.filter("spans", lambda s: s["kind"].isin(*kinds)) if kinds else F.col("spans")
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
