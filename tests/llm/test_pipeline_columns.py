"""Pipeline stages on documents with further columns, repeated ids and missing values; the texts are made up."""

from collections import Counter

import corpus_pipeline


def test_stages_keep_columns_with_any_name(spark):
    base = " ".join(f"word{i}" for i in range(60))
    rows = [(1, base), (2, base + " more"), (2, base + " more"), (3, None), (4, ""), (None, "only here"), (5, "short text")]
    names = ["lang", "source", "_key", "row", "document", "component_id", "first", "copy", "copies", "_id", "_copies"]
    docs = spark.createDataFrame([(i, t, len(t or ""), *(f"{n}-{i}" for n in names)) for i, t in rows], f"doc_id long, text string, n_chars long, {', '.join(n + ' string' for n in names)}")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, 4, None, 5])
    assert all(r[n] == f"{n}-{r.doc_id}" for r in kept.collect() for n in names)
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert all(r[n] == f"{n}-{r.doc_id}" for r in mixed.collect() for n in names if n != "copy")
    assert all(r.copy >= 1 for r in mixed.collect())
