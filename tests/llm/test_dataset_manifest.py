"""Manifests of small made-up tables against trees built in plain Python."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fareline.llm.dataset_manifest import document_manifest, manifest, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and each leaf's siblings on the way to it."""
    nodes, at, siblings = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for own, place in zip(siblings, at):
            if place ^ 1 < len(nodes):
                own.append(nodes[place ^ 1])
        at = [place // 2 for place in at]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def plain_manifest(rows):
    """Rows ``(section, key, leaf, changed)`` with their roots, from whole trees and from trees with one leaf changed."""
    order = lambda value: (value is not None, value if value is not None else 0)
    sections = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[0] == s), key=lambda r: (order(r[1]), r[2])) for s in sections}
    subroots = [plain_tree([r[2] for r in own[s]])[0] for s in sections]
    root, above = plain_tree(subroots)
    out = []
    for i, s in enumerate(sections):
        leaves = [r[2] for r in own[s]]
        _, siblings = plain_tree(leaves)
        for place, (_, key, leaf, changed) in enumerate(own[s]):
            new = plain_tree([*leaves[:place], changed or leaf, *leaves[place + 1 :]])[0]
            folded = plain_tree([*subroots[:i], new, *subroots[i + 1 :]])[0]
            out.append((key, leaf, subroots[i], root, digest(*siblings[place], *above[i]), folded))
    return out


def rows_of(sizes, seed=1):
    draw = random.Random(seed)
    rows = [(section, draw.choice([None, *range(40)]), digest(str(draw.random())), digest(str(draw.random())) if draw.random() < 0.3 else None)
            for section, n in sizes.items() for _ in range(n)]
    return rows + rows[:3]


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 5, "en": 70, "fr": 1, "É": 9, "z": 4}, {str(i): 2 for i in range(11)}])
@pytest.mark.parametrize("height", [2, 11])
def test_trees_and_versions_match_whole_trees(spark, sizes, height):
    rows = rows_of(sizes)
    # Repeated rows must be equal in full to be told apart by nothing.
    got = manifest(spark.createDataFrame(rows, "section string, key long, leaf string, changed string"), height)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, plain_manifest(rows)))


def test_no_rows(spark):
    assert manifest(spark.createDataFrame([], "section string, key long, leaf string, changed string")).collect() == []


def test_row_digest_counts_bytes(spark):
    row = spark.createDataFrame([(7, "é", None)], "a long, b string, c string").select(row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert row == digest("1:72:é-")


def test_exactly_the_tampered_documents_fail(spark, odd_dir):
    found = document_manifest(spark, odd_dir)
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    tampered = documents.where("crc32(string(doc_id)) % 7 = 0 and n_chars is not null").select("doc_id").distinct()
    assert found.count() == documents.count()
    assert {r.doc_id for r in found.where("not verified").collect()} == {r.doc_id for r in tampered.collect()}
