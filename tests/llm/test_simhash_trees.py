"""Fingerprints and their BK-trees against plain restatements, on made-up texts."""

import random
import re

import numpy as np
import pytest
import xxhash

from fareline.llm import simhash_trees
from fareline.llm.simhash_trees import Forest, fingerprint, simhash_duplicates


def sentence(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices("abdeilmnorstu", k=draw.randint(2, 7))) for _ in range(n)]


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows: list[tuple]) -> list[int | None]:
    """Smallest id that each row reaches over fingerprints at most 4 bits apart."""
    prints = [plain_fingerprint(text) for _, text in rows]
    part = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and part[i] != part[j]:
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    return [min((d for (d, _), q in zip(rows, part) if q == p and d is not None), default=None) for p in part]


@pytest.fixture(scope="module")
def rows():
    """Groups of near copies, short texts, blanks, nulls, repeated rows and a null id."""
    draw = random.Random(5)
    texts = [None, "", " \t\n", "one", "One", "two words", "ÉÀ ñ 漢字 😀 x", "a b c d " * 30_000, "the end"]
    for _ in range(6):
        base = sentence(draw, 150)
        for _ in range(25):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = "other"
            texts.append(" ".join(copy))
    out = [(i + 10, t) for i, t in enumerate(texts)]
    return [*out, out[20], (None, texts[30]), (None, "alone with no id")]


def test_fingerprints_and_components_match_all_pairs(spark, rows):
    frame = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], "doc_id long, text string, fingerprint string, tree string")
    got = [(r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash_duplicates(frame).collect()]
    want = [(d, plain_fingerprint(t), c) for (d, t), c in zip(rows, plain_components(rows))]
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_large_shards_are_cut_into_trees_without_losing_links(spark, rows, monkeypatch):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted(map(str, simhash_duplicates(frame).collect()))
    monkeypatch.setattr(simhash_trees, "_TREE", 7)
    assert sorted(map(str, simhash_duplicates(frame).collect())) == whole


def test_no_documents(spark):
    assert simhash_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_fingerprint_is_the_same_for_texts_added_up_in_stretches(monkeypatch):
    text = " ".join(sentence(random.Random(1), 500))
    whole = fingerprint(text.encode())
    monkeypatch.setattr(simhash_trees, "_STRETCH", 7)
    assert fingerprint(text.encode()) == whole == plain_fingerprint(text)


def test_trees_find_all_near_fingerprints():
    draw = np.random.default_rng(3)
    seeds = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (2000, 3), dtype=np.uint64), axis=1)
    prints = seeds[draw.integers(0, 40, 2000)] ^ flips
    tree = draw.integers(0, 5, 2000)
    forest = Forest(prints, tree)
    found = {(q, n) for queries, nodes in forest.near(prints, forest.roots[tree], 4) for q, n in zip(queries.tolist(), nodes.tolist())}
    near = (np.bitwise_count(prints[:, None] ^ prints[None]) <= 4) & (tree[:, None] == tree[None])
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near))))
