"""Lexical search against scores computed one by one, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fareline.llm import lexical_search
from fareline.llm.lexical_search import Best, search, tiles

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, queries, k=10):
    counts = [(i, Counter(terms(t))) for i, t in documents]
    n_documents = sum(bool(c) for _, c in counts)
    n_terms = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in {(i, tuple(sorted(terms(t)))) for i, t in queries}:
        scored = []
        for doc, own in counts:
            m = 25 + (75 * own.total() * n_documents) // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in text if t in own)
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdeé漢", k=draw.randint(1, 3))) for _ in range(150)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(700)]
    rows = [(i, t) for i, t in enumerate(texts)]
    # Copies under other ids tie; one text is very long; some have no terms.
    return [*rows, *((i + 1000, t) for i, t in rows[:40]), rows[3], rows[3], (None, texts[3]), (5000, None), (5001, ""), (5002, " -- "), (5003, "Ab-AB_ab " * 50_000)]


@pytest.fixture(scope="module")
def queries(documents):
    return [*((i, t.upper()) for i, t in documents[:25]), (1, "ab ab ab"), (7, "nowhere"), (8, None), (9, "..."), (None, "ab"), (10, "a b"), (10, "a b")]


@pytest.mark.parametrize("block", [1 << 15, 100])
def test_ranks_and_scores_match_plain_ones(spark, documents, queries, block, monkeypatch):
    monkeypatch.setattr(lexical_search, "_BLOCK", block)
    found = search(spark.createDataFrame(documents, "doc_id long, text string").repartition(5), spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_search(documents, queries)))


def test_nothing_to_search(spark, documents, queries):
    nothing = spark.createDataFrame([], "doc_id long, item_id long, text string")
    assert search(nothing, spark.createDataFrame(queries, "item_id long, text string")).collect() == []
    assert search(spark.createDataFrame(documents[:9], "doc_id long, text string"), nothing).collect() == []


def test_tiles_hold_all_weights_and_stay_exact():
    draw = np.random.default_rng(1)
    pairs = np.unique(draw.integers(0, 30 * 90, 900))
    query, term = np.divmod(pairs, 90)
    weight = draw.integers(0, 40_000, len(pairs))
    weight[:3] = 3 * 2**53 // 10**6, 2**53 // 10**6, 2**53 // 10**6 - 5
    total = np.zeros((30, 90), np.int64)
    for tile in tiles(query, term, weight, size=16):
        assert (tile.weights.sum(1) * 10**6 < 2**53).all()
        columns = np.arange(tile.first, min(90, tile.first + tile.weights.shape[1]))
        total[np.ix_(tile.queries, columns)] += tile.weights[:, : len(columns)].astype(np.int64)
    assert (total[query, term] == weight).all() and total.sum() == weight.sum()


def test_ties_keep_the_smallest_ids():
    best = Best(1, 2)
    for ids in ([9, 8], [7, 1], [3, 2]):
        best.add(np.full((1, 2), 5), np.array(ids), np.zeros(2, bool))
    assert best.rows[3].tolist() == [1, 2]
