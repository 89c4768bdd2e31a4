"""Expected state counts of whole texts, and base scores, against plain loops; the texts are made up."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.llm import hidden_markov
from fareline.llm.hidden_markov import CLASSES, STRETCH


def plain_counts(model, classes):
    """Forward and backward over one sequence, one token at a time."""
    first, following, emits = (x.astype(float) for x in (model.first, model.following, model.emits))
    ahead, scales = [first * emits[classes[0]]], []
    for c in classes[1:]:
        scales.append(ahead[-1].sum())
        ahead[-1] = ahead[-1] / scales[-1]
        ahead.append((ahead[-1] @ following) * emits[c])
    ahead[-1] = ahead[-1] / ahead[-1].sum()
    back, seen, moves = np.ones(len(first)), [], np.zeros(following.shape)
    for t in range(len(classes) - 1, -1, -1):
        share = ahead[t] * back
        seen.append(share / share.sum())
        if t:
            step = ahead[t - 1][:, None] * following * (emits[classes[t]] * back)
            moves += step / step.sum()
            back = following @ (emits[classes[t]] * back)
            back = back / back.sum()
    emitted = np.zeros((len(first), CLASSES))
    for c, share in zip(classes, reversed(seen)):
        emitted[:, c] += share
    return np.concatenate([seen[-1], moves.ravel(), emitted.ravel()])


def test_counts_cross_stretches():
    states, draw = 3, np.random.RandomState(2)
    model = hidden_markov.StateModel.of(np.concatenate([draw.rand(states), 50 * draw.rand(states**2), 9 * draw.rand(states * CLASSES)]), states)
    sizes = [1, 5, STRETCH, STRETCH + 1, 3 * STRETCH, 700, 2, 1100 * STRETCH]
    texts = [draw.randint(0, 40, n) for n in sizes]
    rows, _, begins = hidden_markov._stretches(np.concatenate(texts), np.concatenate([[0], np.cumsum(sizes)]))
    found, wanted = model.expected(rows, begins), sum(plain_counts(model, t) for t in texts)
    assert found == pytest.approx(wanted, rel=1e-3, abs=1e-2)
    assert found[:states].sum() == pytest.approx(len(texts)) and found[states : states * (states + 1)].sum() == pytest.approx(sum(sizes) - len(texts), rel=1e-4)


def test_base_scores_match_plain_counts(spark):
    texts = ["The cat sat", "the CAT ran\taway", None, "", "rare words here " * 60, "the end"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    learned = [i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 7 != 2]
    counts = Counter(w for i in learned for w in tokens[i])
    n, v = sum(counts.values()), len(counts)
    for r in hidden_markov.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own)) and r.score < 0


def test_empty_tables_have_no_scores(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert hidden_markov.score_texts(docs, F.lit(True)).collect() == []
