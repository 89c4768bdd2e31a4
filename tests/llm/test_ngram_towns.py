"""Near duplicates in large groups of noisy copies, on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from fareline.llm import ngram_join
from fareline.llm.ngram_join import near_duplicates


def noisy_copies(seed: int, copies: int, words: int = 80, changed: float = 0.04) -> list[str]:
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abdeilmnorstu", k=6))
    base = [word() for _ in range(words)]
    return [" ".join(word() if draw.random() < changed else w for w in base) for _ in range(copies)]


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def plain_components(texts: list[str]) -> list[int]:
    sets, part = [shingles(t) for t in texts], np.arange(len(texts))
    for i, x in enumerate(sets):
        for j in range(i):
            common = len(x & sets[j])
            if part[i] != part[j] and 100 * common >= 75 * (len(x) + len(sets[j]) - common):
                part[part == max(part[i], part[j])] = min(part[i], part[j])
    return part.tolist()


@pytest.fixture(scope="module")
def texts():
    return noisy_copies(1, 300) + noisy_copies(2, 60, 500, 0.02) + noisy_copies(3, 40, 30) + noisy_copies(4, 3)


@pytest.mark.parametrize("part", [1 << 22, 5000])
def test_no_link_is_lost_among_noisy_copies(spark, texts, part, monkeypatch):
    monkeypatch.setattr(ngram_join, "_PART", part)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == plain_components(texts)


def test_links_put_out_do_not_grow_with_the_square():
    for copies in (200, 400, 800):
        sets = [next(ngram_join._shingle_sets([t.encode()], 5)) for t in noisy_copies(5, copies)]
        assert len(ngram_join._spanning_links(sets, np.zeros(copies), 75)) < copies


def test_copies_in_many_tasks_crowd_no_shingle(spark, monkeypatch):
    met = {}
    stored = ngram_join.stored
    monkeypatch.setattr(ngram_join, "stored", lambda df, name: met.setdefault(name, stored(df, name)))
    texts = [noisy_copies(seed, 1)[0] for seed in range(20)] * 12
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(12, "doc_id"))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == [*range(20)] * 12
    assert met["prefix-meetings"].where("kind <> 'member'").count() == 0


def test_counting_sends_four_bytes_a_shingle():
    texts = noisy_copies(6, 50)
    batch = pa.record_batch([pa.array(texts)], ["text"])
    sent = [x for out in ngram_join._tallies(5, 3)(iter([batch])) for x in out["shingles"].to_pylist()]
    assert sum(map(len, sent)) == 4 * sum(len(shingles(t)) for t in texts)


def test_removing_near_duplicates_crowds_no_shingle_with_copies(spark, monkeypatch):
    met = {}
    stored = ngram_join.stored
    monkeypatch.setattr(ngram_join, "stored", lambda df, name: met.setdefault(name, stored(df, name)))
    texts = [noisy_copies(seed, 1)[0] for seed in range(10)] * 12
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(12, "doc_id")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == list(range(10))
    assert met["prefix-meetings"].where("kind <> 'member'").count() == 0


def test_counted_shingles_take_little_room_when_compressed():
    texts = [noisy_copies(seed, 1, 500)[0] for seed in range(400)]
    sent = [x for out in ngram_join._tallies(5, 3)(iter([pa.record_batch([pa.array(texts)], ["text"])])) for x in out["shingles"].to_pylist()]
    assert sum(len(pa.compress(x, "lz4_raw", asbytes=True)) for x in sent) < 2.1 * sum(len(shingles(t)) for t in texts)


def test_groups_meet_by_five_bytes_a_shingle(spark):
    texts = [noisy_copies(seed, 1, 200)[0] for seed in range(50)]
    common = spark.sparkContext.broadcast(np.zeros(16, np.uint8))
    sent = next(ngram_join._prefixes(5, 75, common, 8)(iter([pa.record_batch([pa.array(texts)], ["text"])])))
    assert sum(map(len, sent["shingles"].to_pylist())) == 5 * sum(ngram_join._prefix_size(len(shingles(t)), 75) for t in texts)


def test_documents_unlike_any_other_stay_in_their_task(spark):
    texts = [noisy_copies(seed, 1)[0] for seed in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (60, texts[7]), (7, texts[7])], "doc_id long, text string").coalesce(1)
    kept = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert kept == [*(i for i in range(60) if i != 7), 7]
