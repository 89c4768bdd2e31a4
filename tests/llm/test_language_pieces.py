"""Piece probabilities summed over all segmentations, against plain sums; pieces and words are made up."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from fareline.llm.language_id import LanguageModel, Vocabulary, _blocks, _letter_runs

PIECES = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"cab", b"abcabcabcabc", b"c" * 33, "é".encode(), b"\xc3", b"\xa9"]
SHARES = [Fraction(n, 120) for n in (17, 11, 13, 7, 5, 9, 3, 2, 1, 20, 16, 16)]


def plain(word: bytes) -> tuple[Fraction, dict[bytes, Fraction]]:
    """The probability of a word, and the expected number of each piece in it."""
    before, after = [Fraction(1)] + [Fraction(0)] * len(word), [Fraction(0)] * len(word) + [Fraction(1)]
    for end in range(1, len(word) + 1):
        before[end] = sum(before[end - len(p)] * s for p, s in zip(PIECES, SHARES) if word[:end].endswith(p))
    for start in range(len(word) - 1, -1, -1):
        after[start] = sum(after[start + len(p)] * s for p, s in zip(PIECES, SHARES) if word.startswith(p, start))
    return before[-1], {p: sum(before[i] * s * after[i + len(p)] for i in range(len(word)) if word.startswith(p, i)) / before[-1] for p, s in zip(PIECES, SHARES)}


@pytest.fixture(scope="module")
def words():
    draw = random.Random(3)
    made = ["".join(draw.choices(["a", "b", "c", "é", "abcabcabcabc"], k=n)).encode() for n in (1, 2, 5, 9, 20, 31, 32, 33, 34, 64, 65, 97, 300)]
    return [*made, b"c" * 33, b"c" * 70, b"a"]


def test_words_of_any_length_sum_all_segmentations(words):
    chance = np.array([0.0, *map(float, SHARES)])
    model = LanguageModel(Vocabulary(PIECES), ["one", "two"], np.stack([chance, chance / 2], 1))
    for (one, two), word in zip(model.log_chances(words), words):
        value = plain(word)[0]
        assert one == pytest.approx(math.log(value.numerator) - math.log(value.denominator)) and two < one


def test_known_words_keep_their_scores(words):
    model = LanguageModel(Vocabulary(PIECES), ["one"], np.array([[0.0], *([float(s)] for s in SHARES)]))
    known = {}
    for texts in ([b" ".join(words[:9]), None], [b""], words, words[::-1]):
        assert model.log_chances(texts, known) == pytest.approx(model.log_chances(texts))
    assert len(known["hashes"]) == len(set(words)) and (np.diff(known["hashes"].astype(float)) > 0).all()


def test_piece_counts_are_the_expected_ones(words):
    vocabulary, chance = Vocabulary(PIECES), np.array([[0.0], *([float(s)] for s in SHARES)])
    buf, starts, ends, _ = _letter_runs(words)
    found = sum(run.expected(vocabulary, chance, 1.0 + own % 3) for own, run in _blocks(buf, starts, ends, 1))
    wanted = [sum((1 + i % 3) * float(plain(w)[1][p]) for i, w in enumerate(words)) for p in PIECES]
    assert found[1:] == pytest.approx(wanted)


def test_every_piece_is_found_though_slots_collide():
    draw = random.Random(4)
    pieces = list({bytes(draw.choices(b"abcdefghijklmnopqrstuvwxyz", k=draw.randint(1, 20))) for _ in range(20_000)})
    vocabulary = Vocabulary(pieces)
    assert all(vocabulary.find(np.frombuffer(p, np.uint8)[:, None])[-1][0, 0] == i for i, p in enumerate(pieces, 1))
    assert vocabulary.find(np.frombuffer(b"zzzzzzzzzzzzzzzzzzzzz", np.uint8)[:, None])[-1][0, 0] == 0
