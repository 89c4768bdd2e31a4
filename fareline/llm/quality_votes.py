"""Quality of texts by weak supervision.

Simple rules look at a text; each votes for good, for bad, or abstains.  No text
has to pass all of them: expectation-maximisation learns from their agreement
how often each rule votes which way on good and on bad texts, and a text is
kept if, given its votes, it is more likely good than not.

Texts with equal votes are alike to the model, so it is fitted to the number of
texts with each combination of votes, which no amount of data makes many.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.tables import stored, table

_SPACE = " \t\n\v\f\r"
#: Bits for a window's place beside its hash when windows are sorted.
_PLACE = (1 << 28) - 1


def text_measures(documents: DataFrame) -> DataFrame:
    """Adds measures of the whole ``text`` (null: empty) to ``documents``; words are runs of anything but ASCII white space.

    ``n_words``; ``word_chars``; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_lines`` with a word, and ``n_dup_lines`` of them equal to an earlier
    one; ``n_repeat_words``, words in runs of three that the text has twice or
    more; ``n_capitals``; ``n_shouts``, exclamation marks;
    ``n_symbol_runs``, pairs of neighbouring symbols; ``n_ends``, lines
    that end a sentence.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    split = documents.select("*", words.alias("_words"), lines.alias("_lines"), count("[#*$%&|<>]").alias("n_symbols"), count("[A-Z]").alias("n_capitals"), count("!").alias("n_shouts"), count(r"[^\s\p{L}\p{N}.,!?-]{2}").alias("n_symbol_runs"))
    size = lambda of: F.size(of).cast("long")
    # Windows of three words as hashes; sorted, equal ones are neighbours.
    hashes = F.slice(F.transform("_words", lambda word, at: F.xxhash64(word, F.get("_words", at + 1), F.get("_words", at + 2))), 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    hashed = split.select("*", size("_words").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), hashes.alias("_hashes"))
    placed = F.sort_array(F.transform("_hashes", lambda h, at: h.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(at.cast("long"))))
    placed = hashed.select("*", placed.alias("_placed"))
    hash_at = lambda at: F.get("_hashes", F.get("_placed", at).bitwiseAND(F.lit(_PLACE)).cast("int"))
    twice = F.filter("_placed", lambda _, at: F.coalesce(hash_at(at) == hash_at(at + 1), F.lit(False)) | F.coalesce((at > 0) & (hash_at(at) == hash_at(at - 1)), F.lit(False)))
    covered = F.flatten(F.transform(twice, lambda x: F.transform(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda k: x.bitwiseAND(F.lit(_PLACE)) + k)))
    return placed.select(
        *documents.columns, "n_words", "word_chars", "n_symbols", "n_capitals", "n_shouts", "n_symbol_runs", size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        size(F.filter("_lines", lambda line: F.btrim(line, F.lit(_SPACE)).rlike("[.!?…][\"')]*$"))).alias("n_ends"),
        F.when(F.size(F.array_distinct("_hashes")) == F.size("_hashes"), 0).otherwise(size(F.array_distinct(covered))).cast("long").alias("n_repeat_words"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules, over the columns of ``text_measures``: 1 good, -1 bad, 0 abstains."""
    per_word = lambda column: F.col(column) / F.greatest("n_words", F.lit(1))
    letters = F.greatest("word_chars", F.lit(1))
    return {
        "length": _vote(F.col("n_words") >= 100, F.col("n_words") < 50),
        "word_length": _vote((F.col("word_chars") / F.greatest("n_words", F.lit(1))).between(3.5, 9), ~(F.col("word_chars") / F.greatest("n_words", F.lit(1))).between(3, 12)),
        "symbols": _vote(per_word("n_symbols") < 0.02, per_word("n_symbols") > 0.1),
        "symbol_runs": _vote(per_word("n_symbol_runs") < 0.02, per_word("n_symbol_runs") > 0.1),
        "repeated_words": _vote(per_word("n_repeat_words") < 0.2, per_word("n_repeat_words") > 0.5),
        "repeated_lines": _vote((F.col("n_lines") > 1) & (F.col("n_dup_lines") == 0), 10 * F.col("n_dup_lines") > 3 * F.col("n_lines")),
        "capitals": _vote(F.col("n_capitals") / letters < 0.1, F.col("n_capitals") / letters > 0.4),
        "shouts": _vote(per_word("n_shouts") < 0.02, per_word("n_shouts") > 0.1),
        "sentence_ends": _vote(2 * F.col("n_ends") > F.col("n_lines"), 10 * F.col("n_ends") < F.col("n_lines")),
    }


def _good_chance(rules: list[str], prior: float, chances: dict[str, dict[int, tuple[float, float]]]) -> Column:
    """Probability that a text is good, given the rules' votes and how likely each vote is on bad and good texts."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for rule in rules:
        gains = {vote: math.log(good / bad) for vote, (bad, good) in chances[rule].items()}
        odds += F.when(F.col(rule) > 0, gains[1]).when(F.col(rule) < 0, gains[-1]).otherwise(gains[0])
    return 1 / (1 + F.exp(-odds))


def learn_votes(measured: DataFrame, rules: list[str], passes: int = 8) -> Column:
    """Fits the model to all rows of ``measured`` and returns the probability of a good text as a column.

    At first a vote for bad is taken to be rare on good texts, and other votes
    to tell little.  One is added to every count, so that no vote is ever proof.
    """
    combinations = stored(measured.groupBy(*rules).agg(F.count("*").alias("texts")).coalesce(1), "vote-combinations")
    chances, prior = {rule: {-1: (0.3, 0.01), 0: (0.2, 0.2), 1: (0.5, 0.79)} for rule in rules}, 0.5
    each = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("vote")) for rule in rules)))
    for _ in range(passes):
        weighed = combinations.select("texts", (F.col("texts") * _good_chance(rules, prior, chances)).alias("good"), each.alias("cast"))
        found = {(row["rule"], row["vote"]): (row["texts"] - row["good"], row["good"]) for row in
                 weighed.groupBy("cast.rule", "cast.vote").agg(F.sum("texts").alias("texts"), F.sum("good").alias("good")).collect()}
        n_bad, n_good = (sum(found.get((rules[0], vote), (0, 0))[of] for vote in (-1, 0, 1)) for of in (0, 1))
        prior = (n_good + 1) / (n_bad + n_good + 2)
        chances = {rule: {vote: tuple((n + 1) / (total + 3) for n, total in zip(found.get((rule, vote), (0, 0)), (n_bad, n_good))) for vote in (-1, 0, 1)} for rule in rules}
    return _good_chance(rules, prior, chances)


def judge_quality(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measures of ``text_measures``, each rule's vote (``vote_...``), ``quality`` from 0 to 1, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 50 words and those of which more than
    half the words repeat; they are never kept.  Others are kept if ``quality``
    is 0.5 or more.  A null text counts as empty.  Repeated rows are judged
    one by one, and other columns are ignored.
    """
    measured = text_measures(documents.select("doc_id", "text")).drop("text")
    measured = stored(measured.select("*", *(vote.alias(f"vote_{rule}") for rule, vote in votes().items())), "text-measures")
    quality = learn_votes(measured, [f"vote_{rule}" for rule in votes()])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("quality", quality).withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= 0.5))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge_quality(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
