"""Quality filter by weak supervision.

Simple rules judge a text by its statistics. Each votes good or bad, or
abstains where its statistic says little. No rule is trusted fully:
expectation-maximisation over the vote patterns of the whole corpus estimates
how often each rule votes good on good and on bad texts, without labels. A
text is kept by its posterior probability of being good, so one failed rule
does not drop a text that all others approve.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import checkpoint_dir
from riskframe.sources import read_table

SPACE = " \t\n\x0b\f\r"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = "#*$%&|<>"
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
KEEP_FROM = 0.5


class Rule(NamedTuple):
    """Votes good where the value is at most ``good``, bad where it is over ``bad``, else abstains."""

    name: str
    value: Column
    good: float
    bad: float


def _per_word(count: str) -> Column:
    return F.col(count) / F.greatest(F.col("n_words"), F.lit(1))


def default_rules() -> tuple[Rule, ...]:
    return (
        Rule("symbols", _per_word("n_symbols"), 0.05, 0.2),
        Rule("letters", F.col("n_marks") / F.greatest(F.col("word_chars"), F.lit(1)), 0.08, 0.12),
        Rule("exclamations", _per_word("n_exclamations"), 0.05, 0.2),
        Rule("repeated words", _per_word("n_repeat_words"), 0.1, 0.2),
        Rule("same word again", _per_word("n_stutters"), 0.03, 0.15),
        Rule("capitals", F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)), 0.15, 0.3),
        Rule("duplicate lines", F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.1, 0.3),
        Rule("word length", F.abs(_per_word("word_chars") - 6.5), 3.5, 6.0),
    )


def _count_of(text: str, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _sorted_if_repeated(windows: Column) -> Column:
    """``struct(h, i)`` of hash and start of every window, in order of the hash; NULL where none repeats."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules use, for every row of ``docs`` (doc_id, text).

    NULL counts as an empty text. Windows of words are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # one pass turns all white space into spaces, another leaves little text in which to count marks
    plain = docs.select("doc_id", text.alias("text"), F.translate(text, SPACE, " " * len(SPACE)).alias("spaced"),
                        F.translate(text, LETTERS + LETTERS.upper() + SPACE, "").alias("marks"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(F.translate(line, SPACE, " " * len(SPACE))) != "")
    words = F.filter(F.split("spaced", " "), lambda word: word != "")
    counted = plain.select(
        "doc_id", F.length(F.replace("spaced", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        _count_of("marks", SYMBOLS).alias("n_symbols"), _count_of("marks", "!").alias("n_exclamations"),
        _count_of("marks", MARKS).alias("n_marks"), _count_of("text", LETTERS.upper()).alias("n_capitals"),
        lines.alias("lines"), F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"))
    starts = F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW_WORDS - 1), F.lit(0)))
    windowed = counted.select(
        *[c for c in counted.columns if c not in ("lines", "hashes")],
        F.size("hashes").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("hashes", lambda h, i: h == F.get("hashes", i - 1))).cast("long").alias("n_stutters"),
        F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW_WORDS)]))
        .alias("windows"))
    found = windowed.withColumn("sorted", _sorted_if_repeated(F.col("windows"))).drop("windows")
    repeated = F.filter("sorted", lambda w, i: F.coalesce(w["h"] == F.get("sorted", i - 1)["h"], F.lit(False))
                        | F.coalesce(w["h"] == F.get("sorted", i + 1)["h"], F.lit(False)))
    places = found.withColumn("places", F.sort_array(F.transform(repeated, lambda w: w["i"]))).drop("sorted")
    # a repeated window covers its words up to the next one
    steps = F.transform("places", lambda at, i: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get("places", i + 1) - at, F.lit(WINDOW_WORDS))))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda done, n: done + n)
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("places")


#: What rules are taken for before the votes are seen: most texts are good, a rule rarely fails a good one, and a
#: bad text fails few rules, as there are many ways to be bad.
PRIOR, ON_GOOD, ON_BAD = 0.8, 0.98, 0.7


class Accuracies(NamedTuple):
    """Share of good texts, and how often each rule votes good on good and on bad texts when it votes."""

    prior: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]


def estimate_accuracies(patterns: Sequence[tuple[str, int]], rules: int, rounds: int = 100) -> Accuracies:
    """Expectation-maximisation over vote patterns (one of ``g b -`` per rule) with their row counts.

    Rules start as better than chance, and pseudo-counts of a hundredth of
    the rows keep them there where the votes say nothing.
    """
    total = sum(n for _, n in patterns)
    now, weight = Accuracies(PRIOR, (ON_GOOD,) * rules, (ON_BAD,) * rules), 1 + total / 100
    for _ in range(rounds):
        good, sums = 0.0, [[0.0, 0.0, 0.0, 0.0] for _ in range(rules)]
        for votes, n in patterns:
            p = n / (1 + math.exp(-max(-500.0, min(500.0, _log_odds(votes, now)))))
            good += p
            for vote, s in zip(votes, sums, strict=True):
                if vote != "-":
                    s[0] += p
                    s[1] += n - p
                    s[2] += p * (vote == "g")
                    s[3] += (n - p) * (vote == "g")
        now = Accuracies((good + PRIOR * weight) / (total + weight),
                         tuple((s[2] + ON_GOOD * weight) / (s[0] + weight) for s in sums),
                         tuple((s[3] + ON_BAD * weight) / (s[1] + weight) for s in sums))
    return now


def _log_odds(votes: str, a: Accuracies) -> float:
    total = math.log(a.prior / (1 - a.prior))
    for vote, g, b in zip(votes, a.on_good, a.on_bad, strict=True):
        total += math.log(g / b) if vote == "g" else math.log((1 - g) / (1 - b)) if vote == "b" else 0.0
    return total


def judge(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Statistics, ``votes``, ``base_failed``, ``quality`` (posterior) and ``kept`` for every row of ``docs``.

    Texts with fewer than ``MIN_WORDS`` words or too many repeated ones fail
    at once; they still count in the estimates. Repeated rows count each.
    A table without rows gives none. The vote patterns read on the driver are
    at most 3 to the power of the number of rules.
    """
    checkpoint_dir(docs.sparkSession)
    rules = tuple(rules or default_rules())
    votes = F.concat(*[F.when(r.value <= r.good, "g").when(r.value > r.bad, "b").otherwise("-") for r in rules])
    voted = text_statistics(docs).withColumn("votes", votes).checkpoint()
    patterns = [(r["votes"], r["count"]) for r in voted.groupBy("votes").count().collect()]
    found = estimate_accuracies(sorted(patterns), len(rules))
    odds = F.lit(math.log(found.prior / (1 - found.prior)))
    for i, (g, b) in enumerate(zip(found.on_good, found.on_bad, strict=True), 1):
        vote = F.substring("votes", i, 1)
        odds += F.when(vote == "g", math.log(g / b)).when(vote == "b", math.log((1 - g) / (1 - b))).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (voted.withColumn("base_failed", failed).withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality", "votes")
