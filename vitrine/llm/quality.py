"""Quality of texts by rules that vote, weighed by how far each can be trusted.

A single strict threshold throws out good texts, and demanding that all rules pass does so
more often. Here every rule votes good or bad where it can tell and abstains elsewhere.
How often each is right isn't known, but follows from how the rules agree: expectation-
maximisation alternates between the probability that each text is good and the rules'
accuracies. Only the counts of the vote patterns take part, of which there are few.

Everything is built from DataFrame functions and runs inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import ASCII_SPACE, ROW_KEY, row_key, saved

WINDOW = 5               # words that count as a repeat when found again
ROUNDS = 12
# What fitting starts from. Bad texts fail some rules, not all, while good ones seldom fail
# any: so a vote for bad says more than one for good.
GOOD_SHARE, RIGHT_ON_GOOD, RIGHT_ON_BAD = 0.8, 0.95, 0.5
PRIOR_SHARE = 0.01       # weight of that start, as a share of all texts


def text_counts(docs: DataFrame) -> DataFrame:
    """What the rules look at, per row of ``docs`` (doc_id, text).

    ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with
    a word that equal an earlier one), ``n_repeat_words`` (words in WINDOW-word runs found
    twice or more), ``n_lines`` (with a word), ``n_capitals``, ``n_letters``, ``n_stops`` (sentence ends) and
    ``n_plain`` (words of letters alone, but for punctuation at their end).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, ASCII_SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def found(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    split = docs.select(*row_key(), F.col("doc_id"), words.alias("words"), lines.alias("lines"), found(r"[#*$%&|<>]").alias("n_symbols"),
                        found(r"\p{Lu}").alias("n_capitals"), found(r"[.!?]").alias("n_stops"),
                        F.char_length(F.regexp_replace(text, r"\P{L}+", "")).cast("long").alias("n_letters"))
    hashed = split.select(
        *ROW_KEY, "doc_id", "n_symbols", "n_capitals", "n_stops", "n_letters",
        F.size(F.filter("words", lambda w: w.rlike(r"^\p{L}[\p{L}'’-]*[.,;:!?]*$"))).cast("long").alias("n_plain"), F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    last = F.size("hashes") - WINDOW
    runs = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(
        *[F.get("hashes", i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))
    with_runs = hashed.withColumn("runs", runs)
    # Most texts repeat nothing; only the others have their runs sorted with their places.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    ordered = with_runs.withColumn("ordered", F.when(repeats, F.sort_array(
        F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def again(x: Column, k: Column) -> Column:
        return (F.coalesce(F.get("ordered", k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get("ordered", k + 1)["h"] == x["h"], F.lit(False)))

    places = F.sort_array(F.transform(F.filter("ordered", again), lambda x: x["i"]))
    covered = F.aggregate(
        places, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n")), lambda s: s["n"])
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("hashes", "runs", "ordered", "lines")


def _vote(value: Column, good: Column, bad: Column) -> Column:
    """1 for good, 0 for bad, NULL to abstain; ``value`` NULL abstains."""
    return F.when(value.isNull(), None).when(bad, F.lit(0)).when(good, F.lit(1))


def votes() -> dict[str, Column]:
    """The rules, over the columns of ``text_counts``."""
    n = F.when(F.col("n_words") > 0, F.col("n_words"))
    chars = F.when(F.col("word_chars") > 0, F.col("word_chars"))
    symbols, repeats = F.col("n_symbols") / n, F.col("n_repeat_words") / n
    capitals, stops, length = F.col("n_capitals") / chars, F.col("n_stops") / n, chars / n
    letters, plain = F.col("n_letters") / chars, F.col("n_plain") / n
    lines = F.when(F.col("n_lines") > 2, F.col("n_dup_lines") / F.col("n_lines"))
    return {
        "few_symbols": _vote(symbols, symbols < 0.02, symbols > 0.2),
        "letters": _vote(letters, letters > 0.9, letters < 0.8),
        "plain_words": _vote(plain, plain > 0.85, plain < 0.6),
        "few_repeats": _vote(repeats, repeats < 0.02, repeats > 0.1),
        "different_lines": _vote(lines, lines == 0, lines > 0.3),
        "few_capitals": _vote(capitals, capitals < 0.1, capitals > 0.3),
        "sentences": _vote(stops, (stops > 0.01) & (stops < 0.3), (stops < 0.003) & (n > 30) | (stops > 0.6)),
        "word_length": _vote(length, (length > 3.5) & (length < 9), (length < 2.5) | (length > 13)),
    }


def _good_odds(rules: list[str], good: dict[str, tuple[float, float]], share: float) -> Column:
    """Log odds that a text is good, from its votes and the rules' accuracies."""
    odds = F.lit(math.log(share / (1 - share)))
    for rule in rules:
        on_good, on_bad = good[rule]  # how often its vote is right on good and on bad texts
        odds = odds + F.when(F.col(rule) == 1, math.log(on_good / (1 - on_bad))).when(
            F.col(rule) == 0, math.log((1 - on_good) / on_bad)).otherwise(0.0)
    return odds


def fit_rules(voted: DataFrame, rules: list[str]) -> tuple[dict[str, tuple[float, float]], float]:
    """Each rule's accuracy on good and on bad texts, and the share of good ones."""
    patterns = saved(voted.groupBy(*rules).agg(F.count(F.lit(1)).cast("double").alias("n")).coalesce(1))
    accuracy, share = {r: (RIGHT_ON_GOOD, RIGHT_ON_BAD) for r in rules}, GOOD_SHARE
    total = patterns.agg(F.sum("n")).first()[0]
    prior = PRIOR_SHARE * (total or 1)
    for _ in range(ROUNDS if total else 0):
        good = F.col("n") / (1 + F.exp(-_good_odds(rules, accuracy, share)))
        bad = F.col("n") - good
        sums = [F.sum(good).alias("good")]
        for k, rule in enumerate(rules):
            sums += [F.sum(F.when(F.col(rule) == 1, good)).alias(f"gg{k}"), F.sum(F.when(F.col(rule).isNotNull(), good)).alias(f"g{k}"),
                     F.sum(F.when(F.col(rule) == 0, bad)).alias(f"bb{k}"), F.sum(F.when(F.col(rule).isNotNull(), bad)).alias(f"b{k}")]
        row = patterns.agg(*sums).first()
        share = (row.good + GOOD_SHARE * prior) / (total + prior)
        accuracy = {rule: tuple(((row[2 * x + str(k)] or 0.0) + start * prior) / ((row[x + str(k)] or 0.0) + prior)
                                for x, start in (("g", RIGHT_ON_GOOD), ("b", RIGHT_ON_BAD)))
                    for k, rule in enumerate(rules)}
    return accuracy, share


def judge_quality(docs: DataFrame, least_words: int = 10, repeats_percent: int = 20) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (doc_id, text).

    Returns the row's key, ``doc_id``, the columns of ``text_counts``, ``base_failed``
    (fewer than ``least_words`` words, or more than ``repeats_percent`` in 100 words within
    repeats), ``quality`` (the probability of being good) and ``kept``.

    NULL and empty texts have no words and fail. Identical rows get the same verdict; an
    empty table gives no rows. Accuracies are fitted on all rows that pass the base rules.
    """
    rules = votes()
    counted = text_counts(docs)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeats_percent * F.col("n_words"))
    voted = saved(counted.withColumn("base_failed", failed).withColumns(rules))
    accuracy, share = fit_rules(voted.where("NOT base_failed"), list(rules))
    odds = _good_odds(list(rules), accuracy, share)
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
