"""Quality filtering by weak supervision, in DataFrame operations only.

Each rule looks at a document's counts and votes to keep it, to reject it, or abstains.
Expectation-maximisation estimates from all documents' votes how reliable each rule is,
without labels. A document stays when its posterior probability of being good is high
enough, so one failed rule does not remove it and one weak rule does not save it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.texts import SEPARATORS
from deskmetrics.storage import new_run_folder, write_table

_GAPS = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Per rule: a measure per word or line, and the values up to which it votes to keep and from which to reject.
RULES = {
    "symbols": ("n_symbols / n_words", 0.02, 0.1),
    "capitals": ("n_capitals / word_chars", 0.15, 0.4),
    "repeated_words": ("n_repeat_words / n_words", 0.2, 0.5),
    "repeated_lines": ("n_dup_lines / n_lines", 0.3, 0.6),
    "long_words": ("word_chars / n_words", 8.0, 12.0),
    "shouts": ("n_shouts / n_words", 0.02, 0.1),
}

#: The largest share of good documents that a rule is taken to reject.
MOST_FALSE_REJECTS = 0.02


def _count(text: str, characters: str) -> F.Column:
    return (F.length(text) - F.length(F.translate(F.col(text), characters, ""))).cast("long")


def text_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every whole text (null: no words).

    ``n_repeat_words`` counts the words that lie in a window of three words found at least
    twice in the text. Equal windows are brought together by sorting, so long texts cost
    no more per word than short ones.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, _GAPS, "")) > 0)
    counted = texts.select(
        "id",
        F.filter(F.split("text", SEPARATORS), lambda word: word != "").alias("words"),
        lines.alias("lines"),
        (F.length("text") - _count("text", _GAPS)).cast("long").alias("word_chars"),
        _count("text", _SYMBOLS).alias("n_symbols"),
        _count("text", _CAPITALS).alias("n_capitals"),
        _count("text", "!").alias("n_shouts"),
    )
    windows = F.when(
        F.size("words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.struct(
                F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("window"), i.alias("at")
            ),
        ),
    )
    sorted_windows = counted.select(
        "id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_capitals", "n_shouts",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.coalesce(windows, F.array())).alias("windows"),
    )

    def equal(a: F.Column, i: F.Column) -> F.Column:
        return F.coalesce(a["window"] == F.get("windows", i)["window"], F.lit(False))

    repeated = sorted_windows.withColumn(
        "at", F.sort_array(F.transform(F.filter("windows", lambda w, i: equal(w, i - 1) | equal(w, i + 1)), lambda w: w["at"]))
    )
    covered = F.transform("at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("at", i + 1) - p, F.lit(3))))
    return repeated.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long")).drop("windows", "at")


def with_votes(measures: DataFrame, rules: dict = RULES) -> DataFrame:
    """Add ``votes``: per rule 1 to keep, -1 to reject, 0 where it abstains."""
    votes = []
    for measure, keep, reject in rules.values():
        top, bottom = measure.split(" / ")
        value = F.col(top) / F.when(F.col(bottom) > 0, F.col(bottom))
        votes.append(F.when(value <= keep, 1).when(value >= reject, -1).otherwise(0))
    return measures.withColumn("votes", F.array(*votes))


def rule_weights(patterns: list[tuple[list[int], int]], n_rules: int, rounds: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """Reliabilities by expectation-maximisation over vote patterns and their document counts.

    Returns the log odds of a good document and, per rule, what a vote to keep and a vote to
    reject add to them. There are at most 3 ** ``n_rules`` patterns, however many documents.
    The start is that a rule rejects 2% of the good and 20% of the bad documents; ten
    pseudo-votes of that kind stay in every estimate, so rare votes don't swing it. Faults
    that only one rule sees can't show by agreement, so what tells the classes apart is that
    no rule may reject more than ``MOST_FALSE_REJECTS`` of the good documents.
    """
    start = {"good": {1: 0.93, 0: 0.05, -1: 0.02}, "bad": {1: 0.75, 0: 0.05, -1: 0.2}}
    share = {kind: [start[kind]] * n_rules for kind in start}
    prior = 0.8

    def gains() -> list[tuple[float, float]]:
        return [tuple(math.log(good[vote] / bad[vote]) for vote in (1, -1)) for good, bad in zip(share["good"], share["bad"])]

    for _ in range(rounds if patterns else 0):
        gain, odds = gains(), math.log(prior / (1 - prior))
        mass = {kind: [{vote: 10 * p for vote, p in start[kind].items()} for _ in range(n_rules)] for kind in start}
        total, good_total = 10.0, 8.0
        for votes, n in patterns:
            score = odds + sum(gain[j][0] if vote > 0 else gain[j][1] for j, vote in enumerate(votes) if vote)
            good = n / (1 + math.exp(-max(-500.0, min(500.0, score))))
            total, good_total = total + n, good_total + good
            for j, vote in enumerate(votes):
                mass["good"][j][vote] += good
                mass["bad"][j][vote] += n - good
        prior = good_total / total
        share = {kind: [{vote: m / sum(votes.values()) for vote, m in votes.items()} for votes in mass[kind]] for kind in mass}
        for good in share["good"]:
            good[-1] = min(good[-1], MOST_FALSE_REJECTS)
    return math.log(prior / (1 - prior)), gains()


def judge_quality(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: dict = RULES,
    threshold: float = 0.5,
    fewest_words: int = 50,
    most_repeated: float = 0.5,
) -> DataFrame:
    """Judge every document by its counts.

    Returns the id column, the counts of ``text_measures``, ``base_failed`` (fewer than
    ``fewest_words`` words, or more than the share ``most_repeated`` of them in repeated
    windows), ``quality`` (posterior probability of a good document) and ``kept``: not
    failed, and a quality of at least ``threshold``. A null or empty text has no words and
    fails. Repeated rows and null ids are judged like others, other columns are ignored,
    and an empty table gives no rows.
    """
    measured = write_table(with_votes(text_measures(docs, id_column, text_column), rules), new_run_folder(docs.sparkSession, "quality"))
    patterns = [(row["votes"], row["count"]) for row in measured.groupBy("votes").count().collect()]
    odds, gains = rule_weights(patterns, len(rules))
    score = F.lit(odds)
    for j, (keep, reject) in enumerate(gains):
        vote = F.get("votes", F.lit(j))
        score = score + F.when(vote > 0, keep).when(vote < 0, reject).otherwise(0.0)
    failed = (F.col("n_words") < fewest_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = measured.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (1 / (1 + F.exp(-score))).alias("quality"),
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
