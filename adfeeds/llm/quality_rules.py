"""Document quality from rules that vote or abstain, combined by weak supervision.

Each rule looks at one trait of a text and votes good, votes bad or abstains. How often each
rule says what about good and about bad documents is not known beforehand; expectation
maximisation estimates it from the votes alone. A document's quality is then the posterior
probability of being good, so one unusual trait does not reject a document that all other
rules speak for. Everything runs as DataFrame expressions and aggregations.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfeeds.functions.json_records import fence

WORD = r"[^\x20\x09-\x0D]"
BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
GOOD, ABSTAIN, BAD = "good", "abstain", "bad"
ROUNDS, SETTLED = 30, 1e-3  # estimation ends when no accuracy changes by more
ACCURACY = 0.85  # what a rule is taken to get right before any vote is seen,
STRENGTH = 10.0  # as if it had cast so many votes


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs twice or more, its first place included.

    Sorting numbers made of a window's hash and, in the low bits, its place brings equal
    windows together; neighbours then count as equal if their words are.
    """

    def starts(ws: Column, bits: Column, mask: Column) -> Column:
        hashed = F.transform(ws, lambda w, i: F.call_function(
            "shiftleft", F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)), bits).bitwiseOR(i.cast("long")))

        def repeated(marks: Column) -> Column:
            def same(x: Column, y: Column) -> Column:
                i, j = x.bitwiseAND(mask).cast("int"), y.bitwiseAND(mask).cast("int")
                equal = x.bitwiseXOR(y).between(0, mask)
                for k in range(3):
                    equal = equal & (F.get(ws, i + k) == F.get(ws, j + k))
                return F.coalesce(equal, F.lit(False))

            return F.filter(marks, lambda x, k: same(x, F.get(marks, k - 1)) | same(x, F.get(marks, k + 1)))

        return F.sort_array(F.transform(_let(F.sort_array(hashed), repeated), lambda x: x.bitwiseAND(mask)))

    mask_of = lambda bits: F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    sized = lambda ws: _let(F.length(F.bin(F.size(ws))), lambda bits: _let(mask_of(bits), lambda mask: starts(ws, bits, mask)))
    found = _let(words, sized)
    fresh = lambda s: F.transform(s, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - x, F.lit(3))))
    return F.aggregate(_let(found, fresh), F.lit(0).cast("long"), lambda a, b: a + b)


def text_traits(docs: DataFrame) -> DataFrame:
    """Add the struct ``traits``, counts over the whole ``text``, to each row. Null counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, BREAK), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    # Everything but small letters and white space: a short string for most texts.
    marks = F.array_join(F.regexp_extract_all(text, F.lit(r"([^\p{Ll}\p{Lo}\s]+)")), "")
    count = lambda s, pattern: F.regexp_count(s, F.lit(pattern)).cast("long")
    return docs.withColumn("traits", F.element_at(F.transform(F.array(F.struct(words.alias("ws"), lines.alias("ls"), marks.alias("ms"))), lambda x: F.struct(
        F.size(x["ws"]).cast("long").alias("n_words"), F.length(F.array_join(x["ws"], "")).cast("long").alias("word_chars"),
        _repeated_words(x["ws"]).alias("n_repeat_words"),
        F.size(x["ls"]).cast("long").alias("n_lines"), (F.size(x["ls"]) - F.size(F.array_distinct(x["ls"]))).cast("long").alias("n_dup_lines"),
        count(x["ms"], SYMBOLS).alias("n_symbols"), count(x["ms"], "[!?]").alias("n_shouts"), count(x["ms"], "[.,;:]").alias("n_stops"),
        count(x["ms"], r"\p{Lu}").alias("n_capitals"), F.length(x["ms"]).cast("long").alias("n_marks"),
    )), 1))


def rule_votes() -> dict[str, Column]:
    """The rules, by name, over ``traits``.

    A rule that looks for one defect has nothing to say about texts without it, so it
    abstains there. Only the rules that look for ordinary prose vote good.
    """
    t = F.col("traits")
    n = t["n_words"]
    bad = lambda defect: F.when(defect, BAD).otherwise(ABSTAIN)
    even = (t["n_stops"] * 40 > n) & (t["n_stops"] * 2 < n)
    return {
        "symbols": bad(t["n_symbols"] * 5 > n),
        "shouting": bad(t["n_shouts"] * 4 > n),
        "capitals": bad(t["n_capitals"] * 2 > t["word_chars"]),
        "markup": bad(t["n_marks"] * 4 > t["word_chars"]),
        "long words": bad(t["word_chars"] > 16 * n),
        "repeated lines": bad(t["n_dup_lines"] * 10 > t["n_lines"] * 3),
        "repeated phrases": bad(t["n_repeat_words"] * 10 > n * 3),
        "sentences": F.when(even & (t["n_marks"] * 8 < t["word_chars"]), GOOD).otherwise(ABSTAIN),
        "plain words": F.when((t["n_symbols"] * 20 < n) & (t["n_shouts"] * 20 < n) & (t["n_repeat_words"] * 10 < n), GOOD).otherwise(ABSTAIN),
    }


@dataclass(frozen=True)
class VoteModel:
    """How often each rule is right when it votes."""

    accuracy: dict[str, float]

    def posterior(self, votes: Column) -> Column:
        """Probability that a document with these ``votes`` (a struct by rule) is good.

        Good and bad are taken to be equally likely beforehand, and abstaining says nothing.
        """
        odds = F.lit(1.0)
        for rule, right in self.accuracy.items():
            ratio = right / (1 - right)
            odds = odds * F.when(votes[rule] == GOOD, ratio).when(votes[rule] == BAD, 1 / ratio).otherwise(1.0)
        return odds / (1 + odds)


def fit_votes(voted: DataFrame, rounds: int = ROUNDS) -> VoteModel:
    """Estimate a ``VoteModel`` from the column ``votes`` of ``voted`` by expectation maximisation.

    Equal votes are counted first, which leaves at most three to the power of the number of
    rules rows; every round is one aggregation over those. Rules that never vote, as all do
    over an empty table, keep the accuracy they start with.
    """
    rules = voted.schema["votes"].dataType.names
    counted = voted.groupBy("votes").count().coalesce(1).checkpoint()
    model = VoteModel(dict.fromkeys(rules, ACCURACY))
    for _ in range(rounds):
        weighed = counted.withColumn("good", model.posterior(F.col("votes")))
        vote = lambda rule: F.col("votes")[rule]
        right = lambda rule: F.when(vote(rule) == GOOD, F.col("good")).when(vote(rule) == BAD, 1 - F.col("good")) * F.col("count")
        sums = weighed.agg(*(F.sum(right(r)) for r in rules), *(F.sum(F.when(vote(r) != ABSTAIN, F.col("count"))) for r in rules)).first()
        sums, before = [x or 0.0 for x in sums], model
        model = VoteModel({
            r: (hits + STRENGTH * ACCURACY) / (cast + STRENGTH)
            for r, hits, cast in zip(rules, sums, sums[len(rules) :], strict=False)
        })
        if all(abs(model.accuracy[r] - before.accuracy[r]) < SETTLED for r in rules):
            return model
    warnings.warn(f"rule accuracies still changed after {rounds} rounds", stacklevel=2)
    return model


def with_votes(docs: DataFrame) -> DataFrame:
    """Add ``traits`` and every rule's vote on them, as the struct ``votes``, to each document."""
    return text_traits(docs).withColumn("votes", F.struct(*(v.alias(r) for r, v in rule_votes().items())))


def judge_quality(voted: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``quality`` (posterior), ``base_failed`` and ``kept`` to documents with votes.

    A document fails the base rules with fewer than 50 words or with more than half of its
    words in repeated phrases; else it is kept if its quality reaches ``threshold``. Null
    and empty texts fail. Repeated rows are judged alike and each counts in the estimates;
    an empty table stays empty. Columns with the names added here are replaced.
    """
    model, n = fit_votes(voted), F.col("traits.n_words")
    return (
        fence(voted).withColumn("quality", model.posterior(F.col("votes")))
        .withColumn("base_failed", (n < 50) | (100 * F.col("traits.n_repeat_words") > 50 * n))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )
