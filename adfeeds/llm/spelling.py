"""Groups of spelling variants: words that differ by one letter, led by the most frequent.

Near words are found with a bit-sliced index. For each position and letter it has one
bitset over all words of a list, so a query advances for all of them at once: one set
follows the words without an error so far, three more those with one letter replaced,
missing or added, which read the index at the same, the next or the previous position.

Two near words agree on their first or on their last half, so each word is filed under
both halves, and only words filed together share a list. Longer lists are split, and every
word of the file still asks each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIST = 4096  # words in one index; a file with more words is split
BATCH = 10_000  # rows handed back at once
TEXTS = 2000  # texts cut into words at once
BETWEEN = "[^a-zÀ-ÿ]+"  # what separates words


class PositionIndex:
    """Bitsets of the words with a letter at a position, and of the words of a length."""

    def __init__(self, words: list[str]):
        self.at: dict[tuple[int, str], int] = {}
        self.length: dict[int, int] = {}
        for k, word in enumerate(words):
            for place in enumerate(word):
                self.at[place] = self.at.get(place, 0) | 1 << k
            self.length[len(word)] = self.length.get(len(word), 0) | 1 << k
        self.every = (1 << len(words)) - 1

    def near(self, word: str) -> int:
        """Bitset of the words that one inserted, deleted or replaced letter turns into ``word``."""
        at, none = self.at.get, 0
        same, replaced, longer, shorter = self.every, none, none, none
        for i, letter in enumerate(word):
            here, ahead, behind = at((i, letter), none), at((i + 1, letter), none), at((i - 1, letter), none)
            longer = (longer | same) & ahead  # the listed word has one more letter before this one
            shorter = shorter & behind | same  # the listed word lacks this letter or an earlier one
            replaced = replaced & here | same & ~here
            same &= here
        n, length = len(word), self.length.get
        return replaced & length(n, none) | (longer | same) & length(n + 1, none) | shorter & length(n - 1, none)


def members(bits: int) -> Iterator[int]:
    while bits:
        least = bits & -bits
        yield least.bit_length() - 1
        bits ^= least


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters in ``docs`` (text), with A-Z as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                texts = pc.ascii_lower(batch["text"].slice(start, TEXTS))
                found = pc.split_pattern_regex(texts, BETWEEN).flatten().value_counts()
                yield pa.RecordBatch.from_arrays(found.flatten(), names=["word", "n"])

    texts = docs.filter(F.col("text").isNotNull()).select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").filter("word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of sorted files (size, last, half, part, listed, word, n): its near words in that part."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    answers: list[tuple] = []
    for (size, last, _, _), file in groupby(rows, key=itemgetter(0, 1, 2, 3)):
        listed, rest = [], []
        for row in file:
            if not row[4]:
                rest = [row]
                break
            listed.append(row)
        if len(listed) + len(rest) < 2:
            continue
        index, half = PositionIndex([row[5] for row in listed]), size // 2
        for *_, word, _ in chain(listed, rest, file):
            near = [
                (-n, other) for *_, other, n in (listed[k] for k in members(index.near(word)))
                # Words that share both halves, or are both longer, are compared in another file.
                if size in (len(word), len(other)) and not (last and word[:half] == other[:half])
            ]
            if near:
                answers.append((word, len(near), *min(near)))
            if len(answers) == BATCH:
                yield _batch(answers)
                answers = []
    yield _batch(answers)


def _batch(answers: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*answers, strict=True)) or [[]] * 4
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["word", "n_near", "minus", "other"])


def near_words(words: DataFrame) -> DataFrame:
    """``n_near`` and the most frequent near word, ``other`` with ``other_n``, of all ``words`` (word, n) that have one."""
    length = F.length("word")
    files = [
        F.struct(size.alias("size"), F.lit(last).alias("last"), half.alias("half"))
        for size in (length, length - 1)
        for last, half in ((False, F.substring("word", F.lit(1), F.floor(size / 2).cast("int"))), (True, F.right(F.col("word"), F.ceil(size / 2).cast("int"))))
    ]
    filed = words.select("word", "n", F.inline(F.array(*files)))
    file = ["size", "last", "half"]
    large = filed.groupBy(file).count().filter(F.col("count") > LIST)
    parts = F.coalesce(F.ceil(F.col("count") / LIST), F.lit(1)).cast("int")
    split = filed.join(large, file, "left").withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asked = split.select(*file, "part", (F.pmod(F.xxhash64("word"), "parts") == F.col("part")).alias("listed"), "word", "n")
    # Comparing takes far longer than its few bytes suggest, so the number of tasks is fixed and not adapted to them.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = asked.repartition(tasks, *file, "part").sortWithinPartitions(*file, "part", F.desc("listed"))
    found = dealt.mapInArrow(_compare, "word string, n_near long, minus long, other string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus", "other")).alias("best"))
    return best.select("word", "n_near", F.col("best.other").alias("other"), (-F.col("best.minus")).alias("other_n"))


def follow(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that ``links`` (word, form) lead to. They must not lead in circles.

    Every round doubles the steps taken, and all words that lead on are looked up by key.
    """
    found = links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).checkpoint()
    while not found.filter("moved").isEmpty():
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
    return found.select("word", "root")


def group_spellings(docs: DataFrame, letters: int = 5, occurrences: int = 3, ratio: int = 2) -> DataFrame:
    """Group the words of ``docs`` (text) with their more frequent near words.

    Words are runs of Latin letters with at least ``letters`` letters and ``occurrences``
    occurrences, A-Z counted as a-z. Two are near if one inserted, deleted or replaced
    letter makes them equal. Returns ``word``, ``n``, ``n_near`` (its near words), ``form``
    (the most frequent of them, the first in code-point order among equals, if it occurs at
    least ``ratio`` times as often; else null), ``form_n`` and ``root``, the form of the form
    and so on to the last, or the word itself.

    Null and empty texts have no words; an empty table gives an empty result; other columns
    are ignored, and repeated rows count again. ``ratio`` must be above 1.
    """
    words = count_words(docs).filter((F.length("word") >= letters) & (F.col("n") >= occurrences)).checkpoint()
    led = F.col("other_n") >= ratio * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(led, F.col("other")).alias("form"), F.when(led, F.col("other_n")).alias("form_n"),
    ).checkpoint()
    roots = follow(found.filter(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
