"""Log probability of texts under a word pair model with deleted interpolation.

The probability of a word after another mixes three estimates: how often the word followed
that one, how often it occurs at all, and the same for every word. How much each estimate
counts depends on how often the word before was seen. It is learned by
expectation-maximisation on texts whose own counts are taken out before.

Texts are kept in *blocks* of some megabytes. A block asks for the counts of its distinct
words and pairs only. Their hashes are sorted and cut at fixed borders, so all between two
borders meet in one place, and the totals come back in the order of the question without
naming it again. No table of all counts is held in one place, however large it grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 22  # bytes of text in a block; a longer text is a block of its own
FIRST = 1 << 16  # the same for the first block of a partition, so that little text makes two blocks too
SHARE = 1 << 23  # bytes of text whose words, or pairs, are counted in one place
LESSONS = 8  # one block in so many teaches how to mix the estimates
STEPS = 4  # bins per factor of two for the estimates that are mixed
LEVELS = 64  # a word seen n times is on level n.bit_length()
END = xxhash.xxh64_intdigest(b"end of text")  # no word holds a space
ODD = np.uint64(0x9E3779B97F4A7C15)


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype(np.int64).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather rows (doc_id, teaches, text) into blocks."""
    task, number, held, size = TaskContext.get().partitionId(), 0, [], 0

    def block() -> pa.RecordBatch:
        ids, teaches, texts = zip(*held, strict=True)
        return pa.RecordBatch.from_pylist([{
            "block": (task << 32) + number, "size": size, "lesson": number % LESSONS == 0, "ids": ids, "teaches": teaches,
            "lengths": [len(t) for t in texts], "texts": zstandard.compress(b"".join(texts)),
        }], pa.schema([
            ("block", pa.int64()), ("size", pa.int64()), ("lesson", pa.bool_()), ("ids", pa.list_(pa.int64())),
            ("teaches", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())), ("texts", pa.binary()),
        ]))

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            held.append(row)
            size += len(row[2])
            if size >= (BLOCK if number else FIRST):
                yield block()
                number, held, size = number + 1, [], 0
    if held:
        yield block()


class Tokens:
    """Words of a block and an end after each text, with the pairs they form.

    The end of one text stands before the first word of the next. ``kinds`` has for words
    and for pairs the distinct hashes, where each token's is among them, and how often they
    occur in texts that teach.
    """

    def __init__(self, row: dict):
        texts, edges = zstandard.decompress(row["texts"]), accumulate(row["lengths"], initial=0)
        found = [
            np.fromiter(chain(map(xxhash.xxh64_intdigest, text.split()), [END]), np.uint64)
            for text in (texts[a:b].lower() for a, b in pairwise(edges))
        ]
        self.lengths = np.array([len(f) for f in found])
        self.teach = np.repeat(np.array(row["teaches"], bool), self.lengths)
        words = np.concatenate(found)
        before = np.concatenate([words[-1:], words[:-1]])
        self.kinds = []
        for keys in (words, (before * ODD) ^ words):
            distinct, place = np.unique(keys, return_inverse=True)
            self.kinds.append((distinct, place, np.bincount(place[self.teach], minlength=len(distinct))))

    def counts(self, totals: list[np.ndarray], deleted: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token the counts of the word, of the word before and of their pair, without this block's if ``deleted``."""
        word, pair = ((t - own if deleted else t)[place] for t, (_, place, own) in zip(totals, self.kinds, strict=True))
        return word, np.concatenate([word[-1:], word[:-1]]), pair


def _questions(shares: int):
    """What each block wants counted: one row per kind and share of the hashes."""
    borders = np.array([(k << 64) // shares for k in range(1, shares)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for kind, (distinct, _, own) in enumerate(Tokens(row).kinds):
                edges = [0, *np.searchsorted(distinct, borders).tolist(), len(distinct)]
                asked = [(k, a, b) for k, (a, b) in enumerate(pairwise(edges)) if a < b]
                yield pa.RecordBatch.from_pydict({
                    "kind": pa.array([kind] * len(asked), pa.int32()), "share": pa.array([k for k, _, _ in asked], pa.int32()),
                    "block": [row["block"]] * len(asked), "hashes": [distinct[a:b].tobytes() for _, a, b in asked],
                    "own": [_pack(own[a:b]) for _, a, b in asked],
                })

    return ask


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _answers(asked: pa.Table) -> pa.Table:
    """Totals over all blocks for each question. The first row also tells how many there are in this share."""
    hashes = [np.frombuffer(h, np.uint64) for h in asked["hashes"].to_pylist()]
    own = np.concatenate([_unpack(n) for n in asked["own"].to_pylist()])
    distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(place, weights=own, minlength=len(distinct)).astype(np.int64)
    parts = np.split(totals[place], np.cumsum([len(h) for h in hashes])[:-1])
    rest = [0] * (len(hashes) - 1)
    return pa.Table.from_pydict({
        "kind": asked["kind"], "share": asked["share"], "block": asked["block"], "totals": [_pack(p) for p in parts],
        "known": [int((totals > 0).sum()), *rest], "seen": [int(totals.sum()), *rest],
    })


def _totals(row: dict) -> list[np.ndarray]:
    """Totals of a block's words and pairs, in the order of their hashes."""
    answers = sorted(row["answers"], key=lambda a: (a["kind"], a["share"]))
    return [np.concatenate([_unpack(a["totals"]) for a in answers if a["kind"] == kind]) for kind in (0, 1)]


def estimates(word: np.ndarray, before: np.ndarray, pair: np.ndarray, seen: int, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Level of the word before, and the three estimates of each word's probability."""
    level = np.frexp(before.astype(float))[1]
    return level, np.column_stack([pair / np.maximum(before, 1), word / max(seen, 1), np.full(len(word), 1 / (known + 1))])


def learn_weights(level: np.ndarray, ratios: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights of the three estimates per level, by expectation-maximisation until the likelihood settles.

    ``ratios`` has estimates, up to a factor, that occurred ``n`` times. Each weight starts
    with one occurrence, so none gets to zero, but a word never seen before says nothing
    about its followers.
    """
    start = np.ones((LEVELS, 3))
    start[0, 0] = 0
    weights, before = start / start.sum(axis=1, keepdims=True), -np.inf
    while True:
        parts = weights[level] * ratios
        mixed = parts.sum(axis=1)
        now = n @ np.log(mixed) + np.log(np.where(start, weights, 1)).sum()
        if now - before <= 1e-7 * n.sum():
            return weights
        before, weights = now, start.copy()
        np.add.at(weights, level, parts * (n / mixed)[:, None])
        weights /= weights.sum(axis=1, keepdims=True)


def _lessons(seen: int, known: int):
    """How often which estimates, binned, met in blocks that are not counted themselves."""

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            tokens = Tokens(row)
            rest = seen - int(tokens.teach.sum())
            level, shares = estimates(*tokens.counts(_totals(row), deleted=True), rest, known)
            with np.errstate(divide="ignore"):
                bins = np.maximum(np.round(np.log2(shares[:, :2] * (known + 1)) * STEPS), -(1 << 15)).astype(np.int32)
            found, n = np.unique(np.column_stack([level, bins])[tokens.teach & (rest > 0)], axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array(c.astype(np.int32)) for c in found.T), pa.array(n)], names=["level", "pair", "word", "n"])

    return observe


def score_texts(docs: DataFrame, staging: str) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, teaches) by a model of those that teach.

    Words are separated by ASCII white space, A-Z count as a-z, and each text has one end,
    which is a token too. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    teaching texts), ``train_tokens`` (all tokens there), ``base_score`` (log10 probability
    by word counts alone, each raised by 0.1) and ``score`` (log10 probability by the model).

    Null texts are empty: only their end is scored. A null in ``teaches`` is false. Null ids
    and repeated rows stay, each with its own result. With less text than two blocks there
    is nothing to learn weights from, and all estimates count alike. An empty table gives an
    empty result; other columns are ignored. ``staging`` is a new folder on shared storage.
    Words and pairs are told apart by hashes of 64 bits.
    """
    spark = docs.sparkSession
    text, learn = (F.coalesce(F.col(c), F.lit(d)) for c, d in (("text", ""), ("teaches", False)))
    rows = docs.select(F.col("doc_id").cast("long"), learn, text.cast("binary"))
    schema = "block long, size long, lesson boolean, ids array<long>, teaches array<boolean>, lengths array<long>, texts binary"
    rows.mapInArrow(_blocks, schema).write.parquet(f"{staging}/blocks")
    blocks = spark.read.schema(schema).parquet(f"{staging}/blocks")
    shares = -(-(blocks.agg(F.sum("size")).first()[0] or 1) // SHARE)

    asked = blocks.mapInArrow(_questions(shares), "kind int, share int, block long, hashes binary, own binary")
    schema = "kind int, share int, block long, totals binary, known long, seen long"
    asked.groupBy("kind", "share").applyInArrow(_answers, schema).write.parquet(f"{staging}/answers")
    answers = spark.read.schema(schema).parquet(f"{staging}/answers")
    known, seen = (v or 0 for v in answers.filter("kind = 0").agg(F.sum("known"), F.sum("seen")).first())
    told = answers.groupBy("block").agg(F.collect_list(F.struct("kind", "share", "totals")).alias("answers"))
    answered = blocks.join(told, "block")

    lessons = answered.filter("lesson").mapInArrow(_lessons(seen, known), "level int, pair int, word int, n long")
    table = np.array(lessons.groupBy("level", "pair", "word").agg(F.sum("n")).collect(), np.int64).reshape(-1, 4)
    ratios = np.column_stack([np.where(table[:, 1:3] > -(1 << 15), np.exp2(table[:, 1:3] / STEPS), 0), np.ones(len(table))])
    weights = learn_weights(table[:, 0], ratios, table[:, 3])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            tokens = Tokens(row)
            word, before, pair = tokens.counts(_totals(row), deleted=False)
            level, shares = estimates(word, before, pair, seen, known)
            starts = np.cumsum(tokens.lengths) - tokens.lengths
            per_text = lambda values: pa.array(np.add.reduceat(values, starts))
            yield pa.RecordBatch.from_arrays([
                pa.array(row["ids"], pa.int64()), pa.array(tokens.lengths), per_text((word > 0).astype(np.int64)),
                per_text(np.log10((word + 0.1) / (seen + 0.1 * (known + 1)))), per_text(np.log10((weights[level] * shares).sum(axis=1))),
            ], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = answered.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(seen).cast("long"))
