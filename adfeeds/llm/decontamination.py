"""Benchmark passages in documents, found by spaced seeds.

A seed is a window of words of which a fixed mask ignores some places, so passages still
share seeds where single words were replaced. Hashes of the benchmark's seeds are joined
with those of every document in the task that reads it, and each hit is verified: the
words around it are aligned with the benchmark text and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places compared (1) and ignored (0). Any 13 words with up to two replaced share a seed.
MASKS = ("11111", "1101011", "1110111")
OVERLAP = 13  # least words of an overlap; shorter benchmark texts must be there whole
SIMILARITY = 0.8
BLOCK_BYTES = 32 << 20  # benchmark text scanned for at once
TABLE_BITS = 20
FOUND = "array<struct<item_id: long, first_word: int, n_words: int, n_same: int>>"


def masked_places() -> list[np.ndarray]:
    return [np.flatnonzero(np.array(list(mask)) == "1") for mask in MASKS]


def seed_hashes(ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One hash per window of ``ids`` from the words at ``places``; zero if one of them is unknown (0)."""
    n = len(ids) - int(places[-1])
    if n <= 0:
        return np.empty(0, np.uint64)
    hashes, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for p in places:
        part = ids[p : p + n]
        hashes = (hashes ^ part) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        known &= part != 0
    return np.where(known, hashes | np.uint64(1), np.uint64(0))


def longest_overlap(same: np.ndarray) -> tuple[int, int, int]:
    """(first, words, equal words) of the longest stretch with equal ends and ``SIMILARITY`` equal words."""
    at = np.flatnonzero(same)
    best = (0, 0, 0)
    for i in range(len(at)):
        spans = at[i:] - at[i] + 1
        good = np.flatnonzero(np.arange(1, len(spans) + 1) >= SIMILARITY * spans)
        if len(good) and spans[good[-1]] > best[1]:
            best = (int(at[i]), int(spans[good[-1]]), int(good[-1]) + 1)
        if len(at) - i <= best[1] * SIMILARITY:
            break
    return best


class Passages:
    """Benchmark texts and the hashes of their seeds, sorted for look-up."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, text.lower().split()) for i, text in items]
        self.ids = {w: k for k, w in enumerate(sorted({w for _, ws in self.items for w in ws}), 1)}
        self.coded = [np.array([self.ids[w] for w in ws], np.uint64) for _, ws in self.items]
        self.places, self.seeds = masked_places(), []
        for places in self.places:
            rows = [(h, k, np.arange(len(h))) for k, ids in enumerate(self.coded) if len(h := seed_hashes(ids, places))]
            hashes = np.concatenate([r[0] for r in rows]) if rows else np.empty(0, np.uint64)
            owner = np.concatenate([np.full(len(r[0]), r[1]) for r in rows]) if rows else np.empty(0, int)
            offset = np.concatenate([r[2] for r in rows]) if rows else np.empty(0, int)
            order = np.argsort(hashes, kind="stable")
            table = np.zeros(1 << TABLE_BITS, bool)
            table[hashes >> np.uint64(64 - TABLE_BITS)] = True
            self.seeds.append((hashes[order], owner[order], offset[order], table))

    def overlaps(self, text: str) -> list[dict]:
        """Verified overlaps of a text, the longest one per benchmark text."""
        words = text.lower().split()
        ids = np.fromiter((self.ids.get(w, 0) for w in words), np.uint64, len(words))
        lines = set()
        for places, (hashes, owner, offset, table) in zip(self.places, self.seeds, strict=True):
            found = seed_hashes(ids, places)
            at = np.flatnonzero(table[found >> np.uint64(64 - TABLE_BITS)] & (found != 0))
            left, right = (np.searchsorted(hashes, found[at], side) for side in ("left", "right"))
            for p, a, b in zip(at[right > left], left[right > left], right[right > left], strict=True):
                lines.update(zip(owner[a:b].tolist(), (p - offset[a:b]).tolist(), strict=True))
        best: dict[int, tuple] = {}
        for k, shift in lines:
            item = self.coded[k]
            begin, end = max(0, shift), min(len(ids), shift + len(item))
            first, n, same = longest_overlap(ids[begin:end] == item[begin - shift : end - shift])
            if n >= min(OVERLAP, len(item)):
                best[k] = max(best.get(k, (0,)), (n, same, -(begin + first)))
        return [
            {"item_id": self.items[k][0], "first_word": -first, "n_words": n, "n_same": same}
            for k, (n, same, first) in sorted(best.items())
        ]


def find_overlaps(text: Column, items: list[tuple[int, str]]) -> Column:
    """Overlaps of a text column with benchmark ``items``, as an array of structs. Null: none."""

    @F.pandas_udf(FOUND)
    def overlaps(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        passages = Passages(items)
        for texts in batches:
            yield pd.Series([passages.overlaps(t or "") for t in texts], dtype=object)

    return overlaps(text)


def mark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add the array ``overlaps`` with texts of ``benchmark`` (item_id, text) to each document.

    An overlap is a stretch of at least 13 words (or a whole shorter benchmark text of five
    words or more) in which at least 80 % of the words are equal, whatever their case. Each
    entry names the benchmark text, the first word, the words and the equal ones.

    The benchmark is scanned for in blocks of bounded size, so it need not fit in memory.
    Equal benchmark texts are each reported. Null and empty texts overlap with nothing; an
    empty table on either side gives no overlaps; other columns are kept.
    """
    texts = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    size = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    mine = lambda k: F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k
    found = [find_overlaps(F.col("text"), [tuple(r) for r in texts.filter(mine(k)).collect()]) for k in range(blocks)]
    return docs.withColumn("overlaps", reduce(F.concat, found) if found else F.array().cast(FOUND))
