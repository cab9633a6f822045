"""Removal of passages that occur more than once in a collection of texts.

A word goes if it lies in a window of ``window`` consecutive words that also occurs
elsewhere. Counting all windows would move several times the text, so two rounds are made.
The first counts only a sample of short word sequences: of each window its *minimizer*,
the sequence with the least hash, which equal windows have in common. The second counts
the windows whose minimizer was seen twice, few unless the texts really repeat each other.
Both rounds are partial aggregations by hash followed by a join, so a passage that a third
of all documents share costs no more than others, and nothing is dropped on the way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED_WORDS = 8  # words of the sequences sampled in the first round
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 to the power of 64
_INVERSE = pow(BASE, -1, 1 << 64)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive word hashes: a polynomial, from differences of running sums."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    powers, inverse = (np.cumprod(np.full(len(words), b, np.uint64)) for b in (BASE, _INVERSE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    found = (sums[length:] - sums[:-length]) * inverse[: len(words) - length + 1]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(BASE)
    return found ^ (found >> np.uint64(29))


class Windows:
    """Hashes of a text's windows and of their minimizers."""

    def __init__(self, text: bytes | None, window: int):
        self.words = (text or b"").split()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))
        self.hashes = sequence_hashes(hashes, window)
        self.seeds = sequence_hashes(hashes, min(SEED_WORDS, window)) if len(self.hashes) else self.hashes
        self.least = self.seeds
        if len(self.seeds):
            self.least = sliding_window_view(self.seeds, len(self.seeds) - len(self.hashes) + 1).min(axis=1)

    def minimizers(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct minimizers, and how often each of these sequences occurs in the text."""
        keys, ordered = np.unique(self.least), np.sort(self.seeds)
        return keys, np.searchsorted(ordered, keys, "right") - np.searchsorted(ordered, keys, "left")

    def suspects(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct windows with a minimizer in ``shared``, and how often each occurs in the text."""
        return np.unique(self.hashes[np.isin(self.least, shared)], return_counts=True)

    def kept(self, repeated: np.ndarray, window: int) -> np.ndarray:
        """Which words lie in no window of ``repeated``."""
        edges = np.zeros(len(self.words) + 1, np.int64)
        begins = np.flatnonzero(np.isin(self.hashes, repeated))
        edges[begins] += 1
        edges[begins + window] -= 1
        return np.cumsum(edges[:-1]) == 0


def _counted(docs: DataFrame, count: Callable[[dict], tuple[np.ndarray, np.ndarray]], staging: str) -> DataFrame:
    """Keys of each row with their number, as ``count`` finds them, written to ``staging``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500).to_pylist()
                found = [count(row) for row in part]
                ids = np.repeat(np.array([row["row"] for row in part], np.int32), [len(k) for k, _ in found])
                keys, n = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int32))], names=["row", "key", "n"])

    schema = "row int, key long, n int"
    docs.mapInArrow(rows, schema).write.parquet(staging)
    return docs.sparkSession.read.schema(schema).parquet(staging)


def _shared(counted: DataFrame) -> DataFrame:
    """Per row key, those of its keys that occur twice or more in all documents together."""
    often = counted.groupBy("key").agg(F.sum("n").alias("total")).filter("total > 1").select("key")
    return counted.join(often, "key").groupBy("row").agg(F.collect_set("key").alias("shared"))


def remove_repeated_passages(docs: DataFrame, staging: str, window: int = 35) -> DataFrame:
    """Remove every word that a window occurring twice or more in ``docs`` (doc_id, text) covers.

    Words are separated by ASCII white space and compared as they are. Windows are judged on
    the input, so all copies of a passage go, the first one too. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single spaces.

    Null texts have no words. Documents shorter than a window stay whole. doc_id may be
    null or repeated. An empty table gives an empty result; other columns are ignored.
    ``staging`` is a new folder on shared storage for the counted hashes. Hashes have 64 bits.
    """
    # Rows that meet under one key only share a longer list, of which each text uses its own part.
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")).withColumn("row", F.hash("doc_id", "text"))
    as_keys = lambda row: np.array(row["shared"] or [], np.int64).view(np.uint64)
    seeds = _shared(_counted(texts, lambda row: Windows(row["text"], window).minimizers(), f"{staging}/seeds"))
    suspects = texts.join(seeds, "row")
    windows = _shared(_counted(suspects, lambda row: Windows(row["text"], window).suspects(as_keys(row)), f"{staging}/windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                words = (row["text"] or b"").split()
                n = len(words)
                if row["shared"]:
                    stays = Windows(row["text"], window).kept(as_keys(row), window)
                    words = [w for w, stay in zip(words, stays, strict=True) if stay]
                out.append((row["doc_id"], n, n - len(words), b" ".join(words).decode()))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)], names=["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(windows, "row", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
