"""Near-duplicate documents by SimHash fingerprints and shared blocks of bits.

A fingerprint is cut into more blocks than the greatest distance allowed. Two fingerprints
within that distance then agree on all but ``distance`` of the blocks, so each fingerprint
is filed under every choice of the remaining blocks, and only those filed together are
compared. Equal fingerprints count as one, and of each file only the links of a spanning
forest are kept: enough for the groups, and never a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfeeds.operators.components import connected_components

SEED = 42
BITS = 64
TILE = 4096  # fingerprints compared in one piece; larger files are split


def fingerprint_of(text: bytes, shingle: int) -> int:
    """SimHash of the ``shingle``-word sequences of a text, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    counts, total = np.zeros(BITS, np.int64), 0
    for i in range(0, max(1, len(words) - shingle + 1), 1 << 14):
        part = words[i : i + (1 << 14) + shingle - 1]
        n = max(1, len(part) - shingle + 1)
        runs = zip(*(part[k : k + n] for k in range(min(shingle, len(part)))), strict=True)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64, n)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
        total += n
    return int.from_bytes(np.packbits(2 * counts > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column, shingle: int) -> Column:
    """64-bit SimHash of a text column, as a signed long. No word, or null: zero."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t or b"", shingle) for t in texts], dtype="int64")

    return simhash(text.cast("string").cast("binary"))


def block_masks(distance: int, n: int) -> list[int]:
    """Masks under which ``n`` fingerprints are filed, as signed longs.

    Blocks are added until a mask keeps about as many bits as ``n`` has, so that chance
    meetings stay in proportion to ``n``.
    """
    for blocks in range(distance + 1, BITS + 1):
        edges = [BITS * i // blocks for i in range(blocks + 1)]
        parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
        masks = [sum(kept) for kept in combinations(parts, blocks - distance)]
        if min(m.bit_count() for m in masks) >= n.bit_length():
            break
    return [m - (1 << BITS) * (m >> (BITS - 1)) for m in masks]


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def forest(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints reachable from each other within ``distance`` bits."""
    links, left = [], prints
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = differing_bits(left, at) <= distance
            if near.any():
                found = left[near]
                links += [(int(at), int(x)) for x in found]
                frontier += list(found)
                left = left[~near]
    return links


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (src, dst) that hold together the fingerprints of ``prints`` (fingerprint, distinct)."""
    masks = block_masks(distance, prints.count())
    filed = prints.select(
        "fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("mask", "block")
    )
    sizes = filed.groupBy("mask", "block").count().filter(F.col("count") > 1)
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda k: F.least(k, own) * F.col("tiles") + F.greatest(k, own))
    shared = filed.join(sizes, ["mask", "block"]).withColumn("tiles", tiles)
    keys = ["mask", "block", "tile"]
    tiled = shared.select("fingerprint", "mask", "block", F.explode(pairs).alias("tile"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
            begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            twos = begins[ends - begins == 2]
            a, b = table[twos, 3], table[twos + 1, 3]
            near = differing_bits(a, b) <= distance
            more = [x for i, j in zip(begins, ends, strict=True) if j - i > 2 for x in forest(table[i:j, 3], distance)]
            more = np.array(more, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([a[near], more[:, 0]])), pa.array(np.concatenate([b[near], more[:, 1]]))], names=["src", "dst"]
            )

        rest = np.empty((0, 4), np.int64)
        for batch in batches:
            table = np.concatenate([rest, np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns])])
            ends = np.flatnonzero((table[1:, :3] != table[:-1, :3]).any(axis=1)) + 1
            if len(ends):
                yield found(table, ends)
                table = table[ends[-1] :]
            rest = table
        if len(rest):
            yield found(rest, np.array([len(rest)]))

    dealt = tiled.repartition(*keys).sortWithinPartitions(*keys).select(*keys, "fingerprint")
    return dealt.mapInArrow(links, "src long, dst long").distinct()


def groups_of_prints(marked: DataFrame, distance: int) -> DataFrame:
    """``fingerprint`` and ``component``, the least label of its group, for ``marked`` (fingerprint, label)."""
    prints = marked.groupBy("fingerprint").agg(F.min("label").alias("label"))
    links = near_links(prints.select("fingerprint"), distance)
    return connected_components(links, prints.withColumnRenamed("fingerprint", "node")).withColumnRenamed("node", "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose fingerprints are linked.

    Two documents are linked if their fingerprints differ in at most ``distance`` bits.
    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the least
    doc_id reachable over links, the document's own included.

    Texts without a word (null, empty, blank) have fingerprint zero and are linked like any
    other. Texts shorter than a shingle count as one. Repeated rows stay, each with the same
    result. An empty table gives an empty result; other columns are ignored.
    """
    marked = docs.select(F.col("doc_id"), fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    found = marked.join(groups_of_prints(marked.withColumnRenamed("doc_id", "label"), distance), "fingerprint")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def keep_first_of_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, that with the least doc_id.

    A null doc_id comes after all others. Of rows with the same doc_id in a group, repeated
    ones included, one stays.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).checkpoint()
    order = F.struct(F.col("doc.doc_id").isNull().alias("last"), "doc.doc_id", "row")
    marked = rows.select(fingerprint(F.col("doc.text"), shingle).alias("fingerprint"), order.alias("label")).checkpoint()
    first = groups_of_prints(marked, distance).select("component.row").distinct()
    return rows.join(first, "row", "left_semi").select("doc.*")
