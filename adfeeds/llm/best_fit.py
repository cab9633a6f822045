"""Best-fit-decreasing packing of token ids into rows of equal length, with few cuts.

Texts longer than a row are cut into full rows and a rest; no id is lost. Whole documents
and rests are placed, longest first, in the fullest row that still has room, which a
segment tree over the rows' free capacities finds in a few steps. Each task packs its
documents in groups of bounded size, so no sort or shuffle of ids is needed and a lost task
is repeated on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfeeds.llm.tokens import ID_BYTES, text_encoder

GROUP_IDS = 4_000_000  # ids packed together: 16 MB a task
PACKED = (
    "part int, row long, ids binary, n_ids int, segment_ends array<int>, positions binary,"
    " pieces array<struct<doc_id: long, start: long, length: int>>"
)
_PIECES = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32())]))
_PACKED = pa.schema([
    ("part", pa.int32()), ("row", pa.int64()), ("ids", pa.binary()), ("n_ids", pa.int32()),
    ("segment_ends", pa.list_(pa.int32())), ("positions", pa.binary()), ("pieces", _PIECES),
])


class Capacities:
    """Rows by free capacity. A segment tree of counts finds the least capacity that suffices."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, free: int, n: int) -> None:
        node = self._leaves + free
        while node:
            self._count[node] += n
            node >>= 1

    def put(self, free: int, row: int) -> None:
        self._rows[free].append(row)
        self._add(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (capacity, row) of the fullest row with ``need`` ids free."""
        node = self._leaves + need
        if not self._count[node]:
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node + (not self._count[2 * node])
        free = node - self._leaves
        self._add(free, -1)
        return free, self._rows[free].pop()


def best_fit_rows(lengths: list[int], length: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each at most ``length``) placed best-fit-decreasing into rows."""
    free, rows = Capacities(length), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take(lengths[i])
        if found is None:
            found = length, len(rows)
            rows.append([])
        rows[found[1]].append(i)
        free.put(found[0] - lengths[i], found[1])
    return rows


def pack_best_fit(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, pad_id: int = 0) -> DataFrame:
    """Pack the ids of ``docs`` (doc_id, text) into rows of ``length`` ids, ready to be written.

    Each returned row is one line of the id matrix: ``ids`` (``length`` little-endian
    unsigned 32-bit ids, padded with ``pad_id``), ``n_ids`` before the padding,
    ``segment_ends`` (cumulative lengths of its segments, from 0), ``positions`` (unsigned
    32-bit, restarting at 0 with each segment and in the padding) and ``pieces``, which say
    where each segment comes from. ``part`` and ``row`` name the line.

    Null and empty texts become a segment of ``end_id`` alone; repeated rows are packed each
    time; an empty table gives no rows; other columns are ignored.
    """

    def line(part: int, row: int, pieces: list[tuple]) -> dict:
        ids = b"".join(p[3] for p in pieces)
        sizes = [p[2] for p in pieces]
        n, padding = sum(sizes), length - sum(sizes)
        positions = np.concatenate([np.arange(k, dtype="<u4") for k in [*sizes, padding]])
        return {
            "part": part, "row": row, "ids": ids + np.full(padding, pad_id, "<u4").tobytes(), "n_ids": n,
            "segment_ends": [0, *np.cumsum(sizes).tolist()], "positions": positions.tobytes(),
            "pieces": [{"doc_id": p[0], "start": p[1], "length": p[2]} for p in pieces],
        }

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, row, held, n_held, part = text_encoder(tokenizer, end_id), 0, [], 0, 0

        def out(groups: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
            nonlocal row
            for i in range(0, len(groups), 256):
                lines = [line(part, row + k, g) for k, g in enumerate(groups[i : i + 256])]
                row += len(lines)
                yield pa.RecordBatch.from_pylist(lines, schema=_PACKED)

        for batch in batches:
            for doc_id, part, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = ids_of(text)
                n = len(ids) // ID_BYTES
                whole = n - n % length
                cut = lambda a, b, doc_id=doc_id, ids=ids: (doc_id, a, b - a, ids[a * ID_BYTES : b * ID_BYTES])
                yield from out([[cut(a, a + length)] for a in range(0, whole, length)])
                if n > whole:
                    held.append(cut(whole, n))
                    n_held += n - whole
                if n_held >= GROUP_IDS:
                    yield from out([[held[i] for i in g] for g in best_fit_rows([p[2] for p in held], length)])
                    held, n_held = [], 0
        yield from out([[held[i] for i in g] for g in best_fit_rows([p[2] for p in held], length)])

    rows = docs.select(F.col("doc_id").cast("long"), F.spark_partition_id().alias("part"), F.col("text").cast("string"))
    return rows.mapInArrow(pack, PACKED)
