"""CSV files too large for one task, read in blocks that may be cut anywhere.

Whether a line break ends a record depends on all quotes before it, so a block cannot be
parsed alone. Each block first tells, for every state in which it may begin, the state in
which it ends and how many lines and records it holds. These small rows are summed up in
file order, which gives every block its true state and its first line and record number.
Then all blocks are parsed at once; only records that cross a border are put together
from their parts, by file and line.

Cells, blank lines and record numbers follow the rules of ``adfeeds.sources.landed``.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfeeds.functions.tokens import Policy
from adfeeds.schema import FEED_FILES
from adfeeds.sources import landed

BLOCK_BYTES = 8 << 20
MAX_RECORD_BYTES = 64 << 20  # longer records, such as after a quote that is never closed, are rejected
TOO_LONG = "too_long"

_QUOTED = rb'"(?:[^"]++|"")*+'
_CELL = rb'(?:%s"[^,\n]*+|(?!")[^,\n]*+)' % _QUOTED
OPEN_QUOTE = re.compile(_QUOTED)
WHOLE_CELLS = re.compile(rb"(?:%s,)*+" % _CELL)
RECORD = re.compile(rb"%s(?:,%s)*+\n" % (_CELL, _CELL))

# States at a border, each with a record's text that leads there: at its start, after a lone
# CR, at the start of a later cell, in plain text, in quotes, after a quote within quotes.
LEADS = (b"", b"\r", b",", b"x", b'"', b'"a"')
START, LONE_CR, NEXT_CELL, PLAIN, IN_QUOTES, AFTER_QUOTE = range(len(LEADS))
HEADER = len(LEADS)  # in the first line of the file, where quotes mean nothing

SUMMARY_SCHEMA = (
    "file_path STRING, position BIGINT, lines BIGINT, "
    "ends ARRAY<BIGINT>, records ARRAY<BIGINT>, open_line ARRAY<BIGINT>, open_bytes ARRAY<BIGINT>"
)
START_SCHEMA = "file_path STRING, position BIGINT, state BIGINT, line BIGINT, record BIGINT, open_line BIGINT, open_bytes BIGINT"
_PIECES = pa.schema([
    ("file_path", pa.string()), ("line_no", pa.int64()), ("record_no", pa.int64()),
    ("position", pa.int64()), ("part", pa.binary()), ("cells", pa.list_(pa.string())), ("whole", pa.bool_()),
])
PIECE_SCHEMA = (
    "file_path STRING, line_no BIGINT, record_no BIGINT, position BIGINT, part BINARY, cells ARRAY<STRING>, whole BOOLEAN"
)


def state_after(text: bytes) -> int:
    """The state after ``text``, which begins a record and does not end it."""
    if text in (b"", b"\r"):
        return len(text)
    cell = text[WHOLE_CELLS.match(text).end() :]
    if not cell:
        return NEXT_CELL
    if not cell.startswith(b'"'):
        return PLAIN
    left = len(cell) - OPEN_QUOTE.match(cell).end()
    return IN_QUOTES if left == 0 else AFTER_QUOTE if left == 1 else PLAIN


def is_record(line: bytes) -> bool:
    return line not in (b"\n", b"\r\n")


def first_end(data: bytes, state: int) -> tuple[int, bool]:
    """Where the record (or header) that is open at the start of ``data`` ends, or -1, and whether it counts."""
    if state == HEADER:
        return data.find(b"\n") + 1 or -1, False
    lead = LEADS[state]
    found = RECORD.match(lead + data)
    return (found.end() - len(lead), is_record(found.group())) if found else (-1, False)


def summarize(data: bytes) -> dict[str, list]:
    """For each state at the start of a block: the state at its end, the records that end in
    it, and the lines before and the bytes of the record that it leaves open (-1 lines: none began)."""
    known: dict[int, tuple[int, int]] = {}  # by start of a record: records from there on, start of the open one
    found: dict[str, list] = {"ends": [], "records": [], "open_line": [], "open_bytes": []}
    for state in range(HEADER + 1):
        at, counts = first_end(data, state)
        if at < 0:
            end = HEADER if state == HEADER else state_after(LEADS[state] + data)
            row = (end, 0, -1, len(data))
        else:
            path = []
            while at not in known and (record := RECORD.match(data, at)):
                path.append((at, is_record(record.group())))
                at = record.end()
            records, last = known.setdefault(at, (0, at))
            for start, one in reversed(path):
                records += one
                known[start] = (records, last)
            row = (state_after(data[last:]), records + counts, data.count(b"\n", 0, last), len(data) - last)
        for name, value in zip(found, row, strict=True):
            found[name].append(value)
    return found


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, position, content in zip(*(batch.column(i) for i in range(3)), strict=True):
            data = content.as_py()
            one = {"file_path": path.as_py(), "position": position.as_py(), "lines": data.count(b"\n")}
            frame = pd.DataFrame([one | summarize(data)])
            yield pa.RecordBatch.from_pandas(frame, preserve_index=False)


def _starts(blocks: pd.DataFrame) -> pd.DataFrame:
    """What precedes each block of one file: its state, line, record number and open record."""
    state, line, record, open_line, open_bytes, rows = HEADER, 1, 1, 1, 0, []
    for b in blocks.sort_values("position").itertuples():
        rows.append((b.file_path, b.position, state, line, record, open_line, open_bytes))
        began = b.open_line[state] >= 0
        open_line = line + b.open_line[state] if began else open_line
        open_bytes = b.open_bytes[state] + (0 if began else open_bytes)
        line, record, state = line + b.lines, record + b.records[state], b.ends[state]
    return pd.DataFrame(rows, columns=["file_path", "position", "state", "line", "record", "open_line", "open_bytes"])


def _cells(record: bytes) -> list[str] | None:
    """Cells of one record; null if it is too long."""
    return landed.records_from(record.decode("latin-1"), 0)[0] if len(record) <= MAX_RECORD_BYTES else None


def pieces(data: bytes, state: int, line: int, record: int, open_line: int, open_bytes: int) -> Iterator[tuple]:
    """(line_no, record_no, part, cells, whole) of the whole records in a block and of its parts of others."""
    at = 0
    if state != START:
        end, counts = first_end(data, state)
        at = end if end >= 0 else len(data)
        if state != HEADER and at:
            yield open_line, record, data[:at] if open_bytes <= MAX_RECORD_BYTES else None, None, False
        line, record = line + data.count(b"\n", 0, at), record + counts
        if end < 0:
            return
    while found := RECORD.match(data, at):
        if is_record(found.group()):
            yield line, record, None, _cells(found.group()), True
            record += 1
        line, at = line + data.count(b"\n", at, found.end()), found.end()
    if at < len(data):
        yield line, record, data[at:], None, False


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            path, position, data, *start = (column[i].as_py() for column in batch.columns)
            rows = [(path, n, k, position, *rest) for n, k, *rest in pieces(data, *start)]
            if rows:
                arrays = [pa.array(values, field.type) for values, field in zip(zip(*rows), _PIECES)]
                yield pa.RecordBatch.from_arrays(arrays, schema=_PIECES)


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = []
        for parts in batch.column("parts"):
            found = [p["part"] for p in parts.as_py()]
            text = None if None in found else b"".join(found)
            cells.append([] if text is not None and not is_record(text) else [None if text is None else _cells(text)])
        kept = pa.array([bool(c) for c in cells])
        names = ["file_path", "line_no", "record_no"]
        columns = [batch.column(n).filter(kept) for n in names]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array([c[0] for c in cells if c], pa.list_(pa.string()))], names=[*names, "cells"]
        )


def records_of_blocks(blocks: DataFrame) -> DataFrame:
    """Records of CSV files given in blocks: file_path, record_no, line_no, cells, n_cells, _error.

    ``blocks`` has file_path, position (any numbers that rise within a file) and content, the
    plain bytes. The result is the same wherever the files are cut. ``line_no`` is the line on
    which a record starts; every LF ends a line, and the header is line 1. Records of more than
    64 MB are rejected as ``too_long``, without cells. Empty blocks and files add nothing.

    Per file, one task reads one small row per block: 130,000 rows for 1 TB in blocks of 8 MB.
    """
    blocks = blocks.select("file_path", F.col("position").cast("bigint"), "content")
    starts = blocks.mapInArrow(_summaries, SUMMARY_SCHEMA).groupBy("file_path").applyInPandas(_starts, START_SCHEMA)
    found = blocks.join(starts, ["file_path", "position"]).mapInArrow(_parse, PIECE_SCHEMA)
    parts = F.sort_array(F.collect_list(F.struct("position", "part"))).alias("parts")
    crossing = found.filter("NOT whole").groupBy("file_path", "line_no", "record_no").agg(parts)
    crossing = crossing.mapInArrow(_join_parts, "file_path STRING, line_no BIGINT, record_no BIGINT, cells ARRAY<STRING>")
    records = found.filter("whole").select(*crossing.columns).unionByName(crossing)
    return landed.judge_records(records).withColumn("_error", F.when(F.col("cells").isNull(), TOO_LONG).otherwise(F.col("_error")))


def load_blocks(blocks: DataFrame, policy: Policy, folder: str, now: dt.datetime | str | None = None) -> None:
    """Write the records of ``blocks`` to the new table ``folder``, in one job that leaves all or nothing.

    Accepted records are stored under ``rejected=false`` as typed raw rows, protected by
    ``policy``. Rejected ones are stored under ``rejected=true`` with file, line and reason alone.
    """
    places = ("file_path", "record_no", "line_no")
    rows = policy.apply(landed.judged_cells_to_raw(records_of_blocks(blocks), now, places), FEED_FILES)
    rows = rows.withColumnRenamed("_error", "reason").withColumn("rejected", F.col("reason").isNotNull())
    rows.write.partitionBy("rejected").parquet(folder)


def _blocks_of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split, position, lines, size = None, 0, [], 0

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"file_path": [split[0]], "position": [position], "content": [b"".join(lines)]})

    for batch in batches:
        for path, start, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if lines and ((path, start) != split or size >= BLOCK_BYTES):
                yield block()
                position, lines, size = position + size, [], 0
            if (path, start) != split:
                # A later split begins after the line that its first byte belongs to.
                split, position = (path, start), start + (start > 0)
            lines.append(line + b"\n")
            size += len(line) + 1
    if lines:
        yield block()


def blocks_of_files(spark: SparkSession, path: str) -> DataFrame:
    """Blocks of the uncompressed files under ``path``, each file read by as many tasks as it has splits.

    A last line without a line break gets one.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    return lines.mapInArrow(_blocks_of_lines, "file_path STRING, position BIGINT, content BINARY")
