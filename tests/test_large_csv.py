"""CSV files in blocks: the same records wherever the files are cut."""

import random

from adfeeds.functions.tokens import Policy
from adfeeds.sources import large_csv

# Made-up records with everything that may stand at a border.
TEXT = (
    b'head,"er\r\n'
    b"files,old,2024-01-01,site-1,Ana Ruiz,7,100,3,1.25,banner\r\n"
    b'files,old,2024-01-01,site-1,"Ruiz, ""J""\r\n\r\n",8,10,0,0.10,"say ""hi"""\n'
    b"\r\n\n"
    b'5" wide,"",\r\n'
    b'""\r\n'
    b'files,old,,site-2,"a"b"c",,many,0,,x\n'
    b"files,old,2024-01-02,site-3,,,1,0,2,last\r"
)


def in_memory(text: bytes, size: int) -> list[tuple]:
    """The steps of the job for one file, without Spark: (record_no, line_no, cells)."""
    import pandas as pd

    blocks = [text[i : i + size] for i in range(0, len(text), size)]
    rows = [{"file_path": "f", "position": i, "lines": b.count(b"\n")} | large_csv.summarize(b) for i, b in enumerate(blocks)]
    whole, parts = [], {}
    for start in large_csv._starts(pd.DataFrame(rows)).itertuples(index=False):
        for line, record, part, cells, done in large_csv.pieces(blocks[start.position], *start[2:]):
            if done:
                whole.append((record, line, cells))
            else:
                parts[line, record] = parts.get((line, record), b"") + part
    whole += [(r, n, large_csv._cells(t)) for (n, r), t in parts.items() if large_csv.is_record(t)]
    return sorted(whole)


def test_load_in_any_order(spark, scratch):
    rows = [(name, i, TEXT[i : i + 50]) for name in ("a.csv", "b.csv") for i in range(0, len(TEXT), 50)]
    random.Random(1).shuffle(rows)
    blocks = spark.createDataFrame([*rows, ("empty.csv", 0, b"")], "file_path STRING, position INT, content BINARY")
    large_csv.load_blocks(blocks, Policy(key=b"made-up key", batch_size=100), f"{scratch}/t", "2024-03-11 00:00:00")
    stored = spark.read.parquet(f"{scratch}/t")
    kept = stored.filter("NOT rejected").orderBy("file_path", "line_no").collect()
    assert [(r.file_path, r.record_no, r.line_no, r.SiteTag) for r in kept] == [
        (name, *place) for name in ("a.csv", "b.csv") for place in ((1, 2, "site-1"), (2, 3, "site-1"), (6, 11, "site-3"))
    ]
    assert all(len(r.Salesperson) == 64 for r in kept)
    bad = stored.filter("rejected AND file_path = 'a.csv'").orderBy("line_no").collect()
    assert [(r.line_no, r.reason, r.SiteTag, r.Salesperson) for r in bad] == [
        (8, "width", None, None), (9, "width", None, None), (10, "bad_integer", None, None)
    ]


def test_record_beyond_the_limit(spark, monkeypatch):
    monkeypatch.setattr(large_csv, "MAX_RECORD_BYTES", 40)
    text = b'head\na,b\n"never closed' + b"\nmore text" * 20
    for size in (7, 1000):
        rows = [("f", i, text[i : i + size]) for i in range(0, len(text), size)]
        found = large_csv.records_of_blocks(spark.createDataFrame(rows, "file_path STRING, position INT, content BINARY"))
        assert sorted((r.line_no, r._error, r.cells) for r in found.collect()) == [(2, "width", ["a", "b"]), (3, "too_long", None)]
