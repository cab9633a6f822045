"""Tokens, PII detection, window counts, count-sink totals and batching."""

import datetime as dt
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adfeeds.functions import pii
from adfeeds.functions.tokens import Policy, tokenize_columns
from adfeeds.operators import batching
from adfeeds.operators.windows import format_counts, window_counts
from tests import brute

KEY = b"test-key-made-up-for-tests"


def test_tokens_match_hmac(spark):
    df = spark.createDataFrame(
        [("Ana", "SP1"), ("ana", "sp1"), ("", None), (None, "Ana"), ("Jos\xe9", "SP1")], "Salesperson STRING, SalespersonId STRING"
    )
    out = tokenize_columns(df, ["Salesperson", "SalespersonId"], KEY).collect()
    for (name, sid), row in zip(df.collect(), out):
        assert row["Salesperson"] == brute.token(KEY, "Salesperson", name)
        assert row["SalespersonId"] == brute.token(KEY, "SalespersonId", sid)
    assert out[0]["Salesperson"] != out[1]["Salesperson"]
    assert out[3]["SalespersonId"] != out[0]["Salesperson"]
    other = tokenize_columns(df, ["Salesperson"], b"another-key").collect()
    assert other[0]["Salesperson"] != out[0]["Salesperson"]


def test_key_stays_out_of_plan(spark):
    df = spark.createDataFrame([("Ana",)], "Salesperson STRING")
    plan = tokenize_columns(df, ["Salesperson"], KEY)._jdf.queryExecution().toString()
    assert KEY.decode() not in plan


def test_policy_requires_key_and_batch_size():
    with pytest.raises(ValueError):
        Policy(key=b"", batch_size=100)
    with pytest.raises(ValueError):
        Policy(key=KEY, batch_size=0)


def _py_redact(text):
    rx = re.compile(brute.PII)
    kinds, out, last = [], [], 0
    for m in rx.finditer(text):
        kind = "EMAIL" if m.group(1) else "PHONE" if m.group(2) else "IPV4"
        kinds.append(kind)
        out.append(text[last:m.start()] + f"[{kind}]")
        last = m.end()
    out.append(text[last:])
    return "".join(out), kinds


# Made-up contact details for the detector tests.
PII_TEXTS = [
    "mail ana.ruiz@example.co.uk or bo@x.io",
    "call +1-555-123-4567 or 555-123-45678",
    "src ip=10.207.7.175 and 1.2.3.4.5 and 300.1.1.1 and 01.002.3.4",
    "1.2.3.123-456-7890",
    "nothing here",
    "x@y",
    "a@b.c1.de",
]


def test_redaction_matches_python_regex(spark):
    df = spark.createDataFrame([(t,) for t in PII_TEXTS], "t STRING")
    got = df.select(pii.redact(F.col("t")).alias("r"), pii.match_kinds(F.col("t")).alias("k")).collect()
    for text, row in zip(PII_TEXTS, got):
        red, kinds = _py_redact(text)
        assert row["r"] == red
        assert list(row["k"]) == kinds
    assert got[0]["r"] == "mail [EMAIL] or [EMAIL]"
    assert got[1]["r"] == "call [PHONE] or 555-123-45678"
    assert got[2]["r"].startswith("src ip=[IPV4] and 1.2.3.4.5 and 300.1.1.1")


def test_window_counts_match_pandas(spark):
    rows = [("a", dt.datetime(2024, 1, 1, 0, 0, s)) for s in (1, 2, 29, 30, 45)] + [("b", dt.datetime(2024, 1, 1, 0, 1, 10)), (None, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "SiteTag STRING, window_time TIMESTAMP")
    got = {(r[0], r[1].second + 60 * r[1].minute): r[3] for r in window_counts(df).collect()}
    assert got == {("a", 0): 3, ("a", 30): 2, ("b", 60): 1}
    formatted = format_counts(window_counts(df), "2024-02-01 00:00:00").collect()
    assert {r["LastUpdatedTimestamp"] for r in formatted} == {dt.datetime(2024, 2, 1)}


def _sink_oracle(pdf):
    w = pdf[pdf.window_start.notna()].drop_duplicates()
    first = w.groupby("batch_id", dropna=False).LastUpdatedTimestamp.transform("min")
    kept = w[w.LastUpdatedTimestamp == first]
    tot = kept.groupby(["SiteTag", "window_start"]).TagCount.sum()
    return kept, {(k[0], pd.Timestamp(k[1]).tz_localize(None) if pd.Timestamp(k[1]).tzinfo else pd.Timestamp(k[1])): int(v) for k, v in tot.items()}


def test_map_batches_calls_and_rows(spark):
    rows = [(i, f"name {i}", f"SP{i}") for i in range(100)]
    df = spark.createDataFrame(rows, "n BIGINT, Salesperson STRING, SalespersonId STRING").coalesce(1)
    calls = spark.sparkContext.accumulator(0)
    out = batching.map_batches(df, lambda: batching.TokenClient(KEY, ("Salesperson", "SalespersonId")), 15, calls=calls)
    got = sorted(out.collect())
    assert calls.value == 7
    assert got == sorted(tokenize_columns(df, ["Salesperson", "SalespersonId"], KEY).collect())
    for size in (1, 3, 1000):
        again = batching.map_batches(df.repartition(3), lambda: batching.TokenClient(KEY, ("Salesperson", "SalespersonId")), size)
        assert sorted(again.collect()) == got


def test_slices_respect_byte_limit():
    sizes = [10, 10, 600, 10, 10, 10]
    assert list(batching._slices(sizes, 100, 25)) == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_publish_batches_laws(spark):
    values = [("f", i, "x" * (50_000 if i % 7 == 0 else 10)) for i in range(2_500)] + [("g", 1, "y" * 150_000)]
    df = spark.createDataFrame(values, "file_path STRING, line_no BIGINT, value STRING").repartition(3, "file_path")
    out = batching.publish_batches(df, "value", ("file_path", "line_no")).collect()
    assert sum(r["messages"] for r in out) == len(values)
    assert len({r["batch_id"] for r in out}) == len(out)
    for r in out:
        assert 1 <= r["messages"] <= 1000
        assert r["bytes"] <= 100_000 or r["messages"] == 1


def test_link_identities_matches_union_find(spark):
    from adfeeds.operators.components import link_identities

    # Made-up token pairs: ids a, b share name x; c links to y and z; d stands alone; e-f chain through names.
    pairs = [("b", "x"), ("a", "x"), ("c", "y"), ("c", "z"), ("d", "w"), ("e", "p"), ("f", "p"), ("f", "q"),
             ("g", "q"), (None, "x"), ("h", None)]
    df = spark.createDataFrame(pairs, "SalespersonId STRING, Salesperson STRING")
    got = {r[0]: (r[1], r[2]) for r in link_identities(df).collect()}
    parent = {}

    def find(v):
        while parent.setdefault(v, v) != v:
            v = parent[v]
        return v

    for i, n in pairs:
        if i and n:
            parent[find("i" + i)] = find("n" + n)
    groups = {}
    for i, n in pairs:
        if i and n:
            groups.setdefault(find("i" + i), set()).add(i)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    assert got == expected


def test_leak_audit_finds_clear_text(spark):
    from adfeeds.plans.reports import clear_text_leaks

    # Made-up names and ids standing in for personal data.
    table = spark.createDataFrame(
        [("Ana Ruiz", "5f2a100787ab"), ("note: Ana Ruiz called", "SP100"), ("Banana", "x")], "a STRING, b STRING"
    )
    clear = spark.createDataFrame([("Ana Ruiz",), ("100787",), ("SP100",), ("Ana",)], "text STRING")
    got = {(r[0], r[1]): r[2] for r in clear_text_leaks({"t": table}, clear).collect()}
    assert got == {("t", "a"): 2, ("t", "b"): 1}
    # Marks alone, text with a regex end-quote, repeated cells, and letters right beside a text.
    odd = spark.createDataFrame([("a -- b",), ("a--b",), (r"x\E.y",), (r"x\E.y",), ("x-y",), ("Ñandú1",)], "a STRING")
    texts = spark.createDataFrame([("--",), (r"x\E.y",), ("Ñandú",), ("",), (None,)], "text STRING")
    assert [tuple(r) for r in clear_text_leaks({"t": odd}, texts).collect()] == [("t", "a", 3)]


def test_leak_audit_copies_no_cell_for_each_piece(spark):
    from adfeeds.plans.reports import clear_text_leaks

    # Made-up text.
    table, clear = spark.createDataFrame([("a b c",)], "a STRING"), spark.createDataFrame([("b",)], "text STRING")
    names = lambda columns: {columns.apply(i).name() for i in range(columns.size())}
    nodes, by_piece = [clear_text_leaks({"t": table}, clear)._jdf.queryExecution().optimizedPlan()], []
    while nodes:
        node = nodes.pop()
        inputs = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Join" and all("piece" in names(i.output()) for i in inputs):
            by_piece += [names(i.output()) for i in inputs]
        nodes += inputs
    assert len(by_piece) == 2 and not any("cell" in columns for columns in by_piece)
