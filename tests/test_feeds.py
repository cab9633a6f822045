"""CSV, REST, relay and partner feeds against plain-Python oracles."""

import datetime as dt
import gzip
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adfeeds.sources import partner, relay, rest
from tests import brute

# A made-up landed file with the CSV edge cases: quoted commas, doubled
# quotes, a quoted line break, a blank line, a short record and a bad number.
EDGE_CSV = (
    "this,header,is,ignored\r\n"
    "files,old,2024-01-01,site-1,Ana Ruiz,7,100,3,1.25,banner\r\n"
    'files,old,2024-01-01,site-1,"Ruiz, Jos\xe9",8,10,0,0.10,"say ""hi"""\r\n'
    "\r\n"
    'files,old,2024-01-02,site-2,"two\nlines",9,5,1,2.00,\n'
    "files,old,2024-01-02,site-2\n"
    "files,old,2024-01-02,site-3,Bo,10,many,0,0.50,video"
).encode("latin-1")


def _landed_df(spark, rows):
    return spark.createDataFrame(rows, "file_path STRING, modified_at TIMESTAMP, size_bytes BIGINT, content BINARY")


def _rest_oracle(table):
    accepted, rejected = set(), set()
    for pid, status, body in zip(table.page_id, table.http_status, table.body):
        if status != 200:
            rejected.add((pid, None, "http_status"))
            continue
        if body is None or not body.strip():
            rejected.add((pid, None, "empty"))
            continue
        state, value = brute.parse_strict(body)
        if state == "syntax":
            rejected.add((pid, None, "syntax"))
            continue
        if state == "duplicate_key":
            # a repeated key inside some element: split the array textually
            value = None
        if value is not None and not isinstance(value, list):
            rejected.add((pid, None, "not_array"))
            continue
        elements = rest.split_json(body) if value is None else None
        if elements is None:
            elements = rest.split_json(body)
        for pos, text in enumerate(elements):
            reason, _ = brute.decode_payload(text.encode("utf-8"))
            if reason is None:
                accepted.add((pid, pos))
            else:
                rejected.add((pid, pos, "not_object" if reason == "not_object" else reason))
    return accepted, rejected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rest_matches_oracle(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/api_pages.parquet"
    table = pq.read_table(path).to_pandas()
    pages = rest.read_pages(spark, path)
    got_ok = {(r[0], r[1]) for r in rest.explode_pages(pages).select("page_id", "pos").collect()}
    got_bad = {(r[0], r[1], r[2]) for r in rest.quarantine_pages(pages).select("page_id", "pos", "reason").collect()}
    exp_ok, exp_bad = _rest_oracle(table)
    assert got_ok == exp_ok
    assert got_bad == exp_bad


def test_split_json():
    assert rest.split_json("[]") == []
    assert rest.split_json(' [ {"a":"x,]"} , null,[1,2] ] ') == [' {"a":"x,]"} ', " null", "[1,2] "]


def _relay_oracle(content: bytes):
    text = content.decode("latin-1")
    lines = text.split("\n")
    if text.endswith("\n"):
        lines = lines[:-1]
    if text == "":
        lines = []
    out = []
    for i, line in enumerate(lines, start=1):
        followed = i < len(lines) or text.endswith("\n")
        if followed and line.endswith("\r"):
            line = line[:-1]
        if line.strip(" \t") == "":
            continue
        out.append((i, line))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_relay_lines_match_oracle(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/relay_files.parquet"
    table = pq.read_table(path).to_pandas()
    got = {(r[0], r[1], r[2]) for r in relay.relay_messages(relay.read_relay(spark, path)).collect()}
    exp = {(p, i, v) for p, c in zip(table.file_path, table.content) for i, v in _relay_oracle(c)}
    assert got == exp


def test_relay_edge_lines(spark):
    import datetime as dt

    content = b'{"a":1}\r\n\r\n  \t\n{"b":2}\r'
    df = spark.createDataFrame([("f", dt.datetime(2024, 1, 1), len(content), content)], relay.RELAY_SCHEMA)
    got = [(r[1], r[2]) for r in relay.relay_messages(df).orderBy("line_no").collect()]
    assert got == [(1, '{"a":1}'), (4, '{"b":2}\r')]


def test_partner_pulls_cover_snapshot(spark, data_dir):
    path = f"{data_dir}/sf0.001/partner_db.parquet"
    p = partner.read_partner(spark, path)
    snap = {r[0] for r in partner.partner_rows(p).select("row_id").collect()}
    lo, hi = p.agg(F.min("updated_at"), F.max("updated_at")).first()
    import datetime as dt

    cuts = [lo - dt.timedelta(seconds=1), lo + (hi - lo) / 3, lo + 2 * (hi - lo) / 3, hi]
    pulled = []
    for a, b in zip(cuts, cuts[1:]):
        pulled += [r[0] for r in partner.pull_changes(p, a, b).select("row_id").collect()]
    assert sorted(pulled) == sorted(snap)
    assert json.dumps(sorted(set(pulled))) == json.dumps(sorted(snap))


def test_partner_over_jdbc_matches_parquet(spark, data_dir):
    """Read the partner table through JDBC (in-memory embedded Derby, no server) with range partitions."""
    path = f"{data_dir}/sf0.001/partner_db.parquet"
    p = partner.read_partner(spark, path)
    url = "jdbc:derby:memory:partner_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    ddl = (
        "CREATE TABLE district_m (row_id BIGINT, SiteTag VARCHAR(4000), Type VARCHAR(4000), Products VARCHAR(32000), "
        "Impressions BIGINT, Revenue DECIMAL(18,6), Salesperson VARCHAR(4000), SalespersonId VARCHAR(4000), "
        "Clicks BIGINT, Date VARCHAR(400), SourceSystem VARCHAR(400), LastUpdatedTime TIMESTAMP, updated_at TIMESTAMP)"
    )
    jvm = spark.sparkContext._jvm
    jvm.java.lang.Class.forName(props["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url)
    conn.createStatement().execute(ddl)
    cols = [f.name for f in p.schema.fields]
    stmt = conn.prepareStatement(f"INSERT INTO district_m ({', '.join(cols)}) VALUES ({', '.join('?' * len(cols))})")
    types = jvm.java.sql.Types
    for row in p.collect():
        for i, (c, v) in enumerate(zip(cols, row), start=1):
            kind = p.schema[c].dataType.simpleString()
            if v is None:
                stmt.setNull(i, {"bigint": types.BIGINT, "timestamp": types.TIMESTAMP}.get(
                    kind, types.DECIMAL if kind.startswith("decimal") else types.VARCHAR))
            elif kind == "bigint":
                stmt.setLong(i, v)
            elif kind == "timestamp":
                stmt.setTimestamp(i, jvm.java.sql.Timestamp.valueOf(v.strftime("%Y-%m-%d %H:%M:%S.%f")))
            elif kind.startswith("decimal"):
                stmt.setBigDecimal(i, jvm.java.math.BigDecimal(str(v)))
            else:
                stmt.setString(i, v)
        stmt.executeUpdate()
    conn.close()
    lo, hi = p.agg(F.min("row_id"), F.max("row_id")).first()
    via_jdbc = partner.read_partner_jdbc(spark, url, "district_m", lower_bound=lo, upper_bound=hi + 1,
                                         num_partitions=4, properties=props)
    assert via_jdbc.rdd.getNumPartitions() == 4
    a = sorted(tuple(r) for r in partner.partner_rows(via_jdbc, "2024-02-01 00:00:00").collect())
    b = sorted(tuple(r) for r in partner.partner_rows(p, "2024-02-01 00:00:00").collect())
    assert a == b
    t0, t1 = p.agg(F.min("updated_at"), F.max("updated_at")).first()
    pulled = partner.pull_changes(via_jdbc, t0, t1)
    assert "updated_at" in pulled._jdf.queryExecution().executedPlan().toString()
    assert pulled.count() == p.filter((F.col("updated_at") > t0) & (F.col("updated_at") <= t1)).count()


def test_rest_body_level_syntax_and_element_duplicates(spark):
    import datetime as dt

    t = dt.datetime(2024, 3, 4)
    # Made-up bodies: a raw control character inside a string, and a repeated key in one element.
    bodies = [
        (1, "u", t, 200, '[{"SiteTag":"a\x01b"}]'),
        (2, "u", t, 200, '[{"SiteTag":"a","SiteTag":"b"},{"SiteTag":"c"},null]'),
        (3, "u", t, 200, "[]"),
        (4, "u", t, 500, "[]"),
        (5, "u", t, 200, '{"SiteTag":"a"}'),
        (6, "u", t, 200, "  "),
    ]
    pages = spark.createDataFrame(bodies, rest.API_SCHEMA)
    bad = sorted((r[0], r[1], r[2]) for r in rest.quarantine_pages(pages).select("page_id", "pos", "reason").collect())
    ok = sorted((r[0], r[1], r[2]) for r in rest.explode_pages(pages).select("page_id", "pos", "SiteTag").collect())
    assert ok == [(2, 1, "c")]
    assert bad == sorted([(1, None, "syntax"), (2, 0, "duplicate_key"), (2, 2, "not_object"),
                          (4, None, "http_status"), (5, None, "not_array"), (6, None, "empty")])


def test_partner_pulls_resume_from_stored_position(spark, data_dir, scratch):
    import datetime as dt

    p = partner.read_partner(spark, f"{data_dir}/sf0.001/partner_db.parquet")
    lo, hi = p.agg(F.min("updated_at"), F.max("updated_at")).first()
    start = lo - dt.timedelta(seconds=1)
    middle = lo + (hi - lo) / 2
    pulled = []
    position = partner.PullPosition(spark, f"{scratch}/position")
    assert partner.pull_and_commit(p, position, start, middle, lambda df: pulled.extend(r[0] for r in df.select("row_id").collect()))
    # A new position object stands for a restarted job: it resumes where the last pull ended.
    resumed = partner.PullPosition(spark, f"{scratch}/position")
    assert resumed.next_since(start) == partner.to_utc_datetime(middle, whole_seconds=False)
    assert partner.pull_and_commit(p, resumed, start, hi, lambda df: pulled.extend(r[0] for r in df.select("row_id").collect()))
    assert not partner.pull_and_commit(p, resumed, start, hi, lambda df: pulled.extend([-1]))
    assert sorted(pulled) == sorted(r[0] for r in p.select("row_id").collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rest_element_values_match_rules(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/api_pages.parquet"
    table = pq.read_table(path).to_pandas()
    expected = {}
    for pid, status, body in zip(table.page_id, table.http_status, table.body):
        if status != 200 or body is None or not body.strip():
            continue
        if not body.lstrip(" \t\r\n").startswith("["):
            continue
        state, _ = brute.parse_strict(body)
        if state == "syntax":
            continue
        for pos, text in enumerate(rest.split_json(body)):
            reason, row = brute.decode_payload(text.encode("utf-8"))
            if reason is None:
                expected[(pid, pos)] = row
    cols = ["SiteTag", "Type", "Products", "Impressions", "Revenue", "Salesperson", "SalespersonId", "Clicks", "Date"]
    got = {(r["page_id"], r["pos"]): r for r in rest.explode_pages(rest.read_pages(spark, path)).collect()}
    assert set(got) == set(expected)
    for k, row in expected.items():
        for c in cols:
            assert got[k][c] == row[c], (k, c)
        assert got[k]["SourceSystem"] == "CPAX_API"


def test_csv_reasons_and_typed_values(spark, data_dir):
    import decimal
    import re

    path = f"{data_dir}/sf0.01/landed_files.parquet"
    table = pq.read_table(path).to_pandas().sort_values("modified_at").drop_duplicates("file_path")
    names = ["SourceSystem", "LastUpdatedTime", "Date", "SiteTag", "Salesperson", "SalespersonId",
             "Impressions", "Clicks", "Revenue", "Type"]

    def integer(cell):
        if cell == "":
            return None
        if not re.fullmatch(r"-?[0-9]+", cell) or not -(2**63) <= int(cell) < 2**63:
            raise ValueError
        return int(cell)

    def dec(cell):
        if cell == "":
            return None
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,9})?", cell) or abs(decimal.Decimal(cell)) >= 10**29:
            raise ValueError
        return decimal.Decimal(cell)

    ok, bad = {}, {}
    for p, content in zip(table.file_path, table.content):
        for no, cells in enumerate(brute.csv_records(content, p), start=1):
            if len(cells) != 10:
                bad[(p, no)] = (len(cells), "width")
                continue
            c = dict(zip(names, cells))
            try:
                imp, clk = integer(c["Impressions"]), integer(c["Clicks"])
            except ValueError:
                bad[(p, no)] = (10, "bad_integer")
                continue
            try:
                rev = dec(c["Revenue"])
            except ValueError:
                bad[(p, no)] = (10, "bad_decimal")
                continue
            ok[(p, no)] = (c["SourceSystem"], c["SiteTag"], c["Salesperson"], c["SalespersonId"], imp, clk, rev,
                           c["Date"], c["Type"])
    from adfeeds.plans import queries as q

    folder = f"{data_dir}/sf0.01"
    got_bad = {(r[0], r[1]): (r[2], r[3]) for r in q.quarantine_csv_records(spark, folder).collect()}
    assert got_bad == bad
    got_ok = {(r["file_path"], r["record_no"]): (r["SourceSystem"], r["SiteTag"], r["Salesperson"], r["SalespersonId"],
                                                 r["Impressions"], r["Clicks"], r["Revenue"], r["Date"], r["Type"])
              for r in q.csv_cells_to_raw_rows(spark, folder).collect()}
    assert got_ok == ok


def test_few_bodies_are_held_split_at_a_time():
    bodies = [f'[{{"n": {i}}}, {i}]' for i in range(3 * rest.BODIES_AT_ONCE)] + ["[1,", None]
    parts = list(rest.split_bodies.func(iter([pa.array(bodies)])))
    assert max(map(len, parts)) <= rest.BODIES_AT_ONCE
    assert [p for part in parts for p in part.to_pylist()] == [[f'{{"n": {i}}}', f" {i}"] for i in range(len(bodies) - 2)] + [None, None]
