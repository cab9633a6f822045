"""JSON record rules: Spark decoding against the plain-Python oracle."""

import decimal

import pyarrow.parquet as pq
import pytest

from adfeeds.functions.json_records import decode_objects
from adfeeds.sources import bus
from tests import brute

# Records made up for the test (names, ids and values are invented).
CASES = [
    ('{"SiteTag":"a","SourceSystem":"x","LastUpdatedTime":"y"}', None),
    ('{"SiteTag":12,"Impressions":"7"}', None),
    ('{"SiteTag":"a","Revenue":12345678901234567.123456789}', None),
    ('{"Clicks":1}', None),
    ('{"SiteTag":"a","Extra":1}', "unknown_field"),
    ("{oops", "syntax"),
    ("[1]", "not_object"),
    ("", "syntax"),
    ("   ", "syntax"),
    ("null", "not_object"),
    ('{"a":1} x', "syntax"),
    ('{"SiteTag":"a"}{"SiteTag":"b"}', "syntax"),
    ('  {"SiteTag":"a"}\n', None),
    ('{"SiteTag":"a","SiteTag":"b"}', "duplicate_key"),
    ('{"Impressions":7.5}', "bad_value"),
    ('{"Impressions":"n/a"}', "bad_value"),
    ('{"Impressions":" 7"}', "bad_value"),
    ('{"Impressions":99999999999999999999}', "bad_value"),
    ('{"Clicks":true}', "bad_value"),
    ('{"Type":{"a":1}}', "bad_value"),
    ('{"Type":[1]}', "bad_value"),
    ('{"Revenue":"0.7124"}', None),
    ('{"Revenue":1.0000000001}', "bad_value"),
    ('{"Revenue":"1.0000000001"}', "bad_value"),
    ('{"Revenue":-3.25}', None),
    ('{"SiteTag":null,"Products":null}', None),
    ('{"sitetag":"a"}', "unknown_field"),
    ('{"Salesperson":"Ana \\"Bo\\" Ruiz","Date":"04/03/2024"}', None),
    ('{"SiteTag":" site-a "}', None),
]


def test_cases_match_oracle(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i INT, t STRING")
    out = {r["i"]: r for r in decode_objects(df, "t").collect()}
    for i, (text, expected) in enumerate(CASES):
        reason, row = brute.decode_payload(text.encode("utf-8"))
        assert reason == expected, text
        assert out[i]["_error"] == expected, text
        if row is not None:
            for c in ("SiteTag", "Impressions", "Revenue", "Clicks", "Type", "Salesperson", "Date", "Products"):
                assert out[i][c] == row[c], (text, c)


def test_numbers_keep_every_digit(spark):
    df = spark.createDataFrame([('{"Revenue":12345678901234567.123456789,"SiteTag":1012}',)], "t STRING")
    row = decode_objects(df, "t").first()
    assert row["Revenue"] == decimal.Decimal("12345678901234567.123456789")
    assert row["SiteTag"] == "1012"


def test_source_fields_kept_when_asked(spark):
    df = spark.createDataFrame(
        [('{"SourceSystem":"x","LastUpdatedTime":"2024-01-02 03:04:05"}',), ('{"LastUpdatedTime":"old"}',)],
        "t STRING",
    )
    rows = decode_objects(df, "t", keep_source_fields=True).collect()
    assert rows[0]["SourceSystem"] == "x" and rows[0]["LastUpdatedTime"].isoformat().startswith("2024-01-02T03:04:05")
    assert rows[1]["_error"] == "bad_value"


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_bus_decode_matches_oracle(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/bus_messages.parquet"
    table = pq.read_table(path).to_pandas().drop_duplicates("msg_id")
    decoded = {r["msg_id"]: r for r in bus.distinct_decoded(bus.read_bus(spark, path)).collect()}
    assert len(decoded) == len(table)
    for mid, payload in zip(table.msg_id, table.payload):
        reason, row = brute.decode_payload(payload)
        got = decoded[mid]
        assert got["_error"] == reason, payload[:120]
        if row is not None:
            for c in ("SiteTag", "Type", "Products", "Impressions", "Revenue", "Salesperson", "SalespersonId", "Clicks", "Date"):
                assert got[c] == row[c], (payload[:120], c)


def test_every_message_decoded_or_quarantined_once(spark, data_dir):
    path = f"{data_dir}/odd/bus_messages.parquet"
    b = bus.read_bus(spark, path)
    ok = bus.decode_messages(b, "2024-02-01 00:00:00")
    bad = bus.quarantine_messages(b)
    ids_ok = {r[0] for r in ok.select("msg_id").collect()}
    ids_bad = {r[0] for r in bad.select("msg_id").collect()}
    all_ids = {r[0] for r in b.select("msg_id").distinct().collect()}
    assert ids_ok.isdisjoint(ids_bad)
    assert ids_ok | ids_bad == all_ids
    assert ok.count() == len(ids_ok) and bad.count() == len(ids_bad)
    assert set(bad.columns) == {"msg_id", "publish_time", "reason"}
    stamps = {r[0] for r in ok.select("LastUpdatedTime").distinct().collect()}
    labels = {r[0] for r in ok.select("SourceSystem").distinct().collect()}
    assert len(stamps) == 1 and labels == {"ADAX_EVENTS"}
