"""Laws that tie jobs together, and the relay conform path against the plain-Python rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adfeeds.plans import queries as q
from tests import brute


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_union_stamp_and_quarantine_sums(spark, folder):
    rows = q.ingest_all_feeds_batch(spark, folder).count()
    per_feed = {r[0]: r[1] for r in q.union_all_feeds(spark, folder).collect()}
    assert set(per_feed) == {"messages", "rest", "files", "database"}
    assert sum(per_feed.values()) == rows
    assert per_feed["messages"] == q.decode_bus_messages(spark, folder).count()
    assert per_feed["rest"] == q.explode_api_pages(spark, folder).count()
    assert per_feed["files"] == q.csv_cells_to_raw_rows(spark, folder).count()
    assert per_feed["database"] == q.read_partner_snapshot(spark, folder).count()
    stamps = q.tag_feed_and_stamp(spark, folder).collect()
    assert sum(r["rows"] for r in stamps) == rows
    assert {r["LastUpdatedTime"] for r in stamps} == {dt.datetime(2024, 2, 1)}
    assert {"ADAX_EVENTS", "CPAX_API", "CloudSQL-DistrictM"} <= {r["SourceSystem"] for r in stamps}
    reasons = {}
    for r in q.reject_reasons_by_feed(spark, folder).collect():
        reasons[r["feed"]] = reasons.get(r["feed"], 0) + r["rejected"]
    assert reasons.get("messages", 0) == q.quarantine_bus_messages(spark, folder).count()
    assert reasons.get("rest", 0) == q.quarantine_api_pages(spark, folder).count()
    assert reasons.get("files", 0) == q.quarantine_csv_records(spark, folder).count()
    vol = q.feed_volume_by_hour(spark, folder).agg(F.sum("accepted"), F.sum("rejected")).first()
    assert vol[0] == rows and vol[1] == sum(reasons.values())
    windows = q.ingest_window_counts(spark, folder).agg(F.sum("TagCount")).first()[0]
    keyed = q.ingest_all_feeds_batch(spark, folder).filter(F.col("SiteTag").isNotNull()).count()
    assert windows == keyed == q.count_by_site(spark, folder).agg(F.sum("TagCount")).first()[0]


def test_conform_relay_records_match_rules(spark, folder):
    msgs = {(r["file_path"], r["line_no"]): r["value"] for r in q.relay_ndjson_to_bus(spark, folder).collect()}
    conformed = {(r["file_path"], r["line_no"]): r for r in q.conform_to_raw_schema(spark, folder).collect()}
    assert set(conformed) == set(msgs)
    for k, text in msgs.items():
        reason, row = brute.decode_payload(text.encode("utf-8"), keep_source_fields=True)
        got = conformed[k]
        assert got["_error"] == reason, text[:100]
        if row is None:
            assert all(got[c] is None for c in brute.RAW)
        else:
            for c in brute.RAW:
                want = row[c]
                if c == "LastUpdatedTime" and want is not None:
                    want = want.replace(tzinfo=None)
                assert got[c] == want, (text[:100], c)
    assert q.relay_and_decode_end_to_end(spark, folder).count() == sum(
        1 for t in msgs.values() if brute.decode_payload(t.encode("utf-8"))[0] is None
    )


def test_relayed_messages_decoded_or_quarantined(spark, folder):
    relayed = q.relay_ndjson_to_bus(spark, folder).count()
    ok = q.relay_and_decode_end_to_end(spark, folder).select("file_path", "line_no")
    bad = q.quarantine_relay_messages(spark, folder)
    assert bad.columns == ["file_path", "line_no", "reason"]
    assert ok.count() + bad.count() == relayed
    assert ok.join(bad, ["file_path", "line_no"]).count() == 0
