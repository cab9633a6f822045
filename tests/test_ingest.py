"""The batch load into named tables, and detectors that keep personal data out of every stored text."""

import datetime as dt
import re
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adfeeds.functions import pii
from adfeeds.functions.tokens import Policy
from adfeeds.plans import queries as q
from adfeeds.plans.feeds import Feeds, FeedPaths
from adfeeds.plans.ingest import load_into_tables
from adfeeds.schema import COUNT_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

NOW = dt.datetime(2024, 3, 12, tzinfo=dt.timezone.utc)
POLICY = Policy.every_feed(b"made-up key for tests", 100, pii.INFO_TYPES)


@pytest.fixture()
def tables(spark, scratch):
    names = [f"{n}_{uuid.uuid4().hex}" for n in ("raw", "counts", "quarantine")]
    old = spark.createDataFrame([("old", 5, NOW, None, None)] * 2, COUNT_SCHEMA)
    rejected = "feed STRING, msg_id BIGINT, page_id BIGINT, pos BIGINT, file_path STRING, record_no BIGINT, row_id BIGINT, reason STRING"
    for name, rows in zip(names, (spark.createDataFrame([], RAW_SCHEMA), old, spark.createDataFrame([], rejected)), strict=True):
        rows.write.option("path", f"{scratch}/{name}").saveAsTable(name)
    yield names
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_tables_gain_every_row_once(spark, small, scratch, tables):
    feeds = Feeds(spark, FeedPaths.in_folder(small), NOW)
    for _ in range(2):  # as when the job ended after its last table, before it could say so
        load_into_tables(feeds, *tables, POLICY, f"{scratch}/staging")
    raw, counts, rejected = (spark.table(t) for t in tables)
    rows = lambda df: Counter(map(tuple, df.select(*RAW_COLUMNS).collect()))
    assert rows(raw) == rows(feeds.accepted(POLICY)) and raw.count() > 1000
    assert counts.filter("SiteTag = 'old' AND window_start IS NULL").count() == 2
    new = counts.filter("window_start IS NOT NULL")
    assert new.agg(F.sum("TagCount")).first()[0] == raw.filter("SiteTag IS NOT NULL").count()
    assert {r[0].timestamp() for r in new.select("LastUpdatedTimestamp").distinct().collect()} == {NOW.timestamp()}
    by_feed = {r["feed"]: r["count"] for r in rejected.groupBy("feed").count().collect()}
    assert by_feed == {"messages": feeds.quarantine_messages().count(), "rest": feeds.quarantine_pages().count(), "files": feeds.quarantine_csv().count()}


def test_nothing_is_written_if_a_table_or_the_policy_is_missing(spark, small, scratch, tables):
    feeds = Feeds(spark, FeedPaths.in_folder(small), NOW)
    with pytest.raises(RuntimeError, match="absent"):
        load_into_tables(feeds, tables[0], "absent", tables[2], POLICY, f"{scratch}/staging")
    with pytest.raises(ValueError, match="policy"):
        load_into_tables(feeds, *tables, None, f"{scratch}/staging")
    assert spark.table(tables[0]).count() == 0 and spark.table(tables[1]).count() == 2
    with pytest.raises(TypeError):
        Policy(key=b"key")


def test_live_reads_replace_stored_tables(spark, small, scratch, tables):
    """Made-up responses and rows, as a REST or JDBC read would give them."""
    pages = spark.createDataFrame([(1, "u", NOW, 200, '[{"SiteTag": "live a@b.example"}]')], "page_id BIGINT, api_url STRING, fetched_at TIMESTAMP, http_status INT, body STRING")
    stored = Feeds(spark, FeedPaths.in_folder(small), NOW)
    feeds = Feeds(spark, stored.paths, NOW, api_table=pages, partner_table=stored.partner_table.limit(0))
    load_into_tables(feeds, *tables, POLICY, f"{scratch}/staging")
    found = spark.table(tables[0]).groupBy("SourceSystem").count().collect()
    assert {r["SourceSystem"]: r["count"] for r in found}["CPAX_API"] == 1 and "CloudSQL-DistrictM" not in {r["SourceSystem"] for r in found}
    assert spark.table(tables[1]).filter("SiteTag = 'live [EMAIL]'").count() == 1


def test_detectors_change_text_only(spark, small):
    plain = re.compile(r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
    found, without = q.ingest_with_pii_detectors(spark, small).collect(), q.deidentify_every_feed(spark, small).collect()
    assert len(found) == len(without) and not any(plain.search(str(v)) for r in found for v in r)
    people = lambda rows: Counter((r["Salesperson"], r["SalespersonId"], r["Revenue"]) for r in rows)
    assert people(found) == people(without) and any("[" in str(r["Products"]) for r in found)


def test_very_long_text_is_searched(spark):
    """Made-up addresses of a megabyte and more."""
    labels, local, nothing = "a@" + "b1." * 400_000 + "com", "x" * 1_000_000 + "@b.example", "x." * 600_000
    cases = [labels, f"{labels}.", local, nothing, "a@b..com", "a@b.com.1 c", "a@b.com1@c.org", "x@y.c", "é@b.de", "555-123-4567@b.com"]
    table = spark.createDataFrame(list(enumerate(cases)), "i INT, text STRING")
    found = [r[0] for r in table.select("i", pii.redact(F.col("text")).alias("r")).orderBy("i").select("r").collect()]
    assert found == ["[EMAIL]", "[EMAIL].", "[EMAIL]", nothing, "a@b..com", "[EMAIL].1 c", "[EMAIL][EMAIL]", "x@y.c", "é@b.de", "[EMAIL]"]
