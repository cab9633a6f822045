"""Feed health reports on small tables built here, and the same rules in plain Python on the feeds."""

import collections
import datetime as dt
import math

from pyspark.sql import functions as F

from adfeeds.plans import queries as q
from adfeeds.plans import reports
from adfeeds.sources import bus, rest

T0 = dt.datetime(2024, 3, 4)


def at(**delta):
    return T0 + dt.timedelta(**delta)


def test_silent_hours(spark):
    hours = [("a", 0), ("a", 1), ("a", 4), ("b", 2), ("b", 2), ("b", 5)]
    active = spark.createDataFrame([(f, at(hours=h)) for f, h in hours], "feed STRING, hour_start TIMESTAMP")
    got = {((r[1] - T0).seconds // 3600, (r[2] - T0).seconds // 3600, r[0], r[3]) for r in reports.silent_hours(active, ["a", "b", "c"]).collect()}
    assert got == {(2, 4, "a", 2), (5, 6, "a", 1), (0, 2, "b", 2), (3, 5, "b", 2), (0, 6, "c", 6)}
    assert reports.silent_hours(active.limit(0), ["a"]).count() == 0


def test_silence_and_volume_fill_the_period(spark, small):
    volume = q.feed_volume_by_hour(spark, small).collect()
    gaps = q.feed_silence_gaps(spark, small).collect()
    times = [r["hour_start"] for r in volume]
    period = int((max(times) - min(times)).total_seconds()) // 3600 + 1
    filled = collections.Counter(r["feed"] for r in volume)
    for r in gaps:
        filled[r["feed"]] += r["hours"]
    assert set(filled.values()) == {period} and len(filled) == 4


def test_quarantine_ages(spark, small):
    rows = [("f", "x", at(days=3)), ("f", "x", at(days=2, seconds=1)), ("f", "x", at(days=2)), ("f", "y", at(days=0))]
    rejected = spark.createDataFrame(rows, "feed STRING, reason STRING, window_time TIMESTAMP")
    got = {tuple(r) for r in reports.quarantine_ages(rejected).collect()}
    assert got == {("f", "x", 0, 2, 2), ("f", "x", 1, 1, 3), ("f", "y", 3, 1, 1)}
    most = collections.defaultdict(int)
    for r in q.quarantine_retention(spark, small).collect():
        most[r["feed"], r["reason"]] = max(most[r["feed"], r["reason"]], r["kept"])
    assert most == {(r["feed"], r["reason"]): r["rejected"] for r in q.reject_reasons_by_feed(spark, small).collect()}


def test_urls_without_success(spark):
    pages = [
        (1, "u", at(hours=1), 500, "[]"), (2, "u", at(hours=2), 200, "nonsense"), (3, "u", at(hours=2), 200, None),
        (4, "v", at(hours=1), 200, "[]"), (5, "v", at(hours=2), 500, "[]"),
        (6, "w", at(hours=1), 200, '[{"a":1,"a":2}]'), (7, "x", at(hours=1), 200, '[{"a":1,"a":2},]'),
    ]
    outcomes = rest.response_outcomes(spark.createDataFrame(pages, rest.API_SCHEMA))
    got = {tuple(r) for r in reports.urls_without_success(outcomes).collect()}
    assert got == {("u", 3, at(hours=2), "empty"), ("x", 1, at(hours=1), "syntax")}


def test_whole_body_reasons_match_the_quarantine(spark, small):
    pages = q.feeds(spark, small).api_table
    failed = rest.response_outcomes(pages).filter("reason IS NOT NULL").select("page_id", "reason")
    listed = rest.quarantine_pages(pages).filter("pos IS NULL").select("page_id", "reason")
    assert sorted(failed.collect()) == sorted(listed.collect())


def test_tag_variants(spark):
    counts = spark.createDataFrame(
        [("site-a", 3), ("SITE-A", 2), (" site-a\n", 1), ("site b", 1), ("Site-C ", 9), ("", 1), ("\t", 4)], "SiteTag STRING, TagCount BIGINT"
    )
    got = {tuple(r) for r in reports.tag_variants(counts).collect()}
    assert got == {("site-a", "site-a", 3), ("site-a", "SITE-A", 2), ("site-a", " site-a\n", 1), ("", "", 1), ("", "\t", 4)}


def test_late_rows_by_hour(spark, small):
    table = bus.first_keyed_deliveries(q.feeds(spark, small).bus_table)
    # The same messages with arrivals spread out, so that many are late and some arrive together.
    delayed = table.withColumn("received_at", F.timestamp_seconds(F.unix_seconds("publish_time") + F.pmod(F.hash("msg_id"), F.lit(900))))
    for messages in (table, delayed):
        rows = sorted((r["received_at"], r["publish_time"]) for r in messages.collect())
        hours, top, pending = collections.defaultdict(list), None, []
        for received, published in rows:
            if pending and pending[0][0] < received:
                top = max([p for _, p in pending] + ([top] if top else []))
                pending = []
            pending.append((received, published))
            end = T0 + dt.timedelta(seconds=((published - T0).total_seconds() // 30 + 1) * 30)
            over = (top - end).total_seconds() if top else -1
            hours[published.replace(minute=0, second=0, microsecond=0)].append((over, (received - published).total_seconds()))
        got = {r[0]: tuple(r)[1:] for r in reports.late_by_hour(messages).collect()}
        assert set(got) == set(hours)
        for hour, seen in hours.items():
            lags = sorted(lag for over, lag in seen if over >= 0)
            expected = (len(seen), len(lags)) + (
                (lags[math.ceil(len(lags) / 2) - 1], lags[-1], max(o for o, _ in seen)) if lags else (None,) * 3
            )
            assert got[hour] == expected


def test_daily_revenue_adds_up(spark, small):
    total = collections.defaultdict(lambda: [0, 0])
    for r in q.salesperson_daily_revenue(spark, small).collect():
        total[r["SalespersonId"]][0] += r["records"]
        total[r["SalespersonId"]][1] += r["revenue"]
    assert total == {r[0]: [r[1], r[2]] for r in q.revenue_by_salesperson_token(spark, small).collect()}
