"""Reports over the unioned feeds against plain-Python computations on the same records."""

import collections
import decimal
import math
import re

import pytest
from pyspark.sql import functions as F

from adfeeds.plans import queries as q
from tests import brute


@pytest.fixture(scope="module")
def records(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    acc = q.feeds(spark, folder).accepted()
    return folder, acc, [r.asDict() for r in acc.collect()]


def test_product_mix(spark, records):
    folder, _, rows = records
    rec, men = collections.Counter(), collections.Counter()
    for r in rows:
        if r["Products"] is None:
            continue
        codes = [c for c in r["Products"].split("|") if c]
        men.update(codes)
        rec.update(set(codes))
    got = {r[0]: (r[1], r[2]) for r in q.product_mix_counts(spark, folder).collect()}
    assert got == {c: (rec[c], men[c]) for c in rec}


def test_click_through_and_revenue(spark, records):
    folder, _, rows = records
    imp, clk = collections.Counter(), collections.Counter()
    for r in rows:
        if r["SiteTag"] is not None and r["Impressions"] is not None and r["Clicks"] is not None:
            imp[r["SiteTag"]] += r["Impressions"]
            clk[r["SiteTag"]] += r["Clicks"]
    got = {r[0]: (r[1], r[2], r[3]) for r in q.click_through_by_site(spark, folder).collect()}
    assert set(got) == set(imp)
    for site, (i, c, ctr) in got.items():
        assert (i, c) == (imp[site], clk[site])
        assert (ctr is None) if i == 0 else math.isclose(ctr, c / i)
    by_type = collections.defaultdict(lambda: [0, 0, decimal.Decimal(0)])
    for r in rows:
        t = by_type[r["Type"]]
        t[0] += 1
        t[1] += r["Impressions"] or 0
        t[2] += r["Revenue"] or 0
    got = {r[0]: [r[1], r[2], r[3]] for r in q.revenue_by_ad_type(spark, folder).collect()}
    assert got == {k: v for k, v in by_type.items()}


def test_duplicates_and_hot_sites(spark, records):
    folder, _, rows = records
    cols = ["SiteTag", "Type", "Products", "Impressions", "Revenue", "Salesperson", "SalespersonId", "Clicks", "Date"]
    # The ingest tokenizes CSV people columns, so compare with the tokenized records.
    ingested = q.feeds(spark, folder).accepted(q.files_policy()).collect()
    groups = collections.Counter(tuple(r[c] for c in cols) for r in ingested)
    got = {tuple(r[c] for c in cols): r["copies"] for r in q.duplicate_record_report(spark, folder).collect()}
    assert got == {k: n for k, n in groups.items() if n >= 2}
    sites = collections.Counter(r["SiteTag"] for r in rows if r["SiteTag"] is not None)
    total = sum(sites.values())
    got = {r[0]: (r[1], r[2]) for r in q.hot_site_report(spark, folder).collect()}
    assert got == {s: (n, n / total) for s, n in sites.items() if n >= 0.01 * total}


def test_date_shapes(spark, records):
    folder, _, rows = records

    def shape(d):
        if d is None:
            return "null"
        if d == "":
            return "empty"
        for pat, name in ((r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"), (r"\d{2}/\d{2}/\d{4}", "dd/MM/yyyy"), (r"\d{8}", "yyyyMMdd")):
            if re.fullmatch(pat, d, flags=re.ASCII):
                return name
        return "other"

    exp = collections.Counter((r["feed"], shape(r["Date"])) for r in rows)
    got = {(r[0], r[1]): r[2] for r in q.date_format_profile(spark, folder).collect()}
    assert got == dict(exp)


def test_window_counts_and_daily(spark, records):
    folder, acc, rows = records
    exp = collections.Counter()
    for r in rows:
        if r["SiteTag"] is not None:
            t = r["window_time"]
            exp[(r["SiteTag"], t.replace(second=(t.second // 30) * 30, microsecond=0))] += 1
    got = {(r[0], r[1]): r[3] for r in q.ingest_window_counts(spark, folder).collect()}
    assert got == dict(exp)
    sites = {r[0]: r[1] for r in q.count_by_site(spark, folder).collect()}
    assert sum(sites.values()) == sum(exp.values())


def test_approximations_within_bounds(spark, records):
    folder, _, rows = records
    hours = collections.defaultdict(set)
    for r in rows:
        if r["SiteTag"] is not None:
            hours[r["window_time"].replace(minute=0, second=0, microsecond=0)].add(r["SiteTag"])
    got = {r[0]: r[1] for r in q.approx_distinct_sites_per_hour(spark, folder).collect()}
    assert set(got) == set(hours)
    for h, est in got.items():
        assert abs(est - len(hours[h])) <= 0.05 * len(hours[h])
    revs = collections.defaultdict(list)
    for r in rows:
        if r["SiteTag"] is not None and r["Revenue"] is not None:
            revs[r["SiteTag"]].append(r["Revenue"])
    for r in q.approx_revenue_quantiles_by_site(spark, folder).collect():
        vals = sorted(revs[r["SiteTag"]])
        assert r["n"] == len(vals)
        for qq, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(qq * len(vals))
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vals))


def test_volume_anomalies_match_definition(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    msgs = q.decode_bus_messages(spark, folder).filter(F.col("SiteTag").isNotNull()).collect()
    per = collections.Counter()
    hours = set()
    for r in msgs:
        h = r["publish_time"].replace(minute=0, second=0, microsecond=0)
        per[(r["SiteTag"], h)] += 1
        hours.add(h)
    lo, hi = min(hours), max(hours)
    n_h = int((hi - lo).total_seconds() // 3600) + 1
    exp = {}
    for site in {s for s, _ in per}:
        counts = {h: c for (s, h), c in per.items() if s == site}
        mean = sum(counts.values()) / n_h
        var = sum(c * c for c in counts.values()) / n_h - mean * mean
        sd = math.sqrt(max(var, 0))
        for h, c in counts.items():
            if sd > 0 and (c - mean) / sd >= 4:
                exp[(site, h)] = c
    got = {(r[0], r[1]): r[2] for r in q.site_volume_anomalies(spark, folder).collect()}
    assert got == exp


def test_heavy_hitters_within_bounds(spark, records):
    folder, _, rows = records
    sites = collections.Counter(r["SiteTag"] for r in rows if r["SiteTag"] is not None)
    n = sum(sites.values())
    got = {r[0]: r[1] for r in q.approx_heavy_hitter_sites(spark, folder).collect()}
    for s, c in sites.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.009 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - sites[s]) <= 0.001 * n


def test_misra_gries_with_few_counters(spark):
    from adfeeds.operators.sketches import misra_gries

    # Made-up keys: one hot key with a third of the rows and a long tail.
    keys = ["hot"] * 3000 + [f"k{i % 500}" for i in range(6000)]
    df = spark.createDataFrame([(k,) for k in keys], "SiteTag STRING").repartition(4)
    est = {r[0]: r[1] for r in misra_gries(df, "SiteTag", k=20).collect()}
    exact = collections.Counter(keys)
    for key, e in est.items():
        assert exact[key] - len(keys) / 21 <= e <= exact[key]
    assert est["hot"] >= 3000 - len(keys) / 21


def test_arrival_lag_ranks(spark, data_dir):
    import pyarrow.parquet as pq

    folder = f"{data_dir}/sf0.01"
    t = pq.read_table(f"{folder}/bus_messages.parquet").to_pandas()
    g = t.groupby("msg_id").agg(pub=("publish_time", "min"), rec=("received_at", "min"))
    g["lag"] = (g.rec - g.pub).dt.total_seconds()
    g["hour"] = g.pub.dt.floor("h").dt.tz_localize(None)
    for r in q.feed_arrival_lag(spark, folder).collect():
        lags = sorted(g[g.hour == r["hour_start"]].lag)
        assert r["messages"] == len(lags)
        assert math.isclose(r["max_lag_s"], lags[-1], rel_tol=1e-9, abs_tol=1e-6)
        for qq, v in ((0.5, r["p50_lag_s"]), (0.99, r["p99_lag_s"])):
            ranks = [i + 1 for i, x in enumerate(lags) if math.isclose(x, v, rel_tol=1e-12, abs_tol=1e-9)]
            target = math.ceil(qq * len(lags))
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(lags))


def test_pii_findings_match_python_regex(spark, records):
    folder, _, rows = records
    rx = re.compile(brute.PII)
    findings, cells = collections.Counter(), collections.Counter()
    for r in rows:
        for col in ("SiteTag", "Type", "Products", "Salesperson", "SalespersonId", "Date"):
            text = r[col]
            if text is None:
                continue
            kinds = collections.Counter(
                "EMAIL" if m.group(1) else "PHONE" if m.group(2) else "IPV4" for m in rx.finditer(text)
            )
            for kind, n in kinds.items():
                findings[(r["feed"], col, kind)] += n
                cells[(r["feed"], col, kind)] += 1
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in q.inspect_pii_findings(spark, folder).collect()}
    assert got == {k: (findings[k], cells[k]) for k in findings}


def test_redacted_cells_match_python_regex(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rx = re.compile(brute.PII)

    def redact(text):
        return rx.sub(lambda m: "[EMAIL]" if m.group(1) else "[PHONE]" if m.group(2) else "[IPV4]", text)

    expected = {}
    for r in q.decode_bus_messages(spark, folder).collect():
        for col in ("SiteTag", "Type", "Products", "SourceSystem", "Salesperson", "SalespersonId", "Date"):
            if r[col] is not None and rx.search(r[col]):
                expected[(r["msg_id"], col)] = redact(r[col])
    got = {(r[0], r[1]): r[2] for r in q.redact_pii_in_text(spark, folder).collect()}
    assert got == expected
