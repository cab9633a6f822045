"""Physical plans: decoding stays in the JVM, counts aggregate before the shuffle, filters reach the scan."""

from adfeeds.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bus_decode_has_no_python(spark, small):
    plan = _plan(q.decode_bus_messages(spark, small))
    for node in ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas"):
        assert node not in plan


def test_union_uses_no_row_at_a_time_python(spark, small):
    plan = _plan(q.ingest_window_counts(spark, small))
    assert "BatchEvalPython" not in plan
    assert "partial_count" in plan


def test_window_counts_aggregate_before_exchange(spark, small):
    plan = _plan(q.count_site_windows(spark, small))
    assert plan.index("Exchange hashpartitioning(SiteTag") < plan.index("partial_count")


def test_pull_interval_reaches_the_scan(spark, small):
    plan = _plan(q.pull_partner_changes(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "updated_at" in scan.split("PushedFilters")[1]
    assert "ReadSchema" in scan


def test_window_counts_read_only_needed_partner_columns(spark, small):
    plan = _plan(q.ingest_window_counts(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "partner_db" in line]
    assert scans
    schema = scans[0].split("ReadSchema:")[1]
    assert "SiteTag" in schema and "updated_at" in schema
    assert "Salesperson" not in schema and "Products" not in schema
