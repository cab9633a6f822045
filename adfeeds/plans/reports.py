"""Reports over the ingested records, the quarantines and the count sink.

Each function takes DataFrames and returns one; none collects rows. The
inputs are usually the bag union from :class:`adfeeds.plans.feeds.Feeds`
(columns ``feed``, ``window_time`` and the raw columns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfeeds.functions import pii
from adfeeds.functions.json_records import field_kinds, object_keys, one_value
from adfeeds.operators.windows import hour_of, window_counts
from adfeeds.schema import DATA_COLUMNS, RAW_COLUMNS


def _exact_revenue_sum(col: str = "Revenue") -> Column:
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(38,9)")).cast("decimal(38,9)")


def with_totals(df: DataFrame, **aggs: Column) -> DataFrame:
    """Attach whole-table aggregates to every row.

    The aggregates form a one-row table (partial aggregation per task, one
    small final step) that is broadcast; its size is one row whatever the
    data, so no row of ``df`` moves.
    """
    one = df.agg(*[a.alias(name) for name, a in aggs.items()]).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one").drop("_one")


def _long_sum(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


# --- per-site activity ---------------------------------------------------------


def count_by_site(accepted: DataFrame) -> DataFrame:
    return accepted.filter(F.col("SiteTag").isNotNull()).groupBy("SiteTag").agg(
        F.count(F.lit(1)).alias("TagCount")
    )


def records_by_key(accepted: DataFrame, key: str = "SiteTag") -> DataFrame:
    """Records per key value, null included as its own group."""
    return accepted.groupBy(key).agg(F.count(F.lit(1)).alias("records"))


def site_daily_performance(accepted: DataFrame) -> DataFrame:
    return (
        accepted.filter(F.col("SiteTag").isNotNull())
        .groupBy("SiteTag", F.to_date("window_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            _long_sum("Impressions").alias("impressions"),
            _long_sum("Clicks").alias("clicks"),
            _exact_revenue_sum().alias("revenue"),
        )
    )


def click_through_by_site(accepted: DataFrame) -> DataFrame:
    sums = (
        accepted.filter(F.col("SiteTag").isNotNull() & F.col("Impressions").isNotNull() & F.col("Clicks").isNotNull())
        .groupBy("SiteTag")
        .agg(F.sum("Impressions").alias("impressions"), F.sum("Clicks").alias("clicks"))
    )
    return sums.select(
        "SiteTag",
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.when(F.col("impressions") != 0, F.col("clicks").cast("double") / F.col("impressions")).alias("ctr"),
    )


def revenue_by(accepted: DataFrame, key: str, with_impressions: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("records")]
    if with_impressions:
        aggs.append(_long_sum("Impressions").alias("impressions"))
    aggs.append(_exact_revenue_sum().alias("revenue"))
    return accepted.groupBy(key).agg(*aggs)


def daily_revenue(accepted: DataFrame, key: str) -> DataFrame:
    """Records and exact revenue per ``key`` and UTC day of the window time, null keys as a group."""
    return accepted.groupBy(key, F.to_date("window_time").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), _exact_revenue_sum().alias("revenue")
    )


def product_mix_counts(accepted: DataFrame) -> DataFrame:
    """Per product code: records listing it and all its mentions.

    Each record's codes are split and counted within the row (array
    functions, no shuffle); only one (code, mentions) pair per distinct code
    of a record is exploded, and the per-code totals aggregate partially
    before the single exchange, so a hot code costs one partial row per task.
    """
    codes = F.filter(F.split("Products", r"\|", -1), lambda c: c != "")
    per_record = accepted.filter(F.col("Products").isNotNull()).select(codes.alias("_codes")).select(
        F.explode(
            F.transform(
                F.array_distinct("_codes"),
                lambda c: F.struct(c.alias("code"), F.size(F.filter("_codes", lambda x: x == c)).alias("n")),
            )
        ).alias("p")
    )
    return per_record.groupBy(F.col("p.code").alias("code")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("p.n").cast("bigint").alias("mentions")
    )


def hot_sites(site_counts: DataFrame, share: float = 0.01) -> DataFrame:
    """Sites holding at least ``share`` of all keyed records, with their share."""
    with_total = with_totals(site_counts, _n=F.sum("TagCount"))
    return with_total.filter(F.col("TagCount") >= F.lit(share) * F.col("_n")).select(
        "SiteTag", F.col("TagCount").alias("records"), (F.col("TagCount") / F.col("_n")).alias("share")
    )


def duplicate_records(accepted: DataFrame) -> DataFrame:
    """Groups of two or more records equal on the nine data columns (null equals null)."""
    return (
        accepted.groupBy(*DATA_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def date_shapes(accepted: DataFrame) -> DataFrame:
    d = F.col("Date")
    shape = (
        F.when(d.isNull(), F.lit("null"))
        .when(d == "", F.lit("empty"))
        .when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit("yyyy-MM-dd"))
        .when(d.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.lit("dd/MM/yyyy"))
        .when(d.rlike(r"^[0-9]{8}\z"), F.lit("yyyyMMdd"))
        .otherwise(F.lit("other"))
    )
    return accepted.groupBy("feed", shape.alias("shape")).agg(F.count(F.lit(1)).alias("records"))


def tag_feed_and_stamp(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("SourceSystem").agg(
        F.max("LastUpdatedTime").alias("LastUpdatedTime"), F.count(F.lit(1)).alias("rows")
    )


# --- feed health -----------------------------------------------------------------


def feed_volume_by_hour(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Accepted and rejected per feed per hour; ``rejected`` has feed and window_time."""
    acc = accepted.select("feed", hour_of("window_time").alias("hour_start"), F.lit(1).alias("_a"), F.lit(0).alias("_r"))
    rej = rejected.select("feed", hour_of("window_time").alias("hour_start"), F.lit(0).alias("_a"), F.lit(1).alias("_r"))
    return (
        acc.unionByName(rej)
        .groupBy("feed", "hour_start")
        .agg(F.sum("_a").cast("bigint").alias("accepted"), F.sum("_r").cast("bigint").alias("rejected"))
    )


def reject_reasons(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rejected"))


def arrival_lag(deliveries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per publish hour: messages, approximate p50 and p99 lag, exact max lag (seconds).

    ``deliveries`` has one row per distinct msg_id with publish_time and
    first_received. ``percentile_approx`` with ``accuracy`` 10,000 keeps the
    rank error within 1/10,000 of the hour's messages, inside the 1% asked for.
    """
    lag = (F.unix_micros("first_received") - F.unix_micros("publish_time")) / F.lit(1_000_000.0)
    df = deliveries.select(hour_of("publish_time").alias("hour_start"), lag.alias("lag"))
    return df.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("lag", 0.5, accuracy).alias("p50_lag_s"),
        F.percentile_approx("lag", 0.99, accuracy).alias("p99_lag_s"),
        F.max("lag").alias("max_lag_s"),
    )


def silent_hours(active: DataFrame, feeds: list[str]) -> DataFrame:
    """Longest runs of hours in which a feed delivered nothing: feed, gap_start, gap_end, hours.

    ``active`` has feed and hour_start of every hour with records. The period is that of all
    feeds together; each feed gets a mark right before and right after it, so silence
    at either end, or all through, is a gap like any other.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    period = active.agg(F.min("hour_start").alias("_first"), F.max("hour_start").alias("_last")).filter("_first IS NOT NULL")
    ends = F.explode(F.array(F.col("_first") - hour, F.col("_last") + hour))
    marks = period.select(F.explode(F.array(*map(F.lit, feeds))).alias("feed"), "_first", "_last").select("feed", ends.alias("hour_start"))
    hours = active.select("feed", "hour_start").distinct().unionByName(marks)
    gap_end = F.lead("hour_start").over(Window.partitionBy("feed").orderBy("hour_start"))
    gaps = hours.select("feed", (F.col("hour_start") + hour).alias("gap_start"), gap_end.alias("gap_end"))
    length = (F.unix_seconds("gap_end") - F.unix_seconds("gap_start")) / 3600
    return gaps.filter(F.col("gap_end") > F.col("gap_start")).withColumn("hours", length.cast("bigint"))


def quarantine_ages(rejected: DataFrame, now: Column | None = None) -> DataFrame:
    """Quarantined rows per feed, reason and age in full days, and how many are that young or younger.

    ``rejected`` has feed, reason and window_time. ``now`` defaults to the latest time in it.
    """
    timed = with_totals(rejected.select("feed", "reason", "window_time"), _latest=F.max("window_time"))
    age = F.floor((F.unix_micros(F.col("_latest") if now is None else now) - F.unix_micros("window_time")) / 86_400_000_000)
    per_age = timed.groupBy("feed", "reason", age.alias("age_days")).agg(F.count(F.lit(1)).alias("quarantined"))
    return per_age.withColumn("kept", F.sum("quarantined").over(Window.partitionBy("feed", "reason").orderBy("age_days")))


def urls_without_success(responses: DataFrame) -> DataFrame:
    """URLs whose responses have all failed; ``responses`` has api_url, page_id, fetched_at and reason (null: usable)."""
    last = F.max(F.struct("fetched_at", "page_id", "reason"))
    per_url = responses.groupBy("api_url").agg(
        F.count(F.lit(1)).alias("attempts"), F.count("reason").alias("_failed"), last.alias("_last")
    )
    return per_url.filter(F.col("attempts") == F.col("_failed")).select(
        "api_url", "attempts", F.col("_last.fetched_at").alias("last_fetched_at"), F.col("_last.reason").alias("last_reason")
    )


def tag_variants(site_counts: DataFrame) -> DataFrame:
    """SiteTags that differ from another one only in case or in white space around them."""
    site = F.lower(F.regexp_replace("SiteTag", r"^[ \t\r\n]+|[ \t\r\n]+\z", ""))
    spelled = site_counts.select(site.alias("site"), "SiteTag", F.col("TagCount").alias("records"))
    several = spelled.groupBy("site").count().filter("count > 1").select("site")
    return spelled.join(several, "site", "left_semi")


def late_by_hour(messages: DataFrame, window_seconds: int = 30) -> DataFrame:
    """Per publish hour: messages whose count window may have closed before they arrived, and their lag.

    ``messages`` has publish_time and received_at, one row per message. A message is late if
    one received before it was published at or after the end of its window. The greatest
    publish time so far comes from two steps: over all earlier seconds, from one row per
    second, and within the message's own second.
    """
    rows = messages.select(
        "publish_time", F.unix_micros("publish_time").alias("_p"), F.unix_micros("received_at").alias("_r"),
        F.unix_seconds("received_at").alias("_s"),
    )
    earlier = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    seconds = rows.groupBy("_s").agg(F.max("_p").alias("_top")).select("_s", F.max("_top").over(earlier).alias("_before"))
    same_second = Window.partitionBy("_s").orderBy("_r").rangeBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("_within", F.max("_p").over(same_second)).join(seconds, "_s")
    size = window_seconds * 1_000_000
    over = F.greatest("_before", "_within") - (F.col("_p") - F.pmod("_p", F.lit(size)) + size)
    late = seen.select(hour_of("publish_time").alias("hour_start"), ((F.col("_r") - F.col("_p")) / 1e6).alias("_lag"), (over / 1e6).alias("_over"))
    late = late.select("hour_start", *[F.when(F.col("_over") >= 0, F.col(c)).alias(c) for c in ("_lag", "_over")])
    return late.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"), F.count("_over").alias("late"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _lag)").alias("median_lag_s"),
        F.max("_lag").alias("max_lag_s"), F.max("_over").alias("needed_lateness_s"),
    )


# --- approximate analytics ---------------------------------------------------------


def approx_distinct_sites_per_hour(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sites per hour (relative standard deviation ``rsd``)."""
    return (
        accepted.filter(F.col("SiteTag").isNotNull())
        .groupBy(hour_of("window_time").alias("hour_start"))
        .agg(F.approx_count_distinct("SiteTag", rsd).alias("sites"))
    )


def approx_revenue_quantiles(accepted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per site: exact count and approximate p50, p90, p99 of Revenue, each an actual Revenue value.

    ``percentile_approx`` ranks values as doubles, and a long DECIMAL(38,9)
    may not survive the trip back, so the quantiles are found in two passes:
    the first gives each site's approximate quantile as a double (rank error
    within ``n / accuracy``), the second picks the least exact Revenue of the
    site whose double equals it. Both passes are partial aggregations; the
    per-site table joined in the second has one row per site.
    """
    keyed = accepted.filter(F.col("SiteTag").isNotNull() & F.col("Revenue").isNotNull()).select(
        "SiteTag", "Revenue", F.col("Revenue").cast("double").alias("_d")
    )
    qs = (0.5, 0.9, 0.99)
    approx = keyed.groupBy("SiteTag").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_d", list(qs), accuracy).alias("_q")
    )
    hits = keyed.join(approx, "SiteTag").select(
        "SiteTag", "n", *[F.when(F.col("_d") == F.col("_q")[i], F.col("Revenue")).alias(f"_p{i}") for i in range(len(qs))]
    )
    picked = hits.groupBy("SiteTag").agg(F.max("n").alias("n"), *[F.min(f"_p{i}").alias(f"_p{i}") for i in range(len(qs))])
    return picked.select(
        "SiteTag", "n", *[F.col(f"_p{i}").cast("decimal(38,9)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def heavy_hitters(records: DataFrame, support: float = 0.01, k: int = 2000) -> DataFrame:
    """Sites with at least ``support`` of all keyed records, from one bounded-memory pass.

    A Misra-Gries summary of ``k`` counters per task undercounts each site by at most
    N / (k + 1), 0.05 % of N for k = 2000. Estimates from ``support - 1 / (k + 1)`` of N on
    are reported, so no site at ``support`` is missed, and each has at least that share.
    """
    from adfeeds.operators.sketches import misra_gries

    least = support - 1.0 / (k + 1)
    found = misra_gries(records, "SiteTag", k).filter(F.col("est") >= F.lit(least) * F.col("total"))
    return found.select("SiteTag", F.col("est").alias("est_records"))


# --- anomalies -------------------------------------------------------------------


def volume_anomalies(messages: DataFrame, z_min: float = 4.0) -> DataFrame:
    """Site-hours whose message count is ``z_min`` or more deviations above the site's hourly mean.

    Hours without messages count as 0 over the span ``H`` of all hours, so
    the mean and population deviation come from each site's sums over its
    non-empty hours plus the size of ``H``; no zero rows are generated.
    """
    keyed = messages.filter(F.col("SiteTag").isNotNull())
    hourly = keyed.groupBy("SiteTag", hour_of("publish_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records")
    )
    n_hours = (F.unix_seconds(F.max("hour_start")) - F.unix_seconds(F.min("hour_start"))) / 3600 + 1
    hourly = with_totals(hourly, _h=n_hours)
    per_site = Window.partitionBy("SiteTag")
    df = hourly.select(
        "SiteTag",
        "hour_start",
        "records",
        "_h",
        F.sum("records").over(per_site).alias("_s"),
        F.sum(F.col("records") * F.col("records")).over(per_site).alias("_ss"),
    )
    mean = F.col("_s") / F.col("_h")
    var = F.col("_ss") / F.col("_h") - mean * mean
    df = df.select("SiteTag", "hour_start", "records", mean.alias("_mean"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("_sd"))
    z = (F.col("records") - F.col("_mean")) / F.col("_sd")
    return df.filter(F.col("_sd") > 0).select("SiteTag", "hour_start", "records", z.alias("z")).filter(
        F.col("z") >= z_min
    )


# --- JSON profiling ------------------------------------------------------------------


def drift_fields(objects: DataFrame) -> DataFrame:
    """Per feed and key outside the raw columns: objects holding it.

    ``objects`` has feed and ``_keys`` (top-level keys of each JSON object).
    """
    keys = objects.select("feed", F.explode(F.array_distinct("_keys")).alias("field"))
    return (
        keys.filter(~F.col("field").isin(*RAW_COLUMNS))
        .groupBy("feed", "field")
        .agg(F.count(F.lit(1)).alias("objects"))
    )


def coercion_profile(objects: DataFrame, fields=("SiteTag", "Impressions", "Clicks", "Revenue")) -> DataFrame:
    """Per feed, field and kind: objects. ``objects`` has feed and ``_p`` (a parsed object)."""
    kinds = field_kinds(objects.select("feed", "_p"), "_p", fields)
    pairs = kinds.select(
        "feed",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_kind_{f}").alias("kind")) for f in fields])).alias("k"),
    )
    return pairs.groupBy("feed", F.col("k.field").alias("field"), F.col("k.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("objects")
    )


def json_objects(df: DataFrame, feed: str, text: str | None, parsed: str | None) -> DataFrame:
    """feed, ``_p`` (parsed, null when the variant parser refused it), ``_keys`` and ``_dup`` for JSON objects."""
    if parsed is None:
        df = df.withColumn("_p", F.try_parse_json(F.col(text)))
    else:
        df = df.withColumnRenamed(parsed, "_p")
    t = F.col(text) if text is not None else None
    if text is not None:
        one = F.expr(one_value(f"`{text}`"))
        is_obj = one & (F.regexp_extract(t, r"(?s)^[ \t\r\n]*(.)", 1) == "{")
    else:
        is_obj = F.try_variant_get(F.col("_p"), "$", "map<string,variant>").isNotNull()
    keys = object_keys(F.col("_p"), t)
    out = df.filter(is_obj).select(F.lit(feed).alias("feed"), "_p", keys.alias("_keys"))
    return out.withColumn("_dup", F.size("_keys") != F.size(F.array_distinct("_keys")))


# --- personal data -----------------------------------------------------------------


def pii_findings(records: DataFrame, columns: list[str]) -> DataFrame:
    """Per feed, column and info type: findings and cells with at least one. No matched text."""
    cells = records.select(
        "feed",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in columns])).alias("c"),
    ).filter(F.col("c.text").isNotNull() & pii.has_match(F.col("c.text")))
    kinds = cells.select("feed", F.col("c.column").alias("column"), pii.match_kinds(F.col("c.text")).alias("kinds"))
    per_cell = kinds.filter(F.size("kinds") > 0).select(
        "feed", "column", F.explode(F.array(*[F.lit(t) for t in pii.INFO_TYPES])).alias("info_type"), "kinds"
    )
    per_cell = per_cell.select(
        "feed", "column", "info_type", F.size(F.filter("kinds", lambda k: k == F.col("info_type"))).alias("n")
    ).filter(F.col("n") > 0)
    return per_cell.groupBy("feed", "column", "info_type").agg(
        F.sum("n").cast("bigint").alias("findings"), F.count(F.lit(1)).alias("cells")
    )


def redacted_cells(records: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per cell with a match: key, column and the redacted text."""
    cells = records.select(
        key,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in columns])).alias("c"),
    )
    hits = cells.filter(F.col("c.text").isNotNull() & pii.has_match(F.col("c.text")))
    return hits.select(key, F.col("c.column").alias("column"), pii.redact(F.col("c.text")).alias("redacted"))


def count_windows(records: DataFrame, time: str, size: str = "30 seconds") -> DataFrame:
    return window_counts(records, "SiteTag", time, size)


# --- leak audit ----------------------------------------------------------------------

# A run of letters and digits, or one other character.
_PIECE = r"([\p{L}\p{N}]+|[^\p{L}\p{N}])"


def _stands_alone(cell: str, text: str) -> Column:
    """Whether ``text`` occurs in ``cell`` outside any longer run of letters or digits."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    whole = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])"))
    return F.contains(F.col(cell), F.col(text)) & F.regexp_like(F.col(cell), whole)


def clear_text_leaks(tables: dict[str, DataFrame], clear: DataFrame) -> DataFrame:
    """Per stored table and text column: cells containing any clear text (``table, column, leaks``).

    ``clear`` has one column ``text``; only occurrences that stand alone (not inside a longer
    run of letters or digits) count. Such an occurrence holds every piece of the text as a
    piece of the cell, so distinct cells and texts are joined on the longest piece of the
    text, and each pair found is then checked. Neither side has to fit in memory.
    """
    texts = clear.filter(F.col("text") != "").select("text").distinct()
    cells = None
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not cols:
            continue
        part = df.select(
            F.lit(name).alias("table"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("cell")) for c in cols])).alias("c"),
        ).select("table", "c.column", "c.cell").filter(F.col("cell").isNotNull())
        cells = part if cells is None else cells.unionByName(part)
    if cells is None:
        return clear.sparkSession.createDataFrame([], "table STRING, column STRING, leaks BIGINT")
    pieces = lambda text: F.regexp_extract_all(text, F.lit(_PIECE))
    ranked = F.transform(pieces("text"), lambda x: F.struct(F.length(x), x.rlike(r"[\p{L}\p{N}]"), x.alias("piece")))
    keyed = texts.select("text", F.array_max(ranked)["piece"].alias("piece"))
    counted = cells.groupBy("table", "column", "cell").agg(F.count(F.lit(1)).alias("n"))
    # A long cell has many pieces, so a hash goes with each of them, not the cell. Cells that share one are told apart below.
    parts = cells.select("cell").distinct().select(
        F.xxhash64("cell").alias("hash"), F.explode(F.array_distinct(pieces("cell"))).alias("piece"))
    pairs = parts.join(keyed, "piece").select("hash", "text").distinct()
    found = counted.withColumn("hash", F.xxhash64("cell")).join(pairs, "hash")
    leaking = found.filter(_stands_alone("cell", "text")).select("table", "column", "cell", "n").distinct()
    return leaking.groupBy("table", "column").agg(F.sum("n").alias("leaks"))


# --- forecasting ---------------------------------------------------------------------


def forecast_hours(recount: DataFrame, sink_totals: DataFrame, horizon_hours: int = 24, window_seconds: int = 30) -> DataFrame:
    """Seasonal forecast of each site's next ``horizon_hours`` of traffic, with a capacity bound.

    ``recount`` and ``sink_totals`` have SiteTag, window_start and TagCount.
    For every site and hour of day, the mean and population deviation of its
    hourly record count are taken over all days of the history (days without
    records count as 0). The forecast for the next occurrence of that hour is
    the mean; ``forecast_upper`` adds two deviations, and
    ``forecast_window_peak`` spreads it over the hour's windows. ``sink_coverage``
    compares the count sink's totals with the recount for the site, and
    ``shortfall`` flags sites whose sink holds fewer records than arrived.
    """
    hourly = recount.groupBy("SiteTag", F.date_trunc("hour", "window_start").alias("hour_start")).agg(
        F.sum("TagCount").alias("n")
    )
    hourly = with_totals(
        hourly,
        _first=F.min("hour_start"),
        _last=F.max("hour_start"),
    )
    days = (F.datediff(F.to_date("_last"), F.to_date("_first")) + 1).cast("double")
    per_hod = hourly.groupBy("SiteTag", F.hour("hour_start").alias("hod")).agg(
        F.sum("n").alias("_s"), F.sum(F.col("n") * F.col("n")).alias("_ss"), F.max("_last").alias("_last"),
        F.max(days).alias("_days"),
    )
    mean = F.col("_s") / F.col("_days")
    sd = F.sqrt(F.greatest(F.col("_ss") / F.col("_days") - mean * mean, F.lit(0.0)))
    ahead = (F.col("hod") - F.hour("_last") + 23) % 24 + 1
    future = F.col("_last") + F.make_interval(hours=ahead.cast("int"))
    windows_per_hour = 3600 // window_seconds
    fc = per_hod.select(
        "SiteTag",
        future.alias("hour_start"),
        mean.alias("forecast_records"),
        (mean + 2 * sd).alias("forecast_upper"),
        ((mean + 2 * sd) / windows_per_hour).alias("forecast_window_peak"),
        F.col("_days").cast("bigint").alias("history_days"),
    ).filter(ahead <= horizon_hours)
    rc = recount.groupBy("SiteTag").agg(F.sum("TagCount").alias("_rc"))
    sk = sink_totals.groupBy("SiteTag").agg(F.sum("TagCount").alias("_sk"))
    cov = rc.join(sk, "SiteTag", "left").select(
        "SiteTag", (F.coalesce("_sk", F.lit(0)) / F.col("_rc")).alias("sink_coverage")
    )
    return fc.join(cov, "SiteTag", "left").withColumn("shortfall", F.col("sink_coverage") < 1.0)
