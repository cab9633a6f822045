"""Named jobs over a folder of feed tables.

Every function here takes ``(spark, folder)``, where ``folder`` holds the
feed tables as Parquet (``bus_messages.parquet``, ``api_pages.parquet``,
``landed_files.parquet``, ``partner_db.parquet``, ``relay_files.parquet``,
``tag_counts.parquet``), and returns a DataFrame without running it.

Runs are reproducible: the run clock defaults to :data:`DEFAULT_NOW`, and the
token key is the secret in ``ADFEEDS_TOKEN_KEY``, which must be set. Production
jobs pass their own clock and secret (see :mod:`adfeeds.plans.ingest`).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfeeds.functions import json_records, pii
from adfeeds.functions.tokens import Policy, token_column
from adfeeds.operators import batching
from adfeeds.operators.windows import format_counts, window_counts
from adfeeds.plans import recovery, reports
from adfeeds.plans.feeds import FeedPaths, Feeds
from adfeeds.schema import (
    FEED_DATABASE,
    FEED_FILES,
    FEED_MESSAGES,
    FEED_REST,
    FEED_RELAY,
    LABEL_MESSAGES,
    PEOPLE_COLUMNS,
    RAW_COLUMNS,
)
from adfeeds.session import SMALL_ARROW_BATCHES
from adfeeds.sources import bus, relay, rest

# Run clock used when a job is not given one: a fixed instant, so reruns agree.
DEFAULT_NOW = dt.datetime(2024, 2, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Default incremental-pull interval and totals cut: the week the feeds cover.
DEFAULT_SINCE = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_UNTIL = dt.datetime(2024, 3, 11, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_CUT = dt.datetime(2024, 3, 7, 12, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_BATCH_SIZE = 100


def token_key() -> bytes:
    """The secret that people tokens depend on; whoever knows it can test guesses of names."""
    key = os.environ.get("ADFEEDS_TOKEN_KEY")
    if not key:
        raise RuntimeError("ADFEEDS_TOKEN_KEY is not set; tokens need a secret key")
    return key.encode("utf-8")


def utc(spark: SparkSession) -> SparkSession:
    """Hours and days in these jobs are UTC: pin the session time zone before building plans.

    Also bounds what a Python worker holds, for sessions that were not made by ``build_session``.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in SMALL_ARROW_BATCHES.items():
        spark.conf.set(key, value)
    return spark


def feeds(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> Feeds:
    return Feeds(utc(spark), FeedPaths.in_folder(folder), now)


def files_policy() -> Policy:
    return Policy(key=token_key(), batch_size=DEFAULT_BATCH_SIZE)


def every_feed_policy() -> Policy:
    return Policy.every_feed(token_key(), DEFAULT_BATCH_SIZE)


# --- message bus ----------------------------------------------------------------


def decode_bus_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One typed raw row per distinct accepted bus message."""
    return feeds(spark, folder).messages


def quarantine_bus_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bus messages that cannot be decoded, with the reason and no content."""
    return feeds(spark, folder).quarantine_messages()


def dedupe_bus_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per msg_id with first and last delivery and the number of deliveries."""
    return bus.delivery_stats(feeds(spark, folder).bus_table)


def key_records_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accepted messages per exact SiteTag text, null as its own key."""
    return reports.records_by_key(feeds(spark, folder).messages_with(("SiteTag",)), "SiteTag")


def count_site_windows(spark: SparkSession, folder: str, size: str = "30 seconds") -> DataFrame:
    """Distinct accepted messages per SiteTag per tumbling publish-time window."""
    return window_counts(feeds(spark, folder).messages_with(("SiteTag",)), "SiteTag", "publish_time", size)


def feed_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per publish hour: how long after publishing messages first arrive (p50, p99, max)."""
    return reports.arrival_lag(bus.delivery_stats(feeds(spark, folder).bus_table))


def site_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Site-hours whose message count is at least 4 deviations above the site's hourly mean."""
    return reports.volume_anomalies(feeds(spark, folder).messages_with(("SiteTag",)))


def redact_pii_in_text(spark: SparkSession, folder: str) -> DataFrame:
    """Bus text cells holding e-mail addresses, phone numbers or IPv4 addresses, redacted."""
    cols = [c for c in RAW_COLUMNS if c not in ("LastUpdatedTime", "Impressions", "Revenue", "Clicks")]
    return reports.redacted_cells(feeds(spark, folder).messages, "msg_id", cols)


# --- REST --------------------------------------------------------------------------


def explode_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One typed raw row per accepted element of each REST response array."""
    return feeds(spark, folder).rest_rows


def quarantine_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected REST bodies and elements with reasons."""
    return feeds(spark, folder).quarantine_pages().select("page_id", "pos", "reason")


# --- landed CSV files -------------------------------------------------------------------


def quarantine_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """CSV records that cannot be ingested, by file, record number and reason."""
    return feeds(spark, folder).quarantine_csv()


def csv_cells_to_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid CSV records as typed raw rows (before de-identification)."""
    return feeds(spark, folder).csv_rows.select("file_path", "record_no", *RAW_COLUMNS)


def tokenize_csv_people(spark: SparkSession, folder: str) -> DataFrame:
    """CSV raw rows with Salesperson and SalespersonId replaced by keyed tokens."""
    rows = feeds(spark, folder).csv_rows.select("file_path", "record_no", *RAW_COLUMNS)
    return files_policy().apply(rows, FEED_FILES)


def deidentify_in_batches(spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The tokenized CSV rows, produced through per-partition batched service calls."""
    rows = feeds(spark, folder).csv_rows.select("file_path", "record_no", *RAW_COLUMNS)
    key = token_key()
    return batching.map_batches(rows, lambda: batching.TokenClient(key, PEOPLE_COLUMNS), batch_size)


# --- partner database --------------------------------------------------------------


def read_partner_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every partner row mapped to a raw row."""
    return feeds(spark, folder).database_rows


def pull_partner_changes(
    spark: SparkSession, folder: str, since=DEFAULT_SINCE, until=DEFAULT_UNTIL
) -> DataFrame:
    """Partner rows changed in (since, until]."""
    from adfeeds.sources.partner import pull_changes

    return pull_changes(feeds(spark, folder).partner_table, since, until, DEFAULT_NOW)


# --- all feeds -------------------------------------------------------------------------


def ingest_all_feeds_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The raw-table rows of a batch backfill: all four feeds, CSV people columns tokenized."""
    return feeds(spark, folder).accepted(files_policy()).select(*RAW_COLUMNS)


def deidentify_every_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill rows with people columns tokenized on every feed."""
    return feeds(spark, folder).accepted(every_feed_policy()).select(*RAW_COLUMNS)


def ingest_with_pii_detectors(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill rows with people columns tokenized and personal data in all other text replaced by its type."""
    policy = Policy.every_feed(token_key(), DEFAULT_BATCH_SIZE, pii.INFO_TYPES)
    return feeds(spark, folder).accepted(policy).select(*RAW_COLUMNS)


def union_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each feed contributes to the bag union."""
    return feeds(spark, folder).accepted(columns=()).groupBy("feed").agg(F.count(F.lit(1)).alias("rows"))


def recover_unknown_field_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that were rejected only for unknown fields, as accepted without these."""
    return recovery.recovered_records(feeds(spark, folder)).drop("window_time")


def tag_feed_and_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Per SourceSystem label: the run stamp and the number of rows."""
    return reports.tag_feed_and_stamp(feeds(spark, folder).accepted(columns=("SourceSystem", "LastUpdatedTime")))


def ingest_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per SiteTag per 30-second window across the four feeds."""
    return window_counts(feeds(spark, folder).accepted(columns=("SiteTag",)), "SiteTag", "window_time")


def format_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts shaped as count-table rows with the emit stamp."""
    return format_counts(ingest_window_counts(spark, folder), DEFAULT_NOW)


def count_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records per non-null SiteTag across all feeds."""
    return reports.count_by_site(feeds(spark, folder).accepted(columns=("SiteTag",)))


def site_daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and UTC day of the window time: records, impressions, clicks and exact revenue."""
    return reports.site_daily_performance(
        feeds(spark, folder).accepted(columns=("SiteTag", "Impressions", "Clicks", "Revenue"))
    )


def click_through_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: summed impressions and clicks of records carrying both, and clicks / impressions."""
    return reports.click_through_by_site(feeds(spark, folder).accepted(columns=("SiteTag", "Impressions", "Clicks")))


def revenue_by_salesperson_token(spark: SparkSession, folder: str) -> DataFrame:
    """Records and exact revenue per salesperson id token, every feed tokenized; null ids form one group."""
    return reports.revenue_by(
        feeds(spark, folder).accepted(every_feed_policy(), columns=("SalespersonId", "Revenue")), "SalespersonId"
    )


def salesperson_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Records and exact revenue per salesperson id token and UTC day, every feed tokenized."""
    accepted = feeds(spark, folder).accepted(every_feed_policy(), columns=("SalespersonId", "Revenue"))
    return reports.daily_revenue(accepted, "SalespersonId")


def revenue_by_ad_type(spark: SparkSession, folder: str) -> DataFrame:
    """Records, impressions and exact revenue per ad Type exactly as delivered (null is a group)."""
    return reports.revenue_by(
        feeds(spark, folder).accepted(columns=("Type", "Impressions", "Revenue")), "Type", with_impressions=True
    )


def product_mix_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per product code in the |-separated Products field: records listing it and all its mentions."""
    return reports.product_mix_counts(feeds(spark, folder).accepted(columns=("Products",)))


def hot_site_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sites holding at least 1% of all keyed records, with their share (to plan for skew)."""
    return reports.hot_sites(reports.count_by_site(feeds(spark, folder).accepted(columns=("SiteTag",))))


def approx_heavy_hitter_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Sites at about 1% or more of keyed records, estimated in one bounded-memory pass."""
    return reports.heavy_hitters(feeds(spark, folder).accepted(columns=("SiteTag",)))


def duplicate_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of two or more ingested records equal on the nine data columns, with the group size."""
    return reports.duplicate_records(feeds(spark, folder).accepted(files_policy()))


def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: how many records carry each shape of the free-text Date field."""
    return reports.date_shapes(feeds(spark, folder).accepted(columns=("Date",)))


def approx_distinct_sites_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct sites per UTC hour of the window time, across feeds."""
    return reports.approx_distinct_sites_per_hour(feeds(spark, folder).accepted(columns=("SiteTag",)))


def approx_revenue_quantiles_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: exact count and approximate median, 90th and 99th percentile of Revenue."""
    return reports.approx_revenue_quantiles(feeds(spark, folder).accepted(columns=("SiteTag", "Revenue")))


def _rejected(f: Feeds) -> DataFrame:
    """All quarantine rows with feed, reason and window_time."""
    msgs = f.quarantine_messages().select(
        F.lit(FEED_MESSAGES).alias("feed"), "reason", F.col("publish_time").alias("window_time")
    )
    pages = f.quarantine_pages().select(F.lit(FEED_REST).alias("feed"), "reason", F.col("fetched_at").alias("window_time"))
    csv = f.csv_records.filter(F.col("_error").isNotNull()).select(
        F.lit(FEED_FILES).alias("feed"), F.col("_error").alias("reason"), F.col("first_modified").alias("window_time")
    )
    return msgs.unionByName(pages).unionByName(csv)


def feed_volume_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected records per feed and UTC hour of the feed's window time."""
    f = feeds(spark, folder)
    return reports.feed_volume_by_hour(f.accepted(columns=()), _rejected(f))


def reject_reasons_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows per feed and reason."""
    return reports.reject_reasons(_rejected(feeds(spark, folder)))


def quarantine_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows per feed, reason and age in days, with what remains if older ones are deleted."""
    return reports.quarantine_ages(_rejected(feeds(spark, folder)))


def feed_silence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of UTC hours in which a feed delivered neither accepted nor rejected records."""
    return reports.silent_hours(feed_volume_by_hour(spark, folder), [FEED_MESSAGES, FEED_REST, FEED_FILES, FEED_DATABASE])


def api_urls_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """REST URLs that never gave a usable response, with the last reason, so they can be fetched again."""
    return reports.urls_without_success(rest.response_outcomes(feeds(spark, folder).api_table))


def site_tag_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Sites whose records are split over several spellings of one SiteTag."""
    return reports.tag_variants(count_by_site(spark, folder))


def late_rows_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per publish hour: messages that counting without allowed lateness can lose, and how late they were."""
    return reports.late_by_hour(bus.first_keyed_deliveries(feeds(spark, folder).bus_table))


def inspect_pii_findings(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail, phone and IPv4 findings per feed and text column, counted without the values."""
    cols = [c for c in RAW_COLUMNS if c in ("SiteTag", "Type", "Products", "Salesperson", "SalespersonId", "Date")]
    return reports.pii_findings(feeds(spark, folder).accepted(columns=cols), cols)


# --- JSON profiling ---------------------------------------------------------------------


def _json_objects(f: Feeds, include_relay: bool) -> DataFrame:
    # Deliveries of one message share its payload, so a buffer-free distinct keeps one per msg_id.
    msgs = bus.read_bus(f.spark, f.paths.bus).select(
        "msg_id", json_records.utf8_text(F.col("payload")).alias("_text")
    ).distinct()
    out = reports.json_objects(msgs, FEED_MESSAGES, "_text", None)
    elems = rest.element_objects(f.api_table)
    parsed_elems = reports.json_objects(elems.filter(F.col("_t").isNull()), FEED_REST, None, "_p")
    text_elems = reports.json_objects(elems.filter(F.col("_t").isNotNull()).drop("_p"), FEED_REST, "_t", None)
    out = out.unionByName(parsed_elems).unionByName(text_elems)
    if include_relay:
        lines = relay.relay_messages(relay.read_relay(f.spark, f.paths.relay))
        out = out.unionByName(reports.json_objects(lines, FEED_RELAY, "value", None))
    return out


def schema_drift_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level JSON keys outside the raw columns, per feed."""
    return reports.drift_fields(_json_objects(feeds(spark, folder), include_relay=True))


def field_coercion_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the JSON feeds encode SiteTag, Impressions, Clicks and Revenue."""
    objs = _json_objects(feeds(spark, folder), include_relay=False).filter(~F.col("_dup") & F.col("_p").isNotNull())
    return reports.coercion_profile(objs)


# --- relay -----------------------------------------------------------------------------


def relay_ndjson_to_bus(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the relay job publishes: one per non-blank line."""
    return relay.relay_messages(relay.read_relay(utc(spark), FeedPaths.in_folder(folder).relay))


def relay_publish_batching(spark: SparkSession, folder: str) -> DataFrame:
    """Publish batches of the relayed messages within the bus limits."""
    msgs = relay_ndjson_to_bus(spark, folder).repartition("file_path")
    return batching.publish_batches(msgs, "value", order_by=("file_path", "line_no"))


def _relayed_decoded(spark: SparkSession, folder: str, keep_source_fields: bool) -> DataFrame:
    msgs = relay_ndjson_to_bus(spark, folder)
    return json_records.decode_objects(msgs, "value", keep_source_fields=keep_source_fields)


def relay_and_decode_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Relayed messages decoded as the message feed; accepted rows only."""
    from adfeeds.functions.stamps import clock

    df = _relayed_decoded(spark, folder, keep_source_fields=False).filter(F.col("_error").isNull())
    df = df.withColumn("SourceSystem", F.lit(LABEL_MESSAGES)).withColumn("LastUpdatedTime", clock(DEFAULT_NOW))
    return df.select("file_path", "line_no", *RAW_COLUMNS)


def conform_to_raw_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Relayed records conformed to the eleven raw columns with an error column."""
    df = _relayed_decoded(spark, folder, keep_source_fields=True)
    return df.select("file_path", "line_no", *RAW_COLUMNS, "_error")


# --- count sink --------------------------------------------------------------------------


def token_of(column: str):
    """Token expression for one people column under the run's key (for audits)."""
    return token_column(column, column, token_key())


# --- identities, audit, forecast ----------------------------------------------------------


def link_salesperson_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymous salesperson ids linked through shared name tokens, grouped into identities."""
    from adfeeds.operators.components import link_identities
    from adfeeds.session import checkpoint_root

    checkpoint_root(spark)
    return link_identities(feeds(spark, folder).accepted(every_feed_policy()))


def audit_clear_pii_in_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch ingest with every feed de-identified, then search its stored tables for clear people text."""
    from adfeeds.plans.ingest import BatchSinks, create_sinks, read_sinks, run_batch_ingest
    from adfeeds.session import checkpoint_root

    root = checkpoint_root(spark)
    run = f"{root}/audit-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}"
    sinks = BatchSinks.under(f"{run}/tables")
    create_sinks(spark, sinks)
    paths = FeedPaths.in_folder(folder)
    run_batch_ingest(feeds(spark, folder), sinks, every_feed_policy(), f"{run}/staging")

    f = feeds(spark, folder)
    accepted = f.accepted()
    people = accepted.select(F.col("Salesperson").alias("text")).unionByName(
        accepted.select(F.col("SalespersonId").alias("text")))
    rejected_csv = f.csv_records.filter(F.col("_error").isNotNull())
    people = people.unionByName(rejected_csv.select(F.get(F.col("cells"), 4).alias("text"))).unionByName(
        rejected_csv.select(F.get(F.col("cells"), 5).alias("text")))
    # Rejected JSON records: whatever text their people fields hold.
    msgs = bus.read_bus(spark, paths.bus).select(json_records.utf8_text(F.col("payload")).alias("_t"))
    for name in PEOPLE_COLUMNS:
        parsed = msgs.select(F.try_variant_get(F.try_parse_json("_t"), f"$.{name}", "string").alias("text"))
        people = people.unionByName(parsed)
    elems = rest.element_objects(f.api_table)
    for name in PEOPLE_COLUMNS:
        people = people.unionByName(elems.select(
            F.coalesce(F.try_variant_get("_p", f"$.{name}", "string"),
                       F.try_variant_get(F.try_parse_json("_t"), f"$.{name}", "string")).alias("text")))
    return reports.clear_text_leaks(read_sinks(spark, sinks), people)


def quarantine_relay_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Relayed lines that cannot be decoded as bus messages: file_path, line_no and reason, no content."""
    df = _relayed_decoded(spark, folder, keep_source_fields=False)
    return df.filter(F.col("_error").isNotNull()).select("file_path", "line_no", F.col("_error").alias("reason"))
