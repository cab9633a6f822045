"""Table schemas and feed constants of the ingest."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw table: eleven nullable columns, in table order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("SiteTag", T.StringType()),
        T.StructField("Type", T.StringType()),
        T.StructField("Products", T.StringType()),
        T.StructField("LastUpdatedTime", T.TimestampType()),
        T.StructField("SourceSystem", T.StringType()),
        T.StructField("Impressions", T.LongType()),
        T.StructField("Revenue", T.DecimalType(38, 9)),
        T.StructField("Salesperson", T.StringType()),
        T.StructField("SalespersonId", T.StringType()),
        T.StructField("Clicks", T.LongType()),
        T.StructField("Date", T.StringType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

# The nine data columns: the raw columns without the feed label and the stamp.
DATA_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in ("SourceSystem", "LastUpdatedTime"))

# Count table, with the window bounds that make per-window totals recoverable.
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("SiteTag", T.StringType()),
        T.StructField("TagCount", T.LongType()),
        T.StructField("LastUpdatedTimestamp", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
)
COUNT_COLUMNS = tuple(f.name for f in COUNT_SCHEMA.fields)

# Feed labels written to SourceSystem. The CSV feed keeps its first cell instead.
LABEL_MESSAGES = "ADAX_EVENTS"
LABEL_REST = "CPAX_API"
LABEL_DATABASE = "CloudSQL-DistrictM"

# Short feed names used by reports.
FEED_MESSAGES = "messages"
FEED_REST = "rest"
FEED_FILES = "files"
FEED_DATABASE = "database"
FEED_RELAY = "relay"

# CSV layout: ten cells bound by position after one ignored header line.
CSV_CELLS = (
    "SourceSystem",
    "LastUpdatedTime",
    "Date",
    "SiteTag",
    "Salesperson",
    "SalespersonId",
    "Impressions",
    "Clicks",
    "Revenue",
    "Type",
)

TEXT_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, T.StringType))

# Columns that carry personal data and are tokenized under a policy.
PEOPLE_COLUMNS = ("Salesperson", "SalespersonId")

WINDOW_SIZE = "30 seconds"
