"""adfeeds: Spark-native ingestion and analytics for ad-impression feeds.

Four feeds (message bus, REST API pages, landed CSV files and a partner
database table) are decoded, validated, de-identified and conformed to one
typed raw table; per-site counts over tumbling windows feed a count table.
Every transform is a ``DataFrame -> DataFrame`` function, so the same code
serves batch backfills and Structured Streaming jobs.
"""

import sys

from pyspark import cloudpickle

from adfeeds.schema import COUNT_COLUMNS, RAW_COLUMNS, RAW_SCHEMA

# Ship this package's functions to Python workers by value, so executors run
# the UDFs and per-partition helpers without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["RAW_COLUMNS", "RAW_SCHEMA", "COUNT_COLUMNS"]
