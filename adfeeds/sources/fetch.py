"""Fetch REST responses on executors: one input partition per URL, each fetched once per read.

A Python data source (``format("adfeeds_rest")``) turns a list of URLs into
one partition each, so many URLs are fetched in parallel across the cluster
instead of on the driver. Every request carries a JSON content type, the
caller's extra headers and the API key header. The key is passed in an
option whose name contains ``secret``, which Spark redacts from plans and
logs; response bodies are never logged.

Result columns: ``api_url, fetched_at, http_status, body, error`` (the same
shape as the stored ``api_pages`` responses, plus an error text for failed
requests).
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FETCH_SCHEMA = "api_url STRING, fetched_at TIMESTAMP, http_status INT, body STRING, error STRING"


class _UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class _RestReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.urls = json.loads(options.get("urls", "[]"))
        self.headers = json.loads(options.get("headers", "{}"))
        self.key_header = options.get("key_header", "x-api-key")
        self.key = options.get("secret_key")
        self.timeout = float(options.get("timeout", "30"))

    def partitions(self):
        return [_UrlPartition(u) for u in self.urls]

    def read(self, partition):
        headers = {"Content-Type": "application/json", **self.headers}
        if self.key:
            headers[self.key_header] = self.key
        request = urllib.request.Request(partition.url, headers=headers)
        fetched = dt.datetime.now(dt.timezone.utc)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                raw = resp.read()
                status = getattr(resp, "status", None) or 200
            charset = "utf-8"
            yield (partition.url, fetched, int(status), raw.decode(charset, errors="replace"), None)
        except urllib.error.HTTPError as e:
            yield (partition.url, fetched, int(e.code), None, f"http {e.code}")
        except (urllib.error.URLError, OSError, ValueError) as e:
            yield (partition.url, fetched, None, None, type(e).__name__)


class RestSource(DataSource):
    """Data source ``adfeeds_rest``: options ``urls`` (JSON list), ``headers`` (JSON object),
    ``key_header``, ``secret_key`` and ``timeout`` (seconds)."""

    @classmethod
    def name(cls) -> str:
        return "adfeeds_rest"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema):
        return _RestReader(self.options)


def fetch_responses(
    spark: SparkSession,
    urls: list[str],
    headers: dict[str, str] | None = None,
    key: str | None = None,
    key_header: str = "x-api-key",
    timeout: float = 30.0,
) -> DataFrame:
    """Fetch each distinct URL once, in parallel on executors."""
    spark.dataSource.register(RestSource)
    distinct = sorted(set(urls))
    reader = (
        spark.read.format(RestSource.name())
        .option("urls", json.dumps(distinct))
        .option("headers", json.dumps(headers or {}))
        .option("key_header", key_header)
        .option("timeout", str(timeout))
    )
    if key:
        reader = reader.option("secret_key", key)
    return reader.load()


def fetch_urls(
    urls: DataFrame,
    url_col: str = "api_url",
    headers: dict[str, str] | None = None,
    key: str | None = None,
    key_header: str = "x-api-key",
    timeout: float = 30.0,
) -> DataFrame:
    """Fetch every distinct URL of a DataFrame column once, spread over the cluster.

    For URL lists that are data rather than configuration: the distinct URLs
    are hash-partitioned and each task fetches its share, so no list passes
    through the driver. Output columns as in :data:`FETCH_SCHEMA`.
    """
    options = {
        "headers": json.dumps(headers or {}),
        "key_header": key_header,
        "timeout": str(timeout),
    }
    secret = key

    def run(batches):
        import pyarrow as pa

        reader = _RestReader({**options, "secret_key": secret} if secret else options)
        for batch in batches:
            rows = [r for u in batch.column(0).to_pylist() for r in reader.read(_UrlPartition(u))]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("api_url", "fetched_at", "http_status", "body", "error"), r)) for r in rows],
                schema=pa.schema([("api_url", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")),
                                  ("http_status", pa.int32()), ("body", pa.string()), ("error", pa.string())]),
            )

    distinct = urls.select(urls[url_col].alias("api_url")).distinct()
    return distinct.mapInArrow(run, FETCH_SCHEMA)
