"""The REST feed: each fetched response body is one JSON array of ad records.

Bodies are checked whole (status, emptiness, syntax, array shape), then
exploded into one row per element, and each element goes through the same
record rules as a bus message. Bodies that Spark's variant parser accepts are
exploded entirely in the JVM. A body it refuses although it is one valid JSON
array (an element repeats a key, which the variant parser rejects for the
whole document), or whose numbers it would round, is split into element texts by a small Arrow-batched helper,
so one bad element never hides its neighbours.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfeeds.functions.json_records import INEXACT_NUMBER, NOT_OBJECT, SYNTAX, decode_objects, one_value
from adfeeds.functions.stamps import clock
from adfeeds.schema import LABEL_REST, RAW_COLUMNS, RAW_SCHEMA

API_SCHEMA = "page_id BIGINT, api_url STRING, fetched_at TIMESTAMP, http_status INT, body STRING"

HTTP_STATUS = "http_status"
EMPTY = "empty"
NOT_ARRAY = "not_array"

BODIES_AT_ONCE = 32


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read fetched REST responses with their declared schema."""
    return spark.read.schema(API_SCHEMA).parquet(path)


def check_bodies(pages: DataFrame) -> DataFrame:
    """Add ``_body_error`` (first failing body rule, or null) and ``_v`` (the parsed body)."""
    body = F.col("body")
    first = F.regexp_extract(body, r"(?s)^[ \t\r\n]*(.)", 1)
    reason = (
        F.when(F.col("http_status") != 200, F.lit(HTTP_STATUS))
        .when(body.isNull() | body.rlike(r"^\s*\z"), F.lit(EMPTY))
        .when(~F.expr(one_value("body")), F.lit(SYNTAX))
        .when(first != F.lit("["), F.lit(NOT_ARRAY))
    )
    return pages.withColumn("_body_error", reason).withColumn(
        "_v", F.when(F.col("_body_error").isNull() & ~body.rlike(INEXACT_NUMBER), F.try_parse_json(body))
    )


_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*"'
_TOKENS = re.compile(_STRING + r"|[\[\]{},]", re.DOTALL)


def split_json(text: str) -> list[str]:
    """Texts of the elements of one valid JSON array, or of the members of an object, each exactly as written."""
    out: list[str] = []
    depth, start = 0, None
    for m in _TOKENS.finditer(text):
        tok = m.group()
        if tok[0] == '"':
            continue
        if tok in "[{":
            depth += 1
            if depth == 1:
                start = m.end()
        elif tok in "]}":
            depth -= 1
            if depth == 0:
                last = text[start : m.start()]
                if out or last.strip(" \t\r\n"):
                    out.append(last)
                break
        elif depth == 1:
            out.append(text[start : m.start()])
            start = m.end()
    return out


def _reject_constant(_name):
    raise ValueError("not JSON")


def _valid_ignoring_duplicates(text: str) -> bool:
    """Whether ``text`` is strict JSON, repeated keys allowed (those are judged per element)."""
    try:
        json.loads(text, object_pairs_hook=lambda pairs: None, parse_constant=_reject_constant)
    except ValueError:
        return False
    return True


@F.arrow_udf(T.ArrayType(T.StringType()))
def split_bodies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Element texts of bodies the variant parser refused; null for a body that is not strict JSON."""
    for bodies in batches:
        # Few bodies at a time, so that a task never holds the parts of a whole batch as Python objects.
        for start in range(0, len(bodies), BODIES_AT_ONCE):
            texts = bodies.slice(start, BODIES_AT_ONCE).to_pylist()
            parts = [split_json(b) if b is not None and _valid_ignoring_duplicates(b) else None for b in texts]
            yield pa.array(parts, pa.list_(pa.string()))


def _elements(checked: DataFrame) -> DataFrame:
    """page_id, pos, fetched_at, _error and raw columns for every element of an accepted array."""
    ok = checked.filter(F.col("_body_error").isNull())
    parsed = ok.filter(F.col("_v").isNotNull()).select(
        "page_id", "fetched_at", F.posexplode(F.variant_get("_v", "$", "array<variant>")).alias("pos", "_e")
    )
    parsed = decode_objects(parsed, None, parsed="_e").withColumn(
        "_error", F.when(F.is_variant_null("_e"), F.lit(NOT_OBJECT)).otherwise(F.col("_error"))
    ).drop("_e")
    split = ok.filter(F.col("_v").isNull()).select("page_id", "fetched_at", split_bodies("body").alias("_parts"))
    refused = split.select("page_id", "fetched_at", F.posexplode("_parts").alias("pos", "_t"))
    refused = decode_objects(refused, "_t").drop("_t")
    not_json = split.filter(F.col("_parts").isNull()).select(
        "page_id", F.lit(None).cast("bigint").alias("pos"), "fetched_at", F.lit(SYNTAX).alias("_error"),
        *[F.lit(None).cast(RAW_SCHEMA[c].dataType).alias(c) for c in RAW_COLUMNS],
    )
    cols = ["page_id", F.col("pos").cast("bigint").alias("pos"), "fetched_at", "_error", *RAW_COLUMNS]
    return parsed.select(*cols).unionByName(refused.select(*cols)).unionByName(not_json.select(*cols))


def judged_elements(pages: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Every element and every rejected body (pos null) of ``pages``, read once.

    Columns: page_id, pos, fetched_at, _error and the raw columns, which are null if _error is not.
    """
    checked = check_bodies(pages)
    bodies = checked.filter(F.col("_body_error").isNotNull()).select(
        "page_id", F.lit(None).cast("bigint").alias("pos"), "fetched_at", F.col("_body_error").alias("_error"),
        *[F.lit(None).cast(RAW_SCHEMA[c].dataType).alias(c) for c in RAW_COLUMNS],
    )
    accepted = F.col("_error").isNull()
    return _elements(checked).unionByName(bodies).withColumns({
        "SourceSystem": F.when(accepted, F.lit(LABEL_REST)), "LastUpdatedTime": F.when(accepted, clock(now)),
    })


def explode_pages(pages: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """One typed raw row per accepted element: page_id, pos, fetched_at and the raw columns."""
    return (
        _elements(check_bodies(pages))
        .filter(F.col("_error").isNull())
        .withColumn("SourceSystem", F.lit(LABEL_REST))
        .withColumn("LastUpdatedTime", clock(now))
        .select("page_id", "pos", "fetched_at", *RAW_COLUMNS)
    )


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Rejected bodies (pos null) and elements, with reasons; no body text or values."""
    checked = check_bodies(pages)
    bodies = checked.filter(F.col("_body_error").isNotNull()).select(
        "page_id", F.lit(None).cast("bigint").alias("pos"), F.col("_body_error").alias("reason"), "fetched_at"
    )
    elements = (
        _elements(checked)
        .filter(F.col("_error").isNotNull())
        .select("page_id", "pos", F.col("_error").alias("reason"), "fetched_at")
    )
    return bodies.unionByName(elements)


def response_outcomes(pages: DataFrame) -> DataFrame:
    """page_id, api_url and fetched_at of every response, with the reason its whole body is rejected for, or null."""
    checked = check_bodies(pages)
    unsure = F.col("_body_error").isNull() & F.col("_v").isNull()
    parts = split_bodies(F.when(unsure, F.col("body")).otherwise("[]"))
    reason = F.coalesce("_body_error", F.when(parts.isNull(), F.lit(SYNTAX)))
    return checked.select("page_id", "api_url", "fetched_at", reason.alias("reason"))


def element_objects(pages: DataFrame) -> DataFrame:
    """Every element of an accepted array as text-free parse results.

    Columns: page_id, pos, ``_p`` (the element as a variant, null where the
    variant parser refuses it) and ``_t`` (its text, only for elements of
    refused bodies). Used by profiling reports.
    """
    checked = check_bodies(pages)
    ok = checked.filter(F.col("_body_error").isNull())
    parsed = ok.filter(F.col("_v").isNotNull()).select(
        "page_id", F.posexplode(F.variant_get("_v", "$", "array<variant>")).alias("pos", "_p")
    ).withColumn("_t", F.lit(None).cast("string"))
    refused = ok.filter(F.col("_v").isNull()).select(
        "page_id", F.posexplode(split_bodies("body")).alias("pos", "_t")
    ).withColumn("_p", F.try_parse_json("_t"))
    # Bodies that are not strict JSON explode to nothing here; they are rejected whole.
    return parsed.unionByName(refused)
