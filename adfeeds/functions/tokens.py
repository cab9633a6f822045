"""Keyed deterministic tokens for personal-data columns.

A token is the lowercase hex HMAC-SHA256, under a secret key, of the UTF-8
bytes of ``<column name>:<cell text>``. Equal text in one column always gives
the same token (in every run, partition and batch), the same text in two
columns gives two tokens, and null stays null.

The key never appears in a query plan or a log: it is captured in the
closure of an Arrow-batched UDF that Spark ships to executors in serialized
form, instead of being a SQL literal. Policies say which columns of which feed
are tokenized; a job refuses to start without one.
"""

from __future__ import annotations

import hashlib
import hmac
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfeeds.functions import pii
from adfeeds.schema import FEED_FILES, PEOPLE_COLUMNS, TEXT_COLUMNS


def token_text(key: bytes, column: str, text: str | None) -> str | None:
    """The token of one cell (plain Python; the Spark path below applies it per batch)."""
    if text is None:
        return None
    return hmac.new(key, f"{column}:{text}".encode("utf-8"), hashlib.sha256).hexdigest()


def token_column(col: str | Column, column_name: str, key: bytes) -> Column:
    """Token of each cell of ``col`` under ``key``, labelled with ``column_name``."""
    if not isinstance(key, (bytes, bytearray)) or not key:
        raise ValueError("a non-empty key (bytes) is required")
    prefix = f"{column_name}:".encode("utf-8")
    secret = bytes(key)

    @F.pandas_udf("string")
    def tokenize(values: pd.Series) -> pd.Series:
        # People columns repeat heavily, so each distinct value of a batch is hashed once.
        base = hmac.new(secret, digestmod=hashlib.sha256)

        def one(text):
            h = base.copy()
            h.update(prefix)
            h.update(text.encode("utf-8", "surrogatepass"))
            return h.hexdigest()

        tokens: dict = {}
        out = []
        for v in values.tolist():
            if v is None or v != v:
                out.append(None)
                continue
            t = tokens.get(v)
            if t is None:
                t = tokens[v] = one(v)
            out.append(t)
        return pd.Series(out, dtype=object)

    return tokenize(col)


def tokenize_columns(df: DataFrame, columns: tuple[str, ...] | list[str], key: bytes) -> DataFrame:
    """Replace each of ``columns`` with its tokens; other columns are unchanged."""
    return df.withColumns({c: token_column(c, c, key) for c in columns})


def _secret(col: Column, key: bytes) -> Column:
    """A 256-bit encryption key beside each cell, supplied at run time so that no plan holds it."""
    secret = hmac.new(bytes(key), b"encryption", hashlib.sha256).digest()

    @F.pandas_udf("binary")
    def supplied(values: pd.Series) -> pd.Series:
        return pd.Series([secret] * len(values), dtype=object)

    return supplied(col)


def encrypted(column: str, key: bytes) -> Column:
    """Cells of ``column`` encrypted and authenticated (AES-GCM), as base64; equal cells differ. Null stays null."""
    cell = F.col(column)
    return F.base64(F.aes_encrypt(cell.cast("binary"), _secret(cell, key), F.lit("GCM"), F.lit("DEFAULT"), F.lit(b""), F.lit(column.encode())))


def restored(column: str, key: bytes) -> Column:
    """The text that ``encrypted`` hid in ``column``.

    The job fails if the key is wrong, or a cell was altered or comes from another column.
    """
    cell = F.col(column)
    # Damaged base64 becomes bytes that no key fits, so it fails like any other altered cell.
    stored = F.when(cell.isNotNull(), F.coalesce(F.try_to_binary(cell, F.lit("base64")), F.lit(bytes(28))))
    return F.aes_decrypt(stored, _secret(cell, key), F.lit("GCM"), F.lit("DEFAULT"), F.lit(column.encode())).cast("string")


METHODS = ("token", "encrypt", "mask", "constant")


@dataclass(frozen=True)
class Policy:
    """Which columns of which feed are protected and how, the key, and what is redacted in other text.

    ``methods`` names the method of a column: ``token`` (where it names none), ``encrypt``,
    which a job with the key can undo, ``mask`` (a star per character) or ``constant``
    (``[hidden]``). Null stays null.

    ``detectors`` names what to replace by its type (see :mod:`adfeeds.functions.pii`) in the
    text columns of all feeds that are not protected. Tokens are made from the text as
    delivered. ``batch_size`` bounds the rows per call when the work goes through a
    per-batch service (:func:`adfeeds.operators.batching.map_batches`).
    """

    key: bytes = field(repr=False)
    batch_size: int
    columns: dict[str, tuple[str, ...]] = field(default_factory=lambda: {FEED_FILES: PEOPLE_COLUMNS})
    detectors: tuple[str, ...] = ()
    methods: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not isinstance(self.key, (bytes, bytearray)) or not self.key:
            raise ValueError("a de-identification policy needs a non-empty key")
        if not isinstance(self.batch_size, int) or self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")
        if unknown := set(self.methods.values()) - set(METHODS):
            raise ValueError(f"unknown methods: {sorted(unknown)}")
        if self.detectors:
            pii.pattern(self.detectors)  # refuses unknown names

    @classmethod
    def every_feed(cls, key: bytes, batch_size: int, detectors: tuple[str, ...] = (), methods: dict[str, str] | None = None) -> "Policy":
        from adfeeds.schema import FEED_DATABASE, FEED_MESSAGES, FEED_REST

        return cls(
            key=key,
            columns={f: PEOPLE_COLUMNS for f in (FEED_MESSAGES, FEED_REST, FEED_FILES, FEED_DATABASE)},
            batch_size=batch_size,
            detectors=detectors,
            methods=methods or {},
        )

    def apply(self, df: DataFrame, feed: str) -> DataFrame:
        cols = [c for c in self.columns.get(feed, ()) if c in df.columns]
        if self.detectors:
            texts = [c for c in TEXT_COLUMNS if c in df.columns and c not in cols]
            found = lambda c: pii.has_match(F.col(c), self.detectors)
            df = df.withColumns({c: F.when(found(c), pii.redact(F.col(c), self.detectors)).otherwise(F.col(c)) for c in texts})
        return df.withColumns({c: self._protected(c) for c in cols}) if cols else df

    def _protected(self, column: str) -> Column:
        method = self.methods.get(column, "token")
        if method == "encrypt":
            return encrypted(column, self.key)
        if method == "mask":
            return F.regexp_replace(column, "(?s).", "*")
        if method == "constant":
            return F.when(F.col(column).isNotNull(), "[hidden]")
        return token_column(column, column, self.key)
