"""Whitening of embeddings: decorrelated components of unit variance.

Vectors are first rounded to a grid of whole numbers, so equal ones can be found. Each
distinct vector is then fitted and transformed once, with a weight of one or of its number
of rows, and the result is joined back to the rows. Sums over a grid are exact; covariances
are taken after centring. Only sums of the size of a covariance matrix reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMIT = 1 << 40  # greatest distance of a grid value from the grid's origin
COMMON = 1000  # a vector with more than this fraction of all rows is joined by broadcast


def grid_vector(embedding: Column, steps: int = 64, origin: int = 1_000_000) -> Column:
    """``floor(steps * entry) + origin`` per entry, or null if an entry is null or not finite.

    Entries further than 2**40 steps from zero count as that far.
    """
    entry = lambda c: F.floor(F.greatest(F.least(c.cast("double") * steps, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))) + origin
    usable = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    return F.when(usable, F.transform(embedding, entry))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _total(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure(vectors, weights)`` over all batches of ``rows`` (vector, weight)."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(_matrix(batch["vector"]), batch["weight"].to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"kind": [total.dtype.str], "part": [total.tobytes()]})

    parts = rows.select("vector", "weight").mapInArrow(partial, "kind string, part binary").rdd
    return parts.map(lambda part: np.frombuffer(part["part"], part["kind"])).treeReduce(np.add, depth=3)


@dataclass(frozen=True)
class Moments:
    """Weight, sums and covariance (divided by the weight) of a set of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` minus their mean, without rounding the mean of large whole numbers first."""
        base = self.sums // self.n
        return (vectors - base) - (self.sums - self.n * base) / self.n

    @classmethod
    def of(cls, rows: DataFrame) -> Moments:
        first = _total(rows, lambda x, w: np.concatenate([[w.sum()], w @ x]))
        found = cls(int(first[0]), first[1:], np.empty(0))

        def products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
            x = found.centre(x)
            return (x.T @ (x * w[:, None])).ravel()

        return cls(found.n, found.sums, _total(rows, products).reshape(len(found.sums), -1) / found.n)


def spread(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Exact ``sum((n * x - sums)**2)`` of each vector x of whole numbers."""
    base = sums // n
    near, rest = vectors - base, sums - n * base
    small = (n * (float(np.abs(near).max(initial=0)) + 1)) ** 2 * vectors.shape[1] < 2**62
    off = n * near.astype(np.int64 if small else object) - rest
    return (off * off).sum(axis=1).tolist()


def whiten(vectors: DataFrame, staging: str, components: int = 16, by_rows: bool = False) -> DataFrame:
    """Whitened components of ``vectors`` (vec_id, vector), one row per vector and component.

    ``vector`` holds whole numbers, as ``grid_vector`` makes them. Each distinct vector is
    fitted with weight one, or with its number of rows if ``by_rows``. Returns ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (the weight of all fitted vectors),
    ``deviation`` (decimal: squared distance from the mean, times n squared), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far
    the covariance of all whitened vectors is from the identity, in its worst entry).

    Null vectors, and vectors of another length than most, are dropped. Repeated rows and
    null ids stay. A direction without variance has null in ``whitened``. An empty table
    gives an empty result; other columns are ignored. ``staging`` is a new folder on shared
    storage.
    """
    spark = vectors.sparkSession
    key = [F.xxhash64("vector").alias("high"), F.xxhash64(F.lit(1), "vector").alias("low")]  # 128 bits name a vector
    rows = vectors.filter(F.size("vector") > 0).select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    weight = F.col("rows") if by_rows else F.lit(1).cast("long")
    rows.groupBy("vector").agg(F.count(F.lit(1)).alias("rows")).withColumn("weight", weight).write.parquet(f"{staging}/distinct")
    distinct = spark.read.parquet(f"{staging}/distinct")
    sizes = distinct.groupBy(F.size("vector").alias("size")).agg(F.sum("rows").alias("rows"))
    most = sizes.orderBy(F.desc("rows"), "size").first()
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if most is None:
        return spark.createDataFrame([], schema)
    distinct = distinct.filter(F.size("vector") == most["size"])
    fit = Moments.of(distinct)
    variance, axes = np.linalg.eigh(fit.covariance)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    real = variance > max(variance[0], 0) * 1e-12
    scaled = axes[:, real] / np.sqrt(variance[real])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["vector"])
                values = pa.array(list(fit.centre(x) @ scaled), pa.list_(pa.float64()))
                away = pa.array([str(v) for v in spread(x, fit.n, fit.sums)])
                columns = [batch[c] for c in ("high", "low", "rows", "weight")]
                yield pa.RecordBatch.from_arrays([*columns, away, values], names=["high", "low", "rows", "weight", "deviation", "vector"])

    keyed = distinct.select(*key, "rows", "weight", "vector")
    keyed.mapInArrow(transform, "high long, low long, rows long, weight long, deviation string, vector array<double>").write.parquet(f"{staging}/whitened")
    white = spark.read.parquet(f"{staging}/whitened")
    error = float(np.abs(Moments.of(white).covariance - np.eye(int(real.sum()))).max()) if real.any() else 0.0

    share = variance / np.trace(fit.covariance) if real.any() else np.zeros(len(variance))
    common = F.col("rows") * COMMON > most["rows"]  # at most COMMON vectors
    named = rows.select("vec_id", *key)
    often = F.broadcast(white.filter(common))
    found = named.join(often, ["high", "low"]).unionByName(
        named.join(often.select("high", "low"), ["high", "low"], "left_anti").join(white.filter(~common), ["high", "low"])
    )
    each = found.select("vec_id", "deviation", "vector", F.posexplode(F.array(*map(F.lit, share.tolist()))).alias("at", "explained"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        F.get("vector", F.col("at")).alias("whitened"), "explained", F.lit(error).alias("identity_error"),
    )
