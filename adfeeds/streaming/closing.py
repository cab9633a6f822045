"""Window counts over several feeds, each closed once every feed that is not idle has passed it.

One watermark over a union follows the fastest feed, or stops with the slowest. Here each
feed has its own progress: its last arrival and the greatest window time it has brought. A
window closes when one feed has passed it and all others have passed it too or are idle.

All state is in small tables, one version per micro-batch: the counts of windows still open,
and the progress. A replayed micro-batch starts from the version before it and overwrites
its own, so each closed window is written once. Feeds that are read whole before the stream
starts are counted first, and join their windows as these close.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfeeds.operators.windows import format_counts, window_counts
from adfeeds.schema import WINDOW_SIZE
from adfeeds.session import delete_folder, path_exists

START = -(1 << 62)  # before all times, which are in microseconds since the epoch
IDLE = 3600 * 1_000_000
COUNTS = "SiteTag STRING, window_start TIMESTAMP, window_end TIMESTAMP, TagCount BIGINT"


@dataclass(frozen=True)
class Progress:
    """Per feed its last arrival and greatest window time, and the end of the last closed windows."""

    feeds: dict[str, tuple[int, int]] = field(default_factory=dict)
    closed: int = START

    def passed(self, clock: int, idle: int) -> int:
        """Windows that end by this time may close at ``clock``. A feed without any arrival is idle."""
        busy = {feed: reached for feed, (arrived, reached) in self.feeds.items() if clock - arrived <= idle}
        return max(
            (min([reached, *(r for other, r in busy.items() if other != feed)]) for feed, (_, reached) in self.feeds.items()),
            default=START,
        )

    def after(self, arrivals: Iterable[tuple[int, str, int, int, int]], idle: int = IDLE) -> Progress:
        """Progress after ``arrivals``: (minute, feed, first arrival, last arrival, greatest window time).

        A feed can be idle for a while between two arrivals of one micro-batch, so closing is
        judged before and after every minute in which something arrived.
        """
        feeds, closed = dict(self.feeds), self.closed
        minutes: dict[int, list[tuple]] = {}
        for minute, *arrival in arrivals:
            minutes.setdefault(minute, []).append(arrival)
        for _, together in sorted(minutes.items()):
            closed = max(closed, Progress(feeds).passed(min(first for _, first, _, _ in together), idle))
            for feed, _, last, reached in together:
                arrived, before = feeds.get(feed, (START, START))
                feeds[feed] = max(arrived, last), max(before, reached)
            closed = max(closed, Progress(feeds).passed(max(last for _, _, last, _ in together), idle))
        return Progress(feeds, closed)


class ClosingCounts:
    """Writes the counts of closed windows to ``counts``; use ``write`` in ``foreachBatch``.

    Batches hold ``feed``, ``SiteTag``, ``window_time`` and ``arrived_at`` of accepted
    records. Records of windows that are closed already are left out. ``state`` is a folder
    of this job alone, to be kept with the checkpoint of its stream.
    """

    def __init__(self, spark: SparkSession, counts: str, state: str, size: str = WINDOW_SIZE, idle: int = IDLE):
        self.spark, self.counts, self.state, self.size, self.idle = spark, counts, state, size, idle
        self._written: list[str] = []

    def count_first(self, records: DataFrame) -> None:
        """Count feeds that are read whole (SiteTag, window_time) before the stream starts.

        Needed once, also if there are no such records; a restart keeps what was counted.
        """
        if path_exists(self.spark, f"{self.state}/first/_SUCCESS"):
            return
        counted = window_counts(records, "SiteTag", "window_time", self.size)
        ordered = counted.repartitionByRange("window_end").sortWithinPartitions("window_end")
        ordered.write.mode("overwrite").parquet(f"{self.state}/first")

    def _progress(self, batch_id: int) -> Progress:
        if batch_id < 0:
            return Progress()
        rows = self.spark.read.parquet(f"{self.state}/progress/batch_id={batch_id}").collect()
        return Progress({r["feed"]: (r["arrived"], r["reached"]) for r in rows if r["feed"]}, max(r["closed"] for r in rows))

    def _open(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return self.spark.createDataFrame([], COUNTS)
        return self.spark.read.schema(COUNTS).parquet(f"{self.state}/open/batch_id={batch_id}")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        before = self._progress(batch_id - 1)
        batch = batch.filter(F.col("SiteTag").isNotNull()).persist()
        arrived = F.unix_micros("arrived_at")
        arrivals = batch.groupBy(F.floor(arrived / 60_000_000).alias("minute"), "feed").agg(
            F.min(arrived), F.max(arrived), F.max(F.unix_micros("window_time"))
        )
        now = before.after(map(tuple, arrivals.collect()), self.idle)

        ended_by = lambda time: F.col("window_end") <= F.timestamp_micros(F.lit(max(time, -(1 << 55))))
        fresh = window_counts(batch, "SiteTag", "window_time", self.size).filter(~ended_by(before.closed))
        waiting = _added(self._open(batch_id - 1).unionByName(fresh)).persist()
        first = self.spark.read.schema(COUNTS).parquet(f"{self.state}/first").filter(~ended_by(before.closed))
        done = _added(waiting.unionByName(first).filter(ended_by(now.closed)))
        format_counts(done).write.mode("overwrite").parquet(f"{self.counts}/batch_id={batch_id}")
        self._keep(waiting.filter(~ended_by(now.closed)), "open", batch_id)
        rows = [(feed, *times, now.closed) for feed, times in now.feeds.items()] or [(None, None, None, now.closed)]
        self._keep(self.spark.createDataFrame(rows, "feed STRING, arrived BIGINT, reached BIGINT, closed BIGINT"), "progress", batch_id)
        waiting.unpersist()
        batch.unpersist()

    def _keep(self, table: DataFrame, name: str, batch_id: int) -> None:
        """Write a version of the state and delete the one before the last, if this object wrote it."""
        path = f"{self.state}/{name}/batch_id={batch_id}"
        table.write.mode("overwrite").parquet(path)
        self._written.append(path)
        old = f"{self.state}/{name}/batch_id={batch_id - 2}"
        if old in self._written:
            self._written.remove(old)
            delete_folder(self.spark, old)


def _added(counts: DataFrame) -> DataFrame:
    return counts.groupBy("SiteTag", "window_start", "window_end").agg(F.sum("TagCount").alias("TagCount"))
