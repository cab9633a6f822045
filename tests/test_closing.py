"""Windows over several feeds close by the slowest busy feed, against a record-by-record simulation."""

import datetime as dt
import random
from collections import Counter

import pytest

from adfeeds.streaming.closing import START, ClosingCounts, Progress

T0 = dt.datetime(2024, 1, 1)
SECOND, MINUTE, HOUR = 1, 60, 3600


def simulated_closing_times(records, idle):
    """(window end, first arrival time at which it may close) by the rule, one arrival after the other."""
    ends = sorted({(r[2] // 30 + 1) * 30 for r in records})
    state, may = {}, {}
    arrivals = sorted(records, key=lambda r: r[3])
    for feed, _, window_time, arrived in arrivals:
        for after in (False, True):
            if after:
                last, reached = state.get(feed, (0, -1))
                state[feed] = max(last, arrived), max(reached, window_time)
            for end in ends:
                passed = {f for f, (_, r) in state.items() if r >= end}
                busy = {f for f, (a, _) in state.items() if arrived - a <= idle}
                if end not in may and passed and busy <= passed | (passed if len(passed) > 1 else set()):
                    may[end] = arrived
    return may


@pytest.mark.parametrize("seed", range(3))
def test_counts_lie_between_safe_and_all_records(spark, scratch, seed):
    rng = random.Random(seed)
    records = []
    for _ in range(300):  # a fast feed, silent for two hours in the middle
        arrived = rng.choice([rng.randrange(0, 2 * HOUR), rng.randrange(4 * HOUR, 6 * HOUR)])
        records.append(("messages", rng.choice("ab"), max(0, arrived - int(rng.expovariate(1 / 200))), arrived))
    for _ in range(60):  # a slow one that is idle from the fifth hour on
        arrived = rng.randrange(0, 5 * HOUR)
        records.append(("files", rng.choice("ab"), max(0, arrived - rng.randrange(0, 20 * MINUTE)), arrived))
    snapshot = [(rng.choice("abc"), rng.randrange(0, 6 * HOUR)) for _ in range(40)] + [(None, 5)]
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    job = ClosingCounts(spark, f"{scratch}/counts", f"{scratch}/state")
    job.count_first(spark.createDataFrame([(s, at(t)) for s, t in snapshot], "SiteTag STRING, window_time TIMESTAMP"))
    order = sorted(records, key=lambda r: r[3])
    batches = [order[i : i + 60] for i in range(0, len(order), 60)]
    for i, batch in enumerate(batches):
        rows = [(f, s, at(w), at(a)) for f, s, w, a in batch] + [("messages", None, at(batch[0][3]), at(batch[0][3]))]
        table = spark.createDataFrame(rows, "feed STRING, SiteTag STRING, window_time TIMESTAMP, arrived_at TIMESTAMP")
        job.write(table, i)
        if i == 2:  # as after a failure between writing and committing
            ClosingCounts(spark, f"{scratch}/counts", f"{scratch}/state").write(table, i)

    may = simulated_closing_times(records, HOUR)
    key = lambda site, time: (site, time // 30 * 30)
    every = Counter(key(s, w) for _, s, w, _ in records) + Counter(key(s, t) for s, t in snapshot if s)
    safe = Counter(key(s, w) for _, s, w, a in records if a < may.get((w // 30 + 1) * 30, 10**9)) + Counter(key(s, t) for s, t in snapshot if s)
    found = spark.read.parquet(f"{scratch}/counts").collect()
    counts = {(r["SiteTag"], int((r["window_start"] - T0).total_seconds())): r["TagCount"] for r in found}
    assert len(counts) == len(found) > 100
    assert all(max(1, safe[k]) <= n <= every[k] for k, n in counts.items())
    closable = {k for k in safe if k[1] + 30 in may}
    assert closable <= set(counts)
    assert all(k[1] + 30 <= max(may) for k in counts)


def test_a_fast_feed_waits_for_a_slow_one_unless_that_is_idle():
    fast = (0, "messages", 0, 50, 40)
    slow = (0, "files", 10, 10, 5)
    assert Progress().after([fast, slow], idle=100).closed == 5
    assert Progress().after([fast, slow, (1, "messages", 120, 120, 110)], idle=100).closed == 110
    assert Progress().after([fast], idle=100).closed == 40
    assert Progress().after([], idle=100).closed == START
