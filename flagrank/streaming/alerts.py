"""Alerts while requests stream in: clinics that suddenly send far more than usual.

Every clinic has its own state: how many requests it sent on each of the last
days, and the ids of the last minutes, which may be retransmitted. An alert is
written with the batch that holds the request that raised it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flagrank.streaming.requests import StreamPaths, run_stream

DAY = 86_400_000_000
ALERTS = "clinic_code string, day date, alerted_at timestamp, daily_average double"


@dataclass(frozen=True)
class BurstRule:
    """A burst is at least ``least`` requests a day and ``times`` the average of the
    ``days`` before. Copies of a request follow within ``copies`` microseconds."""

    days: int = 28
    least: int = 5
    times: float = 2.0
    copies: int = 120_000_000


def bursts(
    arrivals: np.ndarray, days: dict[int, int], first_day: int, rule: BurstRule
) -> Iterator[tuple[int, int, float]]:
    """``(day, arrival, daily average)`` of every burst that new ``arrivals`` start.

    ``arrivals`` are ascending microseconds; ``days`` has the requests of each day
    so far and is brought up to date."""
    for day, new in zip(*np.unique(arrivals // DAY, return_counts=True)):
        day, new, before = int(day), int(new), days.get(int(day), 0)
        average = sum(n for d, n in days.items() if day - rule.days <= d < day) / rule.days
        needed = max(rule.least, ceil(rule.times * average))
        if day - first_day >= rule.days and before < needed <= before + new:
            yield day, int(arrivals[np.searchsorted(arrivals, day * DAY) + needed - before - 1]), average
        days[day] = before + new


def start_burst_alerts(
    stream: DataFrame, paths: StreamPaths, rule: BurstRule = BurstRule(), available_now: bool = True
):
    """Start writing one row per clinic and UTC day with a burst, as soon as it
    begins. Requests must arrive in the order of ``received_at``; a clinic's first
    days raise no alerts."""

    def watch(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first_day, days, counts, ids, times = state.get if state.exists else (None, [], [], [], [])
        seen, days = dict(zip(ids, times)), dict(zip(days, counts))
        rows = pd.concat(list(parts)).sort_values(["at", "request_id"], kind="stable")
        rows = rows.drop_duplicates("request_id")
        rows = rows[~rows["request_id"].isin(seen)]
        if len(rows):
            arrivals = rows["at"].to_numpy()
            first_day = int(arrivals[0] // DAY) if first_day is None else first_day
            found = [(key[0], *burst) for burst in bursts(arrivals, days, first_day, rule)]
            last = int(arrivals[-1])
            seen |= dict(zip(rows["request_id"].tolist(), arrivals.tolist()))
            recent = {i: at for i, at in seen.items() if at >= last - rule.copies}
            days = {d: n for d, n in days.items() if d >= last // DAY - rule.days}
            state.update((first_day, list(days), list(days.values()), list(recent), list(recent.values())))
            if found:
                yield pd.DataFrame(found, columns=["clinic_code", "day", "at", "daily_average"])

    kept = "first_day long, days array<long>, counts array<long>, ids array<long>, times array<long>"
    found = (
        stream.select("clinic_code", "request_id", F.unix_micros("received_at").alias("at"))
        .groupBy("clinic_code")
        .applyInPandasWithState(
            watch, "clinic_code string, day long, at long, daily_average double", kept, "append", GroupStateTimeout.NoTimeout
        )
    )
    alerts = found.select(
        "clinic_code",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.timestamp_micros("at").alias("alerted_at"),
        "daily_average",
    )
    return run_stream(alerts.writeStream.format("parquet").outputMode("append"), paths, available_now)
