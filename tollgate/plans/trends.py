"""Trends over days: lasting shifts of failure rates, and symbol coverage from stored summaries."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions.time import utc_day
from tollgate.plans import quality as Q
from tollgate.plans.reports import count_if, exchange_group, settled, valid_messages

#: What one more run of days must gain to be worth it, in twice the log-likelihood.
SHIFT_PENALTY = 15.0
#: Costs closer than this are equal; sums of logarithms differ by their order.
_EQUAL = 1e-7

#: Buckets of a daily summary, as a power of two: a standard error of 0.8 %.
SUMMARY_BITS = 14


def divide_days(messages: np.ndarray, failures: np.ndarray, penalty: float = SHIFT_PENALTY) -> list[tuple[int, int]]:
    """The cheapest division of days into runs with one failure rate each, as (first, last) places.

    A run costs ``penalty`` less twice its log-likelihood. Of equal costs fewer
    runs win, then the longer first run. The best division of the days from each
    place on is found from the end, so time grows with the square of the days.
    """
    days = len(messages)
    n_before, k_before = np.concatenate([[0], np.cumsum(messages)]), np.concatenate([[0], np.cumsum(failures)])
    best, runs, ends = np.zeros(days + 1), np.zeros(days + 1, dtype=int), np.zeros(days, dtype=int)
    for start in range(days - 1, -1, -1):
        n, k = n_before[start + 1 :] - n_before[start], k_before[start + 1 :] - k_before[start]
        costs = penalty - 2 * (_times_log(k, k / n) + _times_log(n - k, 1 - k / n)) + best[start + 1 :]
        tied = np.flatnonzero(costs <= costs.min() + _EQUAL)
        end = min(tied, key=lambda i: (runs[start + 1 + i], -i))
        best[start], runs[start], ends[start] = costs[end], runs[start + 1 + end] + 1, start + end
    found, start = [], 0
    while start < days:
        found.append((start, int(ends[start])))
        start = int(ends[start]) + 1
    return found


def _times_log(count: np.ndarray, rate: np.ndarray) -> np.ndarray:
    return count * np.log(np.where(count > 0, rate, 1.0))


_SHIFTS = "exchange string, from_day date, to_day date, messages long, failures long, failure_rate double"


def _shifts(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    rows = []
    for first, last in divide_days(days["messages"].to_numpy(), days["failures"].to_numpy()):
        run = days.loc[first:last]
        n, k = int(run["messages"].sum()), int(run["failures"].sum())
        rows.append((days["exchange"][0], run["day"][first], run["day"][last], n, k, k / n))
    return pd.DataFrame(rows, columns=["exchange", "from_day", "to_day", "messages", "failures", "failure_rate"])


def failure_rate_shifts(assessed: DataFrame) -> DataFrame:
    """Runs of days in which an exchange group's failure rate held, one row each;
    every run after an exchange's first is a lasting shift (see ``divide_days``).

    The feed is reduced to one row per exchange and day before an exchange's days
    are looked at together, so a task gets as many rows as there are days.
    """
    kept = settled(assessed, ["exchange", "publish_time", "outcome"])
    daily = kept.groupBy(exchange_group(F.col("exchange")).alias("exchange"), utc_day(F.col("publish_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), count_if(F.col("outcome") != Q.OUTCOME_VALID).alias("failures"))
    return daily.groupBy("exchange").applyInPandas(_shifts, _SHIFTS)


def symbol_summaries(assessed: DataFrame) -> DataFrame:
    """One small summary of the distinct valid symbols per UTC day: ``day`` and ``symbols``, a sketch.

    Store them once a day is over; ``count_symbols`` answers any period from them.
    """
    kept = valid_messages(assessed, ["symbol", "publish_time"])
    return kept.groupBy(utc_day(F.col("publish_time")).alias("day")).agg(
        F.hll_sketch_agg("symbol", F.lit(SUMMARY_BITS)).alias("symbols"))


def count_symbols(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (``from_day``, ``to_day``, both included) with ``symbols``: about
    how many distinct symbols arrived in each, 0 for none.

    Reads the stored summaries alone. The estimate's standard error is 0.8 %.
    """
    days = periods.select("from_day", "to_day").distinct().withColumn(
        "day", F.explode(F.sequence("from_day", "to_day", F.expr("INTERVAL 1 DAY"))))
    merged = days.join(summaries, "day").groupBy("from_day", "to_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("symbols")).cast("double").alias("symbols"))
    return periods.join(merged, ["from_day", "to_day"], "left").fillna(0.0, ["symbols"])


def active_symbols(summaries: DataFrame, lengths: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per day from the first to the last one of ``summaries``, about how many
    distinct symbols arrived in the periods of ``lengths`` days that end with it."""
    span = summaries.agg(F.min("day").alias("_from"), F.max("day").alias("_to")).where("_from IS NOT NULL")
    days = span.select(F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 DAY"))).alias("day"))
    counted = [
        count_symbols(summaries, days.select(F.date_sub("day", n - 1).alias("from_day"), F.col("day").alias("to_day")))
        .select(F.col("to_day").alias("day"), F.col("symbols").alias(f"symbols_{n}d"))
        for n in lengths
    ]
    return reduce(lambda a, b: a.join(b, "day"), counted)
