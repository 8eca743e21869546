"""Linked securities, failure-rate shifts and symbol coverage against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from brute_force import is_missing, outcome_row, parse_object
from pyspark.sql import functions as F

from tollgate.operators.links import connected
from tollgate.plans import jobs, trends


def _judged(spark, root):
    return [(r, outcome_row(r["value"])) for r in jobs.messages(spark, root).collect()]


def _groups(pairs):
    """Plain union-find: the least member that each node is linked to."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def test_connected_groups(spark, tmp_path):
    draw = np.random.default_rng(1)
    pairs = [(i, i + 1) for i in range(0, 300)]  # a long chain
    pairs += [(1000, i) for i in range(1001, 1300)]  # a star
    pairs += [(int(a), int(b)) for a, b in draw.integers(2000, 2600, (330, 2))]
    found = connected(spark.createDataFrame(pairs, "a long, b long"), str(tmp_path / "work")).collect()
    assert {r["node"]: r["first"] for r in found} == {x: r for x, r in _groups(pairs).items() if x != r}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_link_securities(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    carriers = defaultdict(set)
    links = []
    for r, row in _judged(spark, root):
        if row["outcome"] == "valid":
            listing = row["symbol"], row["mic"] is not None, row["mic"] or ""
            links.append((listing, listing))
            record = parse_object(r["value"])[0]
            for field in ("figi", "isin", "shareClassFIGI"):
                if not is_missing(record.get(field)):
                    carriers[field, row[field]].add(listing)
    links += [(a, b) for listings in carriers.values() for a, b in zip(sorted(listings), sorted(listings)[1:])]
    groups = _groups(links)
    sizes = Counter(groups.values())
    expected = {(s, m if has else None): (first[0], first[2] if first[1] else None, sizes[first])
                for (s, has, m), first in groups.items()}
    found = jobs.link_securities_job(spark, root).collect()
    assert len(found) == len(expected) and {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected
    assert folder != "odd" or max(sizes.values()) > 1


def _cost(n, k):
    return 15 - 2 * sum(c * math.log(c / n) for c in (k, n - k) if c)


def test_days_are_divided_at_the_least_cost():
    draw = np.random.default_rng(2)
    for case in range(60):
        days = int(draw.integers(1, 9))
        messages = draw.integers(1, 60, days) if case % 3 else np.full(days, 40)
        failures = np.minimum(messages, draw.integers(0, 2, days) * 30 if case % 2 else draw.integers(0, 60, days))
        options = []
        for size in range(days):
            for cuts in combinations(range(1, days), size):
                runs = list(zip([0, *cuts], [*cuts, days]))
                cost = sum(_cost(int(messages[a:b].sum()), int(failures[a:b].sum())) for a, b in runs)
                options.append((round(cost, 6), len(runs), [a - b for a, b in runs], [(a, b - 1) for a, b in runs]))
        assert trends.divide_days(messages, failures) == min(options)[3]
    assert trends.divide_days(np.full(90, 100), np.full(90, 7)) == [(0, 89)]
    assert trends.divide_days(np.full(90, 100), np.array([5] * 40 + [40] * 50)) == [(0, 39), (40, 89)]


def test_failure_rate_shifts_cover_the_feed(spark, odd):
    days = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r, row in _judged(spark, odd):
        entry = days[r["exchange"] and r["exchange"].strip(" ").upper()][r["publish_time"].date()]
        entry[0] += 1
        entry[1] += row["outcome"] != "valid"
    expected = []
    for exchange, counts in days.items():
        order = sorted(counts)
        n, k = np.array([counts[d] for d in order]).T
        expected += [(exchange, order[a], order[b], int(n[a : b + 1].sum()), int(k[a : b + 1].sum()))
                     for a, b in trends.divide_days(n, k)]
    found = jobs.failure_rate_shifts_job(spark, odd).collect()
    assert sorted((tuple(r)[:5] for r in found), key=repr) == sorted(expected, key=repr)
    assert all(r["failure_rate"] == r["failures"] / r["messages"] for r in found)


def test_active_symbols(spark, odd):
    seen = defaultdict(set)
    for r, row in _judged(spark, odd):
        if row["outcome"] == "valid":
            seen[r["publish_time"].date()].add(row["symbol"])
    found = {r["day"]: r for r in jobs.active_symbols_job(spark, odd).collect()}
    first, last = min(seen), max(seen)
    assert sorted(found) == [first + timedelta(i) for i in range((last - first).days + 1)]
    for day, r in found.items():
        for n in (1, 7, 30):
            exact = len(set().union(*(seen.get(day - timedelta(i), set()) for i in range(n))))
            assert abs(r[f"symbols_{n}d"] - exact) <= 0.05 * exact


def test_other_periods_from_the_same_summaries(spark):
    # Made-up symbols: 20,000 a day, half of them new each day; the second day has none.
    rows = spark.range(40_000).select(
        F.concat(F.lit("S"), F.when(F.col("id") < 20_000, F.col("id")).otherwise(F.col("id") - 10_000)).alias("symbol"),
        F.when(F.col("id") < 20_000, F.lit(date(2026, 1, 1))).otherwise(F.lit(date(2026, 1, 3))).alias("day"))
    summaries = rows.groupBy("day").agg(F.hll_sketch_agg("symbol", F.lit(trends.SUMMARY_BITS)).alias("symbols"))
    asked = [(date(2026, 1, a), date(2026, 1, b)) for a, b in ((1, 1), (2, 2), (1, 3), (2, 9), (5, 9), (1, 1))]
    found = trends.count_symbols(summaries, spark.createDataFrame(asked, "from_day date, to_day date")).collect()
    exact = {(1, 1): 20_000, (2, 2): 0, (1, 3): 30_000, (2, 9): 20_000, (5, 9): 0}
    assert len(found) == 6
    assert all(abs(r["symbols"] - n) <= 0.05 * n for r in found for n in [exact[r["from_day"].day, r["to_day"].day]])
