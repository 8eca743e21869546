"""Field dependencies against a plain search over all sets of fields."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tollgate.plans import jobs
from tollgate.plans.dependencies import field_dependencies
from tollgate.schemas import RECORD_FIELDS
from tollgate.session import new_work_dir


def _search(records):
    """Every smallest determining set, by trying all of them."""
    names, found = sorted(RECORD_FIELDS, key=str.lower), {}
    for size in range(len(names)):
        for fields in combinations(names, size):
            grouped = defaultdict(list)
            for r in records:
                key = tuple(r[f] for f in fields)
                if all(key):
                    grouped[key].append(r)
            for dependent in set(names) - set(fields):
                if any(d == dependent and set(f) <= set(fields) for f, d in found):
                    continue
                exceptions = sum(
                    len(g) - max(Counter(r[dependent] for r in g).values()) for g in grouped.values())
                if exceptions <= 0.01 * len(records):
                    found[fields, dependent] = sum(map(len, grouped.values())), exceptions
    return {(", ".join(fields), dependent, *counts) for (fields, dependent), counts in found.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_field_dependencies(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    records = [r.asDict() for r in jobs.valid_records_job(spark, root).collect()]
    found = [tuple(r) for r in jobs.field_dependencies_job(spark, root).collect()]
    assert len(found) == len(set(found)) and set(found) == _search(records)


def test_no_valid_records(spark, small):
    # Nothing contradicts anything, so every field counts as constant.
    empty = jobs.assessed_messages(spark, small).limit(0)
    found = field_dependencies(empty, new_work_dir(spark, "no-records")).collect()
    assert {tuple(r) for r in found} == {("", name, 0, 0) for name in RECORD_FIELDS}
