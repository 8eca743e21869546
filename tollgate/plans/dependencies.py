"""Which listing fields determine others, to propose consistency rules."""

from __future__ import annotations

import os
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.plans.reports import valid_messages
from tollgate.schemas import RECORD_FIELDS

RESULT = "determinant string, dependent string, rows bigint, exceptions bigint"
#: Share of the valid records that may break a dependency.
TOLERANCE = 0.01


def field_dependencies(assessed: DataFrame, work: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Smallest sets of listing fields that determine another field in the valid records.

    Records with equal values in all fields of the set should agree in the
    ``dependent``; ``exceptions`` is the least number of records to remove until
    they do, at most ``tolerance`` of all valid records. Records where a field of
    the set is null or empty are left out, and ``rows`` counts the others. The
    empty set determines a field that is nearly constant.

    Records are first reduced to distinct ones with their number, written to the
    new shared folder ``work``. Sets are tried by size, one pass over these for
    all sets of a size. Another field in a set never adds exceptions, so sets that
    contain a smaller answer are skipped, and so are fields that all others
    together do not determine. Only counts per set and field reach the driver.
    """
    names = sorted(RECORD_FIELDS, key=str.lower)
    path = os.path.join(work, "records")
    values = F.array(*names)
    present = sum((F.when(F.col(name) != "", 1 << i).otherwise(0) for i, name in enumerate(names)), F.lit(0))
    (valid_messages(assessed, names).groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
     .select(values.alias("values"), present.alias("present"), "n").write.parquet(path))
    records = assessed.sparkSession.read.schema("values array<string>, present int, n bigint").parquet(path)

    # One row per combination of filled fields.
    filled = [(r["present"], r["n"]) for r in records.groupBy("present").agg(F.sum("n").alias("n")).collect()]
    allowed = tolerance * sum(n for _, n in filled)
    every = range(len(names))
    others = [(tuple(i for i in every if i != dependent), dependent) for dependent in every]
    possible = [d for (_, d), exceptions in _exceptions(records, others).items() if exceptions <= allowed]

    found: dict[tuple[tuple[int, ...], int], int] = {}
    for size in range(len(names)):
        tried = [
            (fields, dependent) for fields in combinations(every, size) for dependent in possible
            if dependent not in fields and not any(d == dependent and set(f) <= set(fields) for f, d in found)
        ]
        if not tried:
            break
        found |= {pair: n for pair, n in _exceptions(records, tried).items() if n <= allowed}

    def rows(fields: tuple[int, ...]) -> int:
        return sum(n for mask, n in filled if all(mask >> i & 1 for i in fields))

    return assessed.sparkSession.createDataFrame(
        [(", ".join(names[i] for i in fields), names[dependent], rows(fields), exceptions)
         for (fields, dependent), exceptions in found.items()], RESULT)


def _exceptions(records: DataFrame, pairs: list[tuple[tuple[int, ...], int]]) -> dict[tuple[tuple[int, ...], int], int]:
    """For each set of fields and dependent, the records outside the most frequent
    value of their group."""
    masks = F.lit([sum(1 << i for i in fields) for fields, _ in pairs])
    dependents = F.lit([dependent for _, dependent in pairs])
    numbers = F.filter(F.sequence(F.lit(0), F.lit(len(pairs) - 1)),
                       lambda i: F.get(masks, i).bitwiseAND(F.col("present")) == F.get(masks, i))
    tried = records.select("values", "n", F.explode(numbers).alias("pair"))
    in_set = lambda i: F.get(masks, F.col("pair")).bitwiseAND(F.call_function("shiftleft", F.lit(1), i)) != 0
    keyed = tried.select(
        "pair", F.transform("values", lambda value, i: F.when(in_set(i), value)).alias("group"),
        F.get("values", F.get(dependents, F.col("pair"))).alias("value"), "n")
    per_value = keyed.groupBy("pair", "group", "value").agg(F.sum("n").alias("n"))
    per_group = per_value.groupBy("pair", "group").agg((F.sum("n") - F.max("n")).alias("n"))
    counted = {r["pair"]: r["n"] for r in per_group.groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    # A set whose fields are never filled together has no groups and no exceptions.
    return {pair: counted.get(i, 0) for i, pair in enumerate(pairs)}
