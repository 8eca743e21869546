import pytest
from pyspark.sql import functions as F

from tollgate.llm.hilbert import assign_shards, with_curve_index, write_shards


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3)])
def test_curve_visits_every_cell_in_single_steps(spark, axes, bits):
    cells = spark.range(1 << (axes * bits)).select(
        *[F.shiftright("id", i * bits).bitwiseAND(F.lit((1 << bits) - 1)).alias(f"c{i}") for i in range(axes)])
    rows = with_curve_index(cells, [F.col(f"c{i}") for i in range(axes)], "at", bits).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(len(rows)))
    assert all(sum(abs(a[i] - b[i]) for i in range(axes)) == 1 for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("count", [0, 5, 16, 103])
def test_equal_runs_without_gaps(make_docs, count):
    docs = make_docs([(i, "same" if i % 3 else None) for i in range(count)] or [(1, "a")]).limit(count)
    rows = assign_shards(docs).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == count
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(i, ())) for i in range(16)]
    assert max(sizes) - min(sizes) <= 1


def test_written_shards_hold_every_row(spark, make_docs, tmp_path):
    docs = make_docs([f"text {i}" for i in range(40)])
    write_shards(docs, str(tmp_path / "out"), 4)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.groupBy("shard").count().select("count").distinct().collect() == [(10,)]
    assert sorted(r["text"] for r in back.collect()) == sorted(f"text {i}" for i in range(40))


def test_written_shards_keep_clashing_columns_and_repeated_ids(spark, make_docs, tmp_path):
    docs = make_docs([(7, "a"), (7, "a"), (None, "b"), (None, None)]).selectExpr(
        "*", "'x' AS shard", "'y' AS slot", "'z' AS _row")
    write_shards(docs, str(tmp_path / "out"), 2)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(back.columns) == sorted([*docs.columns, "shard_"])
    assert back.select(docs.columns).exceptAll(docs).count() == 0 and back.count() == 4


def test_a_filter_on_source_skips_most_shards(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "repeat('x', int(id % 7) * 40) AS text", "concat('l', id % 5) AS lang",
        "format_string('site-%03d', id * 7919 % 100) AS source")
    placed = assign_shards(docs).join(docs, "doc_id")
    ranges = placed.groupBy("shard").agg(F.min("source").alias("low"), F.max("source").alias("high")).collect()
    read = [sum(r["low"] <= f"site-{i:03}" <= r["high"] for r in ranges) for i in range(100)]
    assert sum(read) / len(read) <= 8  # of 16 shards
