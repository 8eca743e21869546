"""Long numbers, long strings and deep nesting."""

from __future__ import annotations

import json
import time

import pytest
from pyspark.sql import functions as F

from tollgate.functions import json as J
from tollgate.operators import messages as M
from tollgate.operators import snapshots as S
from tollgate.plans import quality as Q

LONG = "1234567890" * 5


def _parsed(spark, *bodies, columns=("parseable", "symbol")):
    rows = spark.createDataFrame([(bytearray(b.encode()),) for b in bodies], "value binary")
    return M.parse_messages(rows).selectExpr(*columns).collect()


def _elements(spark, *bodies):
    # Made-up responses.
    rows = spark.createDataFrame([(i, "US", 200, b) for i, b in enumerate(bodies)],
                                 "snapshot_id long, exchange string, http_status int, body string")
    return S.explode_snapshots(rows).orderBy("snapshot_id", "position").collect()


@pytest.mark.parametrize("number", [LONG, f"-0.{LONG}", "1e999", "-1.2345678901234567890E+5", "1e-400"])
def test_numbers_stay_exact(spark, number):
    body = json.dumps({"note": f'a "quoted\\\\" text, {LONG}, 1e999'})[:-1] + f', "symbol": {number}}}'
    assert _parsed(spark, body)[0]["symbol"] == number
    alone, record = _elements(spark, f"[ {number}, {body} ]")
    assert (alone["element_type"], alone["element_json"]) == ("number", number)
    # Compared as text, since Python would round the number as well.
    assert json.loads(record["element_json"], parse_float=str, parse_int=str) == json.loads(
        body, parse_float=str, parse_int=str)


@pytest.mark.parametrize("text", [f"0{LONG}", f"{LONG}.", f"+{LONG}", f"{LONG}-1", f'"a"{LONG}', f"{{{LONG}: 1}}"])
def test_malformed_long_numbers_are_rejected(spark, text):
    assert _elements(spark, f"[{text}]") == []
    assert not _parsed(spark, f'{{"symbol": {text}}}')[0]["parseable"]


def test_long_strings_long_numbers_and_deep_nesting(spark):
    deep = "[" * 900 + "]" * 900
    too_deep = "[" * 100_000 + "]" * 100_000
    rows = _parsed(spark, f'{{"symbol": "{"x" * 21_000_000}"}}', f'{{"symbol": {"1" * 1001}}}',
                   f'{{"notes": {deep}}}', f'{{"notes": {too_deep}}}', columns=("parseable", "length(symbol)"))
    assert list(map(tuple, rows)) == [(True, 21_000_000), (True, 1001), (True, None), (False, None)]


@pytest.mark.parametrize("zero", ["0", "-0.0", "0e100", "0." + "0" * 45, "0E-1234"])
def test_every_zero_is_missing(spark, zero):
    # Made-up records.
    bodies = [f'{{"symbol": {zero}, "currency": {zero}, "figi": {zero}}}', f'{{"symbol": "{zero}", "figi": "{zero}"}}']
    rows = spark.createDataFrame([(bytearray(b.encode()),) for b in bodies], "value binary")
    numbers, texts = Q.assess(rows).collect()
    assert "field: symbol" in numbers["error_details"] and "Validity" not in numbers["error_details"]
    assert "field: symbol" not in texts["error_details"] and "FIGI" in texts["error_details"]


def test_long_numbers_in_containers_keep_their_text(spark):
    found = _parsed(spark, f'{{"symbol": [{LONG}, {{"a": 1e999, "b": "1e999"}}]}}')
    assert found[0]["symbol"] == f'[{LONG},{{"a":1e999,"b":"1e999"}}]'


@pytest.mark.parametrize("text", ["\ue000number:5", "\ue0000", "\ue000", '"\ue000number:5"', f"\ue000number:{LONG}"])
def test_no_string_becomes_a_number(spark, text):
    for escaped in (True, False):
        for number in ("1", LONG):
            body = json.dumps({"symbol": text, "notes": [text, {text: text}]}, ensure_ascii=escaped)
            body = f'{body[:-1]}, "n": {number}}}'
            assert _parsed(spark, body)[0]["symbol"] == text
            (element,) = _elements(spark, f"[{body}]")
            assert json.loads(element["element_json"]) == json.loads(body)


def test_ordinary_text_is_checked_fast(spark):
    texts = spark.range(0, 400_000, 1, 4).select(F.parse_json(F.format_string('"listing %d"', "id")).alias("value"))

    def seconds(column):
        times = []
        for _ in range(4):
            start = time.perf_counter()
            texts.select(column).write.format("noop").mode("overwrite").save()
            times.append(time.perf_counter() - start)
        return min(times)

    assert seconds(J.is_missing(F.col("value"))) < 2 * seconds(F.col("value").try_cast("string"))
