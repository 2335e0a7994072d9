"""Rules of the shared column expressions that texts and clocks can break."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from coachlytics.functions.expressions import parse_json, ts
from coachlytics.functions.params import as_date


def test_json_text_holds_one_value_only(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} thanks', '{"a":1},{"b":2}', '{"a":1', "", None, "1 2"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    valid = {r.i for r in rows.where(parse_json(F.col("t")).isNotNull()).collect()}
    assert valid == {0, 1}


def test_time_literals_do_not_depend_on_the_machine(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        got = spark.range(1).select(
            ts(dt.datetime(2024, 12, 15, 12)).cast("string").alias("t")).first().t
    finally:
        monkeypatch.undo()
        time.tzset()
    assert got == "2024-12-15 12:00:00"


def test_dates_are_parsed_whole():
    assert as_date("2024-11-01") == dt.date(2024, 11, 1)
    with pytest.raises(ValueError):
        as_date("2024-11-01x")
