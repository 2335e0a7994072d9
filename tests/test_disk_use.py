"""How much the jobs with large intermediate results leave on disk, per row of their result."""

from __future__ import annotations

import datetime
import json
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coachlytics import jobs
from coachlytics.operators import copied_answers
from coachlytics.plans.replay import replay_changes
from coachlytics.schemas import CHALLENGES, RESPONSES, TABLES
from coachlytics.session import work_root
from coachlytics.sources.tables import Tables

ANSWERS = 4000


def _bytes_below(folder: str) -> int:
    return sum(p.stat().st_size for p in Path(folder.removeprefix("file:")).rglob("*") if p.is_file())


@pytest.fixture()
def answers(spark):
    """Made-up answers to one challenge, all different, and the challenge."""
    challenges = spark.createDataFrame(
        [(1, 1, "Q one", "Own the budget.", "- Names the budget\n- States the risk\n- Gives an example",
          datetime.date(2024, 1, 1), None)], CHALLENGES)
    values = {"id": F.col("id"), "challenge_id": F.lit(1), "user_id": F.concat(F.lit("u"), "id"),
              "response_text": F.concat(F.lit("budget number "), "id")}
    responses = spark.range(ANSWERS).select(*[
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RESPONSES.fields])
    return responses, challenges


def _answers(spark, count: int, **values):
    """Made-up responses; ``values`` are columns over ``id``, all others are null."""
    values = {"id": F.col("id"), "user_id": F.concat(F.lit("u"), "id"), **values}
    return spark.range(count).select(*[
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RESPONSES.fields])


def test_answers_to_small_challenges_are_compared_without_keeping_them(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(20)), lambda i: F.concat(F.lit("w"), F.col("id") * 20 + i))
    given = _answers(spark, ANSWERS, challenge_id=F.col("id") % 400, response_text=F.array_join(words, " "))
    before = _bytes_below(work_root(spark))
    assert copied_answers.copied_answers(given).count() == 0
    assert _bytes_below(work_root(spark)) - before < 60 * ANSWERS


def test_replay_keeps_only_the_answers_that_requests_are_about(spark):
    given = _answers(spark, 10 * ANSWERS, challenge_id=F.lit(1))
    at = datetime.datetime(2024, 1, 1)
    tables = {name: spark.createDataFrame([], schema) for name, (schema, _) in TABLES.items()}
    tables |= {"responses": given,
               "auth_users": spark.createDataFrame([("u7", "u7@a.test")], TABLES["auth_users"][0]),
               "change_requests": spark.createDataFrame(
                   [(1, "u7", at, "submit_responses", '{"challenge_id": 1, "response_text": "New"}')],
                   TABLES["change_requests"][0])}
    before = _bytes_below(work_root(spark))
    statuses, after = replay_changes(Tables(**tables))
    assert [r["status"] for r in statuses.collect()] == ["ok"]
    assert after["responses"].where("response_text = 'New'").count() == 1
    assert _bytes_below(work_root(spark)) - before < 20 * 10 * ANSWERS


def test_history_files_keep_the_rows_of_a_challenge_together(spark, tiny, out_dir):
    jobs.challenge_history(spark, tiny, out_dir=out_dir)
    files = sorted(Path(f"{out_dir}/json").rglob("*.json"))
    assert files
    for file in files:
        rows = [json.loads(line) for line in file.read_text().splitlines()]
        runs = [challenge for challenge, _ in groupby(row["challenge_id"] for row in rows)]
        dates = [row["challenge_date"] for row in rows]
        assert len(runs) == len(set(runs)) and dates == sorted(dates, reverse=True)
