"""Forecasts of answers, and grading again after challenges were edited."""

from __future__ import annotations

import pandas as pd
import pytest
from coachlytics.operators.forecast import answer_forecast
from coachlytics.operators.changes import update_challenges
from coachlytics.sources.tables import load_tables
from tests.conftest import data_dir
from tests.helpers import duck

OPEN_PAIRS = """
SELECT c.id, p.id FROM challenges c JOIN profiles p USING (team_id)
WHERE p.role = 'POD_MEMBER' AND c.created_at < TIMESTAMPTZ '{day} 00:00:00+00'
  AND c.challenge_date >= DATE '{day}'
  AND NOT EXISTS (SELECT 1 FROM responses r WHERE r.challenge_id = c.id AND r.user_id = p.id
                  AND r.created_at < TIMESTAMPTZ '{day} 00:00:00+00')
"""


@pytest.mark.parametrize("folder, day", [("odd", "2024-12-02"), ("sf0.01", "2024-12-02"),
                                         ("sf0.01", "2024-03-10")])
def test_forecasts_beat_the_constant(spark, folder, day):
    base = data_dir(folder)
    t = load_tables(spark, base)
    found = answer_forecast(t.profiles, t.challenges, t.responses, day)
    rows = found.forecasts.collect()
    want = duck(base).execute(OPEN_PAIRS.format(day=day)).fetchall()
    assert sorted((r[0], r[1]) for r in rows) == sorted(want) and want
    assert all(0 <= r["probability"] <= 1 for r in rows)
    assert found.holdout_error < found.constant_error


def test_forecast_without_history(spark, tiny):
    t = load_tables(spark, tiny)
    found = answer_forecast(t.profiles, t.challenges, t.responses.limit(0), "2024-12-02")
    assert found.forecasts.where("probability != 0").isEmpty()
    none = answer_forecast(t.profiles, t.challenges, t.responses, "1999-01-01")
    assert none.holdout_error is None and none.forecasts.isEmpty()
