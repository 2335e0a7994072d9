"""The command line runs a job and writes its result as JSON lines."""

from __future__ import annotations

import json
import pathlib

from coachlytics.__main__ import job_names, main
from tests.conftest import data_dir


def test_cli_writes_json(spark, out_dir):
    assert "user_response_rates" in job_names() and "replay_change_log" in job_names()
    target = f"{out_dir}/pods"
    assert main(["team_pods", data_dir("sf0.001"), target, "--param", "team_id=1"]) == 0
    rows = [json.loads(line) for f in pathlib.Path(target).glob("part-*.json")
            for line in f.read_text().splitlines()]
    assert rows and all(r["team_id"] == 1 for r in rows)
    assert set(rows[0]) == {"id", "name", "team_id"}
