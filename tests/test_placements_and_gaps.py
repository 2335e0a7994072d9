"""Pod scores by placement, criterion gaps, single views and imported files."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coachlytics import jobs
from coachlytics.operators import  views
from coachlytics.operators.scopes import team_responses
from coachlytics.plans.access_audit import access_changes, pod_scores_as_placed
from coachlytics.schemas import PROFILES, RESPONSES
from coachlytics.sources.tables import load_tables
from tests import brute_changes
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_answers_count_for_the_pod_of_their_time(spark, folder):
    base = data_dir(folder)
    t = load_tables(spark, base)
    history = defaultdict(list)
    for r in access_changes(t).collect():
        history[r["user_id"], r["field"]].append((r["seq"], r["changed_at"], r["old_value"], r["new_value"]))
    first = {r["id"]: r for r in t.profiles.collect()}
    _, final = brute_changes.replay(brute_changes.load(base))
    team = {p["id"]: p["team_id"] for p in final["profiles"]}
    pods = {r["id"]: r["team_id"] for r in t.pods.collect()}

    def at(user, field, when):
        changes = sorted(history[user, field])
        past = [c for c in changes if c[1] <= when]
        if past:
            return past[-1][3]
        value = changes[0][2] if changes else first[user][field] if user in first else None
        return None if value is None else str(value)

    want = defaultdict(list)
    for r in t.responses.select("id", "user_id", "created_at", "grade_score").distinct().collect():
        user, when = r["user_id"], r["created_at"]
        if user in team and at(user, "role", when) == "POD_MEMBER":
            pod = int(at(user, "pod_id", when) or 0)
            if pod in pods and pods[pod] == team[user]:
                want[pod].append(r["grade_score"])
    got = {r["pod_id"]: r for r in pod_scores_as_placed(t).collect()}
    assert set(got) == set(want)
    for pod, scores in want.items():
        graded = [s for s in scores if s is not None]
        assert got[pod]["responses"] == len(scores) and got[pod]["team_id"] == pods[pod]
        assert got[pod]["total_score"] == pytest.approx(sum(graded) / len(graded) if graded else None)


def test_callers_see_what_their_role_allows(spark):
    # Made-up team for the test: two pods, a member without a pod, an admin and another role.
    people = [("m1", 1, 5, "POD_MEMBER"), ("m2", 1, 5, "POD_MEMBER"), ("boss", 1, 5, "TEAM_ADMIN"),
              ("m3", 1, 6, "POD_MEMBER"), ("loose", 1, None, "POD_MEMBER"), ("owner", 1, 5, "OWNER"),
              ("far", 2, 5, "POD_MEMBER")]
    profiles = spark.createDataFrame([(i, f"{i}@x.test", i, team, pod, role, None)
                                      for i, team, pod, role in people], PROFILES)
    day = dt.datetime(2024, 1, 1)
    answers = [(1, 9, "m1", "one", 1.0, None, None, day), (2, 9, "m1", "two", None, None, None, day),
               (2, 9, "m1", "two", None, None, None, day), (3, 8, "m2", "other", None, None, None, day)]
    asked = [(who, 9) for who in ("m1", "m1", "boss", "loose", "owner", "nobody")]
    got = views.challenge_views(
        spark.createDataFrame(asked, "caller_id string, challenge_id long"), profiles,
        spark.createDataFrame(answers, RESPONSES), pairs_per_part=2).collect()
    seen = sorted((r["caller_id"], r["user_id"], r["response_id"] or 0) for r in got)
    assert seen == [("boss", "loose", 0), ("boss", "m1", 1), ("boss", "m1", 2), ("boss", "m2", 0),
                    ("boss", "m3", 0), ("m1", "boss", 0), ("m1", "m1", 1), ("m1", "m1", 2),
                    ("m1", "m2", 0), ("m1", "owner", 0)]


def test_only_pairs_with_a_response_are_looked_up(spark, tiny, capsys):
    jobs.challenge_views(spark, tiny).explain(extended=True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    lookups = [line for line in plan.splitlines() if "Join" in line and "challenge_id" in line and "user_id" in line]
    assert lookups and not any("LeftOuter" in line for line in lookups)


def test_bad_lines_in_files_are_kept_with_their_file(spark, out_dir):
    # Made-up request lines, some deliberately broken, with all three line ends.
    files = {"insert_pods": b'{"pod_name": "A"}\n\n{"pod_name": "A"}\r\n{"pod_name": 5}\r[1]\n',
             "assign_pods": b'{"target_pod_id": null, "target_user_id": "u"}\n{"target_pod_id": 1'}
    for kind, text in files.items():
        folder = Path(out_dir, "in", f"kind={kind}")
        folder.mkdir(parents=True)
        (folder / "requests.jsonl").write_bytes(text)
    got = {(r["kind"], r["line"]): (r["copies"], r["status"], r["present"]) for r in
           jobs.import_change_files(spark, f"{out_dir}/in", f"{out_dir}/out").collect()}
    assert got == {
        ("insert_pods", '{"pod_name": "A"}'): (2, "ok", ["pod_name"]),
        ("insert_pods", ""): (1, "unreadable", []),
        ("insert_pods", '{"pod_name": 5}'): (1, "malformed", []),
        ("insert_pods", "[1]"): (1, "unreadable", []),
        ("assign_pods", '{"target_pod_id": null, "target_user_id": "u"}'):
            (1, "ok", ["target_pod_id", "target_user_id"]),
        ("assign_pods", '{"target_pod_id": 1'): (1, "unreadable", [])}
    stored = spark.read.parquet(f"{out_dir}/out/lines")
    assert [r["pod_name"] for r in stored.where("status = 'ok' AND kind = 'insert_pods'").collect()] == ["A"]
    broken = stored.where(F.col("status") != "ok").select("file").collect()
    assert len(broken) == 4 and all(r["file"].endswith("requests.jsonl") for r in broken)
