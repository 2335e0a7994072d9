"""What the jobs write beside their result: snapshots, statuses, quarantine and team folders."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coachlytics import jobs
from coachlytics.sources.tables import load_tables
from tests.helpers import rows_of, same_bag
from tests.test_changes import APPENDING, REPLACING


def _status_rows(t, kind: str) -> int:
    return t.change_requests.where(F.col("kind") == kind).select("seq").distinct().count()


@pytest.mark.parametrize("kind", sorted(REPLACING))
def test_replacing_jobs_write_snapshot_and_statuses(spark, sf001, out_dir, kind):
    table, schema, operator = REPLACING[kind]
    t = load_tables(spark, sf001)
    want, want_status = operator(t)
    getattr(jobs, kind)(spark, sf001, out_dir=out_dir)
    written = spark.read.parquet(f"{out_dir}/{table}")
    assert written.columns == schema.names
    assert same_bag(rows_of(written), rows_of(want))
    status = spark.read.parquet(f"{out_dir}/status")
    assert same_bag(rows_of(status), rows_of(want_status))
    assert status.count() == _status_rows(t, kind) > 0


@pytest.mark.parametrize("kind", sorted(APPENDING))
def test_appending_jobs_write_old_and_new_rows(spark, sf001, out_dir, kind):
    table, schema, operator = APPENDING[kind]
    t = load_tables(spark, sf001)
    new, want_status = operator(t)
    getattr(jobs, kind)(spark, sf001, out_dir=out_dir)
    written = spark.read.parquet(f"{out_dir}/{table}")
    assert same_bag(rows_of(written), rows_of(getattr(t, table).select(schema.names))
                    + rows_of(new.select(schema.names)))
    status = spark.read.parquet(f"{out_dir}/status")
    assert same_bag(rows_of(status), rows_of(want_status))
    assert status.count() == _status_rows(t, kind) > 0


def test_invalid_changes_are_quarantined_with_their_body(spark, tiny, out_dir):
    records = jobs.read_changes(spark, tiny, out_dir=out_dir)
    invalid = {r.seq for r in records.where("NOT valid").select("seq").collect()}
    bodies = {r.seq: r.body for r in load_tables(spark, tiny).change_requests.collect()}
    kept = spark.read.parquet(f"{out_dir}/quarantine").collect()
    assert {r.seq for r in kept} == invalid and invalid
    assert all(r.body == bodies[r.seq] for r in kept)


def test_digest_has_one_folder_per_team(spark, sf001, out_dir):
    result = jobs.nonresponder_digest(spark, sf001, out_dir=out_dir)
    teams = {f"team={r.team_id}" for r in result.select("team_id").distinct().collect()}
    folders = [p for p in Path(f"{out_dir}/json").iterdir() if p.is_dir()]
    assert {p.name for p in folders} == teams and teams
    assert all(len(list(p.glob("*.json"))) == 1 for p in folders)


def test_history_of_one_member_and_one_file_per_small_team(spark, tiny, out_dir):
    whole = jobs.challenge_history(spark, tiny, out_dir=f"{out_dir}/all")
    assert all(len(list(p.glob("*.json"))) == 1
               for p in Path(f"{out_dir}/all/json").iterdir() if p.is_dir())
    member = whole.where("response_id IS NOT NULL").first().user_id
    one = jobs.challenge_history(spark, tiny, user_id=member, out_dir=f"{out_dir}/one")
    assert same_bag(rows_of(one), rows_of(whole.where(F.col("user_id") == member)))


@pytest.mark.parametrize("name", ["pod_responses", "team_responses", "pod_nonresponders",
                                  "team_nonresponders", "lookup_responses"])
def test_jobs_of_one_challenge(spark, tiny, name):
    whole = getattr(jobs, name)(spark, tiny)
    challenge = whole.first().challenge_id
    one = getattr(jobs, name)(spark, tiny, challenge_id=challenge)
    assert same_bag(rows_of(one), rows_of(whole.where(F.col("challenge_id") == challenge)))


def test_a_job_opens_only_its_own_tables(spark, tiny, out_dir):
    shutil.copy(f"{tiny}/pods.parquet", f"{out_dir}/pods.parquet")
    assert jobs.team_pods(spark, out_dir).count() == jobs.team_pods(spark, tiny).count() > 0


def test_rubric_backfill_fills_missing_rubrics_only(spark, odd, out_dir):
    before = {r.id: r.grading_criteria for r in load_tables(spark, odd).challenges.collect()}
    drafts = {r.challenge_id: r for r in jobs.rubric_backfill(spark, odd, out_dir=out_dir).collect()}
    missing = {key for key, text in before.items() if not (text or "").strip()}
    assert set(drafts) == missing and missing
    path = next(Path(out_dir).glob("**/challenges"))
    for row in spark.read.parquet(str(path)).collect():
        draft = drafts.get(row.id)
        filled = draft is not None and draft.status == "ok"
        assert row.grading_criteria == (draft.grading_criteria if filled else before[row.id])


def test_grade_agreement_follows_from_both_grades(spark, odd):
    whole = {r.response_id: r for r in jobs.grade_responses(spark, odd).collect()}
    parts: dict = {}
    for row in jobs.grade_criteria(spark, odd).collect():
        parts.setdefault(row.response_id, []).append(row)
    want = {key for key, rows in parts.items() if all(r.status == "ok" for r in rows)
            and key in whole and whole[key].status == "ok"}
    got = {r.response_id: r for r in jobs.grade_agreement(spark, odd).collect()}
    assert set(got) == want and want
    for key, row in got.items():
        total, most = sum(r.score for r in parts[key]), sum(r.points for r in parts[key])
        assert row.whole_score == whole[key].score
        assert row.criteria_score == pytest.approx(total)
        if most:
            assert row.difference == pytest.approx(whole[key].score - 10 * total / most)
        else:
            assert row.difference is None
