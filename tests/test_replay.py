"""The bulk replay against a one-request-at-a-time replay in plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coachlytics.plans import replay
from coachlytics.schemas import CHALLENGES, PODS, PROFILES, RESPONSES
from coachlytics.sources.tables import load_tables
from tests.conftest import data_dir
from tests.helpers import diff, norm

SCHEMAS = {"profiles": PROFILES, "challenges": CHALLENGES, "pods": PODS, "responses": RESPONSES}


def _tuples(rows, schema):
    names = [f.name for f in schema.fields]
    return [tuple(norm(r[n]) for n in names) for r in rows]


def test_replay_split_law(spark, out_dir):
    """Replaying in chunks, each on the previous chunk's state, gives the same statuses."""
    base = data_dir("sf0.01")
    t = load_tables(spark, base)
    whole = {r["seq"]: r["status"] for r in
             replay.replay_change_log(spark, t, f"{out_dir}/whole").collect()}
    split = {r["seq"]: r["status"] for r in
             replay.replay_change_log(spark, t, f"{out_dir}/split", chunk_seqs=150).collect()}
    assert split == whole


def test_replay_resumes_after_stop(spark, out_dir):
    """A second run over the same folder reuses finished chunks and gives the same result."""
    base = data_dir("sf0.001")
    t = load_tables(spark, base)
    first = sorted(tuple(r) for r in replay.replay_change_log(spark, t, out_dir, 20).collect())
    again = sorted(tuple(r) for r in replay.replay_change_log(spark, t, out_dir, 20).collect())
    assert first == again
    assert len(first) == t.change_requests.select("seq").distinct().count()


def test_grant_then_act(spark, out_dir):
    """A role granted at one seq authorizes the grantee's next request."""
    # Made-up rows for the test: two teams, one admin, two members.
    rows = {
        "teams": [(1, "acme.test")],
        "pods": [(10, "red", 1)],
        "auth_users": [("a", "a@acme.test"), ("b", "b@acme.test"), ("c", "c@acme.test")],
        "profiles": [("a", "a@acme.test", "a", 1, 10, "TEAM_ADMIN", True),
                     ("b", "b@acme.test", "b", 1, 10, "POD_MEMBER", True),
                     ("c", "c@acme.test", "c", 1, 10, "POD_MEMBER", True)],
        "challenges": [],
        "responses": [],
    }
    log = [
        (1, "b", "insert_pods", '{"pod_name": "early"}'),
        (2, "a", "assign_roles", '{"target_user_id": "b", "target_role": "TEAM_ADMIN"}'),
        (3, "b", "assign_roles", '{"target_user_id": "c", "target_role": "TEAM_ADMIN"}'),
        (4, "c", "insert_pods", '{"pod_name": "late"}'),
        (5, "c", "assign_roles", '{"target_user_id": "a", "target_role": "POD_MEMBER"}'),
        (6, "a", "insert_pods", '{"pod_name": "refused"}'),
    ]
    from coachlytics.schemas import TABLES
    from coachlytics.sources.tables import Tables
    frames = {name: spark.createDataFrame(data, TABLES[name][0]) for name, data in rows.items()}
    changes = spark.createDataFrame(
        [(s, a, None, k, b) for s, a, k, b in log], TABLES["change_requests"][0]).withColumn(
        "changed_at", F.current_timestamp())
    t = Tables(change_requests=changes, **frames)
    got = {r["seq"]: r["status"] for r in replay.replay_change_log(spark, t, out_dir).collect()}
    assert got == {1: "unauthorized", 2: "ok", 3: "ok", 4: "ok", 5: "ok", 6: "unauthorized"}
