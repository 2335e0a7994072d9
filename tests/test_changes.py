"""Batch change operators against the plain-Python rules, one kind per batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coachlytics.operators import changes
from coachlytics.schemas import CHALLENGES, PODS, PROFILES, RESPONSES
from coachlytics.sources import changes as change_source
from coachlytics.sources.tables import load_tables
from tests import brute_changes
from tests.conftest import data_dir
from tests.helpers import diff, norm, same_bag

REPLACING = {
    "update_challenges": ("challenges", CHALLENGES,
                          lambda t: changes.update_challenges(t.change_requests, t.profiles,
                                                              t.challenges)),
    "delete_challenges": ("challenges", CHALLENGES,
                          lambda t: changes.delete_challenges(t.change_requests, t.profiles,
                                                              t.challenges)),
    "submit_responses": ("responses", RESPONSES,
                         lambda t: changes.submit_responses(t.change_requests, t.auth_users,
                                                            t.responses)),
    "rename_pods": ("pods", PODS, lambda t: changes.rename_pods(t.change_requests, t.profiles, t.pods)),
    "patch_profiles": ("profiles", PROFILES,
                       lambda t: changes.patch_profiles(t.change_requests, t.profiles)),
    "set_profile_fields": ("profiles", PROFILES,
                           lambda t: changes.set_profile_fields(t.change_requests, t.profiles)),
    "assign_roles": ("profiles", PROFILES,
                     lambda t: changes.assign_roles(t.change_requests, t.profiles)),
    "assign_pods": ("profiles", PROFILES,
                    lambda t: changes.assign_pods(t.change_requests, t.profiles)),
}

APPENDING = {
    "insert_challenges": ("challenges", CHALLENGES,
                          lambda t: changes.insert_challenges(t.change_requests, t.profiles,
                                                              t.challenges)),
    "init_responses": ("responses", RESPONSES,
                       lambda t: changes.init_responses(t.change_requests, t.auth_users,
                                                        t.responses)),
    "insert_pods": ("pods", PODS, lambda t: changes.insert_pods(t.change_requests, t.profiles, t.pods)),
    "provision_profiles": ("profiles", PROFILES,
                           lambda t: changes.provision_profiles(t.change_requests, t.auth_users,
                                                                t.teams, t.profiles)),
}


def _expected(base: str, kind: str):
    data = brute_changes.load(base)
    data["change_requests"] = [r for r in data["change_requests"] if r["kind"] == kind]
    return brute_changes.replay(data, batch=True), data


def _tuples(rows, schema):
    names = [f.name for f in schema.fields]
    return [tuple(norm(r[n]) for n in names) for r in rows]


@pytest.mark.parametrize("kind", sorted(REPLACING))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replacing_operators(spark, kind, folder):
    base = data_dir(folder)
    t = load_tables(spark, base)
    table_name, schema, run = REPLACING[kind]
    table, status = run(t)
    (want_status, want_final), _ = _expected(base, kind)
    assert {r["seq"]: (r["kind"], r["status"]) for r in status.collect()} == want_status
    names = [f.name for f in schema.fields]
    got = [tuple(norm(v) for v in r) for r in table.select(*names).collect()]
    want = _tuples(want_final[table_name], schema)
    assert same_bag(got, want), diff(got, want)


@pytest.mark.parametrize("kind", sorted(APPENDING))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_appending_operators(spark, kind, folder):
    base = data_dir(folder)
    t = load_tables(spark, base)
    table_name, schema, run = APPENDING[kind]
    rows, status = run(t)
    (want_status, want_final), data = _expected(base, kind)
    assert {r["seq"]: (r["kind"], r["status"]) for r in status.collect()} == want_status
    names = [f.name for f in schema.fields]
    before = {tuple(norm(v) for v in r) for r in _tuples(data[table_name], schema)}
    want_new = [r for r in _tuples(want_final[table_name], schema) if r not in before]
    got_new = [tuple(norm(v) for v in r) for r in rows.select(*names).collect()]
    assert same_bag(got_new, want_new), diff(got_new, want_new)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_changes_matches_json_module(spark, folder):
    base = data_dir(folder)
    t = load_tables(spark, base)
    got = {r["seq"]: r for r in change_source.read_changes(t.change_requests).collect()}
    for rec in brute_changes.records(brute_changes.load(base)["change_requests"]):
        row = got[rec["seq"]]
        assert row["valid"] == rec["valid"], rec["body"]
        assert list(row["present"]) == rec["present"], rec["body"]
        for name in brute_changes.FIELDS:
            assert norm(row[name]) == norm(rec["values"].get(name)), (name, rec["body"])
    assert len(got) == len({r["seq"] for r in brute_changes.load(base)["change_requests"]})


def test_rerunning_init_adds_nothing(spark):
    base = data_dir("sf0.01")
    t = load_tables(spark, base)
    rows, _ = changes.init_responses(t.change_requests, t.auth_users, t.responses)
    names = [f.name for f in RESPONSES.fields]
    grown = t.responses.unionByName(rows.select(*names))
    again, status = changes.init_responses(t.change_requests, t.auth_users, grown)
    assert again.count() == 0
    assert status.where(F.col("status") == "ok").count() == 0


def test_rerunning_provision_adds_nothing(spark):
    base = data_dir("sf0.01")
    t = load_tables(spark, base)
    rows, _ = changes.provision_profiles(t.change_requests, t.auth_users, t.teams, t.profiles)
    names = [f.name for f in PROFILES.fields]
    grown = t.profiles.unionByName(rows.select(*names))
    again, _ = changes.provision_profiles(t.change_requests, t.auth_users, t.teams, grown)
    assert again.count() == 0


def test_authorize_uses_exact_role(spark):
    # Made-up actors for the test; only the exact role string authorizes.
    profiles = spark.createDataFrame(
        [("a", "a@x.test", "a", 1, None, "TEAM_ADMIN", True),
         ("b", "b@x.test", "b", 1, None, "team_admin", True),
         ("c", "c@x.test", "c", 1, None, "TEAM_ADMIN ", True)], PROFILES)
    log = spark.createDataFrame(
        [(1, "a", None, "insert_pods", "{}"), (2, "b", None, "insert_pods", "{}"),
         (3, "c", None, "rename_pods", "{}"), (4, None, None, "assign_pods", "{}"),
         (5, "a", None, "init_responses", "{}"), (1, "a", None, "insert_pods", "{}")],
        "seq long, actor_id string, changed_at timestamp, kind string, body string")
    got = {r["seq"]: r["status"] for r in changes.authorize_changes(log, profiles).collect()}
    assert got == {1: "ok", 2: "unauthorized", 3: "unauthorized", 4: "unauthorized"}
