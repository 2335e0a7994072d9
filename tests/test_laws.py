"""Laws the reports must keep, and properties checked on generated input."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coachlytics.operators import directory, scopes
from coachlytics.schemas import POD_MEMBER, TEAMS
from coachlytics.sources import changes as change_source
from coachlytics.sources.tables import load_tables
from tests import brute_changes
from tests.conftest import data_dir


def test_responders_and_nonresponders_partition_each_team(spark):
    t = load_tables(spark, data_dir("odd"))
    members = (t.profiles.where(F.col("role") == POD_MEMBER)
               .select(F.col("id").alias("user_id"), "team_id"))
    chal = t.challenges.select(F.col("id").alias("challenge_id"), "team_id")
    population = {(r[0], r[1]) for r in chal.join(members, "team_id")
                  .select("challenge_id", "user_id").collect()}
    answered = {(r[0], r[1]) for r in scopes.team_responses(t.challenges, t.profiles, t.responses)
                .select("challenge_id", "user_id").collect()}
    missing = [(r[0], r[1]) for r in scopes.team_nonresponders(t.challenges, t.profiles, t.responses)
               .select("challenge_id", "user_id").collect()]
    assert len(missing) == len(set(missing))
    assert answered.isdisjoint(missing)
    assert answered | set(missing) == population


def test_pod_scopes_partition_each_pod(spark):
    t = load_tables(spark, data_dir("odd"))
    authors = {(r[0], r[1], r[2]) for r in scopes.pod_responses(
        t.challenges, t.pods, t.profiles, t.responses).select("challenge_id", "pod_id", "user_id").collect()}
    missing = {(r[0], r[1], r[2]) for r in scopes.pod_nonresponders(
        t.challenges, t.pods, t.profiles, t.responses).select("challenge_id", "pod_id", "user_id").collect()}
    assert authors.isdisjoint(missing)
    pods = t.pods.select(F.col("id").alias("pod_id"), "team_id")
    people = t.profiles.select(F.col("id").alias("user_id"), "team_id", "pod_id").join(
        pods, ["pod_id", "team_id"])
    everyone = {(r[0], r[1], r[2]) for r in t.challenges.select(
        F.col("id").alias("challenge_id"), "team_id").join(people, "team_id").select(
        "challenge_id", "pod_id", "user_id").collect()}
    assert authors | missing == everyone


def test_adding_teams_keeps_matches(spark):
    t = load_tables(spark, data_dir("odd"))
    before = {r["probe"]: r["team_id"] for r in directory.match_team_domain(t.auth_users, t.teams).collect()}
    # Made-up extra teams for the test, with ids above the existing ones.
    extra = spark.createDataFrame([(10_000, "x.test"), (10_001, None), (10_002, "test")], TEAMS)
    after = {r["probe"]: r["team_id"] for r in directory.match_team_domain(
        t.auth_users, t.teams.unionByName(extra)).collect()}
    for probe, team in before.items():
        if team is not None:
            assert after[probe] == team


MARKER = re.compile(r"(?i)^(?:\[([0-9]+(?:\.[0-9]+)?)\s*(?:pts?|points?)?\]|([0-9]+(?:\.[0-9]+)?)\s*(?:pts?|points?)\b)\s*[:-]?")
SPACE = "[\\s\\ufeff]"


def expected_rubric(text: str):
    out = []
    for line in re.split(r"\r\n|\r|\n", text):
        if re.fullmatch(f"{SPACE}*", line):
            continue
        body = re.sub(f"^{SPACE}*(?:[-*•]{SPACE}+)?", "", line, count=1)
        m = MARKER.match(body)
        points = float(m.group(1) or m.group(2)) if m else 1.0
        rest = body[m.end():] if m else body
        out.append((points, re.sub(f"^{SPACE}+|{SPACE}+$", "", rest)))
    return out


line_parts = st.tuples(
    st.sampled_from(["", " ", "  ", "\t"]),
    st.sampled_from(["", "- ", "* ", "• ", "-", "*"]),
    st.sampled_from(["", "[3] ", "2pt: ", "1 point - ", "[2 points] ", "[0.5]", "3 pointers ", "10 pts-",
                     "[BONUS] ", "4 Points: "]),
    st.text(alphabet="abc XYZ.[]:-", max_size=12),
)


json_values = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                        st.floats(allow_nan=False, allow_infinity=False, width=32),
                        st.text(max_size=5), st.just("2024-02-30"), st.just("2024-02-28"))


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.sampled_from(sorted(brute_changes.FIELDS) + ["other"]), json_values,
                       max_size=4))
def test_change_parser_matches_json_module(spark, body):
    import json
    text = json.dumps(body)
    log = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 1), "patch_profiles", text)],
                                "seq long, actor_id string, changed_at timestamp, kind string, body string")
    row = change_source.read_changes(log).first()
    valid, present, values = brute_changes.parse(text)
    assert row["valid"] == valid
    assert list(row["present"]) == present
    if valid:
        for name in brute_changes.FIELDS:
            got, want = row[name], values.get(name)
            if isinstance(want, float):
                assert abs(got - want) <= 1e-6 * max(1.0, abs(want))
            else:
                assert got == want


def test_split_pairing_equals_plain_join(spark):
    """Small parts split most teams; the pairs must not change."""
    t = load_tables(spark, data_dir("odd"))
    plain = sorted(map(tuple, scopes.team_nonresponders(
        t.challenges, t.profiles, t.responses, pairs_per_part=10**9).collect()), key=str)
    salted = sorted(map(tuple, scopes.team_nonresponders(
        t.challenges, t.profiles, t.responses, pairs_per_part=7).collect()), key=str)
    assert plain == salted and plain
