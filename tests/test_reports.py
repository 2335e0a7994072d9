"""Hand-built fixtures for ordering and null rules, sketches, and shared expressions."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from coachlytics.functions.expressions import exact_percent
from coachlytics.operators import directory, participation, sketches
from coachlytics.schemas import AUTH_USERS, CHALLENGES, PODS, PROFILES, RESPONSES, TEAMS
from coachlytics.sources.tables import SchemaMismatch, load_tables, read_table
from tests.conftest import data_dir


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def hand(spark):
    """A small made-up service: two teams, four pods, six profiles, eight responses."""
    teams = spark.createDataFrame([(1, "acme.test"), (2, "Beta.test,beta.example"),
                                   (3, "notacme.test")], TEAMS)
    pods = spark.createDataFrame([(10, "red", 1), (11, "blue", 1), (12, "empty", 1),
                                  (20, "red", 2)], PODS)
    profiles = spark.createDataFrame([
        ("u1", "u1@acme.test", "u1", 1, 10, "POD_MEMBER", True),
        ("u2", "u2@acme.test", "u2", 1, 10, "POD_MEMBER", True),
        ("u3", "u3@acme.test", "u3", 1, 11, "POD_MEMBER", True),
        ("u4", "u4@acme.test", "u4", 1, None, "POD_MEMBER", True),
        ("u5", "u5@acme.test", "u5", 1, 10, "TEAM_ADMIN", True),
        ("u6", "u6@beta.test", "u6", 2, 20, "POD_MEMBER", True)], PROFILES)
    auth = spark.createDataFrame([
        ("u1", "u1@acme.test"), ("u2", "new2@acme.test"), ("u3", "u3@acme.test"),
        ("u5", "u5@acme.test"), ("u6", "u6@beta.test"), ("x1", "x@\tBETA.TEST\t"),
        ("x2", "y@b_ta"), ("x3", "z@none.test")], AUTH_USERS)
    day = dt.date.fromisoformat
    challenges = spark.createDataFrame([
        (100, 1, "q100", "a", "r", day("2024-03-01"), ts("2024-01-01 00:00:00")),
        (101, 1, "q101", "a", "r", day("2024-03-10"), ts("2024-01-02 00:00:00")),
        (102, 1, "q102", "a", "r", day("2024-03-20"), ts("2024-01-03 00:00:00")),
        (103, 1, "q103", "a", "r", day("2024-03-31"), ts("2024-01-04 00:00:00")),
        (104, 1, "q104", "a", "r", day("2024-04-05"), ts("2024-01-05 00:00:00")),
        (200, 2, "q200", "a", "r", day("2024-01-15"), ts("2024-01-06 00:00:00"))], CHALLENGES)
    r = [(1, 101, "u1", 8.0, "2024-03-10 09:00:00"), (2, 102, "u1", 6.0, "2024-03-20 09:00:00"),
         (3, 102, "u1", 4.0, "2024-03-20 09:01:00"), (4, 103, "u1", 10.0, "2024-03-31 09:00:00"),
         (5, 100, "u2", 2.0, "2024-03-01 09:00:00"), (6, 101, "u3", None, "2024-03-10 10:00:00"),
         (7, 101, "u5", 9.0, "2024-03-10 11:00:00"), (8, 200, "u6", 7.0, "2024-01-15 09:00:00")]
    responses = spark.createDataFrame(
        [(i, c, u, "text", s, None, ts(t), ts(t)) for i, c, u, s, t in r]
        + [(4, 103, "u1", "text", 10.0, None, ts("2024-03-31 09:00:00"),
            ts("2024-03-31 09:00:00"))], RESPONSES)
    return dict(teams=teams, pods=pods, profiles=profiles, auth=auth, challenges=challenges,
                responses=responses)


AS_OF = "2024-03-31 12:00:00"


def test_response_rates(hand):
    users = {r["user_id"]: (r["total_challenges"], r["total_responses"], r["response_rate"])
             for r in participation.user_response_rates(hand["profiles"], hand["challenges"],
                                                        hand["responses"], AS_OF).collect()}
    assert users == {"u1": (3, 4, 133.33), "u3": (3, 1, 33.33), "u2": (3, 0, 0.0),
                     "u4": (3, 0, 0.0), "u6": (0, 0, 0.0)}
    pods = {r["pod_id"]: (r["total_challenges"], r["total_responses"], r["response_rate"])
            for r in participation.pod_response_rates(hand["pods"], hand["profiles"],
                                                      hand["challenges"], hand["responses"],
                                                      AS_OF).collect()}
    assert pods == {10: (7, 4, 57.14), 11: (3, 1, 33.33), 12: (3, 0, 0.0), 20: (0, 0, 0.0)}
    ordered = [r["response_rate"] for r in participation.user_response_rates(
        hand["profiles"], hand["challenges"], hand["responses"], AS_OF).collect()]
    assert ordered == sorted(ordered, reverse=True)


def test_trend_first_point_equals_rates(hand):
    trend = participation.response_rate_trend(hand["profiles"], hand["challenges"],
                                              hand["responses"], AS_OF, weeks=3)
    first = {r["user_id"]: (r["total_challenges"], r["total_responses"], r["response_rate"])
             for r in trend.where(F.col("as_of") == F.lit(AS_OF).cast("timestamp")).collect()}
    rates = {r["user_id"]: (r["total_challenges"], r["total_responses"], r["response_rate"])
             for r in participation.user_response_rates(hand["profiles"], hand["challenges"],
                                                        hand["responses"], AS_OF).collect()}
    assert first == rates
    assert trend.count() == 3 * len(rates)


def test_roster_uses_identity_email(hand):
    got = {r["id"]: (r["email"], r["pod_name"]) for r in directory.team_roster(
        hand["profiles"], hand["pods"], hand["auth"], team_id=1).collect()}
    assert got["u2"] == ("new2@acme.test", "red") and got["u4"] == (None, None)


def test_exact_percent(spark):
    rows = [(r, c) for c in range(1, 300) for r in range(0, c + 1)] + [(23, 160), (5, 0)]
    df = spark.createDataFrame(rows, "r long, c long").select(
        "r", "c", exact_percent(F.col("r"), F.col("c")).alias("p"))
    for row in df.collect():
        r, c, p = row
        if c == 0:
            assert p == 0.0
        else:
            assert p == ((20000 * r + c) // (2 * c)) / 100.0
    assert dict(((r, c), p) for r, c, p in df.collect())[(23, 160)] == 14.38


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_estimate_within_bounds(spark, folder):
    t = load_tables(spark, data_dir(folder))
    est = sketches.approx_daily_active_members(t.profiles, t.responses).toPandas()
    exact = (t.responses.join(t.profiles.select(F.col("id").alias("user_id"), "team_id"), "user_id")
             .groupBy("team_id", F.to_date("created_at").alias("day"))
             .agg(F.countDistinct("user_id").alias("n")).toPandas())
    both = est.merge(exact, on=["team_id", "day"], how="outer")
    assert both["n"].notna().all() and both["active_estimate"].notna().all()
    err = (both["active_estimate"] - both["n"]).abs() / both["n"]
    assert (both.loc[both["n"] <= 100, "active_estimate"] == both.loc[both["n"] <= 100, "n"]).all()
    assert err.max() <= 0.15 and (err <= 0.05).mean() >= 0.99


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_quantiles_within_rank_tolerance(spark, folder):
    t = load_tables(spark, data_dir(folder))
    got = {r["team_id"]: r for r in sketches.score_quantiles_by_team(t.profiles, t.responses).collect()}
    scores = (t.responses.where(F.col("grade_score").isNotNull()).dropDuplicates(["id"])
              .join(t.profiles.select(F.col("id").alias("user_id"), "team_id"), "user_id")
              .select("team_id", "grade_score").toPandas())
    assert set(got) == set(scores["team_id"])
    for team, part in scores.groupby("team_id"):
        values = sorted(part["grade_score"])
        n = len(values)
        assert got[team]["graded"] == n
        tol = max(1, 0.01 * n)
        for q, name in ((0.5, "median"), (0.9, "p90")):
            target = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(1, n + 1) if abs(i - target) <= tol}
            assert got[team][name] in allowed


def test_schema_mismatch_fails(spark, tmp_path):
    pd.DataFrame({"id": ["not a number"], "domain": ["x"]}).to_parquet(tmp_path / "teams.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "teams")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_response_latency_against_pandas(spark, folder):
    base = data_dir(folder)
    t = load_tables(spark, base)
    got = {r["user_id"]: r for r in
           participation.response_latency(t.profiles, t.challenges, t.responses).collect()}
    prof = pd.read_parquet(f"{base}/profiles.parquet")
    chal = pd.read_parquet(f"{base}/challenges.parquet")
    resp = pd.read_parquet(f"{base}/responses.parquet")
    members = prof[prof["role"] == "POD_MEMBER"][["id", "team_id"]].rename(columns={"id": "user_id"})
    first = resp.groupby(["user_id", "challenge_id"], as_index=False)["created_at"].min()
    chal = chal[chal["challenge_date"].notna()][["id", "team_id", "challenge_date"]].rename(
        columns={"id": "challenge_id"})
    x = first.merge(chal, on="challenge_id").merge(members, on=["user_id", "team_id"])
    midnight = pd.to_datetime(x["challenge_date"]).dt.tz_localize("UTC")
    x["hours"] = (x["created_at"] - midnight).dt.total_seconds() / 3600.0
    assert set(got) == set(members["user_id"])
    for user, part in x.groupby("user_id"):
        row = got[user]
        values = sorted(part["hours"])
        n = len(values)
        assert row["answered"] == n
        assert abs(row["within_day_share"] - (part["hours"] <= 24).mean()) < 1e-9
        tol = max(1, n // 10_000)
        for q, name in ((0.5, "median_hours"), (0.9, "p90_hours")):
            target = math.ceil(q * n)
            allowed = {round(values[i - 1], 6) for i in range(1, n + 1) if abs(i - target) <= tol}
            assert round(row[name], 6) in allowed
    for user in set(members["user_id"]) - set(x["user_id"]):
        assert got[user]["answered"] == 0 and got[user]["median_hours"] is None
