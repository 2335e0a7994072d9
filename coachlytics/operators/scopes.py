"""Who answered a challenge and who did not, per pod and per team.

A scope is a challenge together with one pod of its team (pod scope) or
with the whole team (team scope). Responders and non-responders of a scope
partition its population, and "answered" means any response row, a draft
included, whatever its date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.functions.params import as_date
from coachlytics.operators.fanout import PAIRS_PER_PART, pair_within_team
from coachlytics.schemas import POD_MEMBER

_RESPONSE_VALUES = ("response_text", "grade_score", "grade_critique", "created_at")


def _responses(responses: DataFrame) -> DataFrame:
    """One row per response id, values exactly as stored (rows sharing an id are copies)."""
    return responses.dropDuplicates(["id"]).select(
        "challenge_id", "user_id", F.col("id").alias("response_id"), *_RESPONSE_VALUES)


def _challenges(challenges: DataFrame) -> DataFrame:
    return challenges.select(F.col("id").alias("challenge_id"), "team_id")


def _pod_profiles(profiles: DataFrame, pods: DataFrame) -> DataFrame:
    """Profiles (any role) placed in a pod of their own team."""
    pod_team = pods.select(F.col("id").alias("pod_id"), "team_id")
    return profiles.select(F.col("id").alias("user_id"), "team_id", "pod_id", "email", "name",
                           "role").join(pod_team, ["pod_id", "team_id"])


def _answered_pairs(responses: DataFrame) -> DataFrame:
    return responses.select("challenge_id", "user_id").distinct()


def pod_responses(challenges: DataFrame, pods: DataFrame, profiles: DataFrame,
                  responses: DataFrame) -> DataFrame:
    """For every challenge and pod of its team, the responses by profiles of that pod (any role)."""
    authors = _pod_profiles(profiles, pods)
    rows = (_responses(responses).join(_challenges(challenges), "challenge_id")
            .join(authors, ["user_id", "team_id"]))
    return rows.select("challenge_id", "team_id", "pod_id", "user_id", "response_id",
                       *_RESPONSE_VALUES, "email", "name", "role")


def team_responses(challenges: DataFrame, profiles: DataFrame, responses: DataFrame) -> DataFrame:
    """For every challenge, the responses by its team's pod members, with or without a pod."""
    members = profiles.where(F.col("role") == POD_MEMBER).select(
        F.col("id").alias("user_id"), "team_id", "email", "name", "pod_id")
    rows = (_responses(responses).join(_challenges(challenges), "challenge_id")
            .join(members, ["user_id", "team_id"]))
    return rows.select("challenge_id", "team_id", "user_id", "response_id", *_RESPONSE_VALUES,
                       "email", "name", "pod_id")


def pod_nonresponders(challenges: DataFrame, pods: DataFrame, profiles: DataFrame,
                      responses: DataFrame, pairs_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """For every challenge and pod of its team, the pod's profiles with no response to it."""
    people = _pod_profiles(profiles, pods)
    pairs = pair_within_team(people, _challenges(challenges), "user_id", pairs_per_part)
    missing = pairs.join(_answered_pairs(responses), ["challenge_id", "user_id"], "left_anti")
    return missing.select("challenge_id", "team_id", "pod_id", "user_id", "email", "name", "role")


def team_nonresponders(challenges: DataFrame, profiles: DataFrame, responses: DataFrame,
                       pairs_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """For every challenge, its team's pod members who have not responded at all."""
    members = profiles.where(F.col("role") == POD_MEMBER).select(
        F.col("id").alias("user_id"), "team_id", "email", "name", "pod_id")
    pairs = pair_within_team(members, _challenges(challenges), "user_id", pairs_per_part)
    missing = pairs.join(_answered_pairs(responses), ["challenge_id", "user_id"], "left_anti")
    return missing.select("challenge_id", "team_id", "user_id", "email", "name", "pod_id")


def nonresponder_digest(challenges: DataFrame, profiles: DataFrame, responses: DataFrame,
                        day, pairs_per_part: int = PAIRS_PER_PART,
                        with_part: bool = False) -> DataFrame:
    """The day's reminder list: per challenge dated ``day``, pod members who have not answered.

    ``with_part`` adds ``team_part``, for writing the list by team.
    """
    todays = challenges.where(F.col("challenge_date") == F.lit(as_date(day))).select(
        F.col("id").alias("challenge_id"), "team_id", "challenge_question")
    members = profiles.where(F.col("role") == POD_MEMBER).select(
        F.col("id").alias("user_id"), "team_id", "email", "name")
    pairs = pair_within_team(members, todays, "user_id", pairs_per_part, keep_part=with_part)
    answered = responses.join(todays.select("challenge_id"), "challenge_id", "left_semi")
    missing = pairs.join(_answered_pairs(answered), ["challenge_id", "user_id"], "left_anti")
    return missing.select("team_id", "challenge_id", "challenge_question", "user_id", "email",
                          "name", *(["team_part"] if with_part else []))


# DuckDB reference SQL over the raw tables; @DAY@ is the digest's day.
POD_RESPONSES_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM responses)
SELECT c.id AS challenge_id, c.team_id, pods.id AS pod_id, r.user_id, r.id AS response_id,
       r.response_text, r.grade_score, r.grade_critique, CAST(r.created_at AS TIMESTAMP) AS created_at,
       p.email, p.name, p.role
FROM challenges c
JOIN pods ON pods.team_id = c.team_id
JOIN profiles p ON p.team_id = c.team_id AND p.pod_id = pods.id
JOIN r ON r.challenge_id = c.id AND r.user_id = p.id
"""

TEAM_RESPONSES_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM responses)
SELECT c.id AS challenge_id, c.team_id, r.user_id, r.id AS response_id, r.response_text,
       r.grade_score, r.grade_critique, CAST(r.created_at AS TIMESTAMP) AS created_at,
       p.email, p.name, p.pod_id
FROM challenges c
JOIN profiles p ON p.team_id = c.team_id AND p.role = 'POD_MEMBER'
JOIN r ON r.challenge_id = c.id AND r.user_id = p.id
"""

POD_NONRESPONDERS_SQL = r"""
SELECT c.id AS challenge_id, c.team_id, pods.id AS pod_id, p.id AS user_id, p.email, p.name, p.role
FROM challenges c
JOIN pods ON pods.team_id = c.team_id
JOIN profiles p ON p.team_id = c.team_id AND p.pod_id = pods.id
WHERE NOT EXISTS (SELECT 1 FROM responses r WHERE r.challenge_id = c.id AND r.user_id = p.id)
"""

TEAM_NONRESPONDERS_SQL = r"""
SELECT c.id AS challenge_id, c.team_id, p.id AS user_id, p.email, p.name, p.pod_id
FROM challenges c
JOIN profiles p ON p.team_id = c.team_id AND p.role = 'POD_MEMBER'
WHERE NOT EXISTS (SELECT 1 FROM responses r WHERE r.challenge_id = c.id AND r.user_id = p.id)
"""

NONRESPONDER_DIGEST_SQL = r"""
SELECT c.team_id, c.id AS challenge_id, c.challenge_question, p.id AS user_id, p.email, p.name
FROM challenges c
JOIN profiles p ON p.team_id = c.team_id AND p.role = 'POD_MEMBER'
WHERE c.challenge_date = DATE '@DAY@'
  AND NOT EXISTS (SELECT 1 FROM responses r WHERE r.challenge_id = c.id AND r.user_id = p.id)
"""
