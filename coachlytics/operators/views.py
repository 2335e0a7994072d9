"""Single page views: what a caller may see of a challenge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.operators.fanout import PAIRS_PER_PART, pair_within_team
from coachlytics.schemas import POD_MEMBER, TEAM_ADMIN

_RESPONSE_VALUES = ("response_text", "grade_score", "grade_critique", "created_at")


def last_answered(responses: DataFrame) -> DataFrame:
    """For each author, a view of the challenge of their latest response (by id)."""
    return responses.groupBy(F.col("user_id").alias("caller_id")).agg(
        F.max_by("challenge_id", "id").alias("challenge_id"))


def challenge_views(requests: DataFrame, profiles: DataFrame, responses: DataFrame,
                    pairs_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """Who answered with what, and who has not, for each ``(caller_id, challenge_id)``.

    A pod member sees the profiles of their own pod, a team admin all pod
    members of the team, anyone else nobody. Each visible profile comes with
    its responses to the challenge, drafts included, or once with nulls.
    Groups with many viewers are split by pairs of viewer and profile. Profiles carry
    the challenges they answered, so that only pairs with a response are looked up.
    """
    pod = F.struct("team_id", "pod_id")
    team = F.struct("team_id", F.lit(None).cast("long").alias("pod_id"))
    has_pod, is_member = F.col("pod_id").isNotNull(), F.col("role") == POD_MEMBER
    # Scopes are compared as text, because a team-wide one has no pod.
    callers = profiles.select(
        F.col("id").alias("caller_id"),
        F.to_json(F.when(is_member & has_pod, pod).when(F.col("role") == TEAM_ADMIN, team))
        .alias("scope"))
    visible = profiles.select(
        F.col("id").alias("user_id"), "email", "name",
        F.explode(F.array_compact(F.array(F.to_json(F.when(has_pod, pod)),
                                          F.to_json(F.when(is_member, team))))).alias("team_id"))
    asked = (requests.select("caller_id", "challenge_id").distinct().join(callers, "caller_id")
             .where(F.col("scope").isNotNull()).withColumnRenamed("scope", "team_id"))
    given = responses.join(asked.select("challenge_id").distinct(), "challenge_id", "left_semi")
    answered = given.groupBy("user_id").agg(F.collect_set("challenge_id").alias("answered"))
    seen = pair_within_team(visible.join(answered, "user_id", "left"), asked, "user_id",
                            pairs_per_part).drop("team_id")
    has_answer = F.coalesce(F.array_contains("answered", F.col("challenge_id")), F.lit(False))
    answers = (given.select("challenge_id", "user_id", F.col("id").alias("response_id"), *_RESPONSE_VALUES)
               .repartition("challenge_id", "user_id").distinct())
    with_answer = seen.where(has_answer).join(answers, ["challenge_id", "user_id"])
    return with_answer.unionByName(seen.where(~has_answer), allowMissingColumns=True).select(
        "caller_id", "challenge_id", "user_id", "email", "name", "response_id", *_RESPONSE_VALUES)


# DuckDB reference SQL over the raw tables, for the views of ``last_answered``.
LAST_ANSWERED_VIEWS_SQL = r"""
WITH asked AS (SELECT user_id AS caller_id, arg_max(challenge_id, id) AS challenge_id
               FROM responses GROUP BY user_id),
seen AS (
  SELECT caller_id, challenge_id, p.id AS user_id, p.email, p.name
  FROM asked JOIN profiles c ON c.id = caller_id
  JOIN profiles p ON p.team_id = c.team_id
   AND ((c.role = 'POD_MEMBER' AND p.pod_id = c.pod_id)
        OR (c.role = 'TEAM_ADMIN' AND p.role = 'POD_MEMBER')))
SELECT caller_id, seen.challenge_id, seen.user_id, email, name, r.id AS response_id,
       response_text, grade_score, grade_critique, created_at
FROM seen LEFT JOIN (SELECT DISTINCT * FROM responses) r
  ON r.challenge_id = seen.challenge_id AND r.user_id = seen.user_id
"""
