"""Scorecards: one row per member or pod combining all-time scores with recent response rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.operators.leaderboards import member_totals, pod_leaderboard
from coachlytics.operators.participation import pod_response_rates, user_response_rates
from coachlytics.schemas import POD_MEMBER


def member_scorecard(profiles: DataFrame, challenges: DataFrame, responses: DataFrame,
                     as_of, days: int = 30) -> DataFrame:
    """Per pod member: all-time score total and response count, and the window response rate."""
    rates = user_response_rates(profiles, challenges, responses, as_of, days).select(
        "user_id", F.col("total_challenges").alias("window_challenges"),
        F.col("total_responses").alias("window_responses"), "response_rate")
    members = profiles.where(F.col("role") == POD_MEMBER).select(
        F.col("id").alias("user_id"), "team_id", "email")
    totals = member_totals(responses)
    joined = members.join(totals, "user_id", "left").join(rates, "user_id", "left")
    return joined.select(
        "user_id", "team_id", "email", "total_score",
        F.coalesce(F.col("all_responses"), F.lit(0)).cast("long").alias("all_responses"),
        "window_challenges", "window_responses", "response_rate")


def pod_scorecard(pods: DataFrame, profiles: DataFrame, challenges: DataFrame,
                  responses: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per pod: all-time mean grade (own-team members) and the window response rate (any team)."""
    scores = pod_leaderboard(profiles, pods, responses).select(
        "pod_id", F.col("total_score").alias("avg_score"))
    rates = pod_response_rates(pods, profiles, challenges, responses, as_of, days).select(
        "pod_id", "total_challenges", "total_responses", "response_rate")
    base = pods.select(F.col("id").alias("pod_id"), "team_id", F.col("name").alias("pod_name"))
    joined = base.join(scores, "pod_id", "left").join(rates, "pod_id", "left")
    return joined.select("pod_id", "team_id", "pod_name", "avg_score", "total_challenges",
                         "total_responses", "response_rate")


# DuckDB reference SQL over the raw tables; @AS_OF@ is the reporting instant.
MEMBER_SCORECARD_SQL = r"""
WITH uniq AS (SELECT DISTINCT id, challenge_id, user_id, grade_score FROM responses),
recent AS (SELECT id AS challenge_id, team_id FROM challenges
           WHERE CAST(challenge_date AS TIMESTAMP) >= TIMESTAMP '@AS_OF@' - INTERVAL 30 DAY
             AND CAST(challenge_date AS TIMESTAMP) <= TIMESTAMP '@AS_OF@'),
parts AS (
  SELECT m.id AS user_id, m.team_id, m.email,
         (SELECT SUM(grade_score) FROM uniq WHERE uniq.user_id = m.id) AS total_score,
         (SELECT COUNT(*) FROM uniq WHERE uniq.user_id = m.id) AS all_responses,
         (SELECT COUNT(*) FROM recent WHERE recent.team_id = m.team_id) AS c,
         (SELECT COUNT(*) FROM uniq JOIN recent USING (challenge_id)
          WHERE uniq.user_id = m.id AND recent.team_id = m.team_id) AS n
  FROM profiles m WHERE m.role = 'POD_MEMBER')
SELECT user_id, team_id, email, total_score, all_responses, c AS window_challenges,
       n AS window_responses, CASE WHEN c = 0 THEN 0.0 ELSE ((20000 * n + c) // (2 * c)) / 100.0 END AS response_rate
FROM parts
"""

POD_SCORECARD_SQL = r"""
WITH uniq AS (SELECT DISTINCT id, challenge_id, user_id, grade_score FROM responses),
recent AS (SELECT id AS challenge_id, team_id FROM challenges
           WHERE CAST(challenge_date AS TIMESTAMP) >= TIMESTAMP '@AS_OF@' - INTERVAL 30 DAY
             AND CAST(challenge_date AS TIMESTAMP) <= TIMESTAMP '@AS_OF@'),
member_of AS (SELECT id AS user_id, pod_id, team_id FROM profiles WHERE role = 'POD_MEMBER'),
answers AS (SELECT member_of.pod_id, uniq.id, uniq.user_id, uniq.challenge_id
            FROM uniq JOIN member_of USING (user_id) JOIN recent USING (challenge_id)
            JOIN pods ON pods.id = member_of.pod_id AND pods.team_id = recent.team_id),
own AS (SELECT member_of.pod_id, uniq.grade_score
        FROM uniq JOIN member_of USING (user_id)
        JOIN pods ON pods.id = member_of.pod_id AND pods.team_id = member_of.team_id),
parts AS (
  SELECT pods.id AS pod_id, pods.team_id, pods.name AS pod_name,
         (SELECT AVG(grade_score) FROM own WHERE own.pod_id = pods.id) AS avg_score,
         (SELECT COUNT(*) FROM member_of WHERE member_of.pod_id = pods.id) AS m,
         (SELECT COUNT(*) FROM recent WHERE recent.team_id = pods.team_id) AS c,
         (SELECT COUNT(*) FROM answers WHERE answers.pod_id = pods.id) AS r,
         (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, challenge_id FROM answers
                                WHERE answers.pod_id = pods.id)) AS k
  FROM pods),
totals AS (SELECT *, greatest(m, 1) * c + r - k AS t FROM parts)
SELECT pod_id, team_id, pod_name, avg_score, t AS total_challenges, r AS total_responses,
       CASE WHEN t = 0 THEN 0.0 ELSE ((20000 * r + t) // (2 * t)) / 100.0 END AS response_rate
FROM totals
"""
