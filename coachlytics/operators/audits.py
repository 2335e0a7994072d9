"""Data-quality audits and the per-team account summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.schemas import POD_MEMBER, TEAM_ADMIN


def _violations(child: DataFrame, key: str, ref: str, parent: DataFrame, parent_key: str,
                check: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``ref`` matches no ``parent_key``."""
    parents = parent.select(F.col(parent_key).alias(ref)).distinct()
    bad = child.where(F.col(ref).isNotNull()).join(parents, ref, "left_anti")
    return bad.select(F.lit(check).alias("check"), F.col(key).cast("string").alias("row_key"))


def reference_audit(teams: DataFrame, pods: DataFrame, profiles: DataFrame,
                    challenges: DataFrame, responses: DataFrame) -> DataFrame:
    """Every row whose reference points to a missing parent, and members in another team's pod."""
    resp = responses.select("id", "challenge_id", "user_id").distinct()
    prof = profiles.select("id", "team_id", "pod_id")
    pod_team = pods.select(F.col("id").alias("pod_id"), F.col("team_id").alias("pod_team_id"))
    other_team = (prof.join(pod_team, "pod_id")
                  .where(F.col("pod_team_id") != F.col("team_id"))
                  .select(F.lit("profile_pod_other_team").alias("check"),
                          F.col("id").alias("row_key")))
    parts = [
        _violations(resp, "id", "challenge_id", challenges, "id", "response_no_challenge"),
        _violations(resp, "id", "user_id", profiles, "id", "response_no_profile"),
        _violations(prof, "id", "team_id", teams, "id", "profile_no_team"),
        _violations(pods, "id", "team_id", teams, "id", "pod_no_team"),
        _violations(challenges, "id", "team_id", teams, "id", "challenge_no_team"),
        _violations(prof, "id", "pod_id", pods, "id", "profile_no_pod"),
        other_team,
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_response_audit(responses: DataFrame) -> DataFrame:
    """(challenge_id, user_id) pairs holding two or more distinct response ids.

    Pairs are counted first and only those with several ids collect their
    ids, so the list step never sees an ordinary pair.
    """
    rows = responses.select("id", "challenge_id", "user_id", "grade_score",
                            "created_at").distinct()
    counts = (rows.groupBy("challenge_id", "user_id").agg(F.count("*").alias("rows"))
              .where(F.col("rows") >= 2))
    dup_rows = rows.join(counts.select("challenge_id", "user_id"), ["challenge_id", "user_id"],
                         "left_semi")
    return dup_rows.groupBy("challenge_id", "user_id").agg(
        F.sort_array(F.collect_list("id")).alias("response_ids"),
        F.count("*").alias("rows"),
        F.count("grade_score").alias("graded"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


def team_summary(teams: DataFrame, pods: DataFrame, profiles: DataFrame,
                 challenges: DataFrame, responses: DataFrame) -> DataFrame:
    """Per team: roster size by role, pods, challenges, responses, graded and last activity."""
    pod_n = pods.groupBy("team_id").agg(F.count("*").alias("pods"))
    role = F.col("role")
    people = profiles.groupBy("team_id").agg(
        F.count(F.when(role == POD_MEMBER, 1)).alias("members"),
        F.count(F.when(role == TEAM_ADMIN, 1)).alias("admins"),
        F.count(F.when(~role.isin(POD_MEMBER, TEAM_ADMIN) | role.isNull(), 1)).alias("other_roles"))
    chal_n = challenges.groupBy("team_id").agg(F.count("*").alias("challenges"))
    per_user = (responses.select("id", "user_id", "grade_score", "created_at")
                .distinct().groupBy("user_id")
                .agg(F.count("*").alias("n"), F.count("grade_score").alias("g"),
                     F.max("created_at").alias("last")))
    activity = (per_user.join(profiles.select(F.col("id").alias("user_id"), "team_id"), "user_id")
                .groupBy("team_id")
                .agg(F.sum("n").alias("responses"), F.sum("g").alias("graded"),
                     F.max("last").alias("last_response_at")))
    out = (teams.select(F.col("id").alias("team_id"))
           .join(pod_n, "team_id", "left").join(people, "team_id", "left")
           .join(chal_n, "team_id", "left").join(activity, "team_id", "left"))
    counts = ["pods", "members", "admins", "other_roles", "challenges", "responses", "graded"]
    return out.select("team_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in counts], "last_response_at")


# DuckDB reference SQL over the raw tables.
REFERENCE_AUDIT_SQL = r"""
WITH r AS (SELECT DISTINCT id, challenge_id, user_id FROM responses)
SELECT 'response_no_challenge' AS "check", CAST(id AS VARCHAR) AS row_key FROM r
 WHERE challenge_id IS NOT NULL AND challenge_id NOT IN (SELECT id FROM challenges)
UNION ALL
SELECT 'response_no_profile', CAST(id AS VARCHAR) FROM r
 WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM profiles)
UNION ALL
SELECT 'profile_no_team', id FROM profiles
 WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM teams)
UNION ALL
SELECT 'pod_no_team', CAST(id AS VARCHAR) FROM pods
 WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM teams)
UNION ALL
SELECT 'challenge_no_team', CAST(id AS VARCHAR) FROM challenges
 WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM teams)
UNION ALL
SELECT 'profile_no_pod', id FROM profiles
 WHERE pod_id IS NOT NULL AND pod_id NOT IN (SELECT id FROM pods)
UNION ALL
SELECT 'profile_pod_other_team', p.id FROM profiles p JOIN pods ON pods.id = p.pod_id
 WHERE pods.team_id <> p.team_id
"""

DUPLICATE_RESPONSE_AUDIT_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM responses)
SELECT challenge_id, user_id, list(id ORDER BY id) AS response_ids, COUNT(*) AS rows,
       COUNT(grade_score) AS graded, CAST(MIN(created_at) AS TIMESTAMP) AS first_created_at,
       CAST(MAX(created_at) AS TIMESTAMP) AS last_created_at
FROM r GROUP BY challenge_id, user_id HAVING COUNT(*) >= 2
"""

TEAM_SUMMARY_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM responses),
act AS (SELECT p.team_id, COUNT(*) AS responses, COUNT(r.grade_score) AS graded,
               MAX(r.created_at) AS last_response_at
        FROM r JOIN profiles p ON p.id = r.user_id GROUP BY p.team_id)
SELECT t.id AS team_id,
       (SELECT COUNT(*) FROM pods WHERE pods.team_id = t.id) AS pods,
       (SELECT COUNT(*) FROM profiles p WHERE p.team_id = t.id AND p.role = 'POD_MEMBER') AS members,
       (SELECT COUNT(*) FROM profiles p WHERE p.team_id = t.id AND p.role = 'TEAM_ADMIN') AS admins,
       (SELECT COUNT(*) FROM profiles p WHERE p.team_id = t.id
          AND (p.role IS NULL OR p.role NOT IN ('POD_MEMBER', 'TEAM_ADMIN'))) AS other_roles,
       (SELECT COUNT(*) FROM challenges c WHERE c.team_id = t.id) AS challenges,
       COALESCE(act.responses, 0) AS responses, COALESCE(act.graded, 0) AS graded,
       CAST(act.last_response_at AS TIMESTAMP) AS last_response_at
FROM teams t LEFT JOIN act ON act.team_id = t.id
"""
