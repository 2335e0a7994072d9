"""Identities, profiles, pods and teams: lookups, rosters and domain matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.functions.domains import (
    fold_case, matching_teams, probe_lengths, probe_of_email, substring_index, substring_pairs)
from coachlytics.functions.expressions import email_domain, trim_space
from coachlytics.schemas import PROFILES


def resolve_callers(auth_users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every identity with its profile's team, pod and role (nulls without a profile)."""
    prof = profiles.select(F.col("id").alias("pid"), "team_id", "pod_id", "role")
    joined = auth_users.join(prof, auth_users["id"] == prof["pid"], "left")
    return joined.select(auth_users["id"], auth_users["email"], "team_id", "pod_id", "role")


def lookup_profiles(auth_users: DataFrame, profiles: DataFrame) -> DataFrame:
    """The whole profile for every identity id; all nulls when there is none."""
    probes = auth_users.select(F.col("id").alias("lookup_id"))
    joined = probes.join(profiles, probes["lookup_id"] == profiles["id"], "left")
    return joined.select("lookup_id", *[profiles[f.name] for f in PROFILES.fields])


def team_pods(pods: DataFrame, team_id=None) -> DataFrame:
    """All pods of a team (or of every team), empty pods included."""
    out = pods.select("id", "name", "team_id")
    return out if team_id is None else out.where(F.col("team_id") == F.lit(team_id))


def team_roster(profiles: DataFrame, pods: DataFrame, auth_users: DataFrame,
                team_id=None) -> DataFrame:
    """Every profile of a team with its pod's name and the identity's current email.

    The email is the identity's, null when there is no identity, even if the
    profile stores one. The pod is looked up whatever its team.
    """
    prof = profiles if team_id is None else profiles.where(F.col("team_id") == F.lit(team_id))
    ident = auth_users.select(F.col("id").alias("aid"), F.col("email").alias("identity_email"))
    pod_names = pods.select(F.col("id").alias("pid"), F.col("name").alias("pod_name"))
    joined = (prof.join(ident, prof["id"] == ident["aid"], "left")
              .join(pod_names, prof["pod_id"] == pod_names["pid"], "left"))
    return joined.select("id", F.col("identity_email").alias("email"), "name", "team_id",
                         "pod_id", "role", "onboarding_complete", "pod_name")


def email_probes(auth_users: DataFrame) -> DataFrame:
    """Distinct non-empty domain probes of identity emails."""
    probes = auth_users.where(F.col("email").contains("@")).select(
        probe_of_email(F.col("email")).alias("probe"))
    return probes.where(F.col("probe") != "").distinct()


def match_team_domain(auth_users: DataFrame, teams: DataFrame) -> DataFrame:
    """Each distinct identity mail domain with the lowest team whose domain contains it.

    Case is ignored: probes differing only in case are separate rows with
    the same team. In a probe, '%' stands for any text and '_' for any one
    character. Null when no team matches.
    """
    probes = email_probes(auth_users).withColumn("piece", fold_case(F.col("probe")))
    return probes.join(matching_teams(probes, "probe", teams), "piece", "left").select(
        "probe", F.col("first_team_id").alias("team_id"))


def signup_team_resolution(auth_users: DataFrame, profiles: DataFrame,
                           teams: DataFrame) -> DataFrame:
    """For every identity without a profile, the team it would join or why it cannot."""
    waiting = auth_users.join(profiles.select("id"), "id", "left_anti")
    probe = email_domain(F.col("email"))
    with_probe = waiting.select("id", "email", probe.alias("probe"))
    index = substring_index(teams, probe_lengths(with_probe, "probe"))
    joined = with_probe.join(index, fold_case(with_probe["probe"]) == index["piece"], "left")
    matches = F.coalesce(F.col("team_count"), F.lit(0)).cast("long")
    status = (F.when(F.col("email").isNull(), "no_email")
              .when(~F.col("email").contains("@"), "no_at")
              .when(matches == 0, "team_not_found")
              .when(matches >= 2, "ambiguous")
              .otherwise("ok"))
    has_probe = F.col("email").isNotNull() & F.col("email").contains("@")
    return joined.select(
        "id", "email",
        F.when(has_probe, F.col("probe")).alias("probe"),
        F.when(has_probe, matches).alias("matches"),
        F.when(status == "ok", F.col("first_team_id")).alias("team_id"),
        status.alias("status"),
    )


def domain_overlap_audit(teams: DataFrame) -> DataFrame:
    """Team pairs where a sign-up at one team's domain would also match the other."""
    entries = teams.where(F.col("domain").isNotNull()).select(
        F.col("id").alias("team_id"),
        F.explode(F.split(F.col("domain"), ",")).alias("entry"))
    probes = (entries.select("team_id", fold_case(trim_space(F.col("entry"))).alias("probe"))
              .where(F.col("probe") != "").distinct())
    pairs = substring_pairs(teams, probe_lengths(probes, "probe")).withColumnRenamed(
        "team_id", "other_team_id")
    joined = probes.join(pairs, probes["probe"] == pairs["piece"])
    return joined.where(F.col("team_id") != F.col("other_team_id")).select(
        "team_id", "other_team_id", "probe")


def email_drift_audit(profiles: DataFrame, auth_users: DataFrame) -> DataFrame:
    """Profiles whose stored email no longer equals their identity's email."""
    ident = auth_users.select(F.col("id").alias("aid"), F.col("email").alias("identity_email"))
    joined = profiles.join(ident, profiles["id"] == ident["aid"], "left")
    kind = (F.when(F.col("aid").isNull(), "no_identity")
            .when(F.lower(F.col("email")) == F.lower(F.col("identity_email")), "case_only")
            .otherwise("changed"))
    differs = F.col("aid").isNull() | ~F.col("email").eqNullSafe(F.col("identity_email"))
    return joined.where(differs).select(
        "id", F.col("email").alias("profile_email"), "identity_email", kind.alias("kind"))


# DuckDB reference SQL over the raw tables.
RESOLVE_CALLERS_SQL = r"""
SELECT a.id, a.email, p.team_id, p.pod_id, p.role
FROM auth_users a LEFT JOIN profiles p ON p.id = a.id
"""

LOOKUP_PROFILES_SQL = r"""
SELECT a.id AS lookup_id, p.id, p.email, p.name, p.team_id, p.pod_id, p.role, p.onboarding_complete
FROM auth_users a LEFT JOIN profiles p ON p.id = a.id
"""

TEAM_PODS_SQL = r"""
SELECT id, name, team_id FROM pods
"""

TEAM_ROSTER_SQL = r"""
SELECT p.id, a.email, p.name, p.team_id, p.pod_id, p.role, p.onboarding_complete,
       pods.name AS pod_name
FROM profiles p
LEFT JOIN auth_users a ON a.id = p.id
LEFT JOIN pods ON pods.id = p.pod_id
"""

MATCH_TEAM_DOMAIN_SQL = r"""
WITH probes AS (
  SELECT DISTINCT regexp_replace(split_part(email, '@', 2),
                                 '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS probe
  FROM auth_users WHERE strpos(email, '@') > 0)
SELECT probe,
       (SELECT MIN(t.id) FROM teams t
        WHERE t.domain IS NOT NULL AND lower(t.domain) LIKE '%' || lower(probe) || '%') AS team_id
FROM probes WHERE probe <> ''
"""

SIGNUP_TEAM_RESOLUTION_SQL = r"""
WITH w AS (SELECT a.id, a.email,
                  CASE WHEN strpos(a.email, '@') > 0 THEN split_part(a.email, '@', 2) END AS probe
           FROM auth_users a
           WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.id = a.id)),
m AS (SELECT w.id, w.email, w.probe,
             CASE WHEN w.probe IS NOT NULL THEN
               (SELECT COUNT(*) FROM teams t WHERE t.domain IS NOT NULL
                  AND strpos(lower(t.domain), lower(w.probe)) > 0) END AS matches,
             CASE WHEN w.probe IS NOT NULL THEN
               (SELECT MIN(t.id) FROM teams t WHERE t.domain IS NOT NULL
                  AND strpos(lower(t.domain), lower(w.probe)) > 0) END AS first_team
      FROM w)
SELECT id, email, probe, matches,
       CASE WHEN matches = 1 THEN first_team END AS team_id,
       CASE WHEN email IS NULL THEN 'no_email'
            WHEN strpos(email, '@') = 0 THEN 'no_at'
            WHEN matches = 0 THEN 'team_not_found'
            WHEN matches >= 2 THEN 'ambiguous'
            ELSE 'ok' END AS status
FROM m
"""

DOMAIN_OVERLAP_AUDIT_SQL = r"""
WITH e AS (
  SELECT t.id AS team_id,
         lower(regexp_replace(x.entry, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS probe
  FROM teams t, unnest(string_split(t.domain, ',')) AS x(entry)
  WHERE t.domain IS NOT NULL)
SELECT DISTINCT e.team_id, o.id AS other_team_id, e.probe
FROM e JOIN teams o
  ON o.id <> e.team_id AND o.domain IS NOT NULL AND strpos(lower(o.domain), e.probe) > 0
WHERE e.probe <> ''
"""

EMAIL_DRIFT_AUDIT_SQL = r"""
SELECT p.id, p.email AS profile_email, a.email AS identity_email,
       CASE WHEN a.id IS NULL THEN 'no_identity'
            WHEN lower(p.email) = lower(a.email) THEN 'case_only'
            ELSE 'changed' END AS kind
FROM profiles p LEFT JOIN auth_users a ON a.id = p.id
WHERE a.id IS NULL OR p.email IS DISTINCT FROM a.email
"""
