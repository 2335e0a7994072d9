"""Applying batches of change requests to table snapshots.

Each operator takes the change log, the input snapshots, and returns
``(new_table_or_rows, statuses)``. ``statuses`` has one row per distinct
seq of the operator's kind: ``seq, kind, status`` with status one of
``ok``, ``malformed``, ``unauthorized``, ``no_match``, ``exists``,
``invalid_role`` or ``team_not_found``.

Rules shared by all operators:

* Actors are judged against the *input* snapshots; a role granted inside a
  batch authorizes nothing in that batch (see ``plans.replay`` for the
  one-request-at-a-time replay).
* Updates merge per key and field: the value of the highest-seq ``ok``
  record that supplies the field wins. ``max_by`` over a struct keeps an
  explicit null apart from "not supplied", and it is a partial aggregate,
  so one actor sending many requests is reduced map-side.
* New keys are ``max(existing id) + seq``: above every existing key,
  distinct per row, and computed without a global row numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlytics.functions.domains import fold_case, matching_teams
from coachlytics.functions.expressions import (
    email_domain, email_local_part, truthy_boolean, truthy_number, truthy_string)
from coachlytics.schemas import (
    ADMIN_KINDS, CHALLENGES, PODS, POD_MEMBER, PROFILES, RESPONSES, TEAM_ADMIN)
from coachlytics.session import cut_lineage
from coachlytics.sources.changes import parse_changes


def records_of(change_requests: DataFrame, kind: str) -> DataFrame:
    """Parsed records of one kind, one per distinct seq.

    The records are checkpointed: they are read twice (for statuses and for
    the merge), and the parsed plan is replaced by plain stored columns.
    """
    return cut_lineage(parse_changes(change_requests.where(F.col("kind") == kind)))


def with_actor(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Adds the actor's ``actor_team_id`` and ``actor_role`` from the profiles (nulls if none)."""
    actors = profiles.select(F.col("id").alias("_actor"), F.col("team_id").alias("actor_team_id"),
                             F.col("role").alias("actor_role"))
    return records.join(actors, records["actor_id"] == actors["_actor"], "left").drop("_actor")


def is_admin() -> Column:
    return F.coalesce(F.col("actor_role") == F.lit(TEAM_ADMIN), F.lit(False))


def is_identity(records: DataFrame, auth_users: DataFrame) -> DataFrame:
    """Adds ``actor_known``: the actor names an identity."""
    ids = auth_users.select(F.col("id").alias("_ident")).distinct()
    joined = records.join(ids, records["actor_id"] == ids["_ident"], "left")
    return joined.withColumn("actor_known", F.col("_ident").isNotNull()).drop("_ident")


def statuses(records: DataFrame) -> DataFrame:
    return records.select("seq", "kind", "status")


def next_id_base(table: DataFrame) -> Column:
    """``max(id)`` of ``table`` (0 when empty), as a scalar subquery."""
    return table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()


def latest_supplied(ok: DataFrame, keys: list[str], fields: dict[str, tuple[str, Column]]) -> DataFrame:
    """Per key: for each output field, ``struct(v)`` of the highest-seq record supplying it.

    ``fields`` maps an output name to (value column, supplied condition).
    A field no record supplies is null; an explicit null is ``struct(null)``.
    """
    aggs = [F.max_by(F.struct(F.col(value).alias("v")), F.when(supplied, F.col("seq"))).alias(out)
            for out, (value, supplied) in fields.items()]
    return ok.groupBy(*keys).agg(*aggs)


def apply_merge(table: DataFrame, merged: DataFrame, table_key: str, merged_key: str,
                fields: list[str], schema_fields: list[str]) -> DataFrame:
    """Left-join ``merged`` to ``table`` and overwrite each supplied field."""
    m = merged.select(F.col(merged_key).alias("_mkey"), *[F.col(f).alias(f"_m_{f}") for f in fields])
    joined = table.join(m, table[table_key] == m["_mkey"], "left")
    cols = []
    for name in schema_fields:
        if name in fields:
            cols.append(F.when(F.col(f"_m_{name}").isNotNull(), F.col(f"_m_{name}.v"))
                        .otherwise(table[name]).alias(name))
        else:
            cols.append(table[name])
    return joined.select(*cols)


def _admin_status(valid: Column, extra_malformed: Column | None = None) -> Column:
    bad = ~valid if extra_malformed is None else (~valid | extra_malformed)
    return F.when(bad, "malformed").when(~is_admin(), "unauthorized")


# --- authorization ----------------------------------------------------------------------

def authorize_changes(change_requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Labels each admin-only request ``ok`` or ``unauthorized`` from the actor's role."""
    rows = (change_requests.where(F.col("kind").isin(*ADMIN_KINDS))
            .select("seq", "kind", "actor_id").dropDuplicates(["seq"]))
    labelled = with_actor(rows, profiles)
    return labelled.select("seq", "kind", "actor_id", "actor_team_id", "actor_role",
                           F.when(is_admin(), "ok").otherwise("unauthorized").alias("status"))


# --- challenges -------------------------------------------------------------------------

def insert_challenges(change_requests: DataFrame, profiles: DataFrame,
                      challenges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New challenges posted by admins, each in the admin's team. Returns (new rows, statuses)."""
    recs = with_actor(records_of(change_requests, "insert_challenges"), profiles)
    recs = recs.withColumn("status", _admin_status(F.col("valid")).otherwise("ok"))
    base = next_id_base(challenges)
    rows = recs.where(F.col("status") == "ok").select(
        "seq", (base + F.col("seq")).alias("id"), F.col("actor_team_id").alias("team_id"),
        "challenge_question", "ideal_response", "grading_criteria", "challenge_date",
        F.col("changed_at").alias("created_at"))
    return rows, statuses(recs)


def _challenge_targets(recs: DataFrame, challenges: DataFrame) -> DataFrame:
    """Adds ``target_found``: a challenge has the record's id and the actor's team."""
    keys = challenges.select(F.col("id").alias("_cid"), F.col("team_id").alias("_cteam"))
    joined = recs.join(keys, (recs["challenge_id"] == keys["_cid"])
                       & (recs["actor_team_id"] == keys["_cteam"]), "left")
    return joined.withColumn("target_found", F.col("_cid").isNotNull()).drop("_cid", "_cteam")


def update_challenges(change_requests: DataFrame, profiles: DataFrame,
                      challenges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admins' edits of challenge texts within their own team. Returns (new table, statuses)."""
    recs = _challenge_targets(
        with_actor(records_of(change_requests, "update_challenges"), profiles), challenges)
    recs = recs.withColumn("status", _admin_status(F.col("valid"), F.col("challenge_id").isNull())
                           .when(~F.col("target_found"), "no_match").otherwise("ok"))
    fields = ("challenge_question", "ideal_response", "grading_criteria")
    merged = latest_supplied(recs.where(F.col("status") == "ok"), ["challenge_id"],
                             {f: (f, F.array_contains("present", f)) for f in fields})
    names = [f.name for f in CHALLENGES.fields]
    return apply_merge(challenges, merged, "id", "challenge_id", list(fields), names), statuses(recs)


def delete_challenges(change_requests: DataFrame, profiles: DataFrame,
                      challenges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Removes challenges admins deleted within their team; responses stay. Returns (new table, statuses)."""
    recs = _challenge_targets(
        with_actor(records_of(change_requests, "delete_challenges"), profiles), challenges)
    recs = recs.withColumn("status", _admin_status(F.col("valid"), F.col("challenge_id").isNull())
                           .when(~F.col("target_found"), "no_match").otherwise("ok"))
    gone = recs.where(F.col("status") == "ok").select(F.col("challenge_id").alias("id")).distinct()
    return challenges.join(gone, "id", "left_anti"), statuses(recs)


# --- responses --------------------------------------------------------------------------

def _answered_among(recs: DataFrame, responses: DataFrame) -> DataFrame:
    """The requested (challenge, member) pairs that have a response, as ``_c`` and ``_u``."""
    asked = recs.select(F.col("challenge_id").alias("_c"), F.col("actor_id").alias("_u")).distinct()
    stored = responses.select(F.col("challenge_id").alias("_c"), F.col("user_id").alias("_u"))
    return stored.join(asked, ["_c", "_u"], "left_semi").distinct()


def init_responses(change_requests: DataFrame, auth_users: DataFrame,
                   responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Opens an ungraded draft per request unless the pair already has one. Returns (new rows, statuses)."""
    recs = is_identity(records_of(change_requests, "init_responses"), auth_users)
    existing = _answered_among(recs, responses)
    recs = recs.join(existing, (recs["challenge_id"] == existing["_c"])
                     & (recs["actor_id"] == existing["_u"]), "left")
    pre = (F.when(~F.col("valid") | F.col("challenge_id").isNull(), "malformed")
           .when(F.col("actor_id").isNull() | ~F.col("actor_known"), "unauthorized")
           .when(F.col("_c").isNotNull(), "exists"))
    recs = recs.withColumn("pre", pre).drop("_c", "_u")
    first = (recs.where(F.col("pre").isNull()).groupBy("challenge_id", "actor_id")
             .agg(F.min("seq").alias("_first")))
    recs = recs.join(first, ["challenge_id", "actor_id"], "left").withColumn(
        "status", F.coalesce(F.col("pre"),
                             F.when(F.col("seq") == F.col("_first"), "ok").otherwise("exists")))
    base = next_id_base(responses)
    rows = recs.where(F.col("status") == "ok").select(
        "seq", (base + F.col("seq")).alias("id"), "challenge_id",
        F.col("actor_id").alias("user_id"), "response_text",
        F.lit(None).cast("double").alias("grade_score"),
        F.lit(None).cast("string").alias("grade_critique"),
        F.col("changed_at").alias("started_at"), F.col("changed_at").alias("created_at"))
    return rows, statuses(recs)


def submit_responses(change_requests: DataFrame, auth_users: DataFrame,
                     responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stores answers, scores and critiques on every row of the pair. Returns (new table, statuses)."""
    recs = is_identity(records_of(change_requests, "submit_responses"), auth_users)
    pairs = _answered_among(recs, responses)
    recs = recs.join(pairs, (recs["challenge_id"] == pairs["_c"])
                     & (recs["actor_id"] == pairs["_u"]), "left")
    recs = recs.withColumn("status", F.when(~F.col("valid") | F.col("challenge_id").isNull(),
                                            "malformed")
                           .when(F.col("actor_id").isNull() | ~F.col("actor_known"),
                                 "unauthorized")
                           .when(F.col("_c").isNull(), "no_match").otherwise("ok"))
    fields = {"response_text": ("response_text", F.array_contains("present", "response_text")),
              "grade_score": ("score", F.array_contains("present", "score")),
              "grade_critique": ("critique", F.array_contains("present", "critique"))}
    merged = latest_supplied(recs.where(F.col("status") == "ok"), ["challenge_id", "actor_id"],
                             fields)
    table = responses.dropDuplicates(["id"])
    m = merged.select(F.col("challenge_id").alias("_mc"), F.col("actor_id").alias("_mu"),
                      *[F.col(f).alias(f"_m_{f}") for f in fields])
    joined = table.join(m, (table["challenge_id"] == m["_mc"]) & (table["user_id"] == m["_mu"]),
                        "left")
    cols = [F.when(F.col(f"_m_{f.name}").isNotNull(), F.col(f"_m_{f.name}.v"))
            .otherwise(table[f.name]).alias(f.name) if f.name in fields else table[f.name]
            for f in RESPONSES.fields]
    return joined.select(*cols), statuses(recs.drop("_c", "_u"))


# --- pods -------------------------------------------------------------------------------

def insert_pods(change_requests: DataFrame, profiles: DataFrame,
                pods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New pods created by admins in their own team. Returns (new rows, statuses)."""
    recs = with_actor(records_of(change_requests, "insert_pods"), profiles)
    recs = recs.withColumn("status", _admin_status(F.col("valid")).otherwise("ok"))
    base = next_id_base(pods)
    rows = recs.where(F.col("status") == "ok").select(
        "seq", (base + F.col("seq")).alias("id"), F.col("pod_name").alias("name"),
        F.col("actor_team_id").alias("team_id"))
    return rows, statuses(recs)


def rename_pods(change_requests: DataFrame, profiles: DataFrame,
                pods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admins' pod renames within their own team. Returns (new table, statuses)."""
    recs = with_actor(records_of(change_requests, "rename_pods"), profiles)
    keys = pods.select(F.col("id").alias("_pid"), F.col("team_id").alias("_pteam"))
    recs = recs.join(keys, (recs["pod_id"] == keys["_pid"])
                     & (recs["actor_team_id"] == keys["_pteam"]), "left")
    recs = recs.withColumn("status", _admin_status(F.col("valid"), F.col("pod_id").isNull())
                           .when(F.col("_pid").isNull(), "no_match").otherwise("ok"))
    merged = latest_supplied(recs.where(F.col("status") == "ok"), ["pod_id"],
                             {"name": ("pod_name", F.array_contains("present", "pod_name"))})
    names = [f.name for f in PODS.fields]
    return apply_merge(pods, merged, "id", "pod_id", ["name"], names), statuses(recs)


# --- profiles ---------------------------------------------------------------------------

def provision_profiles(change_requests: DataFrame, auth_users: DataFrame, teams: DataFrame,
                       profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Creates a pod-member profile for new identities whose domain matches exactly one team.

    The email comes from the identity, not the request body. In its domain,
    '%' stands for any text and '_' for any one character. Returns (new rows,
    statuses).
    """
    recs = (change_requests.where(F.col("kind") == "provision_profiles")
            .select("seq", "actor_id", "changed_at", "kind").dropDuplicates(["seq"]))
    ident = auth_users.select(F.col("id").alias("_aid"), F.col("email").alias("identity_email"))
    recs = recs.join(ident, recs["actor_id"] == ident["_aid"], "left")
    have = profiles.select(F.col("id").alias("_pid")).distinct()
    recs = recs.join(have, recs["actor_id"] == have["_pid"], "left")
    recs = recs.withColumn("_probe", email_domain(F.col("identity_email")))
    index = matching_teams(recs, "_probe", teams)
    recs = recs.join(index, fold_case(F.col("_probe")) == index["piece"], "left")
    email = F.col("identity_email")
    one_team = F.coalesce(F.col("team_count"), F.lit(0)) == 1
    pre = (F.when(F.col("actor_id").isNull() | F.col("_aid").isNull(), "unauthorized")
           .when(F.col("_pid").isNotNull(), "exists")
           .when(email.isNull() | ~email.contains("@") | ~one_team, "team_not_found"))
    recs = recs.withColumn("pre", pre)
    first = (recs.where(F.col("pre").isNull()).groupBy("actor_id")
             .agg(F.min("seq").alias("_first")))
    recs = recs.join(first, "actor_id", "left").withColumn(
        "status", F.coalesce(F.col("pre"),
                             F.when(F.col("seq") == F.col("_first"), "ok").otherwise("exists")))
    rows = recs.where(F.col("status") == "ok").select(
        "seq", F.col("actor_id").alias("id"), F.col("identity_email").alias("email"),
        email_local_part(F.col("identity_email")).alias("name"),
        F.col("first_team_id").alias("team_id"), F.lit(None).cast("long").alias("pod_id"),
        F.lit(POD_MEMBER).alias("role"), F.lit(None).cast("boolean").alias("onboarding_complete"))
    return rows, statuses(recs)


def _own_profile_records(change_requests: DataFrame, kind: str, profiles: DataFrame) -> DataFrame:
    recs = records_of(change_requests, kind)
    have = profiles.select(F.col("id").alias("_pid")).distinct()
    recs = recs.join(have, recs["actor_id"] == have["_pid"], "left")
    return recs.withColumn("status", F.when(~F.col("valid"), "malformed")
                           .when(F.col("_pid").isNull(), "no_match").otherwise("ok")).drop("_pid")


def patch_profiles(change_requests: DataFrame, profiles: DataFrame,
                   allow_role: bool = True) -> tuple[DataFrame, DataFrame]:
    """Members' edits of their own profile, keeping truthy values only. Returns (new table, statuses).

    Falsy values (null, '', 0, false) are ignored, so these fields cannot be
    cleared here. With ``allow_role`` false, a role in the body is ignored.
    """
    recs = _own_profile_records(change_requests, "patch_profiles", profiles)
    fields = {"name": ("name", truthy_string(F.col("name"))),
              "pod_id": ("pod_id", truthy_number(F.col("pod_id"))),
              "onboarding_complete": ("onboarding_complete",
                                      truthy_boolean(F.col("onboarding_complete")))}
    if allow_role:
        fields["role"] = ("role", truthy_string(F.col("role")))
    merged = latest_supplied(recs.where(F.col("status") == "ok"), ["actor_id"], fields)
    names = [f.name for f in PROFILES.fields]
    return apply_merge(profiles, merged, "id", "actor_id", list(fields), names), statuses(recs)


def set_profile_fields(change_requests: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members' own name and pod settings; explicit nulls and '' are written. Returns (new table, statuses)."""
    recs = _own_profile_records(change_requests, "set_profile_fields", profiles)
    fields = {f: (f, F.array_contains("present", f)) for f in ("name", "pod_id")}
    merged = latest_supplied(recs.where(F.col("status") == "ok"), ["actor_id"], fields)
    names = [f.name for f in PROFILES.fields]
    return apply_merge(profiles, merged, "id", "actor_id", list(fields), names), statuses(recs)


def _team_targets(recs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Adds ``target_found``: a profile has id target_user_id and the actor's team."""
    keys = profiles.select(F.col("id").alias("_tid"), F.col("team_id").alias("_tteam"))
    joined = recs.join(keys, (recs["target_user_id"] == keys["_tid"])
                       & (recs["actor_team_id"] == keys["_tteam"]), "left")
    return joined.withColumn("target_found", F.col("_tid").isNotNull()).drop("_tid", "_tteam")


def assign_roles(change_requests: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admins' role assignments to members of their team, known roles only. Returns (new table, statuses)."""
    recs = _team_targets(with_actor(records_of(change_requests, "assign_roles"), profiles), profiles)
    known = F.coalesce(F.col("target_role").isin(TEAM_ADMIN, POD_MEMBER), F.lit(False))
    recs = recs.withColumn("status", _admin_status(F.col("valid"))
                           .when(~known, "invalid_role")
                           .when(~F.col("target_found"), "no_match").otherwise("ok"))
    merged = latest_supplied(recs.where(F.col("status") == "ok"), ["target_user_id"],
                             {"role": ("target_role", F.lit(True))})
    names = [f.name for f in PROFILES.fields]
    return apply_merge(profiles, merged, "id", "target_user_id", ["role"], names), statuses(recs)


def assign_pods(change_requests: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admins' pod assignments to members of their team; null unassigns. Returns (new table, statuses)."""
    recs = _team_targets(with_actor(records_of(change_requests, "assign_pods"), profiles), profiles)
    recs = recs.withColumn("status", _admin_status(F.col("valid"), F.col("target_user_id").isNull())
                           .when(~F.col("target_found"), "no_match").otherwise("ok"))
    merged = latest_supplied(recs.where(F.col("status") == "ok"), ["target_user_id"],
                             {"pod_id": ("target_pod_id", F.lit(True))})
    names = [f.name for f in PROFILES.fields]
    return apply_merge(profiles, merged, "id", "target_user_id", ["pod_id"], names), statuses(recs)


# DuckDB reference SQL over the raw tables.
AUTHORIZE_CHANGES_SQL = r"""
WITH c AS (SELECT DISTINCT seq, kind, actor_id FROM change_requests
           WHERE kind IN ('insert_challenges', 'update_challenges', 'delete_challenges',
                          'assign_roles', 'assign_pods', 'insert_pods', 'rename_pods'))
SELECT c.seq, c.kind, c.actor_id, p.team_id AS actor_team_id, p.role AS actor_role,
       CASE WHEN p.role = 'TEAM_ADMIN' THEN 'ok' ELSE 'unauthorized' END AS status
FROM c LEFT JOIN profiles p ON p.id = c.actor_id
"""
