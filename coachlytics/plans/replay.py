"""Replaying the change log one request at a time, as the live service would.

Each request is judged against the state left by every lower seq: a role
granted at seq 5 authorizes seq 6, a profile provisioned earlier can act
later, a deleted challenge gives ``no_match``. Running requests one by one
on the driver would not scale, so the replay is computed in bulk:

* Most outcomes depend on no earlier outcome that could change: who is an
  identity, which profiles exist from which seq (provisioning depends only
  on identities and team domains), which (challenge, member) pairs have a
  response from which seq. These are computed once with joins and
  ``min``/``max_by`` aggregates.
* Admin rights depend on earlier role grants, which themselves need admin
  rights. They are found by fixpoint iteration: round ``i`` judges every
  role grant with the role timelines of round ``i - 1``. A request only
  depends on lower seqs, so the fixpoint is unique and is reached after at
  most (longest chain of dependent grants + 1) rounds; each round is a few
  joins and a bucketed as-of scan (``operators.asof``), and is checkpointed.
* With admin rights known, challenge and pod existence follow from the
  first qualifying delete per challenge and the inserts before each seq.

The log is replayed in chunks of seq ranges; each chunk starts from the
snapshots the previous chunk wrote, and a restart resumes after the last seq
that was applied. New rows are numbered from the highest ids before the whole
log, which are stored with the snapshots, so ids don't depend on the chunks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlytics.functions.domains import fold_case, matching_teams
from coachlytics.functions.expressions import (
    email_domain, email_local_part, truthy_boolean, truthy_number, truthy_string)
from coachlytics.operators.asof import DEFAULT_WIDTH, latest_before
from coachlytics.schemas import (
    ADMIN_KINDS, CHALLENGES, CHANGE_KINDS, PODS, POD_MEMBER, PROFILES, RESPONSES, TEAM_ADMIN)
from coachlytics.session import stored
from coachlytics.sources.attempts import finished_attempt, mark_finished, new_attempt
from coachlytics.sources.changes import parse_changes
from coachlytics.sources.tables import Tables

# Position of the input snapshot's state: before every request.
INITIAL = -(1 << 62)

OUTPUT_TABLES = ("profiles", "challenges", "pods", "responses")

# Fields that requests may overwrite; for responses, with their names in a request.
PROFILE_FIELDS = ("name", "pod_id", "role", "onboarding_complete")
CHALLENGE_TEXTS = ("challenge_question", "ideal_response", "grading_criteria")
SUBMITTED = {"response_text": "response_text", "grade_score": "score", "grade_critique": "critique"}

# Seqs per chunk: what a stop can cost, against rewriting the snapshots once more.
CHUNK_SEQS = 1_000_000


def id_bases(t: Tables) -> dict[str, int]:
    """The highest id per table; a row that the request ``seq`` adds gets this plus ``seq``."""
    return {name: getattr(t, name).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
            for name in ("challenges", "pods", "responses")}


def store_state(spark: SparkSession, attempt: str, statuses: DataFrame,
                tables: dict[str, DataFrame], bases: dict[str, int]) -> None:
    """Write what a replay returned, and the id bases it used, as a finished attempt."""
    statuses.write.parquet(f"{attempt}/statuses")
    for name in OUTPUT_TABLES:
        tables[name].write.parquet(f"{attempt}/{name}")
    spark.createDataFrame(list(bases.items()), "name string, base long").write.parquet(
        f"{attempt}/id_bases")
    mark_finished(spark, attempt)


def stored_state(spark: SparkSession, t: Tables, attempt: str) -> tuple[Tables, dict[str, int]]:
    """``t`` with the tables that a finished attempt left, and its id bases."""
    bases = {r["name"]: r["base"] for r in spark.read.parquet(f"{attempt}/id_bases").collect()}
    return t.replace(**{name: spark.read.parquet(f"{attempt}/{name}")
                        for name in OUTPUT_TABLES}), bases


def _kind(recs: DataFrame, kind: str) -> DataFrame:
    return recs.where(F.col("kind") == kind)


def _provisioning(recs: DataFrame, t: Tables) -> tuple[DataFrame, DataFrame]:
    """(statuses, created profile rows with ``created_seq``) for provision requests.

    Outcomes need no replay: identities and team domains never change, and
    a profile id can only be created once.
    """
    prov = _kind(recs, "provision_profiles").select("seq", "kind", "actor_id", "changed_at")
    ident = t.auth_users.select(F.col("id").alias("_aid"), F.col("email").alias("_email"))
    prov = prov.join(ident, prov["actor_id"] == ident["_aid"], "left")
    have = t.profiles.select(F.col("id").alias("_pid")).distinct()
    prov = prov.join(have, prov["actor_id"] == have["_pid"], "left")
    prov = prov.withColumn("_probe", email_domain(F.col("_email")))
    index = matching_teams(prov, "_probe", t.teams)
    prov = prov.join(index, fold_case(F.col("_probe")) == index["piece"], "left")
    email = F.col("_email")
    pre = (F.when(F.col("actor_id").isNull() | F.col("_aid").isNull(), "unauthorized")
           .when(F.col("_pid").isNotNull(), "exists")
           .when(email.isNull() | ~email.contains("@")
                 | (F.coalesce(F.col("team_count"), F.lit(0)) != 1), "team_not_found"))
    prov = prov.withColumn("pre", pre)
    first = prov.where(F.col("pre").isNull()).groupBy("actor_id").agg(F.min("seq").alias("_first"))
    prov = prov.join(first, "actor_id", "left").withColumn(
        "status", F.coalesce("pre", F.when(F.col("seq") == F.col("_first"), "ok")
                             .otherwise("exists")))
    created = prov.where(F.col("status") == "ok").select(
        F.col("actor_id").alias("id"), F.col("_email").alias("email"),
        email_local_part(F.col("_email")).alias("name"),
        F.col("first_team_id").alias("team_id"), F.lit(None).cast("long").alias("pod_id"),
        F.lit(POD_MEMBER).alias("role"), F.lit(None).cast("boolean").alias("onboarding_complete"),
        F.col("seq").alias("created_seq"))
    return prov.select("seq", "kind", "status"), created


def _with_profile(recs: DataFrame, registry: DataFrame, who: str, prefix: str) -> DataFrame:
    """Adds ``<prefix>_team``: the team of profile ``who`` if it exists before the request."""
    reg = registry.select(F.col("id").alias(f"_{prefix}_id"), F.col("team_id").alias("_t"),
                          F.col("created_seq").alias("_c"))
    joined = recs.join(reg, recs[who] == reg[f"_{prefix}_id"], "left")
    return joined.withColumn(f"{prefix}_team", F.when(F.col("_c") < F.col("seq"), F.col("_t"))
                             ).drop(f"_{prefix}_id", "_t", "_c")


def _admin_flags(recs: DataFrame, role_events: DataFrame, width: int) -> DataFrame:
    """(seq, admin) for admin-kind requests: the actor's role just before is TEAM_ADMIN."""
    probes = recs.where(F.col("kind").isin(*ADMIN_KINDS) & F.col("actor_id").isNotNull()).select(
        F.col("actor_id").alias("id"), "seq")
    looked = latest_before(role_events, probes, "id", "role", "_role", width)
    return looked.select("seq", F.coalesce(F.col("_role.v") == F.lit(TEAM_ADMIN),
                                           F.lit(False)).alias("admin"))


def replay_changes(t: Tables, allow_role: bool = True, width: int = DEFAULT_WIDTH,
                   bases: dict[str, int] | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Replays ``t.change_requests`` on the other tables; returns (statuses, final tables).

    Besides the tables in ``OUTPUT_TABLES`` comes what each request did to their
    rows: ``profile_events``, ``challenge_events``, ``pod_events`` and
    ``response_events`` (``<field>_set`` and ``<field>`` by row key and seq), the new
    rows ``created_<table>`` with ``created_seq``, and ``deleted_challenges``.

    Pass the ``bases`` of the first part when ``t`` is the state that an earlier
    part of the same log left.
    """
    recs = stored(parse_changes(t.change_requests), "change_records")
    prov_status, created = _provisioning(recs, t)
    created = stored(created, "created_profiles")
    registry = (t.profiles.select("id", "team_id", F.lit(INITIAL).alias("created_seq"))
                .unionByName(created.select("id", "team_id", "created_seq")))
    known = t.auth_users.select(F.col("id").alias("_ident")).distinct()
    recs = _with_profile(recs, registry, "actor_id", "actor")
    recs = _with_profile(recs, registry, "target_user_id", "target")
    recs = recs.join(known, recs["actor_id"] == known["_ident"], "left").withColumn(
        "actor_known", F.col("_ident").isNotNull()).drop("_ident")
    recs = stored(recs, "known_actors")

    # Role timelines: fixed events, then role grants found by iteration.
    fixed = [
        t.profiles.select("id", F.lit(INITIAL).alias("seq"), "role"),
        created.select("id", F.col("created_seq").alias("seq"), "role"),
    ]
    if allow_role:
        fixed.append(_kind(recs, "patch_profiles")
                     .where(F.col("valid") & F.col("actor_team").isNotNull()
                            & truthy_string(F.col("role")))
                     .select(F.col("actor_id").alias("id"), "seq", "role"))
    fixed_events = stored(reduce(DataFrame.unionByName, fixed), "role_events")
    known_role = F.coalesce(F.col("target_role").isin(TEAM_ADMIN, POD_MEMBER), F.lit(False))
    grants = _kind(recs, "assign_roles").where(
        F.col("valid") & known_role & F.col("target_team").isNotNull()
        & (F.col("target_team") == F.col("actor_team"))).select(
        "seq", F.col("target_user_id").alias("id"), F.col("target_role").alias("role"))
    grants = stored(grants, "role_grants")

    granted = grants.limit(0).select("seq")
    admin = None
    for _ in range(int(grants.count()) + 2):
        events = fixed_events.unionByName(grants.join(granted, "seq", "left_semi")
                                          .select("id", "seq", "role"))
        admin = stored(_admin_flags(recs, events, width), "admin_flags")
        now = stored(grants.join(admin.where(F.col("admin")), "seq", "left_semi").select("seq"),
                     "granted_roles")
        changed = (now.join(granted, "seq", "left_anti").count()
                   + granted.join(now, "seq", "left_anti").count())
        granted = now
        if changed == 0:
            break
    recs = recs.join(admin, "seq", "left").withColumn(
        "admin", F.coalesce(F.col("admin"), F.lit(False)))
    recs = stored(recs, "judged_actors")
    return _outcomes(recs, t, prov_status, created, allow_role, bases or id_bases(t))


def _outcomes(recs: DataFrame, t: Tables, prov_status: DataFrame, created: DataFrame,
              allow_role: bool, bases: dict[str, int]) -> tuple[DataFrame, dict[str, DataFrame]]:
    valid, admin = F.col("valid"), F.col("admin")
    same_team = F.coalesce(F.col("target_team") == F.col("actor_team"), F.lit(False))

    # Challenges: inserts, then the first qualifying delete per challenge.
    ins_c = _kind(recs, "insert_challenges").withColumn(
        "status", F.when(~valid, "malformed").when(~admin, "unauthorized").otherwise("ok"))
    new_c = ins_c.where(F.col("status") == "ok").select(
        (F.lit(bases["challenges"]) + F.col("seq")).alias("id"), F.col("actor_team").alias("team_id"),
        "challenge_question", "ideal_response", "grading_criteria", "challenge_date",
        F.col("changed_at").alias("created_at"), F.col("seq").alias("created_seq"))
    all_c = (t.challenges.select(*[f.name for f in CHALLENGES.fields],
                                 F.lit(INITIAL).alias("created_seq"))
             .unionByName(new_c))
    c_keys = all_c.select(F.col("id").alias("_cid"), F.col("team_id").alias("_cteam"),
                          F.col("created_seq").alias("_ccreated"))
    dels = _kind(recs, "delete_challenges")
    dels = dels.join(c_keys, dels["challenge_id"] == c_keys["_cid"], "left")
    eligible = (valid & F.col("challenge_id").isNotNull() & admin & F.col("_cid").isNotNull()
                & (F.col("_ccreated") < F.col("seq"))
                & F.coalesce(F.col("_cteam") == F.col("actor_team"), F.lit(False)))
    deleted_at = stored(dels.where(eligible).groupBy("challenge_id")
                        .agg(F.min("seq").alias("deleted_seq")), "deleted_challenges")
    dels = dels.join(deleted_at, "challenge_id", "left").withColumn(
        "status", F.when(~valid | F.col("challenge_id").isNull(), "malformed")
        .when(~admin, "unauthorized")
        .when(F.col("seq") == F.col("deleted_seq"), "ok").otherwise("no_match"))
    life = all_c.join(deleted_at.withColumnRenamed("challenge_id", "id"), "id", "left")
    life_keys = life.select(F.col("id").alias("_lid"), F.col("team_id").alias("_lteam"),
                            F.col("created_seq").alias("_lc"), F.col("deleted_seq").alias("_ld"))
    upd = _kind(recs, "update_challenges")
    upd = upd.join(life_keys, upd["challenge_id"] == life_keys["_lid"], "left")
    alive = (F.col("_lid").isNotNull() & (F.col("_lc") < F.col("seq"))
             & (F.col("_ld").isNull() | (F.col("_ld") > F.col("seq")))
             & F.coalesce(F.col("_lteam") == F.col("actor_team"), F.lit(False)))
    upd = upd.withColumn("status", F.when(~valid | F.col("challenge_id").isNull(), "malformed")
                         .when(~admin, "unauthorized").when(alive, "ok").otherwise("no_match"))
    upd = stored(upd.select(*recs.columns, "status"), "judged_edits")

    # Pods: inserts, renames of pods existing before the request.
    ins_p = _kind(recs, "insert_pods").withColumn(
        "status", F.when(~valid, "malformed").when(~admin, "unauthorized").otherwise("ok"))
    new_p = ins_p.where(F.col("status") == "ok").select(
        (F.lit(bases["pods"]) + F.col("seq")).alias("id"), F.col("pod_name").alias("name"),
        F.col("actor_team").alias("team_id"), F.col("seq").alias("created_seq"))
    all_p = t.pods.select("id", "name", "team_id", F.lit(INITIAL).alias("created_seq")).unionByName(new_p)
    p_keys = all_p.select(F.col("id").alias("_pid"), F.col("team_id").alias("_pteam"),
                          F.col("created_seq").alias("_pc"))
    ren = _kind(recs, "rename_pods")
    ren = ren.join(p_keys, ren["pod_id"] == p_keys["_pid"], "left")
    pod_alive = (F.col("_pid").isNotNull() & (F.col("_pc") < F.col("seq"))
                 & F.coalesce(F.col("_pteam") == F.col("actor_team"), F.lit(False)))
    ren = ren.withColumn("status", F.when(~valid | F.col("pod_id").isNull(), "malformed")
                         .when(~admin, "unauthorized").when(pod_alive, "ok").otherwise("no_match"))

    # Profiles: grants, pod assignments and members' own edits.
    known_role = F.coalesce(F.col("target_role").isin(TEAM_ADMIN, POD_MEMBER), F.lit(False))
    roles = _kind(recs, "assign_roles").withColumn(
        "status", F.when(~valid, "malformed").when(~admin, "unauthorized")
        .when(~known_role, "invalid_role")
        .when(F.col("target_team").isNull() | ~same_team, "no_match").otherwise("ok"))
    podset = _kind(recs, "assign_pods").withColumn(
        "status", F.when(~valid | F.col("target_user_id").isNull(), "malformed")
        .when(~admin, "unauthorized")
        .when(F.col("target_team").isNull() | ~same_team, "no_match").otherwise("ok"))
    own = {kind: _kind(recs, kind).withColumn(
        "status", F.when(~valid, "malformed").when(F.col("actor_team").isNull(), "no_match")
        .otherwise("ok")) for kind in ("patch_profiles", "set_profile_fields")}

    # Responses: a pair exists from the input or from its first good draft.
    asked = recs.where(F.col("kind").isin("init_responses", "submit_responses")).select(
        F.col("challenge_id").alias("_rc"), F.col("actor_id").alias("_ru")).distinct()
    pairs = stored(t.responses.select(F.col("challenge_id").alias("_rc"), F.col("user_id").alias("_ru"))
                   .join(asked, ["_rc", "_ru"], "left_semi").distinct(), "answered_pairs")
    init = _kind(recs, "init_responses")
    init = init.join(pairs, (init["challenge_id"] == pairs["_rc"])
                     & (init["actor_id"] == pairs["_ru"]), "left")
    pre = (F.when(~valid | F.col("challenge_id").isNull(), "malformed")
           .when(F.col("actor_id").isNull() | ~F.col("actor_known"), "unauthorized")
           .when(F.col("_rc").isNotNull(), "exists"))
    init = init.withColumn("pre", pre).drop("_rc", "_ru")
    first = (init.where(F.col("pre").isNull()).groupBy("challenge_id", "actor_id")
             .agg(F.min("seq").alias("opened_seq")))
    init = init.join(first, ["challenge_id", "actor_id"], "left").withColumn(
        "status", F.coalesce("pre", F.when(F.col("seq") == F.col("opened_seq"), "ok")
                             .otherwise("exists")))
    init = stored(init.select(*recs.columns, "status"), "judged_drafts")
    first = (init.where(F.col("status") == "ok").groupBy("challenge_id", "actor_id")
             .agg(F.min("seq").alias("opened_seq")))
    sub = _kind(recs, "submit_responses")
    sub = (sub.join(pairs, (sub["challenge_id"] == pairs["_rc"]) & (sub["actor_id"] == pairs["_ru"]),
                    "left")
           .join(first.withColumnRenamed("challenge_id", "_oc").withColumnRenamed("actor_id", "_ou"),
                 (F.col("challenge_id") == F.col("_oc")) & (F.col("actor_id") == F.col("_ou")),
                 "left"))
    pair_there = F.col("_rc").isNotNull() | (F.col("opened_seq") < F.col("seq"))
    sub = sub.withColumn("status", F.when(~valid | F.col("challenge_id").isNull(), "malformed")
                         .when(F.col("actor_id").isNull() | ~F.col("actor_known"), "unauthorized")
                         .when(pair_there, "ok").otherwise("no_match"))
    sub = stored(sub.select(*recs.columns, "status"), "judged_answers")
    new_r = init.where(F.col("status") == "ok").select(
        (F.lit(bases["responses"]) + F.col("seq")).alias("id"), "challenge_id", F.col("actor_id").alias("user_id"),
        "response_text", F.lit(None).cast("double").alias("grade_score"),
        F.lit(None).cast("string").alias("grade_critique"),
        F.col("changed_at").alias("started_at"), F.col("changed_at").alias("created_at"))

    other = recs.where(~F.col("kind").isin(*CHANGE_KINDS) | F.col("kind").isNull()).select(
        "seq", "kind", F.lit("malformed").alias("status"))
    judged = [ins_c, upd, dels, ins_p, ren, roles, podset, own["patch_profiles"],
              own["set_profile_fields"], init, sub]
    statuses = reduce(DataFrame.unionByName,
                      [prov_status, other] + [j.select("seq", "kind", "status") for j in judged])

    events = _profile_events(roles, podset, own, allow_role)
    challenge_events, pod_events = _challenge_events(upd), _pod_events(ren)
    tables = {
        "challenges": _final_challenges(all_c, deleted_at, challenge_events),
        "pods": _merge(all_p, pod_events, "id", ["name"], [f.name for f in PODS.fields]),
        "profiles": _final_profiles(t.profiles, created, events),
        "responses": _final_responses(t.responses, new_r, sub),
        "profile_events": events,
        "created_profiles": created,
        "challenge_events": challenge_events,
        "created_challenges": new_c,
        "deleted_challenges": deleted_at,
        "pod_events": pod_events,
        "created_pods": new_p,
        "response_events": _response_events(sub),
        "created_responses": new_r.withColumn("created_seq", F.col("id") - F.lit(bases["responses"])),
    }
    return statuses, tables


def _merge(table: DataFrame, events: DataFrame, key: str, fields: list[str],
           schema_fields: list[str]) -> DataFrame:
    """Overwrite each field with the value of the highest-seq event that sets it.

    ``events`` has ``_key, seq`` and, per field, ``<field>_set`` (boolean)
    and ``<field>`` (value).
    """
    aggs = [F.max_by(F.struct(F.col(f).alias("v")), F.when(F.col(f"{f}_set"), F.col("seq")))
            .alias(f"_m_{f}") for f in fields]
    merged = events.groupBy("_key").agg(*aggs)
    joined = table.join(merged, table[key] == merged["_key"], "left")
    return joined.select(*[
        F.when(F.col(f"_m_{n}").isNotNull(), F.col(f"_m_{n}.v")).otherwise(table[n]).alias(n)
        if n in fields else table[n] for n in schema_fields])


def _supplied(ok: DataFrame, keys: dict[str, str], fields: dict[str, str]) -> DataFrame:
    """What accepted requests write: ``<field>_set`` and ``<field>``, by ``keys`` and seq."""
    return ok.select(*[F.col(source).alias(key) for key, source in keys.items()], "seq", *[
        c for field, source in fields.items()
        for c in (F.array_contains("present", source).alias(f"{field}_set"),
                  F.col(source).alias(field))])


def _challenge_events(upd: DataFrame) -> DataFrame:
    return _supplied(upd.where(F.col("status") == "ok"), {"_key": "challenge_id"},
                     {f: f for f in CHALLENGE_TEXTS})


def _final_challenges(all_c: DataFrame, deleted_at: DataFrame, events: DataFrame) -> DataFrame:
    live = all_c.join(deleted_at.select(F.col("challenge_id").alias("id")), "id", "left_anti")
    return _merge(live, events, "id", list(CHALLENGE_TEXTS), [f.name for f in CHALLENGES.fields])


def _pod_events(ren: DataFrame) -> DataFrame:
    return _supplied(ren.where(F.col("status") == "ok"), {"_key": "pod_id"}, {"name": "pod_name"})


def _response_events(sub: DataFrame) -> DataFrame:
    """What each submission writes to every response of its challenge and member."""
    return _supplied(sub.where(F.col("status") == "ok"),
                     {"challenge_id": "challenge_id", "user_id": "actor_id"}, SUBMITTED)


def _profile_events(roles: DataFrame, podset: DataFrame, own: dict[str, DataFrame],
                    allow_role: bool) -> DataFrame:
    """What each request writes to a profile: ``<field>_set`` and ``<field>`` by profile and seq."""
    no = F.lit(False)
    null_s, null_l, null_b = (F.lit(None).cast("string"), F.lit(None).cast("long"),
                              F.lit(None).cast("boolean"))

    def event(key, seq, name_set, name, pod_set, pod, role_set, role, ob_set, ob):
        return [key.alias("_key"), seq.alias("seq"), name_set.alias("name_set"), name.alias("name"),
                pod_set.alias("pod_id_set"), pod.alias("pod_id"), role_set.alias("role_set"),
                role.alias("role"), ob_set.alias("onboarding_complete_set"),
                ob.alias("onboarding_complete")]

    patch = own["patch_profiles"].where(F.col("status") == "ok")
    setf = own["set_profile_fields"].where(F.col("status") == "ok")
    role_ok = truthy_string(F.col("role")) if allow_role else no
    parts = [
        patch.select(*event(F.col("actor_id"), F.col("seq"), truthy_string(F.col("name")),
                            F.col("name"), truthy_number(F.col("pod_id")), F.col("pod_id"),
                            role_ok, F.col("role"),
                            truthy_boolean(F.col("onboarding_complete")),
                            F.col("onboarding_complete"))),
        setf.select(*event(F.col("actor_id"), F.col("seq"), F.array_contains("present", "name"),
                           F.col("name"), F.array_contains("present", "pod_id"), F.col("pod_id"),
                           no, null_s, no, null_b)),
        roles.where(F.col("status") == "ok").select(*event(
            F.col("target_user_id"), F.col("seq"), no, null_s, no, null_l, F.lit(True),
            F.col("target_role"), no, null_b)),
        podset.where(F.col("status") == "ok").select(*event(
            F.col("target_user_id"), F.col("seq"), no, null_s, F.lit(True), F.col("target_pod_id"),
            no, null_s, no, null_b)),
    ]
    return reduce(DataFrame.unionByName, parts)


def _final_profiles(profiles: DataFrame, created: DataFrame, events: DataFrame) -> DataFrame:
    names = [f.name for f in PROFILES.fields]
    base = profiles.select(*names).unionByName(created.select(*names))
    return _merge(base, events, "id", list(PROFILE_FIELDS), names)


def _final_responses(responses: DataFrame, new_r: DataFrame, sub: DataFrame) -> DataFrame:
    names = [f.name for f in RESPONSES.fields]
    table = responses.select(*names).unionByName(new_r.select(*names))
    ok = sub.where(F.col("status") == "ok")
    aggs = [F.max_by(F.struct(F.col(src).alias("v")),
                     F.when(F.array_contains("present", src), F.col("seq"))).alias(f"_m_{dst}")
            for dst, src in SUBMITTED.items()]
    merged = ok.groupBy(F.col("challenge_id").alias("_mc"), F.col("actor_id").alias("_mu")).agg(*aggs)
    # Copies of a row have its keys too, so they meet where the pairs do.
    table = table.repartition("challenge_id", "user_id").dropDuplicates(["id", "challenge_id", "user_id"])
    joined = table.join(merged, (table["challenge_id"] == merged["_mc"])
                        & (table["user_id"] == merged["_mu"]), "left")
    return joined.select(*[
        F.when(F.col(f"_m_{n}").isNotNull(), F.col(f"_m_{n}.v")).otherwise(table[n]).alias(n)
        if n in SUBMITTED else table[n] for n in names])


def tables_after(spark: SparkSession, t: Tables, out_dir: str) -> Tables:
    """``t`` with the tables that a finished ``replay_change_log`` left under ``out_dir``."""
    chunk = 0
    while attempt := finished_attempt(spark, f"{out_dir}/chunk={chunk}"):
        t, _ = stored_state(spark, t, attempt)
        chunk += 1
    return t


def replay_change_log(spark: SparkSession, t: Tables, out_dir: str, chunk_seqs: int = CHUNK_SEQS,
                      allow_role: bool = True, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Replays the whole log in chunks of ``chunk_seqs`` seqs and writes the results.

    Each chunk writes ``statuses`` and the four tables into an attempt folder
    under ``chunk=<k>`` and marks it finished. A run over a folder that holds
    finished chunks goes on after their last seq, with requests that came since
    included; an unfinished chunk is computed again in a new attempt folder.
    Returns ``(seq, kind, status)`` for every distinct seq.
    """
    log = rest = t.change_requests
    done: list[str] = []
    while attempt := finished_attempt(spark, f"{out_dir}/chunk={len(done)}"):
        done.append(attempt)
    if done:
        state, bases = stored_state(spark, t, done[-1])
        applied = spark.read.parquet(f"{done[-1]}/statuses").agg(F.max("seq")).first()[0]
        rest = log.where(F.col("seq") > applied)
    else:
        state, bases = t, id_bases(t)
    while (first := rest.agg(F.min("seq")).first()[0]) is not None:
        part = rest.where(F.col("seq") < first + chunk_seqs)
        statuses, tables = replay_changes(state.replace(change_requests=part), allow_role, width,
                                          bases)
        attempt = new_attempt(f"{out_dir}/chunk={len(done)}")
        store_state(spark, attempt, statuses, tables, bases)
        done.append(attempt)
        state, _ = stored_state(spark, t, attempt)
        rest = log.where(F.col("seq") >= first + chunk_seqs)
    if not done:
        return spark.createDataFrame([], "seq long, kind string, status string")
    return spark.read.parquet(*[f"{attempt}/statuses" for attempt in done])
