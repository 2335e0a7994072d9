"""Plain-Python statement of the change rules, applied one request at a time.

Used only as the expected side of tests: it reads the tables with pandas,
parses bodies with ``json`` and walks the log in seq order.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd

FIELDS = {
    "challenge_id": "integer", "response_text": "string", "score": "number", "critique": "string",
    "challenge_question": "string", "ideal_response": "string", "grading_criteria": "string",
    "challenge_date": "date", "email": "string", "name": "string", "role": "string",
    "pod_id": "integer", "onboarding_complete": "boolean", "target_user_id": "string",
    "target_role": "string", "target_pod_id": "integer", "pod_name": "string",
}
ADMIN_KINDS = {"insert_challenges", "update_challenges", "delete_challenges", "assign_roles",
               "assign_pods", "insert_pods", "rename_pods"}
KINDS = ADMIN_KINDS | {"init_responses", "submit_responses", "provision_profiles",
                       "patch_profiles", "set_profile_fields"}


def _type_ok(kind: str, v) -> bool:
    if kind == "integer":
        return isinstance(v, int) and not isinstance(v, bool) and -(1 << 63) <= v < (1 << 63)
    if kind == "number":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if kind == "boolean":
        return isinstance(v, bool)
    if kind == "date":
        if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    return isinstance(v, str)


def parse(body):
    """(valid, present fields, values) of one body."""
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return False, [], {}
    if not isinstance(obj, dict):
        return False, [], {}
    for name, kind in FIELDS.items():
        if name in obj and obj[name] is not None and not _type_ok(kind, obj[name]):
            return False, [], {}
    present = sorted(n for n in FIELDS if n in obj)
    values = {n: obj.get(n) for n in FIELDS}
    if values.get("challenge_date") is not None:
        values["challenge_date"] = dt.date.fromisoformat(values["challenge_date"])
    if values.get("score") is not None:
        values["score"] = float(values["score"])
    return True, present, values


def _nn(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def load(base: str) -> dict:
    def rows(name):
        df = pd.read_parquet(f"{base}/{name}.parquet")
        return [{k: _nn(v) for k, v in r.items()} for r in df.to_dict("records")]
    return {n: rows(n) for n in ("teams", "pods", "auth_users", "profiles", "challenges",
                                 "responses", "change_requests")}


def records(log: list[dict]) -> list[dict]:
    seen = {}
    for r in log:
        seen.setdefault(r["seq"], r)
    out = []
    for seq in sorted(seen):
        r = dict(seen[seq])
        r["valid"], r["present"], r["values"] = parse(r["body"])
        out.append(r)
    return out


def truthy(v) -> bool:
    if v is None:
        return False
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return v != 0 and not (isinstance(v, float) and math.isnan(v))
    if isinstance(v, str):
        return v != ""
    return True


def domain_matches(teams: list[dict], email):
    """Teams whose domain contains the email's domain, ignoring case; '%' and '_' are wildcards."""
    if email is None or "@" not in email:
        return None
    wild = {"%": ".*", "_": "."}
    probe = "".join(wild.get(c, re.escape(c)) for c in email.split("@")[1].lower())
    return sorted(t["id"] for t in teams
                  if t["domain"] is not None and re.search(probe, t["domain"].lower(), re.DOTALL))


def replay(tables: dict, allow_role: bool = True, batch: bool = False) -> tuple[dict, dict]:
    """Statuses by seq and the final tables after applying the log in seq order.

    With ``batch``, actors' roles and the challenges that deletes may name
    come from the input tables, as in the single-kind batch operators.
    """
    profiles = {p["id"]: dict(p) for p in tables["profiles"]}
    frozen = {p["id"]: dict(p) for p in tables["profiles"]}
    challenges = {c["id"]: dict(c) for c in tables["challenges"]}
    input_challenges = {c["id"]: dict(c) for c in tables["challenges"]}
    pods = {p["id"]: dict(p) for p in tables["pods"]}
    uniq = {}
    for r in tables["responses"]:
        uniq.setdefault(r["id"], dict(r))
    responses = list(uniq.values())
    pairs = {(r["challenge_id"], r["user_id"]) for r in responses}
    auth = {a["id"]: a["email"] for a in tables["auth_users"]}
    base_c = max([c["id"] for c in challenges.values()] or [0])
    base_p = max([p["id"] for p in pods.values()] or [0])
    base_r = max([r["id"] for r in responses] or [0])
    status = {}
    for rec in records(tables["change_requests"]):
        seq, kind, actor, v = rec["seq"], rec["kind"], rec["actor_id"], rec["values"]
        valid, present = rec["valid"], rec["present"]
        me = profiles.get(actor) if actor is not None else None
        judge = (frozen if batch else profiles).get(actor) if actor is not None else None
        admin = judge is not None and judge["role"] == "TEAM_ADMIN"
        if kind not in KINDS:
            s = "malformed"
        elif kind == "provision_profiles":
            if actor is None or actor not in auth:
                s = "unauthorized"
            elif actor in profiles:
                s = "exists"
            else:
                m = domain_matches(tables["teams"], auth[actor])
                if m is None or len(m) != 1:
                    s = "team_not_found"
                else:
                    s = "ok"
                    email = auth[actor]
                    profiles[actor] = {"id": actor, "email": email, "name": email.split("@")[0],
                                       "team_id": m[0], "pod_id": None, "role": "POD_MEMBER",
                                       "onboarding_complete": None}
        elif kind in ("init_responses", "submit_responses"):
            if not valid or v["challenge_id"] is None:
                s = "malformed"
            elif actor is None or actor not in auth:
                s = "unauthorized"
            elif kind == "init_responses":
                if (v["challenge_id"], actor) in pairs:
                    s = "exists"
                else:
                    s = "ok"
                    pairs.add((v["challenge_id"], actor))
                    responses.append({"id": base_r + seq, "challenge_id": v["challenge_id"],
                                      "user_id": actor, "response_text": v["response_text"],
                                      "grade_score": None, "grade_critique": None,
                                      "started_at": rec["changed_at"],
                                      "created_at": rec["changed_at"]})
            elif (v["challenge_id"], actor) not in pairs:
                s = "no_match"
            else:
                s = "ok"
                for r in responses:
                    if r["challenge_id"] == v["challenge_id"] and r["user_id"] == actor:
                        for src, dst in (("response_text", "response_text"),
                                         ("score", "grade_score"), ("critique", "grade_critique")):
                            if src in present:
                                r[dst] = v[src]
        elif kind in ("patch_profiles", "set_profile_fields"):
            if not valid:
                s = "malformed"
            elif me is None:
                s = "no_match"
            else:
                s = "ok"
                if kind == "patch_profiles":
                    keys = ["name", "pod_id", "onboarding_complete"] + (["role"] if allow_role else [])
                    for k in keys:
                        if truthy(v[k]):
                            me[k] = v[k]
                else:
                    for k in ("name", "pod_id"):
                        if k in present:
                            me[k] = v[k]
        else:
            extra = {"update_challenges": "challenge_id", "delete_challenges": "challenge_id",
                     "rename_pods": "pod_id", "assign_pods": "target_user_id"}.get(kind)
            if not valid or (extra is not None and v[extra] is None):
                s = "malformed"
            elif not admin:
                s = "unauthorized"
            elif kind == "insert_challenges":
                s = "ok"
                challenges[base_c + seq] = {
                    "id": base_c + seq, "team_id": me["team_id"],
                    "challenge_question": v["challenge_question"],
                    "ideal_response": v["ideal_response"], "grading_criteria": v["grading_criteria"],
                    "challenge_date": v["challenge_date"], "created_at": rec["changed_at"]}
            elif kind == "insert_pods":
                s = "ok"
                pods[base_p + seq] = {"id": base_p + seq, "name": v["pod_name"],
                                      "team_id": me["team_id"]}
            elif kind in ("update_challenges", "delete_challenges"):
                pool = input_challenges if batch and kind == "delete_challenges" else challenges
                c = pool.get(v["challenge_id"])
                if c is None or c["team_id"] != me["team_id"]:
                    s = "no_match"
                else:
                    s = "ok"
                    if kind == "delete_challenges":
                        challenges.pop(v["challenge_id"], None)
                    else:
                        for k in ("challenge_question", "ideal_response", "grading_criteria"):
                            if k in present:
                                c[k] = v[k]
            elif kind == "rename_pods":
                p = pods.get(v["pod_id"])
                if p is None or p["team_id"] != me["team_id"]:
                    s = "no_match"
                else:
                    s = "ok"
                    if "pod_name" in present:
                        p["name"] = v["pod_name"]
            elif kind == "assign_roles":
                target = profiles.get(v["target_user_id"])
                if v["target_role"] not in ("TEAM_ADMIN", "POD_MEMBER"):
                    s = "invalid_role"
                elif target is None or target["team_id"] != me["team_id"]:
                    s = "no_match"
                else:
                    s = "ok"
                    target["role"] = v["target_role"]
            else:
                target = profiles.get(v["target_user_id"])
                if target is None or target["team_id"] != me["team_id"]:
                    s = "no_match"
                else:
                    s = "ok"
                    target["pod_id"] = v["target_pod_id"]
        status[seq] = (kind, s)
    final = {"profiles": list(profiles.values()), "challenges": list(challenges.values()),
             "pods": list(pods.values()), "responses": responses}
    return status, final
