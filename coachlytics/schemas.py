"""Declared schemas of the service's tables and of derived records."""

from __future__ import annotations

from pyspark.sql import types as T

TEAMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("domain", T.StringType()),
])

PODS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("team_id", T.LongType()),
])

AUTH_USERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("email", T.StringType()),
])

PROFILES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("pod_id", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("onboarding_complete", T.BooleanType()),
])

CHALLENGES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("challenge_question", T.StringType()),
    T.StructField("ideal_response", T.StringType()),
    T.StructField("grading_criteria", T.StringType()),
    T.StructField("challenge_date", T.DateType()),
    T.StructField("created_at", T.TimestampType()),
])

RESPONSES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("challenge_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("response_text", T.StringType()),
    T.StructField("grade_score", T.DoubleType()),
    T.StructField("grade_critique", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

CHANGE_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("actor_id", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Table name -> (schema, key column). Every table has a one-column key.
TABLES: dict[str, tuple[T.StructType, str]] = {
    "teams": (TEAMS, "id"),
    "pods": (PODS, "id"),
    "auth_users": (AUTH_USERS, "id"),
    "profiles": (PROFILES, "id"),
    "challenges": (CHALLENGES, "id"),
    "responses": (RESPONSES, "id"),
    "change_requests": (CHANGE_REQUESTS, "seq"),
}

# Known fields of a change request body and the JSON type each must have.
# "integer", "number", "boolean", "date" (a yyyy-MM-dd string) or "string".
CHANGE_FIELDS: dict[str, str] = {
    "challenge_id": "integer",
    "response_text": "string",
    "score": "number",
    "critique": "string",
    "challenge_question": "string",
    "ideal_response": "string",
    "grading_criteria": "string",
    "challenge_date": "date",
    "email": "string",
    "name": "string",
    "role": "string",
    "pod_id": "integer",
    "onboarding_complete": "boolean",
    "target_user_id": "string",
    "target_role": "string",
    "target_pod_id": "integer",
    "pod_name": "string",
}

SPARK_TYPE_OF_JSON = {
    "integer": T.LongType(),
    "number": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "string": T.StringType(),
}

# The twelve kinds of change request the service accepts.
CHANGE_KINDS = (
    "insert_challenges", "update_challenges", "delete_challenges",
    "init_responses", "submit_responses", "provision_profiles",
    "patch_profiles", "set_profile_fields", "assign_roles", "assign_pods",
    "insert_pods", "rename_pods",
)

# Kinds only a team admin may send.
ADMIN_KINDS = (
    "insert_challenges", "update_challenges", "delete_challenges",
    "assign_roles", "assign_pods", "insert_pods", "rename_pods",
)

# The two roles the service knows.
POD_MEMBER = "POD_MEMBER"
TEAM_ADMIN = "TEAM_ADMIN"

STATUS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()),
])
