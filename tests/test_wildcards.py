"""Wildcards in mail domains: '%' for any text, '_' for any one character."""

from __future__ import annotations

import re
from coachlytics.operators import directory


def _matches(pattern: str, domain: str) -> bool:
    wild = {"%": ".*", "_": "."}
    return bool(re.search("".join(wild.get(c, re.escape(c)) for c in pattern.lower()),
                          domain.lower(), re.DOTALL))


def test_probe_with_wildcards_resolves_to_the_first_team(spark):
    teams = spark.createDataFrame([(3, "acme.test"), (2, "other.test")], "id bigint, domain string")
    users = spark.createDataFrame(
        [("a", "x@ac%.test"), ("b", "x@ac_e.test"), ("c", "x@ac_me.test"), ("d", "x@%")],
        "id string, email string")
    got = {r["probe"]: r["team_id"] for r in directory.match_team_domain(users, teams).collect()}
    assert got == {"ac%.test": 3, "ac_e.test": 3, "ac_me.test": None, "%": 2}
