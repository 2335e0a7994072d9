"""The access audit's chain of values, and resuming the nightly close after a stop."""

from __future__ import annotations

import os
import uuid
from collections import defaultdict

import pytest
from coachlytics.plans.access_audit import access_changes
from coachlytics.sources.tables import load_tables
from tests import brute_changes
from tests.conftest import data_dir


def _text(value) -> str | None:
    return None if value is None else str(int(value)) if isinstance(value, (int, float)) else value


@pytest.mark.parametrize("folder, width", [("odd", 50), ("sf0.01", 1 << 20)])
def test_old_and_new_values_form_a_chain(spark, folder, width):
    base = data_dir(folder)
    first = {p["id"]: p for p in brute_changes.load(base)["profiles"]}
    statuses, final = brute_changes.replay(brute_changes.load(base))
    last = {p["id"]: p for p in final["profiles"]}
    chains = defaultdict(list)
    for row in access_changes(load_tables(spark, base), width=width).collect():
        assert statuses[row["seq"]] == (row["kind"], "ok")
        assert row["self_made"] == (row["actor_id"] == row["user_id"])
        chains[row["user_id"], row["field"]].append(row)
    assert {field for _, field in chains} == {"role", "pod_id"}
    for user, profile in last.items():
        for field in ("role", "pod_id"):
            value = _text(first[user][field]) if user in first else None
            for row in sorted(chains.pop((user, field), []), key=lambda r: r["seq"]):
                assert row["old_value"] == value != row["new_value"]
                value = row["new_value"]
            assert value == _text(profile[field])
    assert not chains


def _counting(model, folder):
    """``model``, leaving one file per call in ``folder``."""
    os.makedirs(folder)

    def called(request):
        open(f"{folder}/{uuid.uuid4().hex}", "w").close()
        return model(request)
    return called
