"""Row changes of the change log, against the tables before and after a request-by-request replay."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest

from coachlytics.plans.table_changes import WRITTEN_FIELDS, table_changes
from coachlytics.schemas import CHANGE_REQUESTS
from coachlytics.session import new_work_dir
from coachlytics.sources.tables import load_tables
from tests import brute_changes
from tests.conftest import data_dir
from tests.helpers import norm


def _by_id(rows):
    return {r["id"]: {k: norm(v) for k, v in r.items()} for r in rows}


@pytest.mark.parametrize("folder, width", [("odd", 50), ("sf0.01", 1 << 20)])
def test_changes_lead_from_the_first_tables_to_the_last(spark, folder, width):
    base = data_dir(folder)
    start = brute_changes.load(base)
    _, final = brute_changes.replay(brute_changes.load(base))
    out = f"{new_work_dir(spark, 'changes')}/{uuid.uuid4().hex}"
    got = table_changes(spark, load_tables(spark, base), out, width=width).collect()
    seen = set()
    for name, fields in WRITTEN_FIELDS.items():
        before, after = _by_id(start[name]), _by_id(final[name])
        want = {}
        for key in before.keys() | after.keys():
            if key not in before:
                want[key] = ("insert", [])
            elif key not in after:
                want[key] = ("delete", [])
            elif columns := sorted(f for f in fields if before[key][f] != after[key][f]):
                want[key] = ("update", columns)
        rows = [r for r in got if r["table_name"] == name]
        new = [k for k, v in want.items() if v[0] == "insert"]
        known = {r["row_id"]: (r["change"], r["changed_columns"]) for r in rows if r["row_id"] is not None}
        assert known == {str(k): v for k, v in want.items() if name == "profiles" or v[0] != "insert"}
        assert sum(r["change"] == "insert" for r in rows) == len(new)
        seen |= {(name, v[0]) for v in want.values()}
        # Applying what was written gives the final table.
        applied = dict(before)
        for row in spark.read.parquet(f"{out}/{name}/rows").drop("change").collect():
            applied[row["id"]] = {k: norm(v) for k, v in row.asDict().items()}
        for row in spark.read.parquet(f"{out}/{name}/deleted_ids").collect():
            del applied[row["id"]]
        assert applied == after
    assert {("challenges", "delete"), ("profiles", "insert"), ("responses", "update")} <= seen


def test_seq_is_that_of_the_last_request_that_altered_the_row(spark, tiny):
    t = load_tables(spark, tiny)
    admin = t.profiles.where("role = 'TEAM_ADMIN'").join(
        t.pods.selectExpr("id AS pod", "name AS pod_name", "team_id"), "team_id").orderBy("id", "pod").first()
    # Renames made up for the test: the last one writes the name already there.
    names = ["first", "second", "second"]
    log = [(i + 1, admin["id"], dt.datetime(2025, 1, 1), "rename_pods",
            json.dumps({"pod_id": admin["pod"], "pod_name": name})) for i, name in enumerate(names)]

    def changes(requests):
        table = spark.createDataFrame(requests, CHANGE_REQUESTS)
        return table_changes(spark, t.replace(change_requests=table), new_work_dir(spark, "changes")).collect()

    assert [tuple(r) for r in changes(log)] == [("pods", str(admin["pod"]), 2, "update", ["name"])]
    back = (4, *log[0][1:4], json.dumps({"pod_id": admin["pod"], "pod_name": admin["pod_name"]}))
    assert changes([*log, back]) == []
