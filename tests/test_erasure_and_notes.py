"""Erasing members from all tables, and coaching notes merged in rounds."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

import pandas as pd
import pytest

from coachlytics.plans.coaching import coaching_notes
from coachlytics.plans.erasure import ERASED_TABLES, _any_of, erase_members
from coachlytics.schemas import PROFILES, RESPONSES
from coachlytics.session import new_work_dir
from coachlytics.sources.tables import load_tables
from tests.helpers import rows_of


def _kept(base, ids):
    """Per table, its rows without these people, row by row."""
    tables = {n: pd.read_parquet(f"{base}/{n}.parquet") for n in ERASED_TABLES}
    known = pd.concat([tables[n][tables[n]["id"].isin(ids)]["email"] for n in ("auth_users", "profiles")])
    quoted = [f'"{a}"'.lower() for a in known.dropna() if a.strip()]
    named = [i.lower() for i in ids] + quoted
    log = tables["change_requests"]
    hit = log["actor_id"].isin(ids) | log["body"].fillna("").map(
        lambda b: any(n in b.lower() for n in named))
    return {"auth_users": (~tables["auth_users"]["id"].isin(ids)).sum(),
            "profiles": (~tables["profiles"]["id"].isin(ids)).sum(),
            "responses": (~tables["responses"]["user_id"].isin(ids)).sum(),
            "change_requests": (~hit).sum()}, {n: len(tables[n]) for n in ERASED_TABLES}


def test_erasing_removes_every_trace_once(spark, odd):
    log = pd.read_parquet(f"{odd}/change_requests.parquet")
    busy = log["actor_id"].value_counts().index[:3].tolist()
    named = log["body"].str.extract(r'"target_user_id": ?"([^"]+)"')[0].dropna().iloc[0]
    ids = [*busy, named, "nobody (at all)"]
    out = new_work_dir(spark, "erased")
    together = erase_members(spark, load_tables(spark, odd), ids, f"{out}/all").collect()
    kept, read = _kept(odd, ids)
    assert {r["table_name"]: (r["rows_read"], r["rows_removed"]) for r in together} == {
        n: (read[n], read[n] - kept[n]) for n in ERASED_TABLES}
    assert all(r["rows_removed"] for r in together)

    t = load_tables(spark, odd)
    for i, person in enumerate(ids):
        erase_members(spark, t, [person], f"{out}/{i}")
        t = t.replace(**{n: spark.read.parquet(f"{out}/{i}/{n}.parquet") for n in ERASED_TABLES})
    for name in ERASED_TABLES:
        at_once = spark.read.parquet(f"{out}/all/{name}.parquet")
        one_by_one = getattr(t, name)
        assert at_once.exceptAll(one_by_one).isEmpty() and one_by_one.exceptAll(at_once).isEmpty()
    again = erase_members(spark, t, ids, f"{out}/again").collect()
    assert [r["rows_removed"] for r in again] == [0] * 4


@pytest.mark.parametrize("ids", [[], [" "], ["a", ""]])
def test_blank_ids_are_refused(spark, tiny, ids):
    with pytest.raises(ValueError):
        erase_members(spark, load_tables(spark, tiny), ids, new_work_dir(spark, "erased"))


def _merging(calls):
    def model(texts):
        with open(f"{calls}/{uuid.uuid4().hex}", "w") as call:
            call.write("|".join(texts))
        if "fail" in texts:
            raise RuntimeError("made up for the test")
        return " " if "blank" in texts else "(" + "+".join(texts) + ")"
    return model


def _expected(texts, size):
    while True:
        groups = [texts[i:i + size] for i in range(0, len(texts), size)]
        if any("fail" in g for g in groups):
            return None, "model_error"
        if any("blank" in g for g in groups):
            return None, "malformed"
        texts = ["(" + "+".join(g) + ")" for g in groups]
        if len(texts) == 1:
            return texts[0], "ok"


def test_notes_merge_in_order_and_ask_once(spark, tmp_path):
    day = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    # Critiques made up for the test, by member; "twin" repeats another member's list.
    given = {"many": [f"c{i % 7}" for i in range(23)], "twin": [f"c{i % 7}" for i in range(23)],
             "one": ["only"], "bad": ["a", "b", "c", "fail", "blank"], "empty": ["x", "blank"],
             "admin": ["x"], "silent": [None, "  "]}
    rows, number = [], 0
    for user, texts in given.items():
        for i, text in enumerate(texts):
            number += 1
            at = day + dt.timedelta(hours=7 * (i // 2))
            rows.append((number, 1, user, "answer", 1.0, text, at, at))
    rows.append((number + 1, 1, "one", "answer", 1.0, "too late", day, day + dt.timedelta(days=90)))
    responses = spark.createDataFrame([*reversed(rows), *rows[:5]], RESPONSES)
    profiles = spark.createDataFrame(
        [(u, None, None, 1, None, "TEAM_ADMIN" if u == "admin" else "POD_MEMBER", None) for u in given],
        PROFILES)
    calls = tmp_path / "calls"
    calls.mkdir()
    out = str(tmp_path / "run")
    period = {"end": "2024-06-01", "group_size": 3}
    got = rows_of(coaching_notes(spark, profiles, responses, _merging(calls), out, **period))
    want = {(u, len(t), *_expected(t, 3)) for u, t in given.items() if u not in ("admin", "silent")}
    assert set(got) == want and len(got) == len(want)
    sent = [(calls / c).read_text() for c in os.listdir(calls)]
    assert len(sent) == len(set(sent))
    # Started again, only the failed call is repeated.
    assert set(rows_of(coaching_notes(spark, profiles, responses, _merging(calls), out, **period))) == want
    assert len(os.listdir(calls)) == len(sent) + sum("fail" in s for s in sent)
    none = coaching_notes(spark, profiles, responses.limit(0), _merging(calls), out)
    assert none.columns == ["user_id", "critiques", "note", "status"] and none.isEmpty()


def test_common_beginnings_of_many_ids_are_tried_once():
    """Looking for many people at once must not try every id at every place of a body."""
    ids = sorted(f"member{n:04d}" for n in range(0, 9000, 7)) + ["x.y", "x.y+z"]
    pattern = _any_of(ids)
    assert pattern.count("member") == 1
    assert all(re.search(pattern, f"({i})") for i in ids)
    assert not re.search(pattern, "member0001 xzy member700")
