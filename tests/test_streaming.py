"""Live reports equal their batch counterparts whatever the split into batches."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from coachlytics import jobs
from tests.conftest import data_dir
from tests.helpers import diff, rows_of, same_bag

STATIC = ("teams", "pods", "auth_users", "profiles", "challenges")


def split_copy(base: str, name: str, parts: int, repeat_tail: int = 50) -> str:
    """A folder like ``base`` whose ``name`` table is a folder of ``parts`` files in file order.

    The last file repeats the first ``repeat_tail`` rows, as a late
    redelivery would.
    """
    folder = tempfile.mkdtemp(prefix="coachlytics-split-")
    for other in STATIC + ("responses", "change_requests"):
        if other != name:
            os.symlink(f"{base}/{other}.parquet", f"{folder}/{other}.parquet")
    table = pq.read_table(f"{base}/{name}.parquet")
    os.makedirs(f"{folder}/{name}.parquet")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/{name}.parquet/part-{i:04d}.parquet")
    pq.write_table(table.slice(0, repeat_tail), f"{folder}/{name}.parquet/part-{parts:04d}.parquet")
    return folder


@pytest.fixture(scope="module")
def split_dir():
    return split_copy(data_dir("sf0.01"), "responses", 4)


@pytest.mark.parametrize("live_job,batch_job", [
    (jobs.streaming_user_response_rates, jobs.user_response_rates),
    (jobs.streaming_pod_response_rates, jobs.pod_response_rates),
    (jobs.streaming_user_leaderboard, jobs.user_leaderboard),
    (jobs.live_nonresponders, jobs.nonresponder_digest),
])
def test_live_report_equals_batch(spark, split_dir, live_job, batch_job, out_dir):
    got = rows_of(live_job(spark, split_dir, out_dir=out_dir, max_files_per_trigger=1))
    want = rows_of(batch_job(spark, data_dir("sf0.01")))
    assert same_bag(got, want), diff(got, want)


def test_live_rates_resume_without_double_count(spark, out_dir):
    base = data_dir("sf0.01")
    folder = split_copy(base, "responses", 3)
    moved = f"{folder}/held-back"
    os.makedirs(moved)
    last = sorted(os.listdir(f"{folder}/responses.parquet"))[-2:]
    for name in last:
        os.rename(f"{folder}/responses.parquet/{name}", f"{moved}/{name}")
    jobs.streaming_user_response_rates(spark, folder, out_dir=out_dir, max_files_per_trigger=1)
    for name in last:
        os.rename(f"{moved}/{name}", f"{folder}/responses.parquet/{name}")
    got = rows_of(jobs.streaming_user_response_rates(spark, folder, out_dir=out_dir,
                                                     max_files_per_trigger=1))
    want = rows_of(jobs.user_response_rates(spark, base))
    assert same_bag(got, want), diff(got, want)


def test_live_change_apply_in_one_batch_equals_replay(spark, out_dir):
    base = data_dir("sf0.01")
    got = rows_of(jobs.streaming_change_apply(spark, base, out_dir=f"{out_dir}/live"))
    want = rows_of(jobs.replay_change_log(spark, base, out_dir=f"{out_dir}/replay"))
    assert same_bag(got, want), diff(got, want)
