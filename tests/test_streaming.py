"""Streaming feed jobs: restarts, replayed batches and out-of-order deliveries.

The feed is split into files that arrive one per micro-batch.  Each job runs
on the first half, stops, and resumes on the rest; one batch is replayed as
after a crash between its write and its commit.  The final result must equal
the batch definition, whatever the order of the files.
"""

from __future__ import annotations

import os
import shutil

import pytest
from support import assert_same_rows, duck, rows_of_spark
from pitchspark.plans import loading, storage

N_FILES = 6


@pytest.fixture(scope="module")
def feed_files(spark, small_dir, tmp_path_factory):
    """The feed split by arrival time into N_FILES Parquet files, oldest first."""
    staged = str(tmp_path_factory.mktemp("feed-split"))
    (
        loading.pitch_feed(spark, small_dir)
        .repartitionByRange(N_FILES, "received_at", "feed_seq")
        .sortWithinPartitions("received_at", "feed_seq")
        .write.mode("overwrite")
        .parquet(staged)
    )
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    assert len(files) == N_FILES
    return [os.path.join(staged, f) for f in files]


def deliver(files, folder):
    os.makedirs(folder, exist_ok=True)
    start = len(os.listdir(folder))
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(folder, f"part-{start + i:03d}.parquet"))


def replay_last_batch(checkpoint):
    """Forget the last commit, as if the job died after writing its output."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_merging_the_same_feed_again_changes_nothing(spark, small_dir, tmp_path):
    store = storage.raw_store(spark, small_dir, str(tmp_path / "store"))
    feed = loading.pitch_feed(spark, small_dir)
    store.upsert(feed, 0)
    once = rows_of_spark(store.current())
    store.upsert(feed, 1)
    twice = rows_of_spark(store.current())
    assert once == twice
    assert_same_rows(store.current(), duck(small_dir), storage.FEED_STREAM_UPSERT_SQL)
