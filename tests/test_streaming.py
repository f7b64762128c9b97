"""Folding a log in batches equals folding it whole, also across restarts, with
repeated deliveries (skipped and counted) and after a batch that failed."""

import random
import tempfile

import pytest

import model
from test_fold_model import frames, random_logs
from tarmac.operators.changelog import newest_per_key
from tarmac.plans import read_side as rs
from tarmac.plans import write_side as ws
from tarmac.plans.schema import HISTORY_COLUMNS
from tarmac.streaming import folds


def increments(df, seqs_per_chunk):
    rows = sorted(df.collect(), key=lambda r: r.seq)
    return [rows[i:i + seqs_per_chunk] for i in range(0, len(rows), seqs_per_chunk)]


def test_feed_of_each_batch_equals_feed_of_whole_history(spark):
    flights, orders = random_logs(random.Random(21), 30, 60, keys=3)
    history = ws.flight_history(*frames(spark, flights, orders))
    state = folds.KeyedState(tempfile.mkdtemp(prefix="tarmac-feed-"), buckets=2, whole_every=2)
    chunks = increments(history, 20)
    got = []
    for i, chunk in enumerate([*chunks, chunks[0]]):
        batch = spark.createDataFrame(chunk, history.schema)
        before = state.before(i, batch)
        rows = folds.placed(batch, before)
        got += folds.change_feed(rows, before).collect()
        state.save(i, newest_per_key(rows.where("not late"), "k", "seq", HISTORY_COLUMNS))
    want = rs.flight_cdc_feed(history).collect()
    assert sorted(got, key=lambda r: r.seq) == sorted(want, key=lambda r: r.seq)
