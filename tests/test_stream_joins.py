"""Streaming count updates and joins equal their batch jobs for any split and across restarts."""

from __future__ import annotations

import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.fixtures import envelope
from tidewater.operators import words as W
from tidewater.streaming import updates


def _files(spark, rows, folder, n=3):
    for i in range(n):
        envelope(spark, rows[i::n]).coalesce(1).write.mode("append").parquet(str(folder))


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


ONE_FILE = {"maxFilesPerTrigger": "1"}


def test_every_count_update_comes_once(spark, tmp_path):
    r = random.Random(3)
    # made-up lines; some come more than the grace period late
    lines = [(None, r.choice(["a b a", "b", "", None, "c a", "!"]), "t", p, o, o * 9000 + r.choice([0, 0, 0, -500000]))
             for o in range(90) for p in range(2)]
    first, later = lines[:120], lines[120:]
    rules = {"grace_ms": 240000}
    run = lambda: _finish(updates.run_count_updates(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ckpt", options=ONE_FILE,
                                                    buckets=3, **rules))
    _files(spark, r.sample(first, len(first)) + first[:9], f"{tmp_path}/in")
    run()
    _files(spark, later + first[:5], f"{tmp_path}/in", 1)
    run()
    got = updates.read_count_updates(spark, f"{tmp_path}/out").toPandas()
    want = W.count_updates(W.counted_text_records(envelope(spark, lines), grace_ms=240000)).toPandas()
    assert_same_rows(got, want, ["topic", "partition", "offset", "position", "word", "window_start"])
    assert len(want) < W.count_updates(W.counted_text_records(envelope(spark, lines))).count()
    for _, part in got.groupby(["word", "window_start"]):
        assert sorted(part["count"]) == list(range(1, len(part) + 1))
        for _, rows in part.groupby("partition"):
            assert rows.sort_values(["offset", "position"])["count"].is_monotonic_increasing


def test_tokens_wait_compressed_for_their_hour(monkeypatch):
    monkeypatch.setattr(updates, "TOKENS_IN_MEMORY", 50)
    r = random.Random(4)
    rows = [pd.DataFrame({"word": ["a"] * 20, "offset": range(20 * i, 20 * i + 20),
                          "window_start": [r.randrange(5) * updates.HOUR_MS + 60000 for _ in range(20)]}) for i in range(30)]
    got = list(updates._by_hour(iter(rows)))
    assert [hour for hour, _ in got] == list(range(5))
    assert all((part["window_start"] // updates.HOUR_MS == hour).all() for hour, part in got)
    assert sorted(o for _, part in got for o in part["offset"]) == list(range(600))


def _topics():
    """Made-up events and last-seen changes of a few devices, with deletes, ties and broken values."""
    r = random.Random(5)
    events = [("A", json.dumps({"id": f"d{r.randrange(5)}", "history": {"lastSeenTimestamp": r.randrange(3)}}), "device-log", p, o,
               r.randrange(90)) for o in range(80) for p in range(2)]
    changes = [(f"d{r.randrange(4)}", r.choice([None, "broken", '{"id":"x"}'] + [json.dumps({"timestamp": i})] * 5), "last", i % 2, i,
                r.randrange(90)) for i in range(60)]
    return events + [("A", "{}", "device-log", 0, 900, 5)], changes
