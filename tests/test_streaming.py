"""Streams equal their batch jobs across micro-batch splits, restarts and re-read copies."""

from __future__ import annotations

import json
import random
import tempfile
import time

import pytest

from tests.compare import assert_same_rows
from tests.fixtures import envelope, trace_rows
from tidewater.operators import devices as D
from tidewater.operators import words as W
from tidewater.streaming import enrich as E
from tidewater.streaming import pipelines as P


def _write(df, folder, name):
    # each call appends one more file to the watched folder
    df.coalesce(1).write.mode("append").parquet(folder)


def _run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def test_enrichment_stream_survives_restart(spark):
    rows = trace_rows()
    raw = envelope(spark, rows)
    want = D.enriched_columns(D.enrich_history(D.valid_events(raw))).toPandas()
    root = tempfile.mkdtemp(prefix="enrich-stream-")
    src = f"{root}/in"
    # partition offsets arrive in order across files; the last file repeats a message of the first
    _write(envelope(spark, rows[:3]), src, "f1")
    opts = {"maxFilesPerTrigger": "1"}
    _run(E.run_enrichment(spark, src, f"{root}/out", f"{root}/ckpt", options=opts))
    _write(envelope(spark, rows[3:6]), src, "f2")
    _write(envelope(spark, rows[6:] + rows[:1]), src, "f3")
    _run(E.run_enrichment(spark, src, f"{root}/out", f"{root}/ckpt", options=opts))
    got = E.read_enriched(spark, f"{root}/out").toPandas()
    assert len(got) == len(want)
    assert_same_rows(got, want, ["key", "topic", "partition", "offset", "id", "timestamp", "window_start",
                                 "device_count", "block_count", "last_seen", "late"])


def _events(n, parts=2):
    """Made-up events with repeated devices, late times and records that cannot be enriched."""
    r = random.Random(7)
    rows = []
    for offset in range(n):
        for part in range(parts):
            value = json.dumps({"id": f"d{r.randrange(6)}", "history": {"lastSeenTimestamp": r.randrange(9)}})
            value = r.choice([value] * 12 + [None, "{}", "broken"])
            rows.append((r.choice(["A", "B", None] if offset % 9 == 0 else ["A", "B"]), value, "device-log", part, offset * 3,
                         offset * 4000 + r.choice([0, 0, 0, -200000])))
    return rows


def test_word_totals_stream_counts_once_after_restart(spark):
    lines = [(None, "a b a", "t", 0, 0, 0), (None, "b c", "t", 0, 1, 10), (None, None, "t", 0, 2, 20),
             (None, "", "t", 1, 0, 30), (None, "c c", "t", 1, 1, 40)]
    root = tempfile.mkdtemp(prefix="totals-stream-")
    src = f"{root}/in"
    _write(envelope(spark, lines[:2]), src, "f1")
    _run(P.run_word_totals(spark, src, f"{root}/out", f"{root}/ckpt", options={"maxFilesPerTrigger": "1"}))
    _write(envelope(spark, lines[2:] + lines[:1]), src, "f2")
    _run(P.run_word_totals(spark, src, f"{root}/out", f"{root}/ckpt", options={"maxFilesPerTrigger": "1"}))
    got = {r.word: r["count"] for r in P.read_word_totals(spark, f"{root}/out").collect()}
    want = {r.word: r["count"] for r in W.word_totals(W.text_records(envelope(spark, lines), layout=False)).collect()}
    assert got == want == {"a": 2, "b": 2, "c": 3, "": 1}


def test_compaction_stream_applies_deletes(spark):
    ch = [("d1", '{"id":"d1","timestamp":1}', "last", 0, 0, 0), ("d1", None, "last", 0, 1, 10),
          ("d2", '{"id":"d2","timestamp":2}', "last", 0, 2, 20), ("d1", '{"id":"d1","timestamp":3}', "last", 0, 3, 30),
          ("d2", None, "last", 0, 4, 40)]
    root = tempfile.mkdtemp(prefix="compact-stream-")
    src = f"{root}/in"
    # a later file holds an older change; offsets, not batches, decide what is newest
    _write(envelope(spark, ch[3:]), src, "f1")
    _run(P.run_compaction(spark, src, f"{root}/out", f"{root}/ckpt", options={"maxFilesPerTrigger": "1"}))
    _write(envelope(spark, ch[:3]), src, "f2")
    _run(P.run_compaction(spark, src, f"{root}/out", f"{root}/ckpt", options={"maxFilesPerTrigger": "1"}))
    got = [(r.key, r.offset) for r in P.read_compacted(spark, f"{root}/out").collect()]
    assert got == [("d1", 3)]
