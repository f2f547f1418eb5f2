"""Device decoding and enrichment against the sequential model in ``device_model``."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import device_model as M
from tests.compare import assert_same_rows
from tidewater.plans import devices
from tidewater.sources.envelope import read_table


def _model_records(base):
    raw = pd.read_parquet(base / "device_log.parquet")
    raw = raw.drop_duplicates(["topic", "partition", "offset"])
    out = []
    for r in raw.itertuples(index=False):
        p = M.parse(r.value)
        ts = int(r.timestamp.value // 1_000_000)
        out.append({"key": r.key, "topic": r.topic, "partition": int(r.partition), "offset": int(r.offset),
                    "ts": ts, "parsed": p, **(p or {})})
    return out


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def case(request, tables):
    base = tables / request.param
    if not base.is_dir():
        pytest.skip(f"no {request.param} tables")
    return base, _model_records(base)


def test_parse_device_log(spark, case):
    base, recs = case
    want = pd.DataFrame([{"key": r["key"], "topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
                          "record_time": r["ts"], "id": r["id"], "action": r["action"], "count": r["count"],
                          "payload_timestamp": r["payload_timestamp"]} for r in recs if r["parsed"] is not None])
    got = devices.parse_device_log(spark, str(base)).toPandas()
    assert_same_rows(got, want)


def test_quarantine_is_the_complement(spark, case):
    base, recs = case
    want = {(r["topic"], r["partition"], r["offset"]) for r in recs
            if r["parsed"] is None or r["id"] is None or r["key"] is None}
    got = devices.quarantine_device_records(spark, str(base)).toPandas()
    assert set(zip(got.topic, got.partition, got.offset)) == want
    assert got.reason.notna().all()


@pytest.mark.parametrize("late_mode", ["zero", "count"])
def test_enrichment_matches_sequential_model(spark, case, late_mode):
    base, recs = case
    valid = [r for r in recs if r["parsed"] is not None and r["id"] is not None and r["key"] is not None]
    want = pd.DataFrame(M.enrich(valid, late_mode=late_mode))
    want = want.rename(columns={"ts": "timestamp"})
    cols = ["key", "topic", "partition", "offset", "id", "timestamp", "window_start", "device_count",
            "block_count", "last_seen", "late", "count"]
    if late_mode == "zero":
        got = devices.enrich_device_history(spark, str(base)).toPandas()
    else:
        got = devices.enrich_device_history_late_counted(spark, str(base)).toPandas()
    assert_same_rows(got, want, cols)


def test_enrichment_with_tiny_chunks(spark, tables, monkeypatch):
    """Chunks of a few offsets force every carry across chunk boundaries."""
    from tidewater.operators import records
    monkeypatch.setattr(records, "CHUNK_SIZE", 7)
    base = tables / "sf0.001"
    valid = [r for r in _model_records(base)
             if r["parsed"] is not None and r["id"] is not None and r["key"] is not None]
    want = pd.DataFrame(M.enrich(valid)).rename(columns={"ts": "timestamp"})
    got = devices.enrich_device_history(spark, str(base)).toPandas()
    assert_same_rows(got, want, ["topic", "partition", "offset", "device_count", "block_count", "last_seen", "late"])
    gaps = devices.device_gap_stats(spark, str(base)).toPandas()
    assert gaps.events.sum() == len(valid)


def test_meta_is_kept_as_text(spark, case):
    base, recs = case
    want = {(r["topic"], r["partition"], r["offset"]): r["meta"] for r in recs if r["parsed"] is not None}
    got = devices.parse_device_log(spark, str(base)).select("topic", "partition", "offset", "meta").collect()
    assert {(r.topic, r.partition, r.offset): r.meta for r in got} == want


def test_resumed_enrichment_goes_on_with_the_same_values(spark, tables, monkeypatch):
    from tidewater.operators import devices as D
    from tidewater.operators import records
    monkeypatch.setattr(records, "CHUNK_SIZE", 7)
    log = read_table(spark, str(tables / "sf0.001"), "device_log")
    start = log.groupBy("topic", "partition").agg(F.avg("offset").cast("long").alias("start")).where("partition > 0")
    whole = D.enrich_history(D.valid_events(log)).toPandas().merge(start.toPandas(), "left", ["topic", "partition"])
    resumed = D.enrich_history(D.valid_events(log), start=start).toPandas()
    assert 0 < len(resumed) < len(whole)
    assert_same_rows(resumed, whole[whole["offset"] >= whole["start"].fillna(0)], list(resumed.columns))


def test_whole_numbers_are_read_without_their_text(spark, monkeypatch):
    from tidewater.functions import device_json
    monkeypatch.setattr(device_json, "lenient_long", lambda text: F.lit(-1).cast("long"))
    # made-up messages
    log = spark.createDataFrame([('{"id": "a", "count": 7}',), ('{"id": "b", "count": "7"}',)], "value string")
    assert {r["id"]: r["count"] for r in device_json.parse_device_value(log).collect()} == {"a": 7, "b": -1}


def test_more_events_are_enriched_by_more_tasks(spark, tables, monkeypatch):
    from tidewater.operators import devices as D
    from tidewater.operators import records
    monkeypatch.setattr(records, "CHUNK_SIZE", 7)
    events = D.valid_events(read_table(spark, str(tables / "sf0.001"), "device_log"))
    whole = D.enrich_history(events)
    monkeypatch.setattr(D, "ROWS_A_TASK", 20)
    spread = D.enrich_history(events)
    assert spread.rdd.getNumPartitions() > events.count() // 20
    assert_same_rows(spread.toPandas(), whole.toPandas(), list(whole.columns))
