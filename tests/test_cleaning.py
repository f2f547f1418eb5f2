"""Cleaned device logs equal plain loops over the same records, and cleaning twice changes nothing."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.fixtures import at, envelope
from tidewater.plans import cleaning, cli, devices


def messages(rows):
    return sorted(((r.topic, r.partition, r.offset, r.key, r.value, r.timestamp) for r in rows), key=lambda r: r[:3])


@pytest.fixture(scope="module")
def log(spark, tables):
    """Distinct records of the device log by position."""
    rows = spark.read.parquet(f"{tables}/sf0.001/device_log.parquet").collect()
    return {(r.topic, r.partition, r.offset): r for r in rows}


def test_retries_of_the_log(spark, tables, log):
    sent = defaultdict(list)
    for (topic, partition, offset), r in log.items():
        sent[topic, partition, r.key, r.value, r.timestamp].append(offset)
    got = cleaning.remove_producer_retries(spark, f"{tables}/sf0.001").collect()
    assert sorted((r.topic, r.partition, r.offset, r.retries) for r in got) == \
        sorted((k[0], k[1], min(v), len(v) - 1) for k, v in sent.items())
    assert len(got) + sum(r.retries for r in got) == len(log) > len(got)


def test_retries_are_told_by_key_value_and_time(spark, tmp_path):
    # made-up records: a retry far behind, copies of one record, nulls, and rows that differ in one field only
    rows = [("A", "x", "t", 0, 1, 5), ("A", "x", "t", 0, 90000, 5), ("A", "x", "t", 0, 90000, 5), ("A", "x", "t", 1, 2, 5),
            ("a", "x", "t", 0, 3, 5), ("A", "x ", "t", 0, 4, 5), ("A", "x", "t", 0, 5, 6), (None, None, "t", 0, 6, 5),
            (None, None, "t", 0, 7, 5), (None, "x", "t", 0, 8, 5)]
    envelope(spark, rows).write.parquet(f"{tmp_path}/device_log.parquet")
    got = {(r.partition, r.offset): r.retries for r in cleaning.remove_producer_retries(spark, str(tmp_path)).collect()}
    assert got == {(0, 1): 1, (1, 2): 0, (0, 3): 0, (0, 4): 0, (0, 5): 0, (0, 6): 1, (0, 8): 0}

    cli.main(["remove-producer-retries", "--input", str(tmp_path), "--output", f"{tmp_path}/clean/device_log.parquet"])
    again = cleaning.remove_producer_retries(spark, f"{tmp_path}/clean").collect()
    assert {(r.partition, r.offset): r.retries for r in again} == dict.fromkeys(got, 0)


def test_deleted_devices_of_the_log(spark, tables, log):
    base = f"{tables}/sf0.001"
    deleted = {}
    for r in spark.read.parquet(f"{base}/device_last_seen.parquet").where("value IS NULL").collect():
        deleted[r.key] = max(r.timestamp, deleted.get(r.key, r.timestamp))
    ids = {(r.topic, r.partition, r.offset): r.id for r in devices.parse_device_log(spark, base).collect()}
    want = [r for at, r in log.items() if ids.get(at) not in deleted or r.timestamp > deleted[ids[at]]]
    assert messages(cleaning.purge_deleted_devices(spark, base).collect()) == messages(want)
    assert len(want) < len(log)


def test_deletes_reach_back_only_and_match_exactly(spark, tmp_path):
    # made-up records: deleted before, at and after the event, other spelling, broken and without an id
    rows = [("A", '{"id":"d1"}', "t", 0, 0, 10), ("A", '{"id":"d1"}', "t", 0, 1, 20), ("A", '{"id":"d1"}', "t", 0, 2, 21),
            ("A", '{"id":"D1"}', "t", 0, 3, 10), ("A", '{"id":"d1","count":"x"}', "t", 0, 4, 10), ("A", "{}", "t", 0, 5, 10),
            (None, None, "t", 0, 6, 10), ("A", '{"id":"d2"}', "t", 0, 7, 10), ("A", '{"id":"d2"}', "t", 0, 7, 10)]
    changes = [("d1", None, "c", 0, 0, 20), ("d1", None, "c", 1, 0, 15), ("d1", '{"id":"d1"}', "c", 0, 1, 30), ("d2", "{}", "c", 0, 2, 30)]
    envelope(spark, rows).write.parquet(f"{tmp_path}/device_log.parquet")
    envelope(spark, changes).write.parquet(f"{tmp_path}/device_last_seen.parquet")
    got = cleaning.purge_deleted_devices(spark, str(tmp_path)).collect()
    assert sorted(r.offset for r in got) == [2, 3, 4, 5, 6, 7]
    assert {r.offset: r.timestamp.timestamp() for r in got}[2] == at(21).timestamp()
