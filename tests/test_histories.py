"""Device histories and the table refresh equal plain loops over the same events."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.plans import devices, histories


@pytest.fixture(scope="module")
def base(tables):
    return str(tables / "sf0.001")


@pytest.fixture(scope="module")
def by_device(spark, base):
    """``ts, partition, offset, key`` of each device's events in time order."""
    found = defaultdict(list)
    for r in histories._events(spark, base).collect():
        found[r.id].append((r.ts, r.partition, r.offset, r.key))
    return {i: sorted(rows, key=lambda r: r[:3]) for i, rows in found.items()}


def test_block_history(spark, base, by_device):
    want = set()
    for i, rows in by_device.items():
        stays = []
        for ts, _, _, key in (r for r in rows if r[3] is not None):
            if stays and stays[-1][0] == key:
                stays[-1][2] += 1
            else:
                stays.append([key, ts, 1])
        for n, (key, start, events) in enumerate(stays, 1):
            want.add((i, n, key, start, stays[n][1] if n < len(stays) else None, events))
    got = [tuple(r) for r in histories.device_block_history(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want


def test_block_population(spark, base, by_device):
    moves = defaultdict(lambda: [0, 0])
    for rows in by_device.values():
        before = None
        for ts, _, _, key in rows:
            if key is not None and key != before:
                moves[key, ts][0] += 1
                if before is not None:
                    moves[before, ts][1] += 1
                before = key
    want, inside = set(), defaultdict(int)
    for (key, ts), (entered, departed) in sorted(moves.items()):
        inside[key] += entered - departed
        want.add((key, ts, entered, departed, inside[key]))
    got = [tuple(r) for r in histories.block_population(spark, base).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_totals_join_up_across_buckets(spark):
    df = spark.createDataFrame([("a", t, 10 ** t) for t in range(6)] + [("b", 3, 5)], "id string, t long, n long")
    for bucket in (1, 2, 4, 100):
        got = ordered.running_total(df, "id", "t", "n", "total", bucket).orderBy("id", "t").collect()
        assert [r.total for r in got] == [1, 11, 111, 1111, 11111, 111111, 5]


def test_sessions(spark, base, by_device):
    want = set()
    for i, rows in by_device.items():
        session = []
        for row in [*rows, None]:
            if session and (row is None or row[0] - session[-1][0] > 60_000):
                want.add((i, session[0][0], session[-1][0], len(session), len({r[3] for r in session} - {None})))
                session = []
            session.append(row)
    got = [tuple(r) for r in histories.device_sessions(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want


def test_runs_join_up_across_buckets(spark):
    rows = [("a", t, k) for t, k in enumerate("xxxxyyxzzzzz")] + [("b", 5, "x")]
    df = spark.createDataFrame(rows, "id string, ts long, key string")
    same = lambda before, row: before["key"] == row["key"]
    for bucket in (1, 2, 3, 100):
        got = ordered.number_runs(df, "id", "ts", [], same, bucket).orderBy("id", "ts").collect()
        assert [r.run for r in got] == [1, 1, 1, 1, 2, 2, 3, 4, 4, 4, 4, 4, 1]


def test_refresh(spark, base, tmp_path):
    newest = lambda last: max(last, key=lambda r: (r["ts"], r["partition"], r["offset"]))

    def last_records(rows, key):
        ends = {}
        for r in rows:
            at = (r[key], r["topic"], r["partition"])
            if at not in ends or r["offset"] > ends[at]["offset"]:
                ends[at] = r
        found = defaultdict(list)
        for r in ends.values():
            found[r[key]].append(r)
        return {i: newest(v) for i, v in found.items()}

    log = last_records(devices.enrich_device_history(spark, base).withColumn("ts", F.col("timestamp")).collect(), "id")
    changes = spark.read.parquet(f"{base}/device_last_seen.parquet")
    table = last_records(changes.where("key IS NOT NULL").withColumn("ts", F.unix_millis("timestamp")).collect(), "key")
    want = {}
    for i, r in log.items():
        old = table.get(i)
        if old is None or r["ts"] > old["ts"]:
            want[i] = ("new" if old is None or old["value"] is None else "updated", old and old["ts"], r["offset"], r["last_seen"])
    got = histories.refresh_last_seen_table(spark, base).collect()
    assert len(got) == len(want) > 0
    assert {r.id: (r.change, r.previous_time, r.offset, r.last_seen) for r in got} == want

    # with the published messages in the changelog, nothing is left to refresh
    end = changes.agg(F.max("offset")).first()[0]
    news = histories.refreshed_messages(spark, base).select(
        "key", "value", F.lit("device-last-seen").alias("topic"), F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + end + 1).alias("offset"), "timestamp")
    changes.unionByName(news).write.parquet(f"{tmp_path}/device_last_seen.parquet")
    spark.read.parquet(f"{base}/device_log.parquet").write.parquet(f"{tmp_path}/device_log.parquet")
    assert histories.refresh_last_seen_table(spark, str(tmp_path)).count() == 0
