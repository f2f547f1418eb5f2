"""A tap reports every micro-batch and lets all records pass as they are."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.fixtures import T0, envelope
from tidewater.streaming import tap


def test_records_pass_and_every_batch_reports(spark, tmp_path):
    # made-up events, some of which cannot be decoded; 40,001 lies in a second block of offsets
    rows = [("A", '{"id":"d1"}', "t", 0, 0, 5), ("A", "broken", "t", 0, 1, 9), (None, '{"id":"d1"}', "t", 0, 2, 7),
            ("A", '{"id":"d2"}', "t", 1, 32767, 1), ("B", '{"id":"d2"}', "t", 1, 32768, 2), ("B", None, "t", 1, 40001, 0)]
    for part in (rows[:4], rows[3:] + rows[:1] * 2):
        envelope(spark, part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    reports = {}
    listener = tap.Reporter(lambda batch, metrics: reports.update({batch: metrics}))
    spark.streams.addListener(listener)
    try:
        tap.run_tap(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/metrics", f"{tmp_path}/ckpt",
                    options={"maxFilesPerTrigger": "1"}).awaitTermination()
        for _ in range(100):
            if len(reports) == 2:
                break
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    passed = tap.read_passed(spark, f"{tmp_path}/out")
    assert_same_rows(passed.toPandas(), envelope(spark, [*rows[:4], *rows[3:], rows[0], rows[0]]).toPandas())
    assert sorted(m["records"] for m in reports.values()) == [4, 5]
    assert sum(m["with_value"] for m in reports.values()) == 8
    assert max(m["max_timestamp"] for m in reports.values()) == T0 + 9

    total = tap.read_metrics(spark, f"{tmp_path}/metrics").orderBy("partition").collect()
    assert [tuple(r) for r in total] == [("t", 0, 3, 1, 2, T0 + 9), ("t", 1, 3, 2, 40001, T0 + 2)]
    each = tap.read_metrics(spark, f"{tmp_path}/metrics", by_batch=True)
    assert each.groupBy("batch_id").agg(F.sum("records").alias("n")).orderBy("n").toPandas().n.tolist() == [4, 4]
