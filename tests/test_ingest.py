"""The streaming ingestion: once per message over batches and a restart, and without an entry per message."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.streaming import pipelines as P

# messages made up for this test; offset 3 comes again in another file and offset 70 after the restart
FIRST = [[(3, '{"id":"a","count":1}'), (64, "no json")], [(3, '{"id":"a","count":1}'), (70, '{"id":"b","meta":{"fw":"1.2.3"}}')]]
LATER = [[(70, '{"id":"b","meta":{"fw":"1.2.3"}}'), (5, '{"id":"c","count":"7"}'), (71, None)]]


def _add(spark, path, files):
    for rows in files:
        spark.createDataFrame(rows, "offset long, value string").select(
            F.lit("k").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
            F.timestamp_millis(F.lit(1000)).alias("timestamp")).coalesce(1).write.mode("append").parquet(path)


def test_messages_enter_once_and_no_state_is_kept_per_message(spark, tmp_path):
    source, typed, bad, checkpoint = (str(tmp_path / name) for name in ("source", "typed", "bad", "checkpoint"))
    for files in (FIRST, LATER):
        _add(spark, source, files)
        query = P.run_ingest(spark, source, typed, bad, checkpoint, options={"maxFilesPerTrigger": "1"})
        query.awaitTermination()
        assert query.exception() is None
        assert not any(p["stateOperators"] for p in query.recentProgress)
    rows = P.read_table_batches(spark, typed).select("offset", "id", "count", "meta").collect()
    assert sorted(map(tuple, rows)) == [(3, "a", 1, None), (5, "c", 7, None), (70, "b", 0, {"fw": "1.2.3"})]
    assert sorted(r.offset for r in P.read_table_batches(spark, bad).collect()) == [64, 71]
