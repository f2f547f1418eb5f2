"""A tap on a running stream: the records flow on unchanged while every micro-batch reports itself.

Two kinds of report need no second pass over the source and no state:

* :func:`observed` lets Spark count a stream's records while they pass.  A :class:`Reporter` hands
  the figures of every micro-batch to a function, such as a logger or a gauge.
* :func:`run_tap` also keeps a small metrics table: per micro-batch and source partition, which
  offsets passed (as bitmaps), how many were usable and the newest time and position.  Bitmaps of different
  batches can be united, so copies of a record count once, in whichever batches they pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from tidewater.functions.device_json import parse_device_value
from tidewater.operators import devices as D
from tidewater.sources.envelope import ENVELOPE_COLUMNS, read_records_stream
from tidewater.sources.sinks import read_batches, write_batch

#: Offsets in one bitmap.
_BITS = 32768
PART = ["topic", "partition"]


def observed(records: DataFrame, name: str = "tap") -> DataFrame:
    """``records`` with their number, bytes and newest time and offset observed under ``name``."""
    return records.observe(
        name, F.count(F.lit(1)).alias("records"), F.count("value").alias("with_value"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("bytes"),
        F.max("offset").alias("max_offset"), F.unix_millis(F.max("timestamp")).alias("max_timestamp"))


class Reporter(StreamingQueryListener):
    """Calls ``report(batch id, metrics)`` for every micro-batch of the streams observed under ``name``.

    Register it with ``spark.streams.addListener``.
    """

    def __init__(self, report: Callable[[int, dict], None], name: str = "tap"):
        self.report, self.name = report, name

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        metrics = event.progress.observedMetrics.get(self.name)
        if metrics is not None:
            self.report(event.progress.batchId, metrics.asDict())

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def device_metrics(records: DataFrame) -> DataFrame:
    """Per source partition and block of offsets, the records of ``records`` in a form that can be united."""
    d = D.quarantine_reason(parse_device_value(records, keep=[*PART, "offset", "timestamp", "key"]))
    bit = F.bitmap_bit_position(F.col("offset") % _BITS + 1)
    return d.groupBy(*PART, F.expr(f"`offset` div {_BITS}").alias("block")).agg(
        F.bitmap_construct_agg(bit).alias("seen"), F.bitmap_construct_agg(F.when(F.col("reason").isNull(), bit)).alias("valid"),
        F.max("offset").alias("max_offset"), F.max(F.unix_millis("timestamp")).alias("max_timestamp"))


def run_tap(spark: SparkSession, source: str, output: str, metrics: str, checkpoint: str, fmt: str = "parquet",
            options: dict | None = None, available_now: bool = True):
    """Pass the device topic ``source`` on to ``output`` unchanged, copies included, and report to ``metrics``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)
        # what was written is read again, so the batch itself runs and is observed once
        passed = spark.read.schema(batch.schema).parquet(f"{output.rstrip('/')}/batch_id={batch_id}")
        write_batch(device_metrics(passed), metrics, batch_id)

    stream = observed(read_records_stream(spark, source, fmt, options))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_passed(spark: SparkSession, output: str) -> DataFrame | None:
    """The records that went through a tap."""
    b = read_batches(spark, output)
    return None if b is None else b.select(*ENVELOPE_COLUMNS)


def read_metrics(spark: SparkSession, metrics: str, by_batch: bool = False) -> DataFrame | None:
    """``topic, partition, records, valid, max_offset, max_timestamp`` over all micro-batches, or of each.

    A record that passes several times counts once.
    """
    b = read_batches(spark, metrics)
    if b is None:
        return None
    keys = [*(["batch_id"] if by_batch else []), *PART]
    united = b.groupBy(*keys, "block").agg(F.bitmap_count(F.bitmap_or_agg("seen")).alias("seen"),
                                           F.bitmap_count(F.bitmap_or_agg("valid")).alias("valid"),
                                           F.max("max_offset").alias("max_offset"), F.max("max_timestamp").alias("max_timestamp"))
    return united.groupBy(*keys).agg(F.sum("seen").alias("records"), F.sum("valid").alias("valid"),
                                     F.max("max_offset").alias("max_offset"), F.max("max_timestamp").alias("max_timestamp"))
