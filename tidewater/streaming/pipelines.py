"""Streaming word counts, ingestion and compaction with idempotent, restartable sinks.

Every query here checkpoints its progress and state under a caller-given folder and
writes each micro-batch to an idempotent sink (:mod:`tidewater.sources.sinks`), so a
stop and restart neither loses nor repeats output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import token_rows
from tidewater.functions.time import DAY_MS, MINUTE_MS, default_grace
from tidewater.functions.device_json import parse_device_value
from tidewater.operators import devices as D
from tidewater.operators.records import distinct_records
from tidewater.session import use_rocksdb_state
from tidewater.sources.envelope import read_records, read_records_stream
from tidewater.sources.sinks import Upserts, read_batches, read_upserted, write_batch
from tidewater.streaming.ordered import within_grace

MESSAGE_KEY = ["topic", "partition", "offset"]
#: Names 64 offsets in a row, whose places are the bits of one number.
BLOCK_KEY = ["topic", "partition", "block"]
OFFSET_BIT = "shiftleft(1L, cast(`offset` % 64 AS int))"
#: How far the clock of one source partition may trail the newest time of all.
LAG_MS = DAY_MS


def _trigger(available_now: bool) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": "10 seconds"}


def _start(df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool, name: str | None = None):
    use_rocksdb_state(df.sparkSession)
    w = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**_trigger(available_now)).start()


def _present(raw: DataFrame, source: str, fmt: str) -> DataFrame:
    """The records of a source at the start; a topic delivers in order, so none have to be awaited."""
    spark = raw.sparkSession
    return read_records(spark, source, fmt) if fmt != "kafka" else spark.createDataFrame([], raw.schema)


def _on_time(rows: DataFrame, present: DataFrame, counts: Column, keep: dict[str, str], size_ms: int, grace_ms: int) -> DataFrame:
    """Records within their grace period, with a watermark that lets Spark forget closed windows."""
    kept = within_grace(rows, present, counts, keep, size_ms, grace_ms)
    return kept.withColumn("timestamp", F.timestamp_millis("ts")).withWatermark("timestamp", f"{grace_ms + LAG_MS} milliseconds")


# ------------------------------------------------------------------ word counts

def distinct_lines(raw: DataFrame) -> DataFrame:
    """Streaming lines, one per message; the deduplication state is keyed by message."""
    return raw.dropDuplicates(MESSAGE_KEY).where(F.col("value").isNotNull())


def run_word_totals(spark: SparkSession, source: str, output: str, checkpoint: str, fmt: str = "parquet",
                    options: dict | None = None, available_now: bool = True):
    """All-time word counts upserted by word into ``output``."""
    lines = distinct_lines(read_records_stream(spark, source, fmt, options))
    counts = token_rows(lines.select("value"), position=None, keep=[]).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))
    return _start(counts, "update", Upserts(output, ["word"]).write, checkpoint, available_now)


def read_word_totals(spark: SparkSession, output: str) -> DataFrame | None:
    return read_upserted(spark, output, ["word"])


def run_windowed_word_count(spark: SparkSession, source: str, output: str, checkpoint: str,
                            size_ms: int = MINUTE_MS, grace_ms: int | None = None, fmt: str = "parquet",
                            options: dict | None = None, available_now: bool = True):
    """Windowed word counts upserted by (word, window) into ``output``.

    Late lines are dropped by the clock of their source partition, as in the batch job.  The state of
    a window goes when the newest time of all partitions is :data:`LAG_MS` past its grace period;
    a partition that lags further behind the others loses the lines of such windows.
    """
    grace = default_grace(size_ms) if grace_ms is None else grace_ms
    raw = read_records_stream(spark, source, fmt, options)
    lines = _on_time(raw, _present(raw, source, fmt), F.col("value").isNotNull(), {"value": "string"}, size_ms, grace)
    toks = token_rows(lines.select("timestamp", "value"), position=None, keep=["timestamp"])
    win = F.window("timestamp", f"{size_ms // 1000} seconds" if size_ms % 1000 == 0 else f"{size_ms} milliseconds")
    counts = toks.groupBy(win.alias("w"), "word").agg(F.count(F.lit(1)).alias("count")).select(
        "word", F.unix_millis("w.start").alias("window_start"), F.unix_millis("w.end").alias("window_end"), "count")
    return _start(counts, "update", Upserts(output, ["word", "window_start"]).write, checkpoint, available_now)


def read_windowed_word_count(spark: SparkSession, output: str) -> DataFrame | None:
    return read_upserted(spark, output, ["word", "window_start"])


def word_count_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Per-word window counts held in a windowed word count's state, read from its checkpoint.

    The query holds two stateful operators (message deduplication and the windowed
    aggregation); the aggregation is found through the checkpoint's state metadata.
    Its state rows are the (window, word) keys with their running counts.
    """
    meta = spark.read.format("state-metadata").load(checkpoint)
    op = meta.where(F.col("operatorName").startswith("stateStoreSave")).select("operatorId").first()
    s = spark.read.format("statestore").option("operatorId", int(op[0])).load(checkpoint)
    return s.select(F.col("key.word").alias("word"), F.unix_millis("key.window.start").alias("window_start"),
                    F.unix_millis("key.window.end").alias("window_end"), F.col("value.count").alias("count"),
                    "partition_id")


def run_window_key_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                          size_ms: int = MINUTE_MS, grace_ms: int | None = None, fmt: str = "parquet",
                          options: dict | None = None, available_now: bool = True):
    """Per-block minute counts of decoded device events, upserted by (key, window); late ones drop as for words."""
    raw = read_records_stream(spark, source, fmt, options)
    usable = F.col("parse_error").isNull() & F.col("key").isNotNull()
    ev = _on_time(parse_device_value(raw), _present(raw, source, fmt), usable, {"key": "string"}, size_ms,
                  default_grace(size_ms) if grace_ms is None else grace_ms)
    counts = ev.groupBy(F.window("timestamp", f"{size_ms // 1000} seconds").alias("w"), "key") \
        .agg(F.count(F.lit(1)).alias("count")) \
        .select("key", F.unix_millis("w.start").alias("window_start"), F.unix_millis("w.end").alias("window_end"),
                "count")
    return _start(counts, "update", Upserts(output, ["key", "window_start"]).write, checkpoint, available_now)


# ------------------------------------------------------------------ ingestion

def _not_taken(batch: DataFrame, taken: DataFrame | None) -> DataFrame:
    """The messages of a batch, once each, whose offsets are not among the ``taken`` ones."""
    rows = distinct_records(batch).drop("chunk").withColumn("block", F.expr("`offset` div 64"))
    if taken is not None:
        rows = rows.join(taken, BLOCK_KEY, "left").where(F.coalesce(F.col("bits").bitwiseAND(F.expr(OFFSET_BIT)), F.lit(0)) == 0).drop("bits")
    return rows


def _taken_with(rows: DataFrame, taken: DataFrame | None) -> DataFrame:
    """The blocks of offsets that new ``rows`` touch, with the bits of earlier and new ones."""
    new = rows.groupBy(*BLOCK_KEY).agg(F.bit_or(F.expr(OFFSET_BIT)).alias("bits"))
    if taken is None:
        return new
    return new.join(taken.withColumnRenamed("bits", "earlier"), BLOCK_KEY, "left") \
        .select(*BLOCK_KEY, F.col("bits").bitwiseOR(F.coalesce("earlier", F.lit(0))).alias("bits"))


def run_ingest(spark: SparkSession, source: str, typed: str, quarantine: str, checkpoint: str,
               fmt: str = "parquet", options: dict | None = None, available_now: bool = True):
    """Decode the device topic into a typed table and a quarantine table, once per message.

    The offsets taken so far are kept as bits in a table under ``checkpoint``.
    """
    raw = read_records_stream(spark, source, fmt, options)
    taken = Upserts(f"{checkpoint.rstrip('/')}/taken", BLOCK_KEY)

    def run(batch: DataFrame, batch_id: int) -> None:
        before = read_upserted(batch.sparkSession, taken.path, BLOCK_KEY, before=batch_id)
        d = D.quarantine_reason(parse_device_value(_not_taken(batch, before)))
        d.persist()
        try:
            ok = d.where(F.col("parse_error").isNull()).select(
                "key", "topic", "partition", "offset", F.unix_millis("timestamp").alias("record_time"),
                *D.PAYLOAD_COLUMNS)
            write_batch(ok, typed, batch_id)
            bad = d.where(F.col("reason").isNotNull()).select("key", "topic", "partition", "offset", "value",
                                                             "reason")
            write_batch(bad, quarantine, batch_id)
            taken.write(_taken_with(d, before), batch_id)
        finally:
            d.unpersist()
    return _start(raw, "append", run, checkpoint, available_now)


def read_table_batches(spark: SparkSession, path: str) -> DataFrame | None:
    b = read_batches(spark, path)
    return None if b is None else b.drop("batch_id")


# ------------------------------------------------------------------ compaction

def run_compaction(spark: SparkSession, source: str, output: str, checkpoint: str, fmt: str = "parquet",
                   options: dict | None = None, available_now: bool = True):
    """Maintain the compacted last-seen table: per batch, the newest record per key.

    Upserts are ordered by offset, not by batch, so the table is the same however the
    changelog is split into batches; no state is needed beyond the sink.
    """
    raw = read_records_stream(spark, source, fmt, options)

    def run(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("topic", "partition", "key").agg(F.max_by(
            F.struct("offset", F.unix_millis("timestamp").alias("timestamp"), "value"), F.col("offset")).alias("s"))
        write_batch(newest.select("key", "topic", "partition", "s.offset", "s.timestamp", "s.value",
                                  F.col("s.value").isNull().alias("deleted")), output, batch_id)
    return _start(raw, "append", run, checkpoint, available_now)


def read_compacted(spark: SparkSession, output: str) -> DataFrame | None:
    """The compacted table: newest change per key by offset, deletes removed."""
    b = read_batches(spark, output)
    if b is None:
        return None
    newest = b.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "timestamp", "value", "deleted"), F.col("offset")).alias("s"))
    return newest.where(~F.col("s.deleted")).select("key", "topic", "partition", "s.offset", "s.timestamp",
                                                    "s.value")

