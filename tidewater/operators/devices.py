"""Device-event operators: decoding, quarantine, enrichment with history.

The enrichment attaches to every event, per source partition in arrival order:

* ``device_count``: earlier events of the same device in the same clock minute;
* ``block_count``: the same for the device block (the record key);
* ``last_seen``: the record time of the device's previous event, however old; for a
  device's first event the payload's ``history.lastSeenTimestamp``, else 0;
* ``late``: the event's minute is older than the newest minute already seen in the
  partition.  Late events keep their row but get zero counts and do not advance the
  counters (``late_mode='zero'``), or are counted in their own minute
  (``late_mode='count'``).  ``last_seen`` is read and written either way.

Counts exclude the event itself, and each source partition has its own history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.device_json import parse_device_value
from tidewater.functions.time import MINUTE_MS
from tidewater.operators.lateness import with_event_time, with_lateness
from tidewater.operators import records
from tidewater.operators.records import distinct_records
from tidewater.session import saved

#: About as many rows as one task of the enrichment sorts at a time.
ROWS_A_TASK = 250_000

PAYLOAD_COLUMNS = ["id", "action", "count", "payload_timestamp", "history_device_count", "history_block_count",
                   "history_last_seen", "history_window_start", "meta"]


def decoded_records(raw: DataFrame, layout: bool = True) -> DataFrame:
    """Distinct device messages with their decoded payload and ``parse_error``."""
    return parse_device_value(distinct_records(raw, layout=layout))


def parsed_events(raw: DataFrame, layout: bool = True) -> DataFrame:
    """Messages that decode as device events (null id or key allowed)."""
    return decoded_records(raw, layout).where(F.col("parse_error").isNull())


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: why a decoded record cannot be enriched (null when it can)."""
    return df.withColumn("reason", F.coalesce(
        F.col("parse_error"),
        F.when(F.col("id").isNull(), F.lit("missing id")),
        F.when(F.col("key").isNull(), F.lit("missing key"))))


def valid_events(raw: DataFrame, layout: bool = True) -> DataFrame:
    """Events that decode with a non-null id and key: the enrichment's input."""
    return parsed_events(raw, layout).where(F.col("id").isNotNull() & F.col("key").isNotNull())


def enrich_history(events: DataFrame, size_ms: int = MINUTE_MS, late_mode: str = "zero", start: DataFrame | None = None) -> DataFrame:
    """Enrich valid events (from :func:`valid_events`) with their history.

    Gives the position, key, ``id, action, count, ts, window_start`` and adds ``late, device_count,
    block_count, last_seen``.

    All rules look back over a source partition, which may be too large for one task.  So each chunk of
    offsets is scanned on its own, behind a few rows that sum up what earlier chunks
    hold for its devices, blocks and minutes.  A busy device or block is thus spread over all its chunks.

    ``start`` (``topic, partition, start``) leaves out the records before an offset of each partition.  Of these
    only the sums are made, and the others come out as if all had been enriched.
    """
    if late_mode not in ("zero", "count"):
        raise ValueError("late_mode must be 'zero' or 'count'")
    position = ["topic", "partition", "chunk"]
    rows = saved(with_event_time(events, size_ms).select(
        *position, "offset", "key", "id", "action", "count", "history_last_seen", "ts", "window_start"), "events")

    def earlier(group: list[str], value: Column, total) -> DataFrame:
        """For each chunk and group, ``total`` of ``value`` over the group's rows in earlier chunks."""
        before = Window.partitionBy("topic", "partition", *group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        sums = rows.groupBy(*position, *group).agg(value.alias("_sum"))
        return sums.select(*position, *group, total("_sum").over(before).alias("_carry")).where(F.col("_carry").isNotNull())

    carried = [
        earlier([], F.max("window_start"), F.max).withColumnRenamed("_carry", "_newest"),
        earlier(["id"], F.max_by("ts", "offset"), F.last).withColumnRenamed("_carry", "_time"),
        earlier(["id", "window_start"], F.count(F.lit(1)), F.sum).withColumnRenamed("_carry", "_devices"),
        earlier(["key", "window_start"], F.count(F.lit(1)), F.sum).withColumnRenamed("_carry", "_blocks")]
    d = rows.select("*", F.col("window_start").alias("_newest"), F.col("ts").alias("_time"), F.lit(1).cast("long").alias("_devices"),
                    F.lit(1).cast("long").alias("_blocks"))
    for more in carried:
        d = d.unionByName(more, allowMissingColumns=True)

    def so_far(value: Column, *group: str) -> Column:
        # rows without an offset carry earlier chunks and come first
        return value.over(Window.partitionBy(*position, *group).orderBy(F.asc_nulls_first("offset"))
                          .rowsBetween(Window.unboundedPreceding, -1))

    if start is not None:
        d = d.join(start, ["topic", "partition"], "left").withColumn("start", F.coalesce("start", F.lit(0))) \
            .where(F.col("chunk") >= F.expr(f"start div {records.CHUNK_SIZE}"))
    # the sorts of a task take about a kilobyte a row, so more rows need more tasks
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_A_TASK + 1)
    d = d.repartition(tasks, *position).select(
        "*", so_far(F.max("_newest")).alias("_newest_before"), so_far(F.last("_time", ignorenulls=True), "id").alias("_time_before"),
        so_far(F.sum("_devices"), "id", "window_start").alias("_device_rank"),
        so_far(F.sum("_blocks"), "key", "window_start").alias("_block_rank")).where(F.col("offset").isNotNull() if start is None else F.col("offset") >= F.col("start"))
    late = F.coalesce(F.col("window_start") < F.col("_newest_before"), F.lit(False))
    # a late event can never precede an on-time one of its own minute, so the number of earlier events
    # of the minute equals the number of earlier on-time ones
    count = lambda rank: F.when(late & F.lit(late_mode == "zero"), 0).otherwise(F.coalesce(rank, F.lit(0))).cast("int")
    return d.select(
        "topic", "partition", "offset", "key", "id", "action", "count", "ts", "window_start", late.alias("late"),
        count(F.col("_device_rank")).alias("device_count"), count(F.col("_block_rank")).alias("block_count"),
        F.coalesce("_time_before", "history_last_seen", F.lit(0)).cast("bigint").alias("last_seen"))


def state_after(events: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """What the enrichment holds after ``events``: ``store, topic, partition, entry, value``.

    ``last_seen`` has the time of each device's last record, ``device_count`` and ``block_count``
    the on-time records of each partition's newest minute.
    """
    part = ["topic", "partition"]
    d = with_lateness(with_event_time(events, size_ms).select(*part, "chunk", "offset", "key", "id", "ts", "window_start"), size_ms)
    last = d.groupBy(*part, "id").agg(F.max_by("ts", "offset").alias("value")) \
        .select(F.lit("last_seen").alias("store"), *part, F.col("id").alias("entry"), "value")
    newest = d.groupBy(*part).agg(F.max("window_start").alias("_W"))
    on_time = d.where(~F.col("late")).join(newest, part).where(F.col("window_start") == F.col("_W"))
    dev = on_time.groupBy(*part, "id").agg(F.count(F.lit(1)).alias("value")) \
        .select(F.lit("device_count").alias("store"), *part, F.col("id").alias("entry"), "value")
    blk = on_time.groupBy(*part, "key").agg(F.count(F.lit(1)).alias("value")) \
        .select(F.lit("block_count").alias("store"), *part, F.col("key").alias("entry"), "value")
    return last.unionByName(dev).unionByName(blk)


def enriched_columns(df: DataFrame, with_action: bool = True) -> DataFrame:
    """The published columns of an enriched event."""
    cols = ["key", "topic", "partition", "offset", "id"]
    if with_action:
        cols.append("action")
    return df.select(*cols, "count", F.col("ts").alias("timestamp"), "window_start",
                     "device_count", "block_count", "last_seen", "late")


def enriched_message(time: str = "ts") -> Column:
    """An enriched event as a JSON message; null fields are written as null.

    ``meta`` is replaced by the source position as strings.
    """
    payload = F.struct(
        F.col("id").alias("id"), F.col("action").alias("action"), F.col("count").alias("count"),
        F.col(time).alias("timestamp"),
        F.struct(F.col("device_count").alias("deviceCountInWindow"),
                 F.col("block_count").alias("deviceBlockCountInWindow"),
                 F.col("last_seen").alias("lastSeenTimestamp"),
                 F.col("window_start").alias("windowStartTime")).alias("history"),
        F.create_map(F.lit("topic"), F.col("topic"),
                     F.lit("partition"), F.col("partition").cast("string"),
                     F.lit("offset"), F.col("offset").cast("string")).alias("meta"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def encode_enriched(df: DataFrame) -> DataFrame:
    """Enriched events as keyed JSON messages."""
    return df.select("key", enriched_message().alias("value"), "topic", "partition", "offset")


def encode_forwarded(df: DataFrame) -> DataFrame:
    """Decoded events re-encoded unchanged but normalized, keyed by block."""
    hist = F.when(F.col("history_present"), F.struct(
        F.col("history_device_count").alias("deviceCountInWindow"),
        F.col("history_block_count").alias("deviceBlockCountInWindow"),
        F.col("history_last_seen").alias("lastSeenTimestamp"),
        F.col("history_window_start").alias("windowStartTime")))
    payload = F.struct(F.col("id").alias("id"), F.col("action").alias("action"), F.col("count").alias("count"),
                       F.col("payload_timestamp").alias("timestamp"), hist.alias("history"),
                       F.col("meta").alias("meta"))
    return df.select("key", F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"),
                     "topic", "partition", "offset")
