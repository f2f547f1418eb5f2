"""Histories of devices over all partitions, in time order, and the refresh of their last-seen table.

Late events take their place in time, so nothing here depends on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import devices as D
from tidewater.operators.ordered import number_runs, running_total
from tidewater.operators.records import distinct_records
from tidewater.plans.devices import enriched
from tidewater.sources.envelope import read_table

#: Longest pause between two events of one session.
SESSION_GAP_MS = 60_000


def _events(spark: SparkSession, base: str) -> DataFrame:
    events = D.parsed_events(read_table(spark, base, "device_log"), layout=False).where(F.col("id").isNotNull())
    return events.select("id", "key", F.unix_millis("timestamp").alias("ts"), "partition", "offset", "topic")


def device_block_history(spark: SparkSession, base: str) -> DataFrame:
    """Each device's stays: the periods during which it reported under one block.

    A stay ends when the next one starts; the latest has no end.
    """
    events = _events(spark, base).where(F.col("key").isNotNull())
    runs = number_runs(events, "id", "ts", ["partition", "offset", "topic"], lambda before, row: before["key"] == row["key"])
    stays = runs.groupBy("id", F.col("run").alias("stay")).agg(
        F.first("key").alias("key"), F.min("ts").alias("start_time"), F.count(F.lit(1)).alias("events"))
    after = stays.select("id", (F.col("stay") - 1).alias("stay"), F.col("start_time").alias("end_time"))
    return stays.join(after, ["id", "stay"], "left").select("id", "stay", "key", "start_time", "end_time", "events")


def block_population(spark: SparkSession, base: str) -> DataFrame:
    """How many devices each block holds after every move into or out of it.

    A device stays in the block it last reported under until it reports under another.
    """
    move = lambda time, entered, departed: F.struct(
        F.col(time).alias("time"), F.lit(entered).alias("entered"), F.lit(departed).alias("departed"))
    moves = device_block_history(spark, base) \
        .select("key", F.inline(F.array(move("start_time", 1, 0), move("end_time", 0, 1)))).where(F.col("time").isNotNull())
    sums = moves.groupBy("key", "time").agg(F.sum("entered").alias("entered"), F.sum("departed").alias("departed"))
    net = sums.withColumn("net", F.col("entered") - F.col("departed"))
    return running_total(net, "key", "time", "net", "devices").drop("net")


def device_sessions(spark: SparkSession, base: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """When each device was online: its events grouped wherever pauses last ``gap_ms`` at most."""
    runs = number_runs(_events(spark, base), "id", "ts", ["partition", "offset", "topic"],
                       lambda before, row: row["ts"] - before["ts"] <= gap_ms)
    # one row per block first, so that a session's blocks are counted without gathering its events
    blocks = runs.groupBy("id", "run", "key").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"), F.count(F.lit(1)).alias("n"))
    return blocks.groupBy("id", "run").agg(
        F.min("lo").alias("session_start"), F.max("hi").alias("session_end"), F.sum("n").alias("events"),
        F.count("key").alias("blocks")).drop("run")


def _newest(records: DataFrame, key: str) -> DataFrame:
    """``key, newest``: the last record of each partition by offset, then the latest of these."""
    row = F.struct("ts", "partition", "offset", *[c for c in records.columns if c not in ("ts", "partition", "offset", key)])
    last = records.groupBy(key, "topic", "partition").agg(F.max_by(row, F.col("offset")).alias("newest"))
    return last.groupBy(key).agg(F.max_by("newest", F.struct("newest.ts", "newest.partition", "newest.offset")).alias("newest"))


def _refreshed(spark: SparkSession, base: str) -> DataFrame:
    events = enriched(spark, base).select("id", "ts", "topic", "partition", "offset", "key", "action", "count",
                                          "window_start", "device_count", "block_count", "last_seen")
    table = distinct_records(read_table(spark, base, "device_last_seen"), layout=False).where(F.col("key").isNotNull()) \
        .select(F.col("key").alias("id"), F.unix_millis("timestamp").alias("ts"), "topic", "partition", "offset",
                F.col("value").isNull().alias("deleted"))
    known = _newest(table, "id").select("id", F.col("newest.ts").alias("previous_time"), "newest.deleted")
    return _newest(events, "id").join(known, "id", "left") \
        .where(F.col("previous_time").isNull() | (F.col("newest.ts") > F.col("previous_time"))) \
        .select("id", F.when(F.coalesce("deleted", F.lit(True)), "new").otherwise("updated").alias("change"),
                "previous_time", "newest.*")


def refresh_last_seen_table(spark: SparkSession, base: str) -> DataFrame:
    """A new snapshot for every device seen since its newest record in the last-seen table."""
    return _refreshed(spark, base).select(
        "id", "change", "previous_time", "topic", "partition", "offset", "key", F.col("ts").alias("timestamp"),
        "window_start", "device_count", "block_count", "last_seen")


def refreshed_messages(spark: SparkSession, base: str) -> DataFrame:
    """The same snapshots as JSON messages for the changelog, keyed by device id."""
    rows = _refreshed(spark, base)
    value = D.encode_enriched(rows.withColumn("key", F.struct("id", "ts")))
    return value.select(F.col("key.id").alias("key"), "value", F.timestamp_millis("key.ts").alias("timestamp"))
