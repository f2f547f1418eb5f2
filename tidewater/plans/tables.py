"""Latest-value tables: compacting the last-seen changelog and joining events to it.

``device_last_seen`` is a changelog keyed by device id: per ``(topic, partition, key)``
the record with the largest offset wins, and a null value deletes the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.device_json import parse_device_value
from tidewater.operators import devices as D
from tidewater.operators.records import distinct_records
from tidewater.sources.envelope import read_table

LAST_SEEN = "device_last_seen"
DEVICE_LOG = "device_log"


def compact_changelog(records: DataFrame) -> DataFrame:
    """Newest record per ``(topic, partition, key)`` by offset, deletes removed.

    ``max_by`` aggregates partially before the shuffle, so a key with many updates
    costs one row per task.
    """
    newest = records.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", F.unix_millis("timestamp").alias("timestamp"), "value"), F.col("offset"))
        .alias("s"))
    return newest.where(F.col("s.value").isNotNull()) \
        .select("key", "topic", "partition", "s.offset", "s.timestamp", "s.value")


def compact_last_seen_topic(spark: SparkSession, base: str) -> DataFrame:
    """The compacted last-seen table: newest value per key and partition, deletes removed."""
    return compact_changelog(distinct_records(read_table(spark, base, LAST_SEEN), layout=False))


def _snapshot(spark: SparkSession, base: str) -> DataFrame:
    """One compacted row per key (largest timestamp, partition, offset), decoded."""
    c = compact_last_seen_topic(spark, base)
    one = c.groupBy("key").agg(F.max_by(F.struct("timestamp", "partition", "offset", "value"),
                                        F.struct("timestamp", "partition", "offset")).alias("s"))
    flat = one.select("key", F.col("s.value").alias("value"))
    dec = parse_device_value(flat, keep=["key"])
    return dec.select("key", F.col("parse_error").isNull().alias("snap_ok"),
                      F.col("payload_timestamp").alias("snap_time"))


def _events(spark: SparkSession, base: str) -> DataFrame:
    return D.parsed_events(read_table(spark, base, DEVICE_LOG), layout=False).where(F.col("id").isNotNull())


def join_last_seen_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Each event with the last-seen time of the final compacted table, unmatched events unchanged."""
    ev = _events(spark, base)
    snap = _snapshot(spark, base)
    j = ev.join(snap, ev["id"] == snap["key"], "left")
    matched = F.coalesce(F.col("snap_ok"), F.lit(False))
    return j.select("topic", "partition", "offset", "id", matched.alias("matched"),
                    F.when(matched, F.col("snap_time"))
                    .otherwise(F.coalesce(F.col("history_last_seen"), F.lit(0))).cast("bigint").alias("last_seen"))


def last_seen_table_staleness(spark: SparkSession, base: str) -> DataFrame:
    """How far each device's compacted snapshot trails its newest event in the log."""
    snap = _snapshot(spark, base).where(F.col("snap_ok"))
    live = _events(spark, base).groupBy("id").agg(F.max(F.unix_millis("timestamp")).alias("live_last"))
    j = snap.join(live, snap["key"] == live["id"])
    return j.select("id", F.col("snap_time").alias("snapshot_time"), "live_last",
                    (F.col("live_last") - F.col("snap_time")).alias("behind_ms"))


def as_of_last_seen(events: DataFrame, changes: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """For each event, the changelog record of its id current at the event's time.

    ``events``: ``topic, partition, offset, id, ts, history_last_seen``.
    ``changes``: ``key, partition, offset, ts, ok, snap_time`` (``ok`` false for a delete
    or an undecodable value).  The current record is the one with the largest
    ``(ts, partition, offset)`` among those with ``ts`` at most the event's.

    Both sides are merged into one frame and scanned per ``(id, time bucket)``; an
    event without a change earlier in its bucket takes the newest change of earlier
    buckets from a per-bucket summary, so no device's history is scanned in one task.
    """
    ch = changes.select(
        F.col("key").alias("id"), "ts", F.lit(0).alias("side"), F.col("partition").alias("r_part"),
        F.col("offset").alias("r_off"),
        F.struct("ts", "partition", "offset", "ok", "snap_time").alias("rec"),
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), F.lit(None).cast("bigint").alias("history_last_seen"))
    ev = events.select(
        "id", "ts", F.lit(1).alias("side"), F.lit(None).cast("int").alias("r_part"),
        F.lit(None).cast("bigint").alias("r_off"),
        F.lit(None).cast(ch.schema["rec"].dataType).alias("rec"),
        "topic", "partition", "offset", "history_last_seen")
    u = ch.unionByName(ev).withColumn("bucket", F.expr(f"floor(ts / {int(bucket_ms)})"))
    order = ["ts", "side", "r_part", "r_off"]
    w = Window.partitionBy("id", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = u.withColumn("cur", F.last("rec", ignorenulls=True).over(w))

    # newest change per (id, bucket), carried forward to later buckets that hold events
    per_bucket = u.where(F.col("side") == 0).groupBy("id", "bucket").agg(
        F.max_by("rec", F.struct("ts", "r_part", "r_off")).alias("last_rec"))
    ev_buckets = u.where(F.col("side") == 1).select("id", "bucket").distinct()
    marks = per_bucket.join(ev_buckets, ["id", "bucket"], "full")
    before = Window.partitionBy("id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = marks.select("id", "bucket", F.last("last_rec", ignorenulls=True).over(before).alias("carry"))

    evs = local.where(F.col("side") == 1)
    need = evs.where(F.col("cur").isNull()).join(carry, ["id", "bucket"], "left") \
        .withColumn("cur", F.col("carry")).drop("carry")
    have = evs.where(F.col("cur").isNotNull())
    both = have.unionByName(need)
    matched = F.coalesce(F.col("cur.ok"), F.lit(False))
    return both.select("topic", "partition", "offset", "id", matched.alias("matched"),
                       F.when(matched, F.col("cur.snap_time"))
                       .otherwise(F.coalesce(F.col("history_last_seen"), F.lit(0))).cast("bigint").alias("last_seen"))


def last_seen_changes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct last-seen records with decode status and payload time."""
    r = distinct_records(read_table(spark, base, LAST_SEEN), layout=False)
    dec = parse_device_value(r, keep=["key", "partition", "offset", "timestamp"])
    return dec.select("key", "partition", "offset", F.unix_millis("timestamp").alias("ts"),
                      F.col("parse_error").isNull().alias("ok"), F.col("payload_timestamp").alias("snap_time"))


def join_last_seen_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each event with the last-seen time the table held at the event's time."""
    ev = _events(spark, base).select("topic", "partition", "offset", "id",
                                     F.unix_millis("timestamp").alias("ts"), "history_last_seen")
    return as_of_last_seen(ev, last_seen_changes(spark, base))
