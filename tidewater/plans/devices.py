"""Jobs over the device topic (``device_log``).

Decoding rules are those of :mod:`tidewater.functions.device_json`; the enrichment and
lateness rules are in :mod:`tidewater.operators.devices` and
:mod:`tidewater.operators.lateness`.  Times are epoch milliseconds, windows one clock
minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.device_json import DEVICE_FIELDS
from tidewater.functions.time import MINUTE_MS
from tidewater.operators import devices as D
from tidewater.operators.components import block_components
from tidewater.operators.distinct import approx_distinct
from tidewater.operators.lateness import with_event_time, with_lateness
from tidewater.operators.ordered import previous_in_order
from tidewater.operators.records import distinct_records
from tidewater.operators.topk import top_n_with_ties
from tidewater.sources.envelope import read_table

DEVICE_LOG = "device_log"
PART = ["topic", "partition"]


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, DEVICE_LOG)


def arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Where and when each valid event arrived, for rules that look back over a source partition."""
    return _timed(D.valid_events(_log(spark, base))).select(*PART, "chunk", "offset", "key", "id", "ts", "window_start")


def _timed(df: DataFrame) -> DataFrame:
    return with_event_time(df, MINUTE_MS)


# ------------------------------------------------------------------ decoding

def parse_device_log(spark: SparkSession, base: str) -> DataFrame:
    """The typed event table: every message that decodes, with envelope and payload fields."""
    p = D.parsed_events(_log(spark, base), layout=False)
    return p.select("key", "topic", "partition", "offset", F.unix_millis("timestamp").alias("record_time"),
                    *D.PAYLOAD_COLUMNS)


def quarantine_device_records(spark: SparkSession, base: str) -> DataFrame:
    """Messages that cannot be enriched (undecodable, or without id or key), with a reason."""
    q = D.quarantine_reason(D.decoded_records(_log(spark, base), layout=False))
    return q.where(F.col("reason").isNotNull()).select("key", "topic", "partition", "offset", "value", "reason")


def forward_device_log(spark: SparkSession, base: str) -> DataFrame:
    """Decoded events re-encoded as normalized JSON, keyed by block."""
    return D.encode_forwarded(D.parsed_events(_log(spark, base), layout=False))


def rekey_device_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Events keyed by device id, with the record time and source position stamped in."""
    p = D.parsed_events(_log(spark, base), layout=False).where(F.col("id").isNotNull())
    meta = F.create_map(F.lit("partition"), F.col("partition").cast("string"),
                        F.lit("offset"), F.col("offset").cast("string"))
    return p.select(F.col("id").alias("key"), F.col("key").alias("block"), "topic", "partition", "offset",
                    F.unix_millis("timestamp").alias("timestamp"), meta.alias("meta"))


# ------------------------------------------------------------------ enrichment

def enriched(spark: SparkSession, base: str, late_mode: str = "zero") -> DataFrame:
    """All enrichment columns for the valid events of the log."""
    return D.enrich_history(D.valid_events(_log(spark, base)), MINUTE_MS, late_mode)


def enrich_device_history(spark: SparkSession, base: str) -> DataFrame:
    """Each valid event with its minute counts, last-seen time and lateness."""
    return D.enriched_columns(enriched(spark, base))


def enrich_device_history_late_counted(spark: SparkSession, base: str) -> DataFrame:
    """The enrichment with late events counted in their own minute."""
    e = enriched(spark, base, late_mode="count")
    return e.select("key", "topic", "partition", "offset", "id", F.col("ts").alias("timestamp"), "window_start",
                    "device_count", "block_count", "last_seen", "late", "count")


def publish_enriched_device_log(spark: SparkSession, base: str) -> DataFrame:
    """Enriched events as keyed JSON messages for the enriched topic."""
    return D.encode_enriched(enriched(spark, base))


def late_device_events(spark: SparkSession, base: str) -> DataFrame:
    """Events that arrived after a newer minute of their partition had started."""
    d = with_lateness(arrivals(spark, base))
    return d.where(F.col("late")).select(
        "topic", "partition", "offset", "id", "key", F.col("ts").alias("timestamp"), "window_start",
        "newest_window", (F.col("max_ts_before") - F.col("ts")).alias("lateness_ms"))


def lateness_report(spark: SparkSession, base: str) -> DataFrame:
    """Per partition: events late for their minute, past the grace period, and the worst lateness."""
    d = with_lateness(arrivals(spark, base))
    behind = F.col("max_ts_before") - F.col("ts")
    return d.groupBy(*PART).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.count(F.when(F.col("beyond_grace"), 1)).alias("beyond_grace"),
        F.coalesce(F.max(F.when(behind > 0, behind)), F.lit(0)).cast("bigint").alias("max_lateness_ms"))


def approx_lateness_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive lateness per partition."""
    d = with_lateness(arrivals(spark, base))
    late = d.select(*PART, (F.col("max_ts_before") - F.col("ts")).alias("L")).where(F.col("L") > 0)
    q = late.groupBy(*PART).agg(F.count(F.lit(1)).alias("late_records"),
                                F.percentile_approx("L", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select(*PART, "late_records", *[F.col("_q")[i].cast("bigint").alias(n)
                                             for i, n in enumerate(("p50", "p90", "p99"))])


def query_enrichment_state(spark: SparkSession, base: str) -> DataFrame:
    """The enrichment's state after the whole log: last-seen per device, newest-minute counters."""
    return D.state_after(D.valid_events(_log(spark, base)))


def latest_device_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Newest event of every device per partition, by arrival: the last-seen table."""
    v = D.valid_events(_log(spark, base), layout=False)
    snap = v.groupBy(*PART, "id").agg(F.max_by(F.struct(
        "offset", "key", F.unix_millis("timestamp").alias("timestamp"), "action", "count"), F.col("offset")).alias("s"))
    return snap.select(*PART, "id", "s.offset", "s.key", "s.timestamp", "s.action", "s.count")


def device_gap_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per device and partition, the time between consecutive events in arrival order."""
    d = previous_in_order(arrivals(spark, base), ["id"], "ts", "_prev")
    gap = F.col("ts") - F.col("_prev")
    return d.groupBy(*PART, "id").agg(
        F.count(F.lit(1)).alias("events"), F.min(gap).alias("min_gap_ms"), F.max(gap).alias("max_gap_ms"),
        F.avg(gap).alias("mean_gap_ms"))


# ------------------------------------------------------------------ activity

def device_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per device over the whole log: events, first and last time, partitions and blocks used."""
    p = D.parsed_events(_log(spark, base), layout=False).where(F.col("id").isNotNull())
    ts = F.unix_millis("timestamp")
    # pre-aggregate per (id, partition, block) so the distinct counts run on a small table
    pre = p.groupBy("id", "partition", "key").agg(F.count(F.lit(1)).alias("n"), F.min(ts).alias("lo"),
                                                  F.max(ts).alias("hi"))
    return pre.groupBy("id").agg(F.sum("n").alias("events"), F.min("lo").alias("first_time"),
                                 F.max("hi").alias("last_time"),
                                 F.countDistinct("partition").alias("partitions"),
                                 F.countDistinct("key").alias("blocks"))


def silent_devices(spark: SparkSession, base: str, quiet_ms: int = 3_600_000) -> DataFrame:
    """Devices not seen during the last hour of the log."""
    p = D.parsed_events(_log(spark, base), layout=False).where(F.col("id").isNotNull())
    last = p.groupBy("id").agg(F.max(F.unix_millis("timestamp")).alias("last_time"))
    end = last.agg(F.max("last_time").alias("E")).withColumn("_k", F.lit(0))
    # the log end is one row, so the broadcast side has a fixed size
    j = last.withColumn("_k", F.lit(0)).join(F.broadcast(end), "_k")
    return j.where(F.col("last_time") < F.col("E") - quiet_ms) \
        .select("id", "last_time", (F.col("E") - F.col("last_time")).alias("silent_ms"))


def device_bursts(spark: SparkSession, base: str, threshold: int = 5) -> DataFrame:
    """Devices with at least five events in one clock minute."""
    p = _timed(D.parsed_events(_log(spark, base), layout=False).where(F.col("id").isNotNull()))
    c = p.groupBy("id", "window_start").agg(F.count(F.lit(1)).alias("events"))
    return c.where(F.col("events") >= threshold)


def window_device_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per device id per minute after re-keying by id."""
    p = _timed(D.parsed_events(_log(spark, base), layout=False).where(F.col("id").isNotNull()))
    c = p.groupBy("id", "window_start").agg(F.count(F.lit(1)).alias("count"))
    return c.select("id", "window_start", (F.col("window_start") + MINUTE_MS).alias("window_end"), "count")


def action_counts_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Events per action per minute (a missing action is its own group)."""
    p = _timed(D.parsed_events(_log(spark, base), layout=False))
    return p.groupBy("action", "window_start").agg(F.count(F.lit(1)).alias("count"))


def distinct_devices_per_block_window(spark: SparkSession, base: str) -> DataFrame:
    """Distinct devices and events of every block in every minute."""
    v = _timed(D.valid_events(_log(spark, base), layout=False))
    pre = v.groupBy("key", "window_start", "id").agg(F.count(F.lit(1)).alias("n"))
    return pre.groupBy("key", "window_start").agg(F.count(F.lit(1)).alias("devices"), F.sum("n").alias("events"))


def approx_distinct_devices_per_block_window(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct devices per block and minute."""
    v = _timed(D.valid_events(_log(spark, base), layout=False))
    return approx_distinct(v, ["key", "window_start"], "id", rsd).withColumnRenamed("estimate", "est_devices")


def top_blocks_per_window(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The five busiest blocks of every minute, ties kept."""
    p = _timed(D.parsed_events(_log(spark, base), layout=False).where(F.col("key").isNotNull()))
    c = p.groupBy("window_start", "key").agg(F.count(F.lit(1)).alias("events"))
    return top_n_with_ties(c, ["window_start"], "key", "events", n).select("window_start", "key", "events", "rank")


# ------------------------------------------------------------------ windowed key counts

def counted_keyed_events(spark: SparkSession, base: str) -> DataFrame:
    """Decoded events with a key that the windowed key count keeps (within grace)."""
    p = _timed(D.parsed_events(_log(spark, base)).where(F.col("key").isNotNull()))
    return with_lateness(p.select(*PART, "chunk", "offset", "key", "id", "ts", "window_start")).where(~F.col("beyond_grace"))


def window_key_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per block per minute, with the default grace for late events."""
    c = counted_keyed_events(spark, base).groupBy("key", "window_start").agg(F.count(F.lit(1)).alias("count"))
    return c.select("key", "window_start", (F.col("window_start") + MINUTE_MS).alias("window_end"), "count")


def join_window_count(spark: SparkSession, base: str) -> DataFrame:
    """Each counted event with the final total of its block and minute."""
    ev = counted_keyed_events(spark, base)
    totals = ev.groupBy("key", "window_start").agg(F.count(F.lit(1)).alias("window_count"))
    return ev.join(totals, ["key", "window_start"]).select(
        "topic", "partition", "offset", "key", "window_start", "window_count")


def windowed_collect_ids(spark: SparkSession, base: str) -> DataFrame:
    """Device ids per block and minute in arrival order, repeats and nulls kept."""
    ev = counted_keyed_events(spark, base)
    g = ev.groupBy("key", "window_start").agg(
        F.array_sort(F.collect_list(F.struct("partition", "offset", "id"))).alias("_s"))
    return g.select("key", "window_start", F.transform("_s", lambda s: s["id"]).alias("ids"))


# ------------------------------------------------------------------ quality

def unknown_device_fields(spark: SparkSession, base: str) -> DataFrame:
    """Top-level payload fields the device schema does not know, with how many records carry them."""
    r = distinct_records(_log(spark, base), layout=False)
    # the parser reads the leading object and ignores what follows; strict quoting
    m = F.from_json(F.col("value"), "map<string,string>", {"allowSingleQuotes": "false"})
    fields = r.select(F.explode(F.array_distinct(F.map_keys(m))).alias("field"))
    known = list(DEVICE_FIELDS)
    return fields.where(~F.col("field").isin(*known)).groupBy("field").agg(F.count(F.lit(1)).alias("records"))


def device_log_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per partition: copies, retries, null and undecodable values, missing ids and keys."""
    raw = _log(spark, base)
    rows = raw.groupBy(*PART).agg(F.count(F.lit(1)).alias("rows"))
    dec = D.decoded_records(raw, layout=False)
    per = dec.groupBy(*PART).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.col("value").isNotNull() & F.col("parse_error").isNotNull(), 1)).alias("unparsed"),
        F.count(F.when(F.col("parse_error").isNull() & F.col("id").isNull(), 1)).alias("null_ids"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"))
    # a retry repeats key, value and timestamp at a later offset; grouping treats nulls as equal
    same = dec.groupBy(*PART, "key", "value", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    retried = same.groupBy(*PART).agg(F.sum(F.col("n") - 1).alias("retried"))
    out = rows.join(per, PART, "left").join(retried, PART, "left")
    return out.select(*PART, "rows", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                      ("records", "null_values", "unparsed", "null_ids", "null_keys", "retried")])


# ------------------------------------------------------------------ anomalies

def device_activity_anomalies(spark: SparkSession, base: str, z: float = 3.0, min_events: int = 3,
                              min_minutes: int = 10) -> DataFrame:
    """Minutes in which a device sent unusually many events compared with its own history.

    A device's usual activity is the mean and standard deviation of its per-minute
    event counts over the minutes it was active.  A minute is flagged when its count
    is at least ``min_events`` and ``z`` standard deviations above the mean, for
    devices with at least ``min_minutes`` active minutes.
    """
    p = _timed(D.parsed_events(_log(spark, base), layout=False).where(F.col("id").isNotNull()))
    per_min = p.groupBy("id", "window_start").agg(F.count(F.lit(1)).alias("events"))
    base_stats = per_min.groupBy("id").agg(F.count(F.lit(1)).alias("active_minutes"),
                                           F.avg("events").alias("mean_events"),
                                           F.stddev_pop("events").alias("std_events"))
    j = per_min.join(base_stats, "id")
    score = (F.col("events") - F.col("mean_events")) / F.col("std_events")
    return j.where((F.col("active_minutes") >= min_minutes) & (F.col("std_events") > 0)) \
        .select("id", "window_start", "events", "active_minutes", "mean_events", "std_events",
                score.alias("z_score")) \
        .where((F.col("z_score") >= z) & (F.col("events") >= min_events))


# ------------------------------------------------------------------ graph

def block_device_components(spark: SparkSession, base: str) -> DataFrame:
    """Devices grouped by chains of shared blocks, labelled by their smallest block."""
    edges = D.valid_events(_log(spark, base), layout=False).select("id", "key")
    return block_components(spark, edges)
