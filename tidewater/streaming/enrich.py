"""Continuous device-history enrichment with state carried across micro-batches.

The state of the enrichment is per source partition: the newest minute seen, the device and
block counters of that minute, and the last-seen time of every device.  The stream is
therefore grouped by ``(topic, partition)``; :class:`~tidewater.streaming.ordered.OrderedPartition`
hands over the records in offset order, however files and micro-batches hold those that were present
at the first start.  Each released chunk is enriched with vectorized pandas, and state is read and
written once per distinct device or block of a micro-batch, not once per row.

Records that cannot be enriched pass through the same step, so that copies of them are
dropped as well, and go to a quarantine table.  The sinks are idempotent (one folder per batch
id), so with the checkpointed state a stop and restart neither loses nor repeats output.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessorHandle

from tidewater.functions.device_json import parse_device_value
from tidewater.functions.time import MINUTE_MS
from tidewater.operators import devices as D
from tidewater.session import use_rocksdb_state
from tidewater.sources.envelope import read_records, read_records_stream
from tidewater.sources.sinks import Upserts, read_batches, write_batch
from tidewater.streaming.ordered import OrderedPartition, in_order

# Python workers run this module's pandas callables without importing the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENRICHED = ["key", "topic", "partition", "offset", "id", "action", "count", "timestamp", "window_start",
            "device_count", "block_count", "last_seen", "late"]
QUARANTINED = ["key", "topic", "partition", "offset", "value", "reason"]
OUTPUT_SCHEMA = ("key string, topic string, partition int, offset bigint, id string, action string, count bigint, "
                 "timestamp bigint, window_start bigint, device_count int, block_count int, last_seen bigint, "
                 "late boolean, value string, reason string")


#: Stands for an entry that the state does not have.
ABSENT = -1 << 62


class _Entries:
    """A map state of one number per text, read and written once per micro-batch."""

    def __init__(self, state):
        self.state, self.held, self.changed = state, {}, set()

    def get(self, names: pd.Series) -> np.ndarray:
        """The entry of each name, or :data:`ABSENT`."""
        for name in names.unique():
            if name not in self.held:
                found = self.state.getValue((name,))
                self.held[name] = ABSENT if found is None else int(found[0])
        return np.fromiter((self.held[name] for name in names), np.int64, len(names))

    def put(self, entries: pd.Series) -> None:
        self.held.update(entries.items())
        self.changed.update(entries.index)

    def clear(self) -> None:
        self.state.clear()
        self.held, self.changed = {}, set()

    def write(self) -> None:
        for name in self.changed:
            self.state.updateValue((name,), (int(self.held[name]),))


class PartitionHistory(OrderedPartition):
    """Enrichment state of one source partition."""

    def __init__(self, size_ms: int = MINUTE_MS):
        self.size = size_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.newest = handle.getValueState("newest", "window_start bigint")
        self.counters = {"id": handle.getMapState("device_counts", "id string", "n int"),
                         "key": handle.getMapState("block_counts", "key string", "n int")}
        self.last_seen = handle.getMapState("last_seen", "id string", "ts bigint")

    def begin(self) -> None:
        self.window = self.newest.get()[0] if self.newest.exists() else None
        self.counts = {column: _Entries(state) for column, state in self.counters.items()}
        self.seen_times = _Entries(self.last_seen)

    def end(self) -> None:
        if self.window is not None:
            self.newest.update((self.window,))
        for entries in (*self.counts.values(), self.seen_times):
            entries.write()

    def process(self, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        rows = rows.rename(columns={"ts": "timestamp"})
        rows = rows.assign(window_start=rows["timestamp"] - rows["timestamp"] % self.size, device_count=0, block_count=0,
                           last_seen=rows["history_last_seen"], late=False)
        bad = rows["reason"].notna()
        yield rows.loc[bad, [*ENRICHED, "value", "reason"]]
        if not bad.all():
            yield self._enriched(rows[~bad].copy())[[*ENRICHED, "value", "reason"]]

    def _enriched(self, rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["window_start"].iloc[0] if self.window is None else self.window
        before = rows["window_start"].cummax().shift(1, fill_value=first).clip(lower=first)
        rows["late"] = rows["window_start"] < before
        on_time = rows[~rows["late"]]
        for column, out in (("id", "device_count"), ("key", "block_count")):
            count = on_time.groupby([column, "window_start"]).cumcount()
            # the newest minute goes on from the counters of earlier chunks
            goes_on = on_time["window_start"] == self.window
            count[goes_on] += np.maximum(self.counts[column].get(on_time.loc[goes_on, column]), 0)
            rows.loc[on_time.index, out] = count

        earlier = rows.groupby("id")["timestamp"].shift(1, fill_value=ABSENT)
        firsts = earlier == ABSENT
        known = pd.Series(self.seen_times.get(rows.loc[firsts, "id"]), rows.index[firsts], dtype="int64")
        earlier[firsts] = known.where(known != ABSENT, rows.loc[firsts, "last_seen"])
        rows["last_seen"] = earlier

        newest = max(first, int(rows["window_start"].max()))
        if newest != self.window:
            for entries in self.counts.values():
                entries.clear()
            self.window = newest
        top = rows[~rows["late"] & (rows["window_start"] == newest)]
        self.counts["id"].put(top.groupby("id")["device_count"].max() + 1)
        self.counts["key"].put(top.groupby("key")["block_count"].max() + 1)
        self.seen_times.put(rows.groupby("id")["timestamp"].last())
        return rows


def enrich_stream(raw: DataFrame, present: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """The enriched stream of a streaming envelope DataFrame, with a ``reason`` for records it cannot enrich.

    ``present`` holds the records that are there when the stream first starts, as a batch DataFrame.
    """
    d = D.quarantine_reason(parse_device_value(raw))
    rows = d.select("key", "topic", "partition", "offset", F.unix_millis("timestamp").alias("ts"), "id", "action",
                    F.coalesce("count", F.lit(0)).alias("count"), F.coalesce("history_last_seen", F.lit(0)).alias("history_last_seen"),
                    F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason")
    return in_order(rows, present, PartitionHistory(size_ms), OUTPUT_SCHEMA)


def _publish(output: str, latest: str | None, quarantine: str | None):
    newest_rows = Upserts(latest, ["topic", "partition", "key"], ["offset"]) if latest else None

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # several writes read the batch; the stateful step must run once
        try:
            good = batch.where(F.col("reason").isNull()).select(*ENRICHED)
            write_batch(good.withColumn("message", D.enriched_message("timestamp")), output, batch_id)
            if newest_rows:
                newest = good.groupBy("topic", "partition", "key").agg(
                    F.max_by(F.struct(*[c for c in ENRICHED if c not in ("topic", "partition", "key")]), F.col("offset")).alias("_r"))
                newest_rows.write(newest.select("topic", "partition", "key", "_r.*"), batch_id)
            if quarantine:
                write_batch(batch.where(F.col("reason").isNotNull()).select(*QUARANTINED), quarantine, batch_id)
        finally:
            batch.unpersist()
    return run


def run_enrichment(spark: SparkSession, source: str, output: str, checkpoint: str, fmt: str = "parquet",
                   options: dict | None = None, latest: str | None = None, quarantine: str | None = None,
                   available_now: bool = True):
    """Start the enrichment of ``source``; returns the started queries.

    ``output`` receives the enriched rows and their JSON messages, ``latest`` (optional)
    the newest enriched row per record key of each batch, ``quarantine`` (optional) the
    records that cannot be enriched.  With ``available_now`` the queries stop when the
    input present at start has been processed.
    """
    use_rocksdb_state(spark)
    raw = read_records_stream(spark, source, fmt, options)
    trig = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    # a topic delivers its partitions in order, so nothing has to be awaited
    present = read_records(spark, source, fmt) if fmt != "kafka" else spark.createDataFrame([], raw.schema)
    return [enrich_stream(raw, present).writeStream.foreachBatch(_publish(output, latest, quarantine))
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/enrich").trigger(**trig).start()]


def read_enriched(spark: SparkSession, output: str) -> DataFrame | None:
    """The published enriched rows (typed columns and ``message``)."""
    b = read_batches(spark, output)
    return None if b is None else b.drop("batch_id")


def enrichment_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What a running or stopped enrichment holds: ``store, topic, partition, entry, value``.

    ``last_seen`` has the time of each device's newest record, ``device_count`` and
    ``block_count`` the counters of each partition's newest minute.
    """
    parts = []
    for store, variable in (("last_seen", "last_seen"), ("device_count", "device_counts"), ("block_count", "block_counts")):
        entries = spark.read.format("statestore").option("stateVarName", variable).load(f"{checkpoint.rstrip('/')}/enrich")
        name, value = (entries.schema[c].dataType.names[0] for c in ("user_map_key", "user_map_value"))
        parts.append(entries.select(F.lit(store).alias("store"), "key.topic", "key.partition", F.col(f"user_map_key.{name}").alias("entry"),
                                    F.col(f"user_map_value.{value}").cast("bigint").alias("value")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
