"""The changelog of the windowed word count as a stream: one row per counted token.

Each row carries the running count of its word in its window, so a consumer sees 1, 2, ... n and
never a jump.  Late lines are dropped by the clock of their source partition, as in the batch job.

Counts are held per bucket of words and hour, so that a micro-batch reads and writes a few
entries instead of one for every word.  The occurrences that one word has in a micro-batch are
numbered in one task, which keeps them compressed and unpacks one hour at a time.
"""

from __future__ import annotations

import sys
import time
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewater.functions.text import token_rows
from tidewater.functions.time import DAY_MS, MINUTE_MS, default_grace
from tidewater.session import use_rocksdb_state
from tidewater.sources.envelope import read_records, read_records_stream
from tidewater.sources.sinks import read_batches, write_batch
from tidewater.streaming.ordered import within_grace

# Python workers run this module's pandas callables without importing the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR_MS = 3_600_000
#: Tokens that a task gathers before it compresses them.
TOKENS_IN_MEMORY = 200_000
ORDER = ["topic", "partition", "offset", "position"]
_SCHEMA = "topic string, partition int, offset bigint, position int, word string, window_start bigint, count bigint"


def _packed(rows: pd.DataFrame, compression: str | None = None) -> bytes:
    batch = pa.RecordBatch.from_pandas(rows, preserve_index=False)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression=compression)) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def _by_hour(rows: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """The tokens of each hour; those of the others stay compressed."""
    packed, parts, size = defaultdict(list), [], 0

    def pack() -> None:
        tokens = pd.concat(parts, ignore_index=True)
        for hour, part in tokens.groupby(tokens["window_start"] // HOUR_MS):
            packed[int(hour)].append(_packed(part, "lz4"))
        parts.clear()

    for part in rows:
        parts.append(part)
        size += len(part)
        if size > TOKENS_IN_MEMORY:
            pack()
            size = 0
    if parts:
        pack()
    for hour in sorted(packed):
        yield hour, pd.concat([pa.ipc.open_stream(x).read_pandas() for x in packed.pop(hour)], ignore_index=True)


class RunningCounts(StatefulProcessor):
    """Numbers the occurrences of each word and window of one bucket of words."""

    def __init__(self, keep_ms: int):
        self.keep_ms = keep_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getMapState("counts", "hour bigint", "entries binary")
        self.changed = handle.getMapState("changed", "hour bigint", "at bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        now = int(time.time() * 1000)
        for hour, part in _by_hour(rows):
            part = part.sort_values(ORDER)
            stored = self.counts.getValue((hour,))
            before = pa.ipc.open_stream(stored[0]).read_pandas() if stored else pd.DataFrame({"word": [], "window_start": [], "n": []})
            names = ["word", "window_start"]
            part = part.merge(before.astype({"window_start": "int64", "n": "int64"}), "left", names)
            part["count"] = part["n"].fillna(0).astype("int64") + part.groupby(names).cumcount() + 1
            totals = pd.concat([before, part[[*names, "count"]].rename(columns={"count": "n"})]) if stored \
                else part[[*names, "count"]].rename(columns={"count": "n"})
            self.counts.updateValue((hour,), (_packed(totals.groupby(names, as_index=False)["n"].max()),))
            self.changed.updateValue((hour,), (now,))
            yield part[[*ORDER, *names, "count"]]
        for (hour,), (at,) in list(self.changed.iterator()):
            if at < now - self.keep_ms:
                self.counts.removeKey((hour,))
                self.changed.removeKey((hour,))

    def close(self) -> None:
        pass


def count_update_stream(raw: DataFrame, present: DataFrame, size_ms: int = MINUTE_MS, grace_ms: int | None = None,
                        buckets: int = 64, keep_ms: int = 3 * DAY_MS) -> DataFrame:
    """``topic, partition, offset, position, word, window_start, count`` of a stream of lines.

    ``present`` holds the lines there at the first start.  Counts of an hour are forgotten when
    they have not changed for ``keep_ms`` of running time, which must exceed the grace period.
    """
    grace = default_grace(size_ms) if grace_ms is None else grace_ms
    lines = within_grace(raw, present, F.col("value").isNotNull(), {"value": "string"}, size_ms, grace)
    tokens = token_rows(lines, keep=["topic", "partition", "offset", "window_start"])
    return tokens.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(buckets))).groupBy("bucket").transformWithStateInPandas(
        statefulProcessor=RunningCounts(keep_ms), outputStructType=_SCHEMA, outputMode="Append", timeMode="None")


def run_count_updates(spark: SparkSession, source: str, output: str, checkpoint: str, fmt: str = "parquet",
                      options: dict | None = None, available_now: bool = True, **rules):
    """Write every count update of the text topic ``source`` to ``output``, once each."""
    use_rocksdb_state(spark)
    raw = read_records_stream(spark, source, fmt, options)
    present = read_records(spark, source, fmt) if fmt != "kafka" else spark.createDataFrame([], raw.schema)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return count_update_stream(raw, present, **rules).writeStream.foreachBatch(lambda batch, n: write_batch(batch, output, n)) \
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_count_updates(spark: SparkSession, output: str) -> DataFrame | None:
    b = read_batches(spark, output)
    return None if b is None else b.drop("batch_id")
