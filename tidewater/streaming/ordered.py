"""Streams that need each source partition in offset order, whatever the micro-batches hold.

A live topic delivers each partition in order, but the rows present when a stream starts can lie in
any files, and a micro-batch reads whole files.  So at the first start every partition is told
how many of its offsets are there, chunk by chunk (:func:`present_offsets`).  Rows wait in the state
until all offsets up to theirs have come, and are then released chunk by chunk in offset order.

Later rows are released at once, in offset order within their micro-batch.  A copy of a row seen
before is dropped.  A new row behind the last released one stops the query with an error that names
it, as its place in the history has passed.

State per source partition: one bit per offset, and the waiting rows.  Memory is bounded by
:data:`ROWS_IN_MEMORY` and one chunk.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

# Python workers run this module's pandas callables without importing the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART = ["topic", "partition"]
#: Offsets that are released together and share one state entry.
CHUNK = 8192
#: Rows of one source partition that a task keeps in memory before it puts them into the state.
ROWS_IN_MEMORY = 200_000


def present_offsets(raw: DataFrame) -> DataFrame:
    """How many offsets of each chunk ``raw`` holds, and the largest: the initial state of a stream over it."""
    bit = F.bitmap_bit_position(F.col("offset") % CHUNK + 1)
    return raw.groupBy(*PART, F.expr(f"`offset` div {CHUNK}").alias("chunk")).agg(
        F.bitmap_count(F.bitmap_construct_agg(bit)).alias("n"), F.max("offset").alias("last"))


def _packed(rows: pd.DataFrame) -> bytes:
    batch = pa.RecordBatch.from_pandas(rows, preserve_index=False)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


class OrderedPartition(StatefulProcessor):
    """Hands the new rows of one source partition to :meth:`process` in offset order.

    The input needs ``topic, partition, offset`` and columns without nulls where numbers must stay exact.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "chunk bigint", "bits binary")
        self.missing = handle.getMapState("missing", "chunk bigint", "n bigint, last bigint")
        self.held = handle.getMapState("held", "chunk bigint, piece int", "rows binary")
        self.pieces = handle.getMapState("pieces", "chunk bigint", "n int")
        self.position = handle.getValueState("position", "last_offset bigint")

    def begin(self) -> None:
        """Called before the rows of a micro-batch."""

    def process(self, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """The output for rows that follow all earlier ones in offset order."""
        raise NotImplementedError

    def end(self) -> None:
        """Called after the rows of a micro-batch."""

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        for chunk, n, last in zip(initialState["chunk"], initialState["n"], initialState["last"]):
            self.missing.updateValue((int(chunk),), (int(n), int(last)))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        missing = {k[0]: list(v) for k, v in self.missing.iterator()}
        before = {chunk: n for chunk, (n, _) in missing.items()}
        bits: dict[int, np.ndarray] = {}
        waiting, size = defaultdict(list), 0
        position = self.position.get()[0] if self.position.exists() else -1
        for part in rows:
            for chunk, new in self._new_rows(part, bits):
                if new["offset"].iloc[0] <= position:
                    raise RuntimeError(f"topic {key[0]}, partition {key[1]}: offset {new['offset'].iloc[0]} arrived after "
                                       f"offset {position} had been processed; later records must come in order")
                if chunk in missing:
                    missing[chunk][0] -= int((new["offset"] <= missing[chunk][1]).sum())
                waiting[chunk].append(new)
                size += len(new)
            if size > ROWS_IN_MEMORY:
                self._hold(waiting)
                size = 0
        for chunk, seen in bits.items():
            self.seen.updateValue((chunk,), (np.packbits(seen).tobytes(),))
        for chunk, (n, last) in missing.items():
            if n <= 0:
                self.missing.removeKey((chunk,))
            elif n != before[chunk]:
                self.missing.updateValue((chunk,), (n, last))

        stop = min((chunk for chunk, (n, _) in missing.items() if n > 0), default=None)
        stored = {k[0]: v[0] for k, v in self.pieces.iterator()}
        self.begin()
        for chunk in sorted({*waiting, *stored}):
            if stop is not None and chunk >= stop:
                break
            parts = [pa.ipc.open_stream(self.held.getValue((chunk, i))[0]).read_pandas() for i in range(stored.get(chunk, 0))]
            ready = pd.concat([*parts, *waiting.pop(chunk, [])], ignore_index=True).sort_values("offset", ignore_index=True)
            for i in range(stored.get(chunk, 0)):
                self.held.removeKey((chunk, i))
            if chunk in stored:
                self.pieces.removeKey((chunk,))
            position = int(ready["offset"].iloc[-1])
            yield from self.process(ready)
        self.end()
        self._hold(waiting)
        if position >= 0:
            self.position.update((position,))

    def _new_rows(self, part: pd.DataFrame, bits: dict[int, np.ndarray]) -> Iterator[tuple[int, pd.DataFrame]]:
        """Rows whose offset did not come before, by chunk and in order."""
        part = part.drop_duplicates("offset").sort_values("offset")
        for chunk, rows in part.groupby(part["offset"].to_numpy() // CHUNK):
            if chunk not in bits:
                stored = self.seen.getValue((int(chunk),))
                bits[int(chunk)] = np.zeros(CHUNK, bool) if stored is None else np.unpackbits(np.frombuffer(stored[0], np.uint8)).astype(bool)
            at = rows["offset"].to_numpy() % CHUNK
            new = ~bits[chunk][at]
            bits[chunk][at] = True
            if new.any():
                yield int(chunk), rows[new]

    def _hold(self, waiting: dict[int, list[pd.DataFrame]]) -> None:
        """Move waiting rows into the state."""
        for chunk, parts in waiting.items():
            n = self.pieces.getValue((chunk,))
            n = 0 if n is None else n[0]
            self.held.updateValue((chunk, n), (_packed(pd.concat(parts, ignore_index=True)),))
            self.pieces.updateValue((chunk,), (n + 1,))
        waiting.clear()

    def close(self) -> None:
        pass


class PartitionClock(OrderedPartition):
    """Drops records that come too late for their time window, by the clock of their source partition.

    The clock is the newest time of the partition so far.  Input: ``ts`` and ``counts``, which tells
    whether the record takes part; the others only have their place.
    """

    def __init__(self, size_ms: int, grace_ms: int):
        self.size, self.grace = size_ms, grace_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.clock = handle.getValueState("clock", "newest bigint")

    def process(self, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        rows = rows[rows["counts"]].drop(columns="counts")
        if rows.empty:
            return
        newest = rows["ts"].cummax()
        if self.clock.exists():
            newest = newest.clip(lower=self.clock.get()[0])
        self.clock.update((int(newest.iloc[-1]),))
        start = rows["ts"] - rows["ts"] % self.size
        yield rows.assign(window_start=start)[start + self.size > newest - self.grace]


def in_order(rows: DataFrame, present: DataFrame, processor: OrderedPartition, schema: str) -> DataFrame:
    """A stream of ``rows`` through ``processor``; ``present`` are the records there at the first start."""
    return rows.groupBy(*PART).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append", timeMode="None",
        initialState=present_offsets(present).groupBy(*PART))


def within_grace(rows: DataFrame, present: DataFrame, counts: Column, keep: dict[str, str], size_ms: int, grace_ms: int) -> DataFrame:
    """Records of a stream that a windowed count keeps, once each, with ``ts`` and ``window_start``.

    The same records stay as in a batch over the whole topic.  ``keep`` names more columns and their types.
    """
    columns = ["topic", "partition", "offset", *keep]
    marked = rows.select(*columns, F.unix_millis("timestamp").alias("ts"), counts.alias("counts"))
    schema = ", ".join(["topic string, partition int, offset bigint", *(f"{k} {t}" for k, t in keep.items()), "ts bigint, window_start bigint"])
    return in_order(marked, present, PartitionClock(size_ms, grace_ms), schema)
