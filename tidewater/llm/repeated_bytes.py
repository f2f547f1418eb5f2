"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when it lies in a string of ``LENGTH`` bytes that starts anywhere else too, in
the same text or another.  The search sorts suffixes by a difference cover, like a
linear-time suffix array, but stops at depth ``LENGTH``, as longer prefixes decide nothing:

1. *Sample.*  Positions are sampled so that equal strings are sampled alike: in every
   window of ``LENGTH`` bytes, the 32-byte gram with the smallest hash.  A fixed
   residue pattern would sample two positions in three; this samples about one in 85.
2. *Name.*  The windows between two samples form a stretch.  Equal stretches get equal
   names (a hash of the gram and one of the whole stretch), which ranks the sampled
   suffixes to full depth in one step instead of by repeated tripling.
3. *Merge the rest.*  Where stretches share a gram but not a name, a match begins or ends
   inside.  There every single window is named, once for each different stretch, if the
   half of it that all windows on that side of the gram hold is repeated too.
4. *Compare neighbours.*  Equal names are adjacent in sorted order; a window whose name
   occurs at two places is repeated.

Counts per name combine before the shuffle, and only names found twice are joined back, so a
passage in a third of all texts is no hot spot.  Texts are not shuffled as long as those with
repeats are few enough to list.

Null texts count as empty.  Each row is judged with all others, repeated rows and copies
included: copies of at least ``LENGTH`` bytes are removed whole.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import kernels as k
from tidewater.llm.tables import join_side
from tidewater.session import saved

LENGTH = 200
GRAM = 32
#: A window without the gram has this many bytes on one of its sides at least.
SIDE = (LENGTH - GRAM) // 2
#: Low bits of a sampled value that hold its position; the others hold its hash.
PLACE = 31


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``text, first window, last window, sampled position`` of all stretches in a slice."""
    grams = np.arange(len(data) - GRAM + 1)
    value = (k.range_hashes(data, grams, grams + GRAM) >> np.uint64(PLACE) << np.uint64(PLACE)) | grams.astype(np.uint64)
    span, width = LENGTH - GRAM + 1, 1
    while 2 * width <= span:
        value, width = np.minimum(value[:-width], value[width:]), 2 * width
    value = np.minimum(value[:len(value) - (span - width)], value[span - width:])
    windows = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(windows)), windows)
    at = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + offsets[:-1][text]
    sample = (value[at] & np.uint64((1 << PLACE) - 1)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(sample) != 0) | (np.diff(text) != 0)]))
    last = np.concatenate([new[1:], [len(at)]]) - 1
    return text[new], at[new], at[last], sample[new]


def _name_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in k.slices(batch.column(1)):
            if np.diff(offsets).max() < LENGTH:
                continue
            text, first, last, sample = _stretches(data, offsets)
            columns = [k.range_hashes(data, sample, sample + GRAM).view(np.int64),
                       k.range_hashes(data, first, last + LENGTH).view(np.int64),
                       batch.column(0).to_numpy()[row:row + len(offsets) - 1][text],
                       (first - offsets[text]) << 16 | (last - first) << 8 | (sample - last)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "name", "text_id", "place"])


def _with_places(stretches: DataFrame) -> DataFrame:
    """``first, last, sample`` from a ``place``, which holds all three while stretches are shuffled.

    The windows of a stretch all hold its gram, so both distances are below 256.
    """
    first = F.shiftright("place", 16)
    last = first + F.shiftright("place", 8).bitwiseAND(F.lit(255))
    sample = last + F.col("place").bitwiseAND(F.lit(255))
    return stretches.select("gram", "name", "text_id", *(x.cast("int").alias(n) for x, n in ((first, "first"), (last, "last"), (sample, "sample"))))


def _name_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each asked stretch into the windows that reach ``SIDE`` bytes left of the gram and the others.

    The others reach as far to the right.  Each side is named by the bytes that all its windows hold.
    """
    for batch in batches:
        for row, data, offsets in k.slices(batch.column(1)):
            for i in range(len(offsets) - 1):
                asked = batch.column(2)[row + i].values
                gram, first, last, whole, sample = (asked.field(c).to_numpy(zero_copy_only=False) for c in range(5))
                own = data[offsets[i]:offsets[i + 1]]
                for left in (True, False):
                    a, b = (first, np.minimum(last, sample - SIDE)) if left else (np.maximum(first, sample - SIDE + 1), last)
                    ok = a <= b
                    start = sample[ok] - SIDE * left
                    columns = [gram[ok], k.range_hashes(own, start, start + SIDE + GRAM).view(np.int64),
                               np.full(ok.sum(), batch.column(0)[row + i].as_py()), a[ok].astype(np.int32), b[ok].astype(np.int32), whole[ok]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "name", "text_id", "first", "last", "whole"])


def _name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in k.slices(batch.column(1)):
            for i in range(len(offsets) - 1):
                asked = batch.column(2)[row + i].values
                gram, first, last, whole = (asked.field(c).to_numpy(zero_copy_only=False) for c in range(4))
                count = last - first + 1
                which = np.repeat(np.arange(len(count)), count)
                at = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + first[which]
                own = data[offsets[i]:offsets[i + 1]]
                columns = [gram[which], k.range_hashes(own, at, at + LENGTH).view(np.int64),
                           np.full(len(at), batch.column(0)[row + i].as_py()), at.astype(np.int32), whole[which]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "name", "text_id", "first", "whole"])


def _merge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that each text's windows cover, as few spans."""
    for batch in batches:
        starts, ends, cuts = [], [], [0]
        for windows in batch.column(1):
            first, last = (windows.values.field(c).to_numpy() for c in (0, 1))
            order = np.argsort(first)
            first, reach = first[order], np.maximum.accumulate(last[order] + LENGTH)
            new = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1]]))
            starts.append(first[new])
            ends.append(reach[np.append(new[1:], len(first)) - 1])
            cuts.append(cuts[-1] + len(new))
        if starts:
            spans = pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int32()) for x in (starts, ends)], ["start", "end"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans)], ["text_id", "repeats"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``text_id, repeats``: the byte spans that repeated windows cover; ``texts`` has ``text_id, text``."""
    twice = lambda rows, *by: rows.groupBy(*by).count().where("count > 1").select(*by)
    runs = saved(texts.mapInArrow(_name_stretches, "gram long, name long, text_id long, place long"), "stretches")
    shared = saved(_with_places(join_side(runs, twice(runs, "gram"), ["gram"], "inner")), "shared")
    mixed = shared.groupBy("gram").agg(F.min("name").alias("lo"), F.max("name").alias("hi")).where("lo < hi").select("gram")
    whole = twice(shared, "gram", "name").withColumn("whole", F.lit(True))
    shared = join_side(shared, whole, ["gram", "name"]).withColumn("whole", F.coalesce("whole", F.lit(False)))
    asked = join_side(shared, mixed, ["gram"], "inner") \
        .groupBy("gram", "name", "whole").agg(F.min(F.struct("text_id", "first", "last", "sample")).alias("at")) \
        .groupBy("at.text_id").agg(F.collect_list(F.struct("gram", "at.first", "at.last", "whole", "at.sample")).alias("asked"))
    sides = saved(join_side(texts, asked, ["text_id"], "inner").select("text_id", "text", "asked")
                  .mapInArrow(_name_sides, "gram long, name long, text_id long, first int, last int, whole boolean"), "sides")
    asked = join_side(sides, twice(sides, "gram", "name"), ["gram", "name"], "inner") \
        .groupBy("text_id").agg(F.collect_list(F.struct("gram", "first", "last", "whole")).alias("asked"))
    windows = saved(join_side(texts, asked, ["text_id"], "inner").select("text_id", "text", "asked")
                    .mapInArrow(_name_windows, "gram long, name long, text_id long, first int, whole boolean"), "windows")
    single = join_side(windows.where("NOT whole"), twice(windows, "gram", "name"), ["gram", "name"], "inner") \
        .select("text_id", "first", F.col("first").alias("last"))
    return shared.where("whole").select("text_id", "first", "last").unionByName(single) \
        .groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("windows")) \
        .mapInArrow(_merge_windows, "text_id long, repeats array<struct<start: int, end: int>>")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, repeats, copied in zip(batch.column(1), batch.column(2), batch.column(3)):
            data = (text.as_py() or "").encode()
            spans = []
            if copied.as_py() and len(data) >= LENGTH:
                spans = [(0, len(data))]
            elif repeats.is_valid:
                spans = list(zip(*(repeats.values.field(c).to_pylist() for c in (0, 1))))
            kept, at = hashlib.sha256(), 0
            for a, b in spans:
                kept.update(data[at:a])
                at = b
            kept.update(data[at:])
            out.append((len(data), sum(b - a for a, b in spans), len(spans), kept.hexdigest(), [{"start": a, "end": b} for a, b in spans]))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, list(zip(*out))[:4]), pa.array(
            [x[4] for x in out], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])


def removed_spans(docs: DataFrame) -> DataFrame:
    """What goes from each row of ``docs`` (``doc_id, text``): byte ``spans``, their sums, and a hash of the rest."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"), F.coalesce("doc_id", F.lit(-1)).alias("row"))
    once = saved(docs.groupBy("text_id").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies")), "copies")
    texts = join_side(docs, once.select("text_id", "row"), ["text_id", "row"], "inner").select("text_id", "text")
    marks = repeated_spans(texts).join(once.where("copies > 1").select("text_id", F.lit(True).alias("copied")), "text_id", "full")
    rows = join_side(docs, marks, ["text_id"]).select("doc_id", "text", "repeats", "copied")
    return rows.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                                 "spans array<struct<start: long, end: long>>")


def remove_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Removed bytes and a hash of the kept ones for every document."""
    return removed_spans(spark.read.parquet(f"{base}/documents.parquet")).drop("spans")
