"""Record-level operators: deduplication and the offset-chunk layout.

Ordered work (running maxima, arrival counters, last-seen) is defined per source
partition in offset order.  Putting a whole source partition into one task does not
scale, so records are laid out by ``(topic, partition, chunk)`` where ``chunk`` is
``offset div chunk_size``: each task holds bounded slices of offsets, and the ordered
operators in :mod:`tidewater.operators.ordered` combine a scan inside each chunk with
a small per-chunk summary.

:func:`distinct_records` hash-partitions by exactly those columns once and drops
copies of a message inside that layout, so the deduplication, the in-chunk scans and
the per-chunk summaries all reuse one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Offsets per chunk of a source partition.
CHUNK_SIZE = 1 << 14
#: Columns that name one message.
MESSAGE_KEY = ["topic", "partition", "offset"]
#: Layout columns of the ordered operators.
CHUNK_KEY = ["topic", "partition", "chunk"]


def with_chunk(df: DataFrame, chunk_size: int | None = None) -> DataFrame:
    """Add ``chunk = offset div chunk_size`` (default :data:`CHUNK_SIZE`)."""
    size = CHUNK_SIZE if chunk_size is None else chunk_size
    return df.withColumn("chunk", F.expr(f"`offset` div {int(size)}"))


def distinct_records(df: DataFrame, chunk_size: int | None = None, layout: bool = True) -> DataFrame:
    """One row per message ``(topic, partition, offset)``; repeated copies are dropped.

    Copies of a message are identical, so any one is kept.  With ``layout`` the result
    carries ``chunk`` and is hash-partitioned by ``(topic, partition, chunk)``, the
    layout the ordered operators need.  Without it, duplicates are removed by a plain
    aggregate with map-side combining.
    """
    if not layout:
        return df.dropDuplicates(MESSAGE_KEY)
    d = with_chunk(df, chunk_size).repartition(*CHUNK_KEY)
    return d.dropDuplicates([*CHUNK_KEY, "offset"])
