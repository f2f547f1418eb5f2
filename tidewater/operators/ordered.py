"""Ordered operators over source partitions, in arrival (offset) order.

A source partition can hold a large share of all records, so none of these operators
partitions a window by ``(topic, partition)`` alone.  Records are laid out by
``(topic, partition, chunk)`` (see :mod:`tidewater.operators.records`) and each
operator works in two levels:

1. inside each chunk, an ordinary window function in offset order;
2. across chunks, a per-chunk summary (one row per chunk, or per chunk and key),
   scanned in chunk order and attached back to the rows that need it.

The summaries are a small fraction of the data.  They are joined with a plain
equi-join, which adaptive execution turns into a broadcast join only after measuring
the summary at run time; above the threshold it stays a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.records import CHUNK_KEY
from tidewater.session import saved

PART = ["topic", "partition"]


def prefix_max(df: DataFrame, values: dict[str, Column], include_self: bool = False,
               order: str = "offset") -> DataFrame:
    """Add, for each ``name -> expr``, the largest ``expr`` of earlier rows of the partition.

    Earlier means a smaller offset in the same ``(topic, partition)``; with
    ``include_self`` the row itself counts too.  The result is null when no row
    qualifies.  ``df`` must carry ``chunk``.
    """
    names = list(values)
    # both levels read the rows; a written table avoids decoding twice and, unlike a
    # cached one, never answers for the same path after it has grown
    src = saved(df.select("*", *[values[n].alias(f"_v_{n}") for n in names]), "ordered")

    summary = src.groupBy(*CHUNK_KEY).agg(*[F.max(f"_v_{n}").alias(f"_s_{n}") for n in names])
    before = Window.partitionBy(*PART).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*CHUNK_KEY, *[F.max(f"_s_{n}").over(before).alias(f"_c_{n}") for n in names])

    end = 0 if include_self else -1
    inside = Window.partitionBy(*CHUNK_KEY).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    local = src.select("*", *[F.max(f"_v_{n}").over(inside).alias(f"_l_{n}") for n in names])

    out = local.join(carry, CHUNK_KEY, "left")
    return out.select(
        *df.columns,
        *[F.greatest(F.col(f"_l_{n}"), F.col(f"_c_{n}")).alias(n) for n in names],
    )


def previous_in_order(df: DataFrame, group: list[str], value: str, out: str,
                      order: str = "offset") -> DataFrame:
    """Add ``out``: ``value`` of the previous row with the same ``group`` in the partition.

    Inside a chunk this is ``lag``.  Only the first row of a group in each chunk looks
    further back: it takes the last value of the group in the nearest earlier chunk,
    from a per-(chunk, group) summary.  That lookup joins just those first rows, so a
    hot group is never gathered into one task.  ``df`` must carry ``chunk``.
    """
    keys = [*CHUNK_KEY, *group]
    w = Window.partitionBy(*keys).orderBy(order)
    local = saved(df.select("*", F.lag(value).over(w).alias("_prev"), F.row_number().over(w).alias("_rn")), "ordered")

    last = local.groupBy(*keys).agg(F.max_by(F.col(value), F.col(order)).alias("_last"))
    by_chunk = Window.partitionBy(*PART, *group).orderBy("chunk")
    carry = last.select(*keys, F.lag("_last").over(by_chunk).alias("_carry"))

    firsts = local.where(F.col("_rn") == 1).join(carry, keys, "left") \
        .select(*df.columns, F.col("_carry").alias(out))
    rest = local.where(F.col("_rn") > 1).select(*df.columns, F.col("_prev").alias(out))
    return firsts.unionByName(rest)


def number_runs(df: DataFrame, group: str, time: str, order: list[str],
                continues: Callable[[Column, Column], Column], bucket_ms: int = 3_600_000) -> DataFrame:
    """Add ``run``: 1, 2, ... per ``group``, where rows that continue the one before share a run.

    Rows are ordered by ``time`` (epoch ms) and then ``order``.  ``continues(before, row)``
    gets both rows as structs and must not return null.  Each time bucket of a group is
    scanned on its own; one summary row per bucket joins the runs up, so a group with a
    large share of all rows is never scanned in one task.
    """
    row = F.struct(time, *order, *[c for c in df.columns if c not in (time, *order)])
    d = df.select("*", F.floor(F.col(time) / bucket_ms).alias("_bucket"), row.alias("_row"))
    w = Window.partitionBy(group, "_bucket").orderBy(time, *order)
    d = d.withColumn("_before", F.lag("_row").over(w))
    breaks = F.when(F.col("_before").isNull() | continues(F.col("_before"), F.col("_row")), 0).otherwise(1)
    d = saved(d.withColumn("_breaks", breaks).withColumn("_inside", F.sum("_breaks").over(w)).drop("_before"), "runs")

    by_bucket = Window.partitionBy(group).orderBy("_bucket")
    ends = d.groupBy(group, "_bucket").agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"),
                                           F.max("_inside").alias("_n")) \
        .withColumn("_before", F.lag("_last").over(by_bucket))
    opens = F.when(F.col("_before").isNull() | ~continues(F.col("_before"), F.col("_first")), 1).otherwise(0)
    carry = ends.withColumn("_opens", opens) \
        .select(group, "_bucket", (F.sum(F.col("_opens") + F.col("_n")).over(by_bucket) - F.col("_n")).alias("_carry"))
    return d.join(carry, [group, "_bucket"]).select(*df.columns, (F.col("_carry") + F.col("_inside")).alias("run"))


def running_total(df: DataFrame, group: str, time: str, value: str, out: str, bucket_ms: int = 3_600_000) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows up to and including this one's ``time``.

    A group has one row per ``time`` (epoch ms).  Each time bucket is summed on its own behind the total
    of earlier buckets, so a group with a long history is never scanned in one task.
    """
    d = saved(df.withColumn("_bucket", F.floor(F.col(time) / bucket_ms)), "totals")
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = d.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum")) \
        .select(group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carry"))
    inside = Window.partitionBy(group, "_bucket").orderBy(time)
    return d.withColumn("_inside", F.sum(value).over(inside)).join(carry, [group, "_bucket"]) \
        .select(*df.columns, (F.col("_carry") + F.col("_inside")).alias(out))
