"""Estimated distinct counts for very many groups, most of them small."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import saved


def approx_distinct(df: DataFrame, group: list[str], value: str, rsd: float = 0.02) -> DataFrame:
    """``group`` and ``estimate``: about how many distinct values each group has, nulls left out.

    A HyperLogLog++ sketch takes the same few kilobytes for one value as for a million, so a sketch per
    group would fill the memory where groups are many.  Here each value is hashed to one of as many cells as
    such a sketch has registers.  While at most half of a group's cells are taken, their number gives the
    estimate (linear counting), and a group costs one small row per cell taken.  Only larger groups get a sketch.
    """
    bits = math.ceil(2 * math.log2(1.106 / rsd))
    cells = 1 << bits
    rows = saved(df.select(*group, value), "values")
    cell = F.when(F.col(value).isNotNull(), F.shiftrightunsigned(F.xxhash64(value), 64 - bits))
    taken = saved(rows.select(*group, cell.alias("cell")).distinct().groupBy(*group).agg(F.count("cell").alias("taken")), "cells")
    few = F.col("taken") <= cells // 2
    small = taken.where(few).select(*group, F.round(-cells * F.log1p(-F.col("taken") / cells)).cast("bigint").alias("estimate"))
    large = taken.where(~few)
    if large.isEmpty():
        return small
    same = [F.col(f"v.{g}").eqNullSafe(F.col(f"l.{g}")) for g in group]
    sketched = rows.alias("v").join(large.alias("l"), same, "left_semi").groupBy(*group) \
        .agg(F.approx_count_distinct(value, rsd).cast("bigint").alias("estimate"))
    return small.unionByName(sketched)
