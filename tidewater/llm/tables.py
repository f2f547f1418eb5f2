"""Joins with side tables that are usually small, without trusting that they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import saved

#: A side table within both bounds is broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 96 << 20


def _width(field: T.StructField) -> Column:
    """About the bytes that a value takes in memory; entries of lists count as plain numbers."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.ArrayType):
        inner = field.dataType.elementType
        numbers = 2 + (len(inner.fields) if isinstance(inner, T.StructType) else 0)
        return 8 + 8 * numbers * F.coalesce(F.array_size(c), F.lit(0))
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return 8 + F.coalesce(F.octet_length(c), F.lit(0))
    return F.lit(8)


def join_side(df: DataFrame, side: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join ``df`` with ``side``, which is written and measured first.

    A ``side`` of up to :data:`BROADCAST_ROWS` rows and :data:`BROADCAST_BYTES` is broadcast,
    so the wide ``df`` is not shuffled and a hot key stays spread out.  Beyond these bounds
    the join shuffles both tables.
    """
    side = saved(side, "side")
    width = sum((_width(f) for f in side.schema.fields), F.lit(16))
    rows, size = side.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    small = rows <= BROADCAST_ROWS and size <= BROADCAST_BYTES
    return df.join(F.broadcast(side) if small else side, keys, how)
