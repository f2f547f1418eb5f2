"""Event-time helpers in epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One minute, the window of the word count and of the device enrichment.
MINUTE_MS = 60_000
#: One day; a tumbling window's default grace is a day minus the window size.
DAY_MS = 86_400_000


def epoch_ms(ts: Column | str) -> Column:
    """Record timestamp as epoch milliseconds (truncating any microseconds)."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def window_start(ms: Column | str, size_ms: int = MINUTE_MS) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ms``: ``ms - ms mod size``.

    ``pmod`` keeps times before 1970 in the window below them, as flooring does.
    """
    c = F.col(ms) if isinstance(ms, str) else ms
    return c - F.pmod(c, F.lit(size_ms))


def default_grace(size_ms: int) -> int:
    """The grace period a tumbling window gets when none is set: a day minus its size."""
    return DAY_MS - size_ms
