"""Lateness rules of the two pipelines, as per-record flags.

Both rules are defined per source partition in offset order:

* **window lateness** (enrichment): a record is late when its window starts before
  the newest window start among earlier records of its partition; such a record is
  still emitted, with zero counts.
* **grace** (windowed counts): a record is dropped once its window ``[w, w + size)``
  closed more than ``grace`` before the newest time seen, i.e. when
  ``w + size <= M - grace`` with ``M`` the largest timestamp of the partition up to and
  including the record.  The default grace is a day minus the window size.

Both come from one :func:`tidewater.operators.ordered.prefix_max` pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import MINUTE_MS, default_grace, epoch_ms, window_start
from tidewater.operators.ordered import prefix_max


def with_event_time(df: DataFrame, size_ms: int = MINUTE_MS, ts_col: str = "timestamp") -> DataFrame:
    """Add ``ts`` (record time in epoch ms) and ``window_start`` for ``size_ms`` windows."""
    return df.withColumn("ts", epoch_ms(ts_col)).withColumn("window_start", window_start("ts", size_ms))


def with_lateness(df: DataFrame, size_ms: int = MINUTE_MS, grace_ms: int | None = None) -> DataFrame:
    """Add the ordered-lateness columns to records carrying ``ts``, ``window_start`` and ``chunk``.

    ``newest_window``: largest window start of earlier records (null for the first);
    ``max_ts_before``: largest timestamp of earlier records (null for the first);
    ``late``: the window is older than ``newest_window``;
    ``beyond_grace``: the record falls past the grace period of its window.
    """
    grace = default_grace(size_ms) if grace_ms is None else grace_ms
    d = prefix_max(df, {"newest_window": F.col("window_start"), "max_ts_before": F.col("ts")})
    newest_time = F.greatest(F.col("max_ts_before"), F.col("ts"))
    return d.select(
        "*",
        F.coalesce(F.col("window_start") < F.col("newest_window"), F.lit(False)).alias("late"),
        (F.col("window_start") + F.lit(size_ms) <= newest_time - F.lit(grace)).alias("beyond_grace"),
    )
