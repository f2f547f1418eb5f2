"""Word-count operators over text records in envelope form.

The windowed count follows the stream semantics of a tumbling-window count: each
record's time is its record timestamp, windows are epoch-aligned, and a record is
dropped once its window's grace period has passed (see
:mod:`tidewater.operators.lateness`).  Tokens are counted with partial (map-side)
aggregation, so a very frequent word never sends all its occurrences through one
shuffle partition.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import token_array, token_rows
from tidewater.functions.time import MINUTE_MS
from tidewater.operators.lateness import with_event_time, with_lateness
from tidewater.operators.records import distinct_records

# Python workers run this module's pandas callables without importing the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def text_records(raw: DataFrame, size_ms: int = MINUTE_MS, layout: bool = True) -> DataFrame:
    """Distinct messages with a non-null line, with ``ts`` and ``window_start``."""
    d = distinct_records(raw, layout=layout).where(F.col("value").isNotNull())
    return with_event_time(d, size_ms)


def graced_text_records(raw: DataFrame, size_ms: int = MINUTE_MS, grace_ms: int | None = None) -> DataFrame:
    """:func:`text_records` plus the lateness columns of the grace rule."""
    return with_lateness(text_records(raw, size_ms), size_ms, grace_ms)


def counted_text_records(raw: DataFrame, size_ms: int = MINUTE_MS, grace_ms: int | None = None) -> DataFrame:
    """The records a windowed word count keeps: those within their window's grace."""
    return graced_text_records(raw, size_ms, grace_ms).where(~F.col("beyond_grace"))


def windowed_counts(counted: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """``word, window_start, window_end, count`` over the tokens of ``counted``."""
    toks = token_rows(counted.select("value", "window_start"), position=None, keep=["window_start"])
    agg = toks.groupBy("word", "window_start").agg(F.count(F.lit(1)).alias("count"))
    return agg.select("word", "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"), "count")


def word_totals(records: DataFrame) -> DataFrame:
    """``word, count`` over all tokens of ``records`` (all time, no lateness rule)."""
    toks = token_rows(records.select("value"), position=None, keep=[])
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_updates(counted: DataFrame) -> DataFrame:
    """The changelog of a windowed count: one row per counted token with its running count.

    Within a ``(word, window_start)`` the count rises with ``(topic, partition, offset,
    position)``, the order the occurrences were read in.
    """
    toks = token_rows(counted.select("topic", "partition", "offset", "window_start", "value"),
                      keep=["topic", "partition", "offset", "window_start"])
    w = Window.partitionBy("word", "window_start").orderBy("topic", "partition", "offset", "position")
    return toks.select("topic", "partition", "offset", "position", "word", "window_start",
                       F.row_number().over(w).cast("bigint").alias("count"))


def token_count(value: str = "value"):
    """Number of tokens of a line (a Column)."""
    return F.size(token_array(F.col(value)))


# ---------------------------------------------------------------- frequent words

def _misra_gries(capacity: int):
    """A ``mapInPandas`` function keeping at most ``capacity`` counters per task.

    Each Arrow batch of tokens is counted with ``value_counts`` and merged into the
    task's counters; when more than ``capacity`` words are held, every counter is
    lowered by the ``capacity + 1``-th largest and non-positive ones are dropped.  A
    word's estimate is then at most its true count and at least its count minus
    ``n / (capacity + 1)`` for the task's ``n`` tokens.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for b in batches:
            vc = b["word"].value_counts()
            counts = counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"word": counts.index.astype(object), "est": counts.values.astype("int64")})
    return run


def frequent_words(records: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Words holding at least ``support`` of all tokens, with counts within ``error`` of all tokens.

    Every task summarises its tokens with a bounded Misra-Gries sketch; the summaries
    (at most ``capacity`` rows per task) are summed per word.  The summed estimate
    undercounts by at most ``N / (capacity + 1)`` over ``N`` tokens, which ``capacity``
    keeps below half of ``error``; a word is reported when its estimate reaches
    ``support`` less that bound, so no word at ``support`` is missed and none under
    ``support - error`` appears.
    """
    capacity = int(2 / error)
    toks = token_rows(records.select("value"), position=None, keep=[])
    total = toks.agg(F.count(F.lit(1)).alias("n"))
    sketch = toks.mapInPandas(_misra_gries(capacity), "word string, est bigint")
    merged = sketch.groupBy("word").agg(F.sum("est").alias("est"))
    bound = F.col("n") / F.lit(capacity + 1)
    # attach the single-row total through a constant key; the broadcast side is one row
    out = merged.withColumn("_k", F.lit(0)).join(F.broadcast(total.withColumn("_k", F.lit(0))), "_k")
    # the estimate is raised by half the bound to centre it on the true count
    return out.where(F.col("est") >= F.col("n") * F.lit(support) - bound) \
        .select("word", F.round(F.col("est") + bound / 2).cast("bigint").alias("est_count"))
