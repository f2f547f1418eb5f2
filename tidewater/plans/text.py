"""Jobs over the text topic (``text_lines``): tokenizing and word counts.

Each job takes the session and the folder holding the tables and returns a DataFrame;
nothing is collected.  The windowed jobs use one-minute tumbling windows on the record
timestamp and the default grace of a day minus the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import has_word_char, token_rows
from tidewater.functions.time import MINUTE_MS
from tidewater.operators import words as W
from tidewater.operators.lateness import with_event_time, with_lateness
from tidewater.operators.records import distinct_records
from tidewater.operators.topk import top_n_with_ties
from tidewater.sources.envelope import read_table

TEXT = "text_lines"


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TEXT)


def tokenize_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every token of every distinct non-null line, with its 0-based position."""
    recs = distinct_records(_lines(spark, base), layout=False).where(F.col("value").isNotNull())
    return token_rows(recs.select("topic", "partition", "offset", "value"),
                        keep=["topic", "partition", "offset"]).select("topic", "partition", "offset", "position", "word")


def word_count_totals(spark: SparkSession, base: str) -> DataFrame:
    """All-time count of every lower-cased word."""
    recs = distinct_records(_lines(spark, base), layout=False).where(F.col("value").isNotNull())
    return W.word_totals(recs)


def windowed_word_count(spark: SparkSession, base: str, size_ms: int = MINUTE_MS) -> DataFrame:
    """Count of each word per one-minute window, dropping records past the grace period."""
    return W.windowed_counts(W.counted_text_records(_lines(spark, base), size_ms), size_ms)


def windowed_word_count_5s(spark: SparkSession, base: str) -> DataFrame:
    """The word count over five-second windows with their default grace."""
    return windowed_word_count(spark, base, 5_000)


def word_count_updates(spark: SparkSession, base: str) -> DataFrame:
    """The full changelog of the windowed word count: one row per counted token."""
    return W.count_updates(W.counted_text_records(_lines(spark, base)))


def dropped_late_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Records the windowed word count drops as too late, with the tokens they would add."""
    g = W.graced_text_records(_lines(spark, base)).where(F.col("beyond_grace"))
    return g.select(
        "topic", "partition", "offset", F.col("ts").alias("timestamp"), "window_start",
        (F.greatest("max_ts_before", "ts") - F.col("ts")).alias("lateness_ms"),
        W.token_count("value").cast("bigint").alias("tokens"),
    )


def distinct_words_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Distinct words and all counted tokens of every one-minute window."""
    wc = windowed_word_count(spark, base)
    return wc.groupBy("window_start").agg(F.count(F.lit(1)).alias("distinct_words"),
                                          F.sum("count").alias("tokens"))


def new_words_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Per window, the words counted there for the first time in the stream."""
    wc = windowed_word_count(spark, base)
    first = wc.groupBy("word").agg(F.min("window_start").alias("window_start")) \
        .groupBy("window_start").agg(F.count(F.lit(1)).alias("new_words"))
    windows = wc.select("window_start").distinct()
    return windows.join(first, "window_start", "left") \
        .select("window_start", F.coalesce("new_words", F.lit(0)).cast("bigint").alias("new_words"))


def top_words_per_window(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ten most frequent words of every window, all ties at the cut kept."""
    wc = windowed_word_count(spark, base)
    return top_n_with_ties(wc, ["window_start"], "word", "count", n) \
        .select("window_start", "word", "count", "rank")


def approx_distinct_words_per_window(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct words per window from HyperLogLog++ sketches."""
    counted = W.counted_text_records(_lines(spark, base))
    toks = token_rows(counted.select("value", "window_start"), position=None, keep=["window_start"])
    return toks.groupBy("window_start").agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("est_words"))


def approx_frequent_words(spark: SparkSession, base: str) -> DataFrame:
    """Words with at least 0.1% of all tokens, counted within 0.01% of all tokens."""
    recs = distinct_records(_lines(spark, base), layout=False).where(F.col("value").isNotNull())
    return W.frequent_words(recs, support=0.001, error=0.0001)


def text_input_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per text partition: copies, null, empty and tokenless lines, tokens and dropped records."""
    raw = _lines(spark, base)
    rows = raw.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("rows"))
    recs = distinct_records(raw)
    v = F.col("value")
    per = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(v.isNull(), 1)).alias("null_values"),
        F.count(F.when(v == "", 1)).alias("empty_values"),
        F.count(F.when((v != "") & ~has_word_char(v), 1)).alias("tokenless"),
        F.coalesce(F.sum(F.when(v.isNotNull(), W.token_count("value"))), F.lit(0)).cast("bigint").alias("tokens"),
    )
    graced = with_lateness(with_event_time(recs.where(v.isNotNull())))
    dropped = graced.groupBy("topic", "partition").agg(F.count(F.when(F.col("beyond_grace"), 1)).alias("dropped"))
    out = rows.join(per, ["topic", "partition"], "left").join(dropped, ["topic", "partition"], "left")
    return out.select("topic", "partition", "rows",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("records", "null_values", "empty_values", "tokenless", "tokens", "dropped")])
