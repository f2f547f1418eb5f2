"""Landing jobs: raw topics into day-partitioned tables, once per message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import scratch_path
from tidewater.sources.envelope import read_table
from tidewater.sources.landing import land


def land_topic(spark: SparkSession, base: str, table: str, dest: str | None = None) -> DataFrame:
    """Land ``table`` of ``base`` into ``dest`` (a fresh folder under the checkpoint root by default)."""
    return land(spark, read_table(spark, base, table), dest or scratch_path(spark, f"landed-{table}"))


def land_device_log(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """The device topic landed by topic and day."""
    return land_topic(spark, base, "device_log", dest)


def land_text_lines(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """The text topic landed by topic and day."""
    return land_topic(spark, base, "text_lines", dest)
