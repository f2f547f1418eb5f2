"""Cleaned copies of the raw device log: without producers' retries, without deleted devices.

Messages keep the envelope they came in, so every other job can read the cleaned log.  Both jobs
find nothing more to remove when run on their own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.devices import decoded_records
from tidewater.sources.envelope import ENVELOPE_COLUMNS, read_table


def remove_producer_retries(spark: SparkSession, base: str) -> DataFrame:
    """One row per message that producers sent, with the number of ``retries`` left out.

    A retry has the key, value and timestamp of an earlier record of its partition.  The first
    record stays.  Counts combine before each shuffle, so a message sent very often is no hot spot.
    """
    sent = read_table(spark, base, "device_log").groupBy("topic", "partition", "key", "value", "timestamp") \
        .agg(F.min("offset").alias("offset"), (F.countDistinct("offset") - 1).alias("retries"))
    return sent.select(*ENVELOPE_COLUMNS, "retries")


def log_without_retries(spark: SparkSession, base: str) -> DataFrame:
    """The same messages as a plain topic log."""
    return remove_producer_retries(spark, base).drop("retries")


def purge_deleted_devices(spark: SparkSession, base: str) -> DataFrame:
    """The device log without the events that deleted devices left up to their newest delete.

    A null value in the last-seen changelog deletes its key.  Events after the delete stay, and so do
    records that no device can be read from.
    """
    deletes = read_table(spark, base, "device_last_seen").where("value IS NULL") \
        .groupBy(F.col("key").alias("device")).agg(F.max("timestamp").alias("deleted"))
    device = F.when(F.col("parse_error").isNull(), F.col("id"))
    log = decoded_records(read_table(spark, base, "device_log"), layout=False).select(*ENVELOPE_COLUMNS, device.alias("device"))
    erased = (log["device"] == deletes["device"]) & (log["timestamp"] <= deletes["deleted"])
    return log.join(deletes, erased, "left_anti").select(*ENVELOPE_COLUMNS)
