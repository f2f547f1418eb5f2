"""Landing a raw topic into a day-partitioned table, exactly once per message.

The table keeps the envelope as received plus ``day`` (the UTC date of the record
timestamp) and is partitioned by ``topic`` and ``day``.  A run:

1. keeps one row per ``(topic, partition, offset)`` of the input;
2. leaves out the messages that the same day of the table already holds;
3. appends the rest in one write job.

A run that stopped while it committed its files may have landed some days and not others.
As every message is looked up on its own, the next run lands exactly what is missing, and
rerunning over the same input appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pyspark.sql import types as T

from tidewater.sources.envelope import ENVELOPE, ENVELOPE_COLUMNS

LANDED_SCHEMA = T.StructType([*ENVELOPE.fields, T.StructField("day", T.DateType())])


def landed_table(spark: SparkSession, dest: str) -> DataFrame | None:
    """The landed table at ``dest``, or None when nothing has landed yet."""
    try:
        df = spark.read.schema(LANDED_SCHEMA).parquet(dest)
    except AnalysisException:
        return None
    return df.select(*ENVELOPE_COLUMNS, "day")


def new_messages(raw: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Messages of ``raw`` that are not in ``landed`` yet, one row each, with ``day``."""
    d = raw.select(*ENVELOPE_COLUMNS).dropDuplicates(["topic", "partition", "offset"])
    # the UTC date, whatever the session's time zone
    d = d.withColumn("day", F.date_from_unix_date(F.floor(F.unix_millis("timestamp") / 86_400_000).cast("int")))
    if landed is None:
        return d
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"l.{c}")) for c in ("topic", "day", "partition", "offset")]
    return d.alias("d").join(landed.alias("l"), same, "left_anti")


def land(spark: SparkSession, raw: DataFrame, dest: str) -> DataFrame:
    """Append the not-yet-landed messages of ``raw`` to ``dest`` and return the landed table."""
    fresh = new_messages(raw, landed_table(spark, dest))
    fresh.write.mode("append").partitionBy("topic", "day").parquet(dest)
    return landed_table(spark, dest)
