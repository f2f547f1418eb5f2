"""Consumer-group offsets: where groups resume, how far behind they are, rewinds.

A group's position in a partition is its latest commit: the largest ``commit_time``,
ties broken by the larger ``committed_offset``.  A committed offset is the next
offset the group will read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import devices as D
from tidewater.operators.records import CHUNK_SIZE, with_chunk
from tidewater.sources.envelope import TOPIC_TABLES, read_table

GPT = ["group_id", "topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """One row per (group, topic, partition): ``committed_offset, commit_time`` (epoch ms)."""
    order = F.struct("commit_time", "committed_offset")
    g = commits.groupBy(*GPT).agg(F.max_by(order, order).alias("c"))
    return g.select(*GPT, F.col("c.committed_offset").alias("committed_offset"),
                    F.unix_millis(F.col("c.commit_time")).alias("commit_time"))


def topic_messages(spark: SparkSession, base: str) -> DataFrame:
    """``topic, partition, offset`` of every message of the topics that have a table."""
    parts = [read_table(spark, base, t).where(F.col("topic") == name).select("topic", "partition", "offset")
             for name, t in TOPIC_TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def consumer_lag_report(spark: SparkSession, base: str) -> DataFrame:
    """Each group's lag per partition against the end of the partition's log."""
    latest = latest_commits(read_table(spark, base, "consumer_commits"))
    ends = topic_messages(spark, base).groupBy("topic", "partition") \
        .agg((F.max("offset") + 1).alias("log_end_offset"))
    j = latest.join(ends, ["topic", "partition"], "left")
    return j.select(*GPT, "committed_offset", "log_end_offset",
                    (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
                    F.col("commit_time").alias("last_commit_time"))


def pending_messages(messages: DataFrame, resume: DataFrame, chunk_size: int | None = None) -> DataFrame:
    """Distinct messages at or after each resume point: ``resume`` rows plus ``pending``.

    Messages are counted per offset chunk first.  Whole chunks after a resume point
    come from that small summary; only the chunk holding the resume offset is matched
    message by message.
    """
    msgs = with_chunk(messages.select("topic", "partition", "offset").distinct(), chunk_size)
    per_chunk = msgs.groupBy("topic", "partition", "chunk").agg(F.count(F.lit(1)).alias("n"))
    size = CHUNK_SIZE if chunk_size is None else chunk_size
    r = resume.withColumn("rchunk", F.expr(f"resume_offset div {int(size)}"))
    whole = r.join(per_chunk, ["topic", "partition"]).where(F.col("chunk") > F.col("rchunk")) \
        .groupBy(*GPT).agg(F.sum("n").alias("whole"))
    edge = msgs.join(r.withColumnRenamed("rchunk", "chunk"), ["topic", "partition", "chunk"]) \
        .where(F.col("offset") >= F.col("resume_offset")).groupBy(*GPT).agg(F.count(F.lit(1)).alias("edge"))
    out = r.join(whole, GPT, "left").join(edge, GPT, "left")
    return out.select(*[c for c in resume.columns],
                      (F.coalesce("whole", F.lit(0)) + F.coalesce("edge", F.lit(0))).cast("bigint").alias("pending"))


def resume_from_committed_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Where each group resumes every partition, and how many messages it will read."""
    latest = latest_commits(read_table(spark, base, "consumer_commits")) \
        .withColumnRenamed("committed_offset", "resume_offset")
    p = pending_messages(topic_messages(spark, base), latest)
    return p.select(*GPT, "resume_offset", "commit_time", "pending")


def offset_rewinds(spark: SparkSession, base: str) -> DataFrame:
    """Commits that moved a group's committed offset backwards."""
    c = read_table(spark, base, "consumer_commits").dropDuplicates()
    w = Window.partitionBy(*GPT).orderBy("commit_time", "committed_offset")
    d = c.withColumn("previous_offset", F.lag("committed_offset").over(w))
    return d.where(F.col("committed_offset") < F.col("previous_offset")).select(
        *GPT, F.unix_millis("commit_time").alias("commit_time"), "committed_offset", "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("rewound"))


def enrich_resume_from_commit(spark: SparkSession, base: str, group: str = "device-enricher") -> DataFrame:
    """The enrichment restarted at a group's committed offsets, equal to an uninterrupted run.

    Records before a partition's resume offset are only summed up, to restore the state there; a partition
    without a commit starts at its first record.
    """
    resume = latest_commits(read_table(spark, base, "consumer_commits").where(F.col("group_id") == group)) \
        .select("topic", "partition", F.col("committed_offset").alias("start"))
    e = D.enrich_history(D.valid_events(read_table(spark, base, "device_log")), start=resume)
    return D.enriched_columns(e).drop("action", "count")
