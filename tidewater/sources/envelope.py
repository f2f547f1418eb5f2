"""Message-envelope sources.

Every topic is read into the envelope of Spark's Kafka source,

    key string, value string, topic string, partition int, offset bigint, timestamp timestamp

so a topic dump in Parquet or JSON, a live Kafka topic and a landed table are
interchangeable.  ``(topic, partition, offset)`` names one message and ``offset`` is
arrival order within a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

#: Commit log of consumer groups.
COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("leader_epoch", T.IntegerType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("commit_time", T.TimestampType()),
])

#: Topic names of the tables, for jobs that look up a topic's log.
TOPIC_TABLES = {"text-input": "text_lines", "device-log": "device_log", "device-last-seen": "device_last_seen"}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (a folder of ``<name>.parquet`` tables)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def _project(df: DataFrame) -> DataFrame:
    # Kafka gives binary key/value; files already hold strings
    cols = []
    for f in ENVELOPE.fields:
        c = F.col(f.name)
        if f.name in ("key", "value") and dict(df.dtypes).get(f.name) == "binary":
            # invalid UTF-8 is repaired rather than failing the job
            c = F.expr(f"make_valid_utf8(cast(`{f.name}` AS string))")
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_records(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """A topic dump (or, with ``fmt='kafka'``, a topic) as an envelope DataFrame."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(ENVELOPE)
        return _project(reader.load(path))
    return _project(reader.load())


def read_records_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                        options: dict | None = None) -> DataFrame:
    """The same envelope as a streaming DataFrame.

    Files are picked up with the fixed envelope schema (``maxFilesPerTrigger`` and the
    like come through ``options``); with ``fmt='kafka'``, ``options`` carries
    ``kafka.bootstrap.servers`` and ``subscribe``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return _project(reader.load())
    folder, name = _stream_location(spark, path)
    if name is not None:
        # a file source watches a folder; a single-file table is picked out by name
        reader = reader.option("pathGlobFilter", name)
    return _project(reader.schema(ENVELOPE).load(folder))


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """``(folder, file name)`` for a single file, ``(path, None)`` for a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A project table by name; the four log topics come back in envelope form."""
    if name == "consumer_commits":
        return spark.read.schema(COMMITS).parquet(table_path(base, name))
    return read_records(spark, table_path(base, name))
