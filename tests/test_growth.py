"""Jobs see rows that arrive later, whole and once, in any session."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.device_json import parse_device_value
from tidewater.operators.graph import connected_components
from tidewater.plans import devices
from tidewater.sources.landing import land
from tidewater.streaming.enrich import run_enrichment


@pytest.fixture
def log(spark, tables):
    return spark.read.parquet(str(tables / "sf0.001" / "device_log.parquet"))


def test_results_follow_a_growing_table(spark, log, tmp_path):
    path = f"{tmp_path}/device_log.parquet"
    log.where("offset % 2 = 0").write.parquet(path)
    before = devices.enrich_device_history(spark, str(tmp_path)).count()
    log.where("offset % 2 = 1").write.mode("append").parquet(path)
    assert devices.enrich_device_history(spark, str(tmp_path)).count() > 1.5 * before


def test_landing_completes_a_partly_committed_table(spark, log, tmp_path):
    every = log.select("topic", "partition", "offset").distinct().count()
    whole = land(spark, log, f"{tmp_path}/whole")
    last = whole.agg(F.max("day")).first()[0]
    part = f"{tmp_path}/part"
    whole.where(F.col("day") == last).write.partitionBy("topic", "day").parquet(part)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        landed = land(spark, log, part)
        assert landed.count() == landed.select("topic", "partition", "offset").distinct().count() == every
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stream_refuses_records_out_of_order(spark, log, tmp_path):
    source = f"{tmp_path}/source"
    start = lambda: run_enrichment(spark, source, f"{tmp_path}/out", f"{tmp_path}/state")[0]
    log.where("offset % 2 = 1").coalesce(1).write.parquet(source)
    start().awaitTermination()
    log.where("offset % 2 = 0").coalesce(1).write.mode("append").parquet(source)
    with pytest.raises(Exception, match="arrived after offset"):
        start().awaitTermination()


@pytest.mark.parametrize("number", ["1.50", "1e5", "12345678901234567890123456789012345678901234", "7"])
def test_numeric_ids_keep_their_text(spark, number):
    row = parse_device_value(spark.createDataFrame([(f'{{"meta": {{"id": 3}}, "id": {number}}}',)], "value string")).first()
    assert row["id"] == number and row["parse_error"] is None


@pytest.mark.parametrize("value", ['{"id": NaN}', '{"id": "x", "meta": {"a": null}}'])
def test_values_that_do_not_decode(spark, value):
    assert parse_device_value(spark.createDataFrame([(value,)], "value string")).first()["parse_error"]


def test_long_chain_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = connected_components(chain)
    assert got.count() == 1001 and got.agg(F.max("component")).first()[0] == 0
