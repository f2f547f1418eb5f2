"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.operators.distinct import approx_distinct
from tidewater.operators.lateness import with_lateness
from tidewater.plans import devices, text


def test_frequent_words_thresholds(spark, tables):
    base = str(tables / "sf0.01")
    exact = text.word_count_totals(spark, base).toPandas().set_index("word")["count"]
    n = exact.sum()
    est = text.approx_frequent_words(spark, base).toPandas().set_index("word")["est_count"]
    assert set(exact[exact >= 0.001 * n].index) <= set(est.index)
    assert not set(exact[exact < 0.0005 * n].index) & set(est.index)
    assert ((est - exact.reindex(est.index)).abs() <= 0.0001 * n).all()


def test_distinct_estimates(spark, tables):
    base = str(tables / "sf0.01")
    w = text.distinct_words_per_window(spark, base).toPandas().set_index("window_start")
    e = text.approx_distinct_words_per_window(spark, base).toPandas().set_index("window_start")
    assert set(w.index) == set(e.index)
    exact = w["distinct_words"].reindex(e.index)
    err = (e["est_words"] - exact).abs()
    assert (err <= (0.1 * exact).clip(lower=1)).all()
    d = devices.distinct_devices_per_block_window(spark, base).toPandas().set_index(["key", "window_start"])
    de = devices.approx_distinct_devices_per_block_window(spark, base).toPandas().set_index(["key", "window_start"])
    assert len(d) == len(de)
    dexact = d["devices"].reindex(de.index)
    derr = (de["est_devices"] - dexact).abs()
    assert (derr <= (0.1 * dexact).clip(lower=1)).all()


def test_lateness_quantiles_rank(spark, tables):
    base = str(tables / "sf0.01")
    q = devices.approx_lateness_quantiles(spark, base).toPandas()
    e = with_lateness(devices.arrivals(spark, base)).select("topic", "partition", "max_ts_before", "ts").toPandas()
    e["L"] = e["max_ts_before"] - e["ts"]
    for r in q.itertuples():
        vals = e[(e.topic == r.topic) & (e.partition == r.partition) & (e.L > 0)]["L"].sort_values().to_numpy()
        assert len(vals) == r.late_records
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - p * len(vals)) for k in ranks) <= 0.01 * len(vals) + 1


def test_distinct_values_of_small_and_large_groups(spark):
    # made-up groups: one too large for its cells, many small ones, one of nulls and one without a name
    df = spark.range(30000).selectExpr("if(id < 20000, 'large', string(id % 700)) g", "id v") \
        .union(spark.createDataFrame([("nulls", None), (None, 1), (None, 2)], "g string, v bigint"))
    got = {r["g"]: r["estimate"] for r in approx_distinct(df, ["g"], "v").collect()}
    sketches = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.approx_count_distinct("v", 0.02).alias("n")).collect()}
    assert got == sketches
    assert got["nulls"] == 0 and got[None] == 2 and abs(got["large"] - 20000) <= 2000
