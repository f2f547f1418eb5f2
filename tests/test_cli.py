"""The command line writes results and quarantined records to the folders it is given."""

from __future__ import annotations

import json

from tests.fixtures import envelope
from tidewater.plans import cli


def test_enrichment_jobs_set_bad_records_aside(spark, tmp_path):
    # made-up events, the second of which is broken
    rows = [("A", '{"id":"d1"}', "device-log", 0, 0, 5), ("A", '{"id":', "device-log", 0, 1, 6), ("B", '{"id":"d1"}', "device-log", 0, 2, 7)]
    envelope(spark, rows).write.parquet(f"{tmp_path}/device_log.parquet")
    where = ["--input", str(tmp_path), "--output"]
    cli.main(["publish-enriched-device-log", *where, f"{tmp_path}/messages"])
    messages = {r["offset"]: r for r in spark.read.json(f"{tmp_path}/messages/enriched").collect()}
    assert sorted(messages) == [0, 2] and messages[2]["key"] == "B"
    assert json.loads(messages[2]["value"])["history"]["deviceCountInWindow"] == 1
    assert [r["offset"] for r in spark.read.parquet(f"{tmp_path}/messages/quarantine").collect()] == [1]

    cli.main(["tap-stream", *where, f"{tmp_path}/tap", "--checkpoint", f"{tmp_path}/state"])
    assert spark.read.parquet(f"{tmp_path}/tap/passed").count() == 3
