"""Command-line entry point: run one job over a folder of tables and write its result.

    python -m tidewater.plans.cli JOB --input TABLES --output OUT [--checkpoint CKPT]

Batch jobs write their result to ``OUT`` (Parquet, or JSON lines for the keyed
message jobs).  The two enrichment jobs write ``OUT/enriched`` and put the records that they cannot process,
with a reason, into ``OUT/quarantine``.

Streaming jobs keep their sinks in ``OUT`` and their progress and state in ``--checkpoint``; the same
command goes on where the last run stopped.  They end when the input is consumed, or with
``--continuous`` keep running.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from tidewater.plans import cleaning, devices, histories, offsets, tables, text
from tidewater.session import builder
from tidewater.sources.envelope import read_table, table_path
from tidewater.sources.landing import land
from tidewater.streaming import enrich as E
from tidewater.streaming import joins as J
from tidewater.streaming import pipelines as P
from tidewater.streaming import tap as T
from tidewater.streaming import updates as U

BATCH = {
    "windowed-word-count": text.windowed_word_count,
    "word-count-totals": text.word_count_totals,
    "word-count-updates": text.word_count_updates,
    "parse-device-log": devices.parse_device_log,
    "quarantine-device-records": devices.quarantine_device_records,
    "forward-device-log": devices.forward_device_log,
    "device-block-history": histories.device_block_history,
    "device-sessions": histories.device_sessions,
    "block-population": histories.block_population,
    "remove-producer-retries": cleaning.log_without_retries,
    "purge-deleted-devices": cleaning.purge_deleted_devices,
    "refresh-last-seen-table": histories.refreshed_messages,
    "compact-last-seen": tables.compact_last_seen_topic,
    "consumer-lag": offsets.consumer_lag_report,
}
ENRICHMENT = {
    "enrich-device-history": devices.enrich_device_history,
    "publish-enriched-device-log": devices.publish_enriched_device_log,
}
KEYED_JSON = {"publish-enriched-device-log", "forward-device-log", "refresh-last-seen-table"}


def _write(df: DataFrame, path: str, job: str) -> None:
    if job in KEYED_JSON:
        df.write.mode("append").partitionBy(*[c for c in df.columns if c == "topic"]).json(path)
    else:
        df.write.mode("overwrite").parquet(path)


def _enrich_stream(spark, events, changes, lines, out, **run):
    return E.run_enrichment(spark, events, f"{out}/enriched", latest=f"{out}/latest", quarantine=f"{out}/quarantine", **run)


#: Started with the device topic, the last-seen changelog, the text topic and the output folder.
STREAMS = {
    "enrich-stream": _enrich_stream,
    "word-totals-stream": lambda spark, events, changes, lines, out, **run: P.run_word_totals(spark, lines, out, **run),
    "count-updates-stream": lambda spark, events, changes, lines, out, **run: U.run_count_updates(spark, lines, out, **run),
    "last-seen-join-stream": lambda spark, events, changes, lines, out, **run: J.run_last_seen_join(spark, events, changes, out, **run),
    "window-totals-stream": lambda spark, events, changes, lines, out, **run: J.run_window_total_join(spark, events, out, **run),
    "tap-stream": lambda spark, events, changes, lines, out, **run: T.run_tap(spark, events, f"{out}/passed", f"{out}/metrics", **run),
}


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="tidewater")
    ap.add_argument("job", choices=sorted([*BATCH, *ENRICHMENT, *STREAMS, "land-device-log", "land-text-lines"]))
    ap.add_argument("--input", required=True, help="folder holding the <table>.parquet inputs")
    ap.add_argument("--output", required=True)
    ap.add_argument("--checkpoint", help="checkpoint folder of a streaming job")
    ap.add_argument("--continuous", action="store_true", help="keep a streaming job running")
    a = ap.parse_args(argv)

    spark = builder().getOrCreate()
    if a.job in BATCH:
        _write(BATCH[a.job](spark, a.input), a.output, a.job)
    elif a.job in ENRICHMENT:
        _write(ENRICHMENT[a.job](spark, a.input), f"{a.output}/enriched", a.job)
        _write(devices.quarantine_device_records(spark, a.input), f"{a.output}/quarantine", "quarantine")
    elif a.job in ("land-device-log", "land-text-lines"):
        name = "device_log" if a.job == "land-device-log" else "text_lines"
        land(spark, read_table(spark, a.input, name), a.output)
    else:
        if not a.checkpoint:
            ap.error("streaming jobs need --checkpoint")
        topics = [table_path(a.input, name) for name in ("device_log", "device_last_seen", "text_lines")]
        started = STREAMS[a.job](spark, *topics, a.output, checkpoint=a.checkpoint, available_now=not a.continuous)
        for query in started if isinstance(started, list) else [started]:
            query.awaitTermination()


if __name__ == "__main__":
    main()
