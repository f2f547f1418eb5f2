"""tidewater: keyed event-log and text-stream analytics on Spark.

The package turns message-log topics (text lines, JSON device events, a compacted
last-seen changelog and consumer offset commits) into windowed counts, per-device
history, latest-value tables and quality reports.  Every job is a plain
``DataFrame -> DataFrame`` composition, so the same code runs on stored tables and,
where Spark allows, on Structured Streaming sources.

Sub-packages:

``functions``  column expressions (tokenizer, epoch times, lenient JSON numbers)
``sources``    message-envelope readers, day-partitioned landing, upsert sinks
``operators``  reusable DataFrame operators (deduplication, ordered scans, top-k,
               sketches, connected components)
``plans``      the named batch jobs and their command-line entry point
``streaming``  the continuous versions of the jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
