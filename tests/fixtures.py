"""Small made-up inputs in envelope form for golden tests."""

from __future__ import annotations

import datetime as dt

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch ms

ENVELOPE = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def at(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp((T0 + ms) / 1000, tz=dt.timezone.utc)


def envelope(spark, rows):
    """rows: (key, value, topic, partition, offset, ms after T0)."""
    return spark.createDataFrame([(k, v, t, p, o, at(ms)) for k, v, t, p, o, ms in rows], ENVELOPE)


# An enrichment trace: (partition, offset, key, id, ms after T0, incoming lastSeenTimestamp),
# with the expected (late, device_count, block_count, last_seen) after it.
ENRICH_TRACE = [
    (0, 0, "A", "d1", 1000, None, (False, 0, 0, 0)),
    (0, 1, "A", "d2", 10000, None, (False, 0, 1, 0)),
    (0, 2, "A", "d1", 59999, None, (False, 1, 2, T0 + 1000)),
    (0, 3, "B", "d1", 59999, None, (False, 2, 0, T0 + 59999)),
    (0, 4, "A", "d1", 60000, None, (False, 0, 0, T0 + 59999)),
    (0, 5, "A", "d2", 30000, None, (True, 0, 0, T0 + 10000)),
    (0, 6, "A", "d2", 61000, None, (False, 0, 1, T0 + 30000)),
    (0, 7, "A", "d1", 20000, None, (True, 0, 0, T0 + 60000)),
    (0, 8, "B", "d3", 62000, 42, (False, 0, 0, 42)),
    (1, 0, "C", "d1", 5000, None, (False, 0, 0, 0)),
]


def trace_rows():
    import json
    out = []
    for part, off, key, dev, ms, incoming, _ in ENRICH_TRACE:
        payload = {"id": dev}
        if incoming is not None:
            payload["history"] = {"lastSeenTimestamp": incoming}
        out.append((key, json.dumps(payload), "device-log", part, off, ms))
    return out
