"""Golden cases: tokenizer, word counts, device decoding and the enrichment trace."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.fixtures import ENRICH_TRACE, T0, envelope, trace_rows
from tidewater.functions.device_json import parse_device_value
from tidewater.functions.text import token_array, token_rows
from tidewater.operators import devices as D
from tidewater.operators import words as W

TOKENS = [
    ("Hello, World!", ["hello", "world"]),
    (" lead", ["", "lead"]),
    ("", [""]),
    ("!!!", []),
    ("a_b 42", ["a_b", "42"]),
    ("don't", ["don", "t"]),
    ("Größe ÉTÉ niño", ["größe", "été", "niño"]),
    ("中文 文本", ["中文", "文本"]),
    ("éx y", ["éx", "y"]),
    ("a  b\n", ["a", "b"]),
    ("ΟΔΟΣ İx", ["οδος", "i̇x"]),
    ("x²y", ["x", "y"]),
    ("a‍b c", ["a‍b", "c"]),
]


def test_tokenizer(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKENS], "value string")
    got = {r.value: r.t for r in df.select("value", token_array(F.col("value")).alias("t")).collect()}
    for text, want in TOKENS:
        assert got[text] == want, text
    rows = token_rows(df.withColumn("k", F.col("value")), keep=["k"]).collect()
    for text, want in TOKENS:
        assert [r.word for r in sorted((r for r in rows if r.k == text), key=lambda r: r.position)] == want


def _lines(spark):
    return envelope(spark, [
        (None, "hello kafka streams", "text-input", 0, 0, 0),
        (None, "all streams lead to kafka", "text-input", 0, 1, 59999),
        (None, "join kafka summit", "text-input", 0, 2, 60000),
        (None, "join kafka summit", "text-input", 0, 2, 60000),  # a repeated copy counts once
        (None, None, "text-input", 0, 3, 60001),  # a deleted message
    ])


def test_word_counts(spark):
    raw = _lines(spark)
    totals = {r.word: r["count"] for r in W.word_totals(W.text_records(raw, layout=False)).collect()}
    assert totals == {"kafka": 3, "streams": 2, "hello": 1, "all": 1, "lead": 1, "to": 1, "join": 1, "summit": 1}
    wc = {(r.word, r.window_start - T0): r["count"] for r in W.windowed_counts(W.counted_text_records(raw)).collect()}
    assert wc == {("kafka", 0): 2, ("streams", 0): 2, ("hello", 0): 1, ("all", 0): 1, ("lead", 0): 1, ("to", 0): 1,
                  ("join", 60000): 1, ("kafka", 60000): 1, ("summit", 60000): 1}
    ups = W.count_updates(W.counted_text_records(raw)).orderBy("offset", "position").collect()
    assert [(r.word, r["count"]) for r in ups] == [
        ("hello", 1), ("kafka", 1), ("streams", 1), ("all", 1), ("streams", 2), ("lead", 1), ("to", 1),
        ("kafka", 2), ("join", 1), ("kafka", 1), ("summit", 1)]


def test_grace_drops_records_a_day_behind(spark):
    day = 86_400_000
    raw = envelope(spark, [
        (None, "a", "t", 0, 0, 0), (None, "a", "t", 0, 1, 1000), (None, "a", "t", 0, 2, 60000),
        (None, "z", "t", 0, 3, day), (None, "a", "t", 0, 4, 5000), (None, "a", "t", 0, 5, 6000),
        (None, "a", "t", 0, 6, 61000),
    ])
    wc = {(r.word, r.window_start - T0): r["count"] for r in W.windowed_counts(W.counted_text_records(raw)).collect()}
    assert wc == {("a", 0): 2, ("a", 60000): 2, ("z", day): 1}


# made-up payloads for the test, many deliberately malformed or out of range
DECODE = [
    ('{"id":"d1","x":1}', ("d1", 0)),
    ('{"id":7}', ("7", 0)),
    ('{"id":"d","count":"5"}', ("d", 5)),
    ('{"id":"d","count":5.9}', ("d", 5)),
    ('{"id":"d","count":-5.9}', ("d", -5)),
    ('{"id":"d","count":null}', ("d", 0)),
    ('{"id":"d"} junk', ("d", 0)),
    ('{"ID":"d"}', (None, 0)),
    ('{"id":"d","count":100000000000000000000}', None),
    ('{"id":{"a":1}}', None),
    ("{'id':'d'}", None),
    ('{"id":', None),
    ('[{"id":"d"}]', None),
    ("", None),
    ("null", None),
    (None, None),
    ('{"id":"d","timestamp":"2026-05-04T05:11:00Z"}', None),
    ('{"id":"d","history":{"deviceCountInWindow":4294967296}}', None),
    ('{"id":"d","meta":{"a":{"b":1}}}', None),
]


def test_decoding_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(DECODE)], "i int, value string")
    got = {r.i: r for r in parse_device_value(df).collect()}
    for i, (value, want) in enumerate(DECODE):
        r = got[i]
        if want is None:
            assert r.parse_error is not None, value
        else:
            assert r.parse_error is None, (value, r.parse_error)
            assert (r.id, r["count"]) == want, value


# made-up payloads whose numbers must keep their text, and repeated names
TEXTS = [
    ('{"meta":{"id":12345678901234567891},"id":12345678901234567890}', "12345678901234567890", {"id": "12345678901234567891"}),
    ('{"id":"d","meta":{"a":1,"b":"x","c":1.50,"d":1e5,"e":-0,"f":"2.50"}}', "d",
     {"a": "1", "b": "x", "c": "1.50", "d": "1e5", "e": "-0", "f": "2.50"}),
    (r'{"id": 1.50, "meta": {"q\"": "\\", "w": "a \": 1.5, \\", "z" : [7][0]', None, None),
    (r'{"id": 1.50, "meta": {"q\"": "\\", "w": "a \": 1.5, \\", "z" : 0.10}} tail "1.0', "1.50", {'q"': "\\", "w": 'a ": 1.5, \\', "z": "0.10"}),
    ('{"id":1e400,"meta":{"a":1,"a":2.0,"b":3,"a":"4"},"history":{"lastSeenTimestamp":1,"lastSeenTimestamp":7}}', "1e400", {"b": "3", "a": "4"}),
    ('{"id":"d","count":01.5}', None, None),
    ('{"id":"d","count":1.}', None, None),
    ('{"id":"d","meta":"1.5"}', None, None),
    ('{"id":"d","history":[1.5]}', None, None),
    ('{"id":"d","meta":{"a":1.5,"b":null}}', None, None),
]


def test_numbers_keep_their_text_and_last_names_win(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(TEXTS)], "i int, value string")
    rows = parse_device_value(df).orderBy("i").collect()
    for r, (value, dev, meta) in zip(rows, TEXTS):
        if dev is None:
            assert r.parse_error is not None, value
        else:
            assert (r.parse_error, r.id, r.meta) == (None, dev, meta), value
    assert rows[4].history_last_seen == 7


def test_enriched_message(spark):
    raw = envelope(spark, [("A", '{"id": "d1", "timestamp": 5, "extra": true, "meta": {"old": "x"}}',
                            "device-log", 0, 0, 1000)])
    e = D.encode_enriched(D.enrich_history(D.valid_events(raw))).first()
    assert e.key == "A"
    assert json.loads(e.value) == {
        "id": "d1", "action": None, "count": 0, "timestamp": T0 + 1000,
        "history": {"deviceCountInWindow": 0, "deviceBlockCountInWindow": 0, "lastSeenTimestamp": 0,
                    "windowStartTime": T0},
        "meta": {"topic": "device-log", "partition": "0", "offset": "0"}}


@pytest.mark.parametrize("chunk", [None, 2])
def test_enrichment_trace(spark, monkeypatch, chunk):
    if chunk:
        from tidewater.operators import records
        monkeypatch.setattr(records, "CHUNK_SIZE", chunk)
    raw = envelope(spark, trace_rows())
    got = {(r.partition, r.offset): (r.late, r.device_count, r.block_count, r.last_seen)
           for r in D.enrich_history(D.valid_events(raw)).collect()}
    for part, off, *_, want in ENRICH_TRACE:
        assert got[(part, off)] == want, (part, off)
    counted = {(r.partition, r.offset): (r.device_count, r.block_count)
               for r in D.enrich_history(D.valid_events(raw), late_mode="count").collect()}
    assert counted[(0, 5)] == (1, 3) and counted[(0, 7)] == (3, 4)
