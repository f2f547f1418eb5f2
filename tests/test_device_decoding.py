"""Usual messages are decoded by their types alone; all others, and only they, need the lenient rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.functions import device_json as J

# messages made up for this test
USUAL = ['{"id":"a:1","action":"x","count":3,"timestamp":5}', '{"id":null,"history":{"lastSeenTimestamp":7}}', "{}",
         '{"id":"a","meta":{"fw":"1.2.3","site":"b"},"more":[1.5]} text', '{"id":"a","id":"b","history":null}']
OTHERS = ['{"id":5}', '{"id":"5"}', '{"id":1.50}', '{"id":true}', '{"id":"true"}', '{"id":{"a":1}}', '{"id":"a","count":"7"}',
          '{"id":"a","count":1.9}', '{"id":"a","count":99999999999999999999}', '{"id":"a","meta":{"a":1.50}}', '{"id":"a","meta":{"a":null}}',
          '{"id":"a","meta":{"a":"x","a":"y"}}', '{"id":"a","meta":[1]}', '{"id":"a","action":false}', '{"id":"a","history":[]}',
          '{"id":"a","history":{"deviceCountInWindow":3000000000}}', "null", "", "[]", '{"id":"a"', None]


def test_typed_decoding_is_used_for_usual_messages_and_equals_the_rules(spark):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(USUAL + OTHERS)], "n int, value string")
    typed = rows.select("n", F.from_json("value", J._TYPED_SCHEMA, J._JSON_OPTIONS).alias("typed"))
    assert [r.n for r in typed.where(J._is_usual("typed")).orderBy("n").collect()] == list(range(len(USUAL)))
    by_rule = rows.select("n", "value", J._decoded_by_rule(F.col("value")).alias("d")).select("n", "value", "d.*")
    decoded = J.parse_device_value(rows)
    assert decoded.orderBy("n").collect() == by_rule.select(decoded.columns).orderBy("n").collect()
    last = decoded.where(F.col("value") == USUAL[3]).first()
    assert (last["id"], last["count"], last["meta"]) == ("a", 0, {"fw": "1.2.3", "site": "b"})
