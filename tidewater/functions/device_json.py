"""Lenient decoding of JSON device events.

A device event is one JSON object, optionally followed by other text, with the fields

    id string, action string, count long, timestamp long,
    history {deviceCountInWindow int, deviceBlockCountInWindow int,
             lastSeenTimestamp long, windowStartTime long},
    meta map<string, string>

Field names match exactly (case matters) and unknown fields are ignored.  Decoding
follows a data-binding library's coercions rather than strict JSON typing:

* ``id`` is a string, or a number taken as its text; other types fail.
* numbers (``count``, ``timestamp`` and the four history fields) accept integers,
  numeric strings and fractions (truncated toward zero); null or missing gives 0;
  values outside 64 bits (32 bits for the two history counters) fail.
* ``history`` and ``meta`` are objects, null or missing; ``meta`` values are strings
  or numbers (numbers as their text).
* a null or empty value, JSON ``null``, a non-object and malformed JSON fail.

A name that occurs twice has its last value, also inside ``history`` and ``meta``.

``from_json`` keeps the parser's tolerance of trailing text and gives each field as a
``variant`` that exposes its JSON type, so the rules above are ordinary column expressions
evaluated in the JVM.  A variant keeps a number's value but not how it was written, so values with
fractions, exponents or very long numbers have their numbers quoted before they are parsed.

Most messages need none of these rules: their fields already have the wanted types.  A typed
``from_json`` decodes them at a fraction of the cost, and only the others are read as variants.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Top-level fields of a device event, in output order.
DEVICE_FIELDS = ("id", "action", "count", "timestamp", "history", "meta")
#: Fields of the nested history object, in output order.
HISTORY_FIELDS = ("deviceCountInWindow", "deviceBlockCountInWindow", "lastSeenTimestamp", "windowStartTime")

_VARIANT_SCHEMA = ("id variant, action variant, count variant, timestamp variant, history struct<"
                   + ", ".join(f"{h}: variant" for h in HISTORY_FIELDS) + ">, meta map<string, variant>, _corrupt_record string")
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false",
                 "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

_TYPED_SCHEMA = ("id string, action string, count bigint, timestamp bigint, history struct<deviceCountInWindow: int, "
                 "deviceBlockCountInWindow: int, lastSeenTimestamp: bigint, windowStartTime: bigint>, meta map<string,string>, "
                 "_corrupt_record string")
#: Text that a typed string field may have got from a JSON value other than a string.
_NOT_SURELY_TEXT = r"^(?:-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|[\[{][\s\S]*)$"


def _is_usual(typed: str) -> Column:
    """Whether the typed decoding of a message is the right one for sure."""
    field = lambda name: F.col(f"{typed}.{name}")
    is_text = lambda c: ~c.rlike(_NOT_SURELY_TEXT)
    names = F.map_keys(field("meta"))
    plain_meta = (F.size(names) == F.size(F.array_distinct(names))) & F.forall(F.map_values(field("meta")), lambda v: v.isNotNull() & is_text(v))
    return F.col(typed).isNotNull() & field("_corrupt_record").isNull() & F.coalesce(is_text(field("id")), F.lit(True)) \
        & F.coalesce(is_text(field("action")), F.lit(True)) & (field("meta").isNull() | plain_meta)


def _is_absent(v: Column, t: Column) -> Column:
    # SQL null: the field is missing; VOID: the field holds JSON null
    return v.isNull() | (t == F.lit("VOID"))


def _is_number(t: Column) -> Column:
    """Whether a variant's type is a number; JSON has whole numbers, decimals and doubles."""
    return (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE")


def _scalar_text(v: Column, t: Column) -> Column:
    """Text of a string or number variant; null for other types."""
    return (F.when(t == F.lit("STRING"), F.variant_get(v, "$", "string"))
             .when(_is_number(t), v.cast("string")))


#: A number that may be written otherwise than a variant shows it.
_UNUSUAL_NUMBER = r"[0-9][.eE][-+0-9]|-0|[0-9]{19}"
#: A whole JSON number; anything else that starts like one stays and is refused by the parser.
_NUMBER = r"(?<![-+.\w])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+(?![-+.\w])"


def quote_numbers(value: Column) -> Column:
    """JSON text with every number outside strings put in quotes, as it is written."""
    # escaped backslashes and quotes step aside as control characters, which JSON text cannot hold
    plain = F.replace(F.replace(value, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    parts = F.transform(F.split(plain, '"'), lambda p, i: F.when(i % 2 == 0, F.regexp_replace(p, _NUMBER, '"$0"')).otherwise(p))
    return F.replace(F.replace(F.array_join(parts, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def lenient_long(text: Column) -> Column:
    """A numeric text as a 64-bit integer, fractions truncated toward zero; null if it does not fit."""
    # plain decimal notation: the integer digits are the truncated value, exactly
    int_part = F.regexp_extract(text, r"^\s*([-+]?[0-9]+)(\.[0-9]*)?\s*$", 1)
    # other notations (exponents, a bare fraction) go through a wide decimal
    return (F.when(int_part != F.lit(""), int_part.try_cast("bigint"))
             .otherwise(F.trim(text).try_cast("decimal(38,18)").try_cast("bigint")))


#: Lenient numeric fields: output column, variant source, bits.
_NUMBERS = (
    ("count", "_v_count", 64),
    ("payload_timestamp", "_v_timestamp", 64),
    ("history_device_count", "_h_deviceCountInWindow", 32),
    ("history_block_count", "_h_deviceBlockCountInWindow", 32),
    ("history_last_seen", "_h_lastSeenTimestamp", 64),
    ("history_window_start", "_h_windowStartTime", 64),
)


def _with(known: dict[str, Column], values: dict[str, Column], use: Callable[[dict[str, Column]], Column]) -> Column:
    """``use`` of the ``known`` columns and the new ``values``, each of which is computed once per row."""
    row = F.struct(*[v.alias(name) for name, v in values.items()])
    return F.transform(F.array(row), lambda r: use({**known, **{name: r[name] for name in values}}))[0]


def _decoded_by_rule(value: Column) -> Column:
    """The decoded fields of any message; see :func:`parse_device_value` for their names."""
    text = F.when(value.rlike(_UNUSUAL_NUMBER), quote_numbers(value)).otherwise(value)
    return _with({"_value": value}, {"_j": F.from_json(text, _VARIANT_SCHEMA, _JSON_OPTIONS)}, _read_variants)


def _read_variants(known: dict[str, Column]) -> Column:
    j = known["_j"]
    variants = {f"_v_{f}": j[f] for f in DEVICE_FIELDS} | {f"_h_{h}": j["history"][h] for h in HISTORY_FIELDS}
    types = {f"_t{v}": F.schema_of_variant(c) for v, c in variants.items() if v not in ("_v_history", "_v_meta")}
    # the parser keeps every occurrence of a name; the last one counts
    names = F.map_keys(variants["_v_meta"])
    last = F.filter(F.map_entries(variants["_v_meta"]), lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    meta = F.when(F.size(names) == F.size(F.array_distinct(names)), variants["_v_meta"]).otherwise(F.map_from_entries(last))
    known = {**known, **variants, "_bad_json": j.isNull() | j["_corrupt_record"].isNotNull()}
    return _with(known, {**types, "_meta": meta}, _read_numbers)


def _read_numbers(known: dict[str, Column]) -> Column:
    c = known.__getitem__

    def number(src: str, bits: int) -> Column:
        # most numbers are whole and need no text
        n = F.when(c(f"_t{src}") == "BIGINT", F.variant_get(c(src), "$", "bigint")) \
            .otherwise(lenient_long(_scalar_text(c(src), c(f"_t{src}"))))
        return n.try_cast("int") if bits == 32 else n

    return _with(known, {f"_n{src}": number(src, bits) for _, src, bits in _NUMBERS}, _read_fields)


def _read_fields(known: dict[str, Column]) -> Column:
    c = known.__getitem__

    def absent(v: str) -> Column:
        return _is_absent(c(v), c(f"_t{v}"))

    def value(src: str, bits: int) -> Column:
        zero = F.lit(0).cast("int" if bits == 32 else "bigint")
        return F.when(absent(src), zero).otherwise(c(f"_n{src}"))

    def failed(src: str) -> Column:
        return ~absent(src) & c(f"_n{src}").isNull()

    t_id, t_action = c("_t_v_id"), c("_t_v_action")
    id_ok = absent("_v_id") | (t_id == "STRING") | _is_number(t_id)
    action_ok = absent("_v_action") | (t_action == "STRING") | _is_number(t_action) \
        | (t_action == "BOOLEAN")
    hist_absent = c("_v_history").isNull()
    hist_bad = (failed("_h_deviceCountInWindow") | failed("_h_deviceBlockCountInWindow")
                | failed("_h_lastSeenTimestamp") | failed("_h_windowStartTime"))
    meta_bad = F.exists(
        F.map_values(c("_meta")),
        lambda e: e.isNull() | ~((F.schema_of_variant(e) == "STRING") | _is_number(F.schema_of_variant(e))))
    meta_str = F.transform_values(
        c("_meta"), lambda k, e: F.when(F.schema_of_variant(e) == "STRING", F.variant_get(e, "$", "string"))
        .otherwise(e.cast("string")))

    reason = (
        F.when(c("_value").isNull(), F.lit("null value"))
        .when(F.trim(c("_value")) == "", F.lit("empty value"))
        .when(c("_bad_json"), F.lit("not a single JSON object, or history or meta is none"))
        .when(~id_ok, F.lit("id is neither a string nor a number"))
        .when(~action_ok, F.lit("action is not a scalar"))
        .when(failed("_v_count"), F.lit("count is not a 64-bit number"))
        .when(failed("_v_timestamp"), F.lit("timestamp is not a 64-bit number"))
        .when(hist_bad, F.lit("history holds more than numbers in range"))
        .when(meta_bad, F.lit("meta holds more than strings and numbers"))
    )
    nums = {out: value(src, bits) for out, src, bits in _NUMBERS}
    hist_cols = ["history_device_count", "history_block_count", "history_last_seen", "history_window_start"]
    return F.struct(
        F.when(absent("_v_id"), F.lit(None).cast("string"))
         .when(t_id == "STRING", F.variant_get(c("_v_id"), "$", "string"))
         .otherwise(c("_v_id").cast("string")).alias("id"),
        F.when(absent("_v_action"), F.lit(None).cast("string"))
         .when(t_action == "STRING", F.variant_get(c("_v_action"), "$", "string"))
         .otherwise(c("_v_action").cast("string")).alias("action"),
        nums["count"].alias("count"),
        nums["payload_timestamp"].alias("payload_timestamp"),
        *[F.when(hist_absent, F.lit(None)).otherwise(nums[h]).cast("int" if "count" in h else "bigint").alias(h)
          for h in hist_cols],
        meta_str.cast("map<string,string>").alias("meta"),
        (~hist_absent).alias("history_present"),
        reason.alias("parse_error"),
    )


def _decoded_as_typed(typed: Column) -> Column:
    """The same fields of a usual message from its typed decoding."""
    history = typed["history"]
    number = lambda c: F.coalesce(c, F.lit(0))
    return F.struct(
        typed["id"].alias("id"), typed["action"].alias("action"), number(typed["count"]).alias("count"),
        number(typed["timestamp"]).alias("payload_timestamp"),
        *[F.when(history.isNotNull(), number(history[h])).alias(out) for (out, _, _), h in zip(_NUMBERS[2:], HISTORY_FIELDS)],
        typed["meta"].alias("meta"), history.isNotNull().alias("history_present"),
        F.lit(None).cast("string").alias("parse_error"))


def parse_device_value(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode ``value_col`` into typed device columns and a ``parse_error`` reason.

    Adds ``id, action, count, payload_timestamp, history_device_count,
    history_block_count, history_last_seen, history_window_start, meta, history_present``
    and ``parse_error`` (null when the value decodes).  Rows are never dropped, so
    the caller decides between keeping, quarantining or failing.

    The typed decoding is a projection of its own, so it runs once per row.
    """
    keep = list(keep if keep is not None else df.columns)
    typed = df.select(*keep, F.col(value_col).alias("_value"), F.from_json(F.col(value_col), _TYPED_SCHEMA, _JSON_OPTIONS).alias("_typed"))
    decoded = F.when(_is_usual("_typed"), _decoded_as_typed(F.col("_typed"))).otherwise(_decoded_by_rule(F.col("_value")))
    # the decoded fields leave through a one-row generator: a later filter on them
    # (say, on parse_error) cannot be pushed below it and re-evaluate the decoding
    return typed.select(*keep, decoded.alias("_decoded")).select(*keep, F.inline(F.array("_decoded")))
