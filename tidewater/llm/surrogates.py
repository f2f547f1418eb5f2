"""Personal data in texts replaced by keyed surrogates of the same kind and format.

Found are e-mail addresses, IPv4 addresses, phone, card and account numbers, passwords
and tokens, and names after a title.  Where a titled name has been found, its words are also
replaced elsewhere in that text, and so is a full name joined to it by "and".  Each value is replaced by a
made-up one that depends only on the key and the original, so one person or number reads the same everywhere:

* numbers keep length and separators; their digits go through a keyed permutation, so
  different numbers stay different by construction;
* IPv4 addresses go through a permutation of all addresses;
* e-mail addresses keep the pattern of their local part and get a reserved domain;
* secrets keep length, case and kinds of characters (digits, a-f, g-z), each kind permuted; those with
  letters beyond a-z get longer by a keyed hash;
* names keep title, capitals and script (Latin, Greek, Cyrillic); vowels and consonants are permuted, and an
  ending tells the gender of the title.  Without the title, a name reads as it does behind its first title.

A number counts as a phone number with a country code, an area code in brackets or behind a 0, or in
groups of 3, 3 and 4 digits; years, ranges and amounts stay.

E-mail addresses and secrets with other letters carry a 64-bit hash, which could clash.  Before texts are rewritten, all distinct values
of the corpus are checked for two originals with one surrogate; should there be any, these hashes are drawn anew.
Spellings of one address, such as 10.0.0.1 and 10.0.0.01, are one original.

Everything is built-in column expressions, and texts are never shuffled.  Null texts stay
null.  Repeated rows are rewritten alike, and other columns stay.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import saved

EMAIL = r"[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
SECRET = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,2}[=:]\s{0,2}[\"']?[^\s\"']{6,}"
HEX = r"\b(?=[0-9a-f]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,64}\b"
IP = r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{N}]|\.\p{N})"
ACCOUNT = r"\b[A-Z]{2}\d{2}(?: ?\d{4}){3,6}(?: ?\d{1,3})?\b"
CARD = r"(?<![\p{L}\p{N}])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\p{L}\p{N}])"
PHONE = (r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{2,4}\)[ .-]?\d{2,4}[ .-]?\d{3,4}"
         r"|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,5}|\d{3}[.-]\d{3}[.-]\d{4})(?![\p{L}\p{N}])")
#: Titles before names.
MALE = r"Mr|Herr|Monsieur|Señor|Sr|Κύριος|Господин"
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Κυρία|Госпожа"
EITHER = r"Dr|Prof|Professor|Doktor"
WORD = r"\p{Lu}\p{Ll}+"
TITLE = rf"(?<!\p{{L}})(?:{MALE}|{FEMALE}|{EITHER})\.? "
NAME = rf"{TITLE}{WORD}(?: {WORD})?"
#: A name without a title.
BARE = rf"^{WORD}(?: {WORD})?$"
#: The name behind a title, and a full name that follows it.
NAMED = rf"{TITLE}({WORD}(?: {WORD})?)"
JOINED = rf"{NAME} (?:and|und|et|y|e|och|&|και|и) ({WORD} {WORD})"
FOUND = "|".join([EMAIL, SECRET, HEX, IP, ACCOUNT, CARD, PHONE, NAME])
#: Texts without any of these hold nothing to find.
HINT = rf"[0-9@=:]|{TITLE}\p{{Lu}}"
#: Kinds of characters that secrets and names keep in their places.
SECRET_KINDS = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz"]
NAME_KINDS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "äöüáéíóúàèìòùâêîôûãõåæø", "çñßšžčćłńśźż",
              "αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρσςτφχψ", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщьъ"]
#: Endings of made-up names; the last letters tell them apart.
ENDINGS = {"latin": ("na", "n", "r"), "greek": ("να", "ν", "ρ"), "cyrillic": ("на", "н", "р")}


class Surrogates:
    """Expressions for the surrogate of a found value under ``key``."""

    def __init__(self, key: str, longer: int = 0):
        self.key = F.lit(hashlib.sha256(key.encode()).hexdigest())
        self.longer = longer

    def _hash(self, *parts: Column) -> Column:
        return F.xxhash64(self.key, F.lit(0), *parts)

    def _mark(self, value: Column) -> Column:
        return F.lower(F.hex(F.xxhash64(self.key, F.lit(self.longer), F.lower(value))))

    def _permuted(self, a: Column, b: Column, size_a: Column, size_b: Column) -> tuple[Column, Column]:
        """The pair ``a < size_a, b < size_b`` through a keyed permutation of all such pairs."""
        rounds = F.struct(a.alias("a"), b.alias("b"))
        both = F.aggregate(F.sequence(F.lit(1), F.lit(4)), rounds, lambda p, i: F.struct(
            F.when(i % 2 == 0, F.pmod(p["a"] + F.pmod(self._hash(i, p["b"], size_a), size_a), size_a)).otherwise(p["a"]).alias("a"),
            F.when(i % 2 == 1, F.pmod(p["b"] + F.pmod(self._hash(i, p["a"], size_b), size_b), size_b)).otherwise(p["b"]).alias("b")))
        return both["a"], both["b"]

    def number(self, value: Column) -> Column:
        """New digits in the places of the old ones; a leading country code or card type stays."""
        head = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=[ (.-])|[A-Z]{2}|\d(?=\d{3}))?", 0)
        tail = F.substring(value, F.length(head) + 1, F.length(value))
        digits = F.regexp_replace(tail, r"\D", "")
        half = F.floor(F.length(digits) / 2).cast("int")
        rest = F.length(digits) - half
        size = lambda n: F.pow(F.lit(10.0), n).cast("long")
        a, b = self._permuted(F.coalesce(F.left(digits, half).try_cast("long"), F.lit(0).cast("long")),
                              F.coalesce(F.right(digits, rest).try_cast("long"), F.lit(0).cast("long")), size(half), size(rest))
        new = F.concat(F.lpad(a.cast("string"), half, "0"), F.lpad(b.cast("string"), rest, "0"))
        nth = lambda i: F.length(F.regexp_replace(F.substring(tail, F.lit(1), i + 1), r"\D", ""))
        return F.concat(head, F.array_join(F.transform(
            F.split(tail, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(new, nth(i), F.lit(1))).otherwise(c)), ""))

    def address(self, value: Column) -> Column:
        """Another IPv4 address."""
        o = [F.split_part(value, F.lit("."), F.lit(i)).cast("long") for i in (1, 2, 3, 4)]
        size = F.lit(65536).cast("long")
        a, b = self._permuted(o[0] * 256 + o[1], o[2] * 256 + o[3], size, size)
        return F.concat_ws(".", *[x.cast("string") for x in (F.shiftright(a, 8), a % 256, F.shiftright(b, 8), b % 256)])

    def letters(self, value: Column) -> Column:
        """Other letters and digits of the same kinds; the rest stays."""
        pick = lambda i, chars: F.substring(F.lit(chars), (F.pmod(self._hash(F.lower(value), i), F.lit(len(chars))) + 1).cast("int"), F.lit(1))
        return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike(r"\d"), pick(i, "0123456789"))
                                        .when(c.rlike(r"[a-f]") & value.rlike("^[0-9a-f]+$"), pick(i, "abcdef"))
                                        .when(c.rlike(r"\p{Lu}"), F.upper(pick(i, "abcdefghijklmnoprstuvwz")))
                                        .when(c.rlike(r"\p{L}"), pick(i, "abcdefghijklmnoprstuvwz")).otherwise(c)), "")

    def shifted(self, value: Column, kinds: list[str]) -> Column:
        """Characters through a keyed permutation of all values with the same ``kinds`` in the same places."""
        half = F.floor(F.length(value) / 2).cast("int")
        start = F.struct(F.lower(F.left(value, half)).alias("a"), F.lower(F.substring(value, half + 1, F.length(value))).alias("b"))

        def moved(part: Column, other: Column, turn: Column) -> Column:
            def step(c: Column, i: Column) -> Column:
                by = self._hash(turn, other, i)
                within = lambda chars: F.substring(F.lit(chars), (F.pmod(F.instr(F.lit(chars), c) - 1 + F.pmod(by, F.lit(len(chars))), F.lit(len(chars))) + 1).cast("int"), F.lit(1))
                return F.coalesce(*[F.when(F.instr(F.lit(chars), c) > 0, within(chars)) for chars in kinds], c)
            return F.array_join(F.transform(F.split(part, ""), step), "")

        both = F.aggregate(F.sequence(F.lit(1), F.lit(4)), start, lambda p, i: F.struct(
            F.when(i % 2 == 0, moved(p["a"], p["b"], i)).otherwise(p["a"]).alias("a"),
            F.when(i % 2 == 1, moved(p["b"], p["a"], i)).otherwise(p["b"]).alias("b")))
        new = F.transform(F.array(both), lambda p: F.concat(p["a"], p["b"]))
        cased = lambda made: F.array_join(F.zip_with(F.split(value, ""), F.split(made, ""), lambda c, n: F.when(c.rlike(r"\p{Lu}"), F.upper(n)).otherwise(n)), "")
        return F.get(F.transform(new, cased), F.lit(0))

    def token(self, value: Column) -> Column:
        """Another secret of the same kinds of characters."""
        return F.when(value.rlike(r"[\p{L}&&[^a-zA-Z]]"), F.concat(self.letters(value), self._mark(value))) \
            .otherwise(self.shifted(value, SECRET_KINDS))

    def email(self, value: Column) -> Column:
        return F.concat(self.letters(F.lower(F.split_part(value, F.lit("@"), F.lit(1)))), F.lit("@m"), self._mark(value), F.lit(".example"))

    def secret(self, value: Column) -> Column:
        label = F.regexp_extract(value, r"^[^=:]+[=:]\s*[\"']?", 0)
        return F.concat(label, self.token(F.substring(value, F.length(label) + 1, F.length(value))))

    def name(self, value: Column) -> Column:
        """A title, which stays, and up to two words."""
        title = F.split_part(value, F.lit(" "), F.lit(1))
        woman, man = (title.rlike(rf"^(?:{titles})\.?$") for titles in (FEMALE, MALE))

        def made(word: Column) -> Column:
            end = lambda script: F.when(woman, ENDINGS[script][0]).when(man, ENDINGS[script][1]).otherwise(ENDINGS[script][2])
            return F.concat(self.shifted(word, NAME_KINDS), F.when(word.rlike(r"\p{IsGreek}"), end("greek"))
                            .when(word.rlike(r"\p{IsCyrillic}"), end("cyrillic")).otherwise(end("latin")))

        return F.concat_ws(" ", title, F.array_join(F.transform(F.slice(F.split(value, " "), 2, 2), made), " "))

    def of(self, value: Column) -> Column:
        return F.when(value.rlike(f"^(?:{EMAIL})$"), self.email(value)).when(value.rlike(f"^(?:{SECRET})$"), self.secret(value)) \
            .when(value.rlike(f"^(?:{IP})$"), self.address(value)).when(value.rlike(f"^(?:{NAME})$"), self.name(value)) \
            .when(value.rlike(r"^[0-9a-f]*[a-f]"), self.token(value)).otherwise(self.number(value))


def meant(value: Column) -> Column:
    """One spelling for all that count as the same original."""
    return F.when(value.rlike(f"^(?:{IP})$"), F.regexp_replace(value, r"(?<![0-9])0+(?=[0-9])", "")).otherwise(F.lower(value))


def with_found(docs: DataFrame, text: str) -> DataFrame:
    """Add ``_hits``, the personal values of a text in order, ``_values``, the same with a title before every name,
    and ``_pattern``, which finds them."""
    t = F.col(text)
    nothing = F.array().cast("array<string>")
    every = lambda pattern: F.regexp_extract_all(t, F.lit(pattern), F.lit(1))
    names = F.when(t.rlike(NAMED), F.array_distinct(F.concat(every(NAMED), every(JOINED)))).otherwise(nothing)
    d = docs.withColumn("_names", names)
    # full names come before their words, so that they are found whole
    words = F.array_join(F.concat("_names", F.flatten(F.transform("_names", lambda n: F.split(n, " ")))), "|")
    d = d.withColumn("_pattern", F.when(F.size("_names") > 0, F.concat(F.lit(FOUND + r"|(?<!\p{L})(?:"), words, F.lit(r")(?!\p{L})")))
                     .otherwise(F.lit(FOUND)))
    d = d.withColumn("_hits", F.when(t.rlike(HINT), F.regexp_extract_all(t, F.col("_pattern"), F.lit(0))).otherwise(nothing))
    titled = F.filter("_hits", lambda h: h.rlike(f"^(?:{NAME})$"))

    def value(hit: Column) -> Column:
        own = F.split(hit, " ")
        first = F.get(F.filter(titled, lambda n: F.arrays_overlap(F.split(n, " "), own)), F.lit(0))
        return F.when(hit.rlike(BARE) & ~hit.rlike(f"^(?:{NAME})$"), F.concat_ws(" ", F.coalesce(F.split_part(first, F.lit(" "), F.lit(1)), F.lit("Dr")), hit)).otherwise(hit)

    return d.withColumn("_values", F.when(F.size("_names") > 0, F.transform("_hits", value)).otherwise(F.col("_hits"))).drop("_names")


def without_clashes(docs: DataFrame, key: str, text: str = "text") -> Surrogates:
    """Surrogates under which all different values of the corpus stay different."""
    values = saved(with_found(docs.select(text), text).select(F.explode("_values").alias("value")).distinct(), "values")
    values = values.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    longer = 0
    while True:
        made = Surrogates(key, longer)
        pairs = values.select(meant(F.col("value")).alias("value"), F.lower(made.of(F.col("value"))).alias("made")).distinct()
        if pairs.groupBy("made").count().where("count > 1").limit(1).count() == 0:
            return made
        longer += 1


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced; ``count`` names a column for their number."""
    made = without_clashes(docs, key, text)
    hits = with_found(docs, text)
    gaps = F.split(F.col(text), F.col("_pattern"), -1)
    new = F.zip_with("_hits", "_values", lambda hit, value: F.when(hit == value, made.of(value))
                     .otherwise(F.regexp_replace(made.name(value), r"^\S+ ", "")))
    joined = F.zip_with(gaps, new, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    out = hits.withColumn(text, F.when(F.size("_hits") > 0, F.array_join(joined, "")).otherwise(F.col(text)))
    return (out.withColumn(count, F.size("_hits").cast("long")) if count else out).drop("_hits", "_values", "_pattern")


def surrogate_documents(spark: SparkSession, base: str, key: str = "tidewater") -> DataFrame:
    """Every document with its personal data replaced, and how many values that were."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, key, count="n_replaced")
