"""Mixing of sources to temperature-scaled weights, realised as block permutations.

A source with the share ``p`` of all tokens gets a weight in proportion to ``p ** t``.
``t = 1`` keeps the corpus as it is, a smaller ``t`` lifts small sources.  The exponent is
bisected to the smallest one that keeps both limits: no source repeats more often than
``max_repeats``, and the entropy of the weights stays at or below ``max_entropy``.
The token budget is such that every document is used at least once.

The weights are realised exactly up to one document per source.  A keyed hash puts the
documents of a source in a random order; each full pass takes all of them, and the last
pass takes them in that order until the source's budget is spent.  The passes of a source
are spread evenly over the output blocks, so each block has the target mix.

Only sums per source and per slice of a source are shuffled, never texts.  Tokens are
words between blanks.  A null source is a source of its own; null and empty texts have
one token, so they are kept too.  Repeated rows count each.  Other columns stay; columns
named like a result are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewater.llm.tables import join_side
from tidewater.session import saved

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
#: Exponents tried at once in each step of the bisection.
TRIED = 16
#: Slices of a source's random order; only one slice per source is ordered row by row.
SLICES = 1024


def _tokens(text: str) -> Column:
    return F.greatest(F.size(F.split(F.trim(F.coalesce(F.col(text), F.lit(""))), r"[ \t-\r]+")), F.lit(1)).cast("long")


def find_exponent(sources: DataFrame, max_repeats: float, max_entropy: float | None) -> float:
    """The smallest exponent in 0..1 within the limits; ``sources`` has ``source, tokens``.

    An entropy below that of the sources themselves is an error: it would take documents away.
    """
    top, total = sources.agg(F.max("tokens"), F.sum("tokens")).first()
    if total and max_entropy is not None:
        least = sources.agg(-F.sum(F.col("tokens") / total * F.log(F.col("tokens") / total))).first()[0]
        if least > max_entropy + 1e-9:
            raise ValueError(f"the sources have an entropy of {least:.4f}; no mix of all documents gets down to {max_entropy}")
    low, high = 0.0, 1.0
    share = F.col("tokens") / F.lit(float(total or 1))
    while total and high - low > 1e-9:
        tried = [low + (high - low) * k / TRIED for k in range(TRIED)]
        sums = []
        for k, t in enumerate(tried):
            raw = F.pow(share, F.lit(t))
            repeats = F.pow(F.col("tokens") / F.lit(float(top)), F.lit(t - 1))
            sums += [F.max(repeats).alias(f"r{k}"), F.sum(raw).alias(f"s{k}"), F.sum(raw * F.log(raw)).alias(f"e{k}")]
        got = sources.agg(*sums).first()
        entropy = lambda k: math.log(got[f"s{k}"]) - got[f"e{k}"] / got[f"s{k}"]
        fits = [k for k in range(TRIED) if got[f"r{k}"] <= max_repeats and (max_entropy is None or entropy(k) <= max_entropy)]
        best = fits[0] if fits else TRIED
        if best == 0:
            return tried[0]
        low, high = tried[best - 1], tried[best] if best < TRIED else high
    return high


def plan_sources(docs: DataFrame, source: str, text: str, order: Column, max_repeats: float,
                 max_entropy: float | None) -> DataFrame:
    """``source, tokens, weight, repeats, cut``: documents whose order is below ``cut`` join the last pass."""
    rows = saved(docs.select(F.coalesce(F.col(source), F.lit("\0")).alias("source"), order.alias("order"),
                             _tokens(text).alias("tokens")), "order")
    sources = saved(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    t = find_exponent(sources, max_repeats, max_entropy)
    top = sources.agg(F.max("tokens")).first()[0] or 1
    raw = F.pow(F.col("tokens") / F.lit(float(top)), F.lit(t))
    total = sources.agg(F.sum(raw)).first()[0] or 1.0
    sources = sources.select("source", "tokens", (raw / total).alias("weight"), (raw * top / F.col("tokens")).alias("repeats"))
    sources = sources.withColumn("left", F.round(F.col("tokens") * (F.col("repeats") - F.floor("repeats"))).cast("long"))
    # find the slice in which the last pass ends, then the document within it
    earlier = lambda *by: Window.partitionBy("source").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("source", F.shiftright("order", 50).alias("slice")).agg(F.sum("tokens").alias("inside")) \
        .withColumn("before", F.coalesce(F.sum("inside").over(earlier("slice")), F.lit(0))) \
        .join(sources.select("source", "left"), "source") \
        .where("before < left AND left <= before + inside").select("source", "slice", "before", "left")
    last = join_side(rows.withColumn("slice", F.shiftright("order", 50)), ends, ["source", "slice"], "inner")
    at = F.col("before") + F.coalesce(F.sum("tokens").over(earlier("order")), F.lit(0))
    cuts = last.withColumn("at", at).where("at < left").groupBy("source").agg((F.max("order") + 1).alias("cut"))
    return sources.drop("left").join(cuts, "source", "left").withColumn("cut", F.coalesce("cut", F.lit(0)))


def mix(docs: DataFrame, source: str = "source", text: str = "text", doc_id: str = "doc_id", seed: int = 0,
        max_repeats: float = MAX_REPEATS, max_entropy: float | None = None) -> DataFrame:
    """``docs`` repeated to the target weights, with ``weight, repeats, pass, block, place``.

    Reading by ``block`` and then ``place`` gives the training order.
    """
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 4)
    plan = saved(plan_sources(docs, source, text, order, max_repeats, max_entropy), "plan")
    blocks = max(1, round((plan.agg(F.sum(F.col("tokens") * F.col("repeats"))).first()[0] or 0) / BLOCK_TOKENS))
    out = docs.drop("weight", "repeats", "pass", "block", "place") \
        .withColumns({"_source": F.coalesce(F.col(source), F.lit("\0")), "_order": order})
    out = join_side(out, plan.withColumnRenamed("source", "_source").drop("tokens"), ["_source"], "inner")
    passes = F.floor("repeats") + (F.col("_order") < F.col("cut")).cast("int")
    out = out.withColumn("pass", F.explode(F.sequence(F.lit(1).cast("long"), passes)))
    # how far through the source's whole stream this copy comes
    done = (F.col("pass") - 1 + F.col("_order") / F.lit(float(1 << 60))) / F.col("repeats")
    return out.withColumns({
        "block": F.least(F.floor(done * blocks), F.lit(blocks - 1)).cast("long"),
        "place": F.xxhash64(F.lit(seed), F.col("_order"), F.col("pass")),
    }).drop("_source", "_order", "cut")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed rows of ``docs`` with their own columns and ``pass``, in training order.

    Each partition, and so each written file, holds a stretch of that order.  A column of ``docs`` that
    is itself named ``pass`` is replaced.
    """
    docs = docs.drop("pass")
    named = docs.select(F.struct("*").alias("row"), "source", "text", "doc_id")
    rows = mix(named).select("row", "pass", "block", "place")
    return rows.repartitionByRange("block", "place").sortWithinPartitions("block", "place").select("row.*", "pass")


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """The training order over all documents: one row per use of a document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).drop("text")
