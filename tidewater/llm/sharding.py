"""Shards of near-equal bytes by k-d tree partitioning over document metadata.

The tree starts with all documents.  Each node is cut along the dimension (language,
source, size) that its documents spread over most widely, at the weighted median of
their bytes, until a leaf is one shard.  Neighbouring documents thus share a shard, and
all shards have the same bytes up to a small tolerance.

Medians come from histograms that are refined around the cut: each pass adds up bytes per
(node, bin), which combines before the shuffle and returns at most ``shards * BINS`` rows,
at any number of documents.  A hot value does not stop a cut: documents that agree in a
dimension are ordered by a hash of their text, so copies stay side by side, and then by
a hash of their id.

Null texts and null metadata count as empty.  Repeated rows are placed row by row and may
share a position key; each still gets its own slot.  Other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewater.session import saved

BINS = 1024
#: A cut may miss its target by this share of a shard.
TOLERANCE = 0.002
#: Rows that number their slots together.
CHUNK_ROWS = 100_000
DIMENSIONS = ("by_lang", "by_source", "by_size")


@dataclass
class Node:
    """Shards ``first`` to ``first + count - 1`` and what is known about their documents."""
    first: int
    count: int
    key: str = ""
    low: int = 0
    width: int = 1 << 60
    below: int = 0
    target: float = 0.0
    cut: int | None = None


def _position(place: Column, text: Column, doc_id: Column) -> Column:
    """A 60-bit key: 24 bits of place, 20 of the text's hash, 16 of the id's hash."""
    return (F.shiftleft(F.least(place, F.lit((1 << 24) - 1)).cast("long"), 36)
            + F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 44), 16)
            + F.shiftrightunsigned(F.xxhash64(doc_id), 48))


def _nodes(tree: list[Node], field: str) -> Column:
    """The value of ``field`` for the node of a row, looked up by the node's first shard."""
    values = {n.first: getattr(n, field) for n in tree}
    return F.element_at(F.lit([values.get(i, 0) for i in range(max(values) + 1)]), F.col("shard") + 1)


def assign(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
           lang: str = "lang", source: str = "source") -> DataFrame:
    """``doc_id, size, text_crc32, shard``: every row of ``docs`` in one of ``shards`` shards."""
    body = F.coalesce(F.col(text), F.lit(""))
    size = (F.octet_length(body) + 16).cast("long")
    named = lambda c: F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(c), F.lit(""))), 40)
    places = {"by_lang": named(lang), "by_source": named(source), "by_size": F.log2(size.cast("double")) * (1 << 18)}
    rows = saved(docs.select(
        F.col(doc_id).alias("doc_id"), size.alias("size"), F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        *[_position(v, body, F.col(doc_id)).alias(k) for k, v in places.items()]), "sizes")
    rows = rows.withColumn("shard", F.lit(0))
    tree = [Node(0, shards)]
    while any(n.count > 1 for n in tree):
        _choose_dimensions(rows, tree)
        _find_cuts(rows, tree)
        key = F.element_at(F.array(*DIMENSIONS), _nodes(tree, "dimension"))
        right = key >= _nodes(tree, "cut")
        rows = saved(rows.withColumn("shard", F.col("shard") + F.when(right, _nodes(tree, "half")).otherwise(0)), "tree")
        tree = [x for n in tree for x in (
            [Node(n.first, n.half), Node(n.first + n.half, n.count - n.half)] if n.count > 1 else [n])]
    return rows.drop(*DIMENSIONS)


def _choose_dimensions(rows: DataFrame, tree: list[Node]) -> None:
    """Give each node its widest dimension and the bytes that belong left of its cut."""
    # the top 24 bits are the place itself
    spread = [(F.max(F.shiftright(d, 36)) - F.min(F.shiftright(d, 36))).alias(d) for d in DIMENSIONS]
    known = {r["shard"]: r for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes"), *spread).collect()}
    for n in tree:
        r = known.get(n.first)
        widths = [r[d] for d in DIMENSIONS] if r else [0, 0, 0]
        n.dimension, n.half = widths.index(max(widths)) + 1, n.count // 2
        n.target = (r["bytes"] if r else 0) * n.half / n.count
        n.slack = TOLERANCE * n.target / max(1, n.half)
        if n.count == 1:
            n.half, n.cut = 0, 1 << 60


def _find_cuts(rows: DataFrame, tree: list[Node]) -> None:
    """Narrow the range around each weighted median until the cut is within its tolerance."""
    while open_nodes := [n for n in tree if n.cut is None]:
        for n in tree:
            n.step = max(1, n.width // BINS)
        key = F.element_at(F.array(*DIMENSIONS), _nodes(tree, "dimension"))
        offset = key - _nodes(tree, "low")
        inside = F.col("shard").isin([n.first for n in open_nodes]) & (offset >= 0) & (offset < _nodes(tree, "width"))
        bins = rows.where(inside).groupBy("shard", F.floor(offset / _nodes(tree, "step")).alias("bin")) \
            .agg(F.sum("size").alias("bytes")).collect()
        for n in open_nodes:
            found = sorted((r["bin"], r["bytes"]) for r in bins if r["shard"] == n.first)
            ends, total = [], n.below
            for _, b in found:
                ends.append(total := total + b)
            i = min(bisect_left(ends, n.target), len(found) - 1)
            if i < 0:
                n.cut = n.low
                continue
            before = ends[i] - found[i][1]
            if n.step == 1 or min(ends[i] - n.target, n.target - before) <= n.slack:
                after = ends[i] - n.target < n.target - before
                n.cut = n.low + (found[i][0] + after) * n.step
            else:
                n.low, n.width, n.below = n.low + found[i][0] * n.step, n.step, before


def number_slots(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``slot``: 0, 1, 2 ... within each shard, counted in chunks and put together."""
    chunks = max(1, rows.count() // (shards * CHUNK_ROWS))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(chunks)))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    start = rows.groupBy("shard", "chunk").count() \
        .select("shard", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32", "size")
    return rows.withColumn("slot", F.row_number().over(inside) - 1).join(start, ["shard", "chunk"]) \
        .withColumn("slot", (F.col("slot") + F.col("start")).cast("long")).drop("chunk", "start")


def shard_documents(spark: SparkSession, base: str, shards: int = 40) -> DataFrame:
    """All documents in shards of near-equal bytes, with their place in the shard."""
    placed = assign(spark.read.parquet(f"{base}/documents.parquet"), shards)
    return number_slots(placed, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
