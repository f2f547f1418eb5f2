"""Near-duplicate embeddings by NN-descent: neighbours of neighbours are likely neighbours.

1. *Copies.*  Equal vectors are compared once and count with their multiplicity.
2. *Start.*  Each vector gets the ``LIST`` best neighbours from blocks of vectors that
   are adjacent in the order of random-hyperplane codes, for several sets of planes.
3. *Descend.*  Around every vector, its neighbours and those that list it are compared
   with each other, and better neighbours replace worse ones, until no list changes.
4. *Connect.*  Pairs with a cosine of at least ``THRESHOLD`` in double precision are links, and
   vectors that links connect form a component.
5. *Look outside.*  A list can be full of links while there are more.  So each vector then
   looks for the best neighbours outside its own component, from steps 2 to 4 with fresh planes.
   This goes on until a pass finds no link between two components.
6. *Count.*  All links of a vector lie in its component, which is compared exactly, block by block.

Step 5 is also the audit of the search: its fresh planes put every vector, not a sample, beside others.
Blocks and neighbourhoods have a bounded size, so a vector with very many near copies
fills many small tasks, not a large one.

Vectors that are null or zero, hold null or non-finite components, or have another length than
most link with nothing; they keep their row.  Rows that repeat a ``vec_id`` count as one
vector.  Rows without an id link with nothing.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import join_side
from tidewater.operators.graph import connected_components
from tidewater.session import saved

THRESHOLD = 0.95
LIST = 8
BLOCK = 256
PLANES = 6
#: Components of up to ``SMALL`` vectors are counted together, about ``BLOCK`` vectors at a time.
SMALL = 32
PAIRS = "u long, w long, cosine double"


def unit(column: pa.Array) -> np.ndarray:
    """A list column as rows of unit length in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _best(ids: np.ndarray, parts: np.ndarray, rows: np.ndarray, floor: np.ndarray | float = -1.0) -> tuple[np.ndarray, ...]:
    """For each member of a small group, the ``LIST`` nearest members of other components, above its ``floor``."""
    near = rows @ rows.T
    near[parts[:, None] == parts[None, :]] = -2
    top = np.argpartition(-near, LIST - 1, axis=1)[:, :LIST] if len(ids) > LIST else np.argsort(-near, axis=1)
    value = np.take_along_axis(near, top, 1)
    i, j = np.nonzero(value > np.broadcast_to(np.asarray(floor), len(ids))[:, None])
    return ids[i], ids[top[i, j]], value[i, j]


def _emit(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["u", "w", "cosine"])


def _top(pairs: DataFrame) -> DataFrame:
    """The ``LIST`` best neighbours of each vector."""
    order = Window.partitionBy("u").orderBy(F.desc("cosine"), "w")
    return pairs.groupBy("u", "w").agg(F.max("cosine").alias("cosine")) \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= LIST).drop("place")


def first_lists(vectors: DataFrame, turn: int = 0) -> DataFrame:
    """Neighbours within blocks of similar codes; each ``turn`` has planes of its own."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit(batch.column(2))
            for k in range(PLANES):
                planes = np.random.default_rng(turn * PLANES + k).standard_normal((rows.shape[1], 40))
                code = ((rows @ planes > 0) << np.arange(39, -1, -1)).sum(1) + (k << 40)
                yield pa.RecordBatch.from_arrays([pa.array(code), *batch.columns], ["code", "vec_id", "part_of", "v"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, rows = batch.column(1).to_numpy(), batch.column(2).to_numpy(), unit(batch.column(3))
            yield _emit([_best(ids[at:at + BLOCK], parts[at:at + BLOCK], rows[at:at + BLOCK]) for at in range(0, len(ids), BLOCK)])

    codes = vectors.select("vec_id", "part_of", "v").mapInArrow(coded, "code long, vec_id long, part_of long, v array<float>")
    return _top(codes.repartitionByRange("code", "vec_id").sortWithinPartitions("code", "vec_id").mapInArrow(blocks, PAIRS))


def descend(vectors: DataFrame, lists: DataFrame, inner: DataFrame) -> DataFrame:
    """One round: the members of each neighbourhood are compared with each other.

    ``inner`` has neighbours of the same component, which belong to the neighbourhood too.
    """
    floor = lists.groupBy("u").agg(F.min("cosine").alias("floor"), F.count(F.lit(1)).alias("n")) \
        .select(F.col("u").alias("vec_id"), F.when(F.col("n") >= LIST, F.col("floor")).otherwise(-1.0).alias("floor"))
    known = lists.select("u", "w").unionByName(inner.select("u", "w"))
    both = known.select(F.col("u").alias("center"), F.col("w").alias("vec_id")) \
        .unionByName(known.select(F.col("w").alias("center"), F.col("u").alias("vec_id"))).distinct()
    # a vector listed by very many others has several neighbourhoods
    size = Window.partitionBy("center").orderBy(F.xxhash64("vec_id", "center"))
    both = both.withColumn("part", F.floor((F.row_number().over(size) - 1) / (4 * LIST)))
    members = both.join(vectors, "vec_id").join(floor, "vec_id", "left") \
        .select("center", "part", "vec_id", "part_of", F.coalesce("floor", F.lit(-1.0)).alias("floor"), "v")

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # a neighbourhood cut by a batch's end is compared in two halves
            center, part, ids, parts, low = (batch.column(c).to_numpy() for c in range(5))
            rows, key = unit(batch.column(5)), np.stack([center, part])
            cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1).tolist(), len(ids)]
            yield _emit([_best(ids[a:b], parts[a:b], rows[a:b], low[a:b]) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1])

    better = members.repartition("center", "part").sortWithinPartitions("center", "part").mapInArrow(around, PAIRS)
    return _top(lists.unionByName(better))


def _settled(vectors: DataFrame, lists: DataFrame, inner: DataFrame) -> DataFrame:
    """The lists after as many rounds as change any."""
    state = lambda: tuple(lists.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, w))")).first())
    lists = saved(lists, "lists")
    before, now = None, state()
    while now != before:
        lists = saved(descend(vectors, lists, inner), "lists")
        before, now = now, state()
    return lists


def find_components(vectors: DataFrame, threshold: float) -> DataFrame:
    """``vectors`` (``vec_id, v``) with ``part_of``: the smallest vector that links connect each with."""
    plain, turn = vectors, 0
    vectors = plain.withColumn("part_of", F.col("vec_id"))
    lists = inner = links = plain.sparkSession.createDataFrame([], PAIRS)
    while True:
        lists = _settled(vectors, _top(lists.unionByName(first_lists(vectors, turn))), inner)
        new = lists.where(F.col("cosine") >= threshold)
        if new.limit(1).count() == 0:
            return vectors
        links, turn = saved(links.unionByName(new), "links"), turn + 1
        groups = connected_components(links, "u", "w").select(F.col("node").alias("vec_id"), F.col("component").alias("part_of"))
        vectors = saved(plain.join(groups, "vec_id", "left").withColumn("part_of", F.coalesce("part_of", "vec_id")), "vectors")
        end = lambda name: vectors.select(F.col("vec_id").alias(name), F.col("part_of").alias(f"{name}_part"))
        placed = saved(lists.join(end("u"), "u").join(end("w"), "w"), "placed")
        inner = saved(_top(inner.unionByName(placed.where("u_part = w_part").select("u", "w", "cosine"))), "inner")
        lists = placed.where("u_part != w_part").select("u", "w", "cosine")


def _count_in_components(vectors: DataFrame, threshold: float) -> DataFrame:
    """``head, part_of, n``: how many rows link with each vector of ``vectors`` (``vec_id, v, copies, part_of``)."""
    place = Window.partitionBy("part_of").orderBy("vec_id")
    side = vectors.select("vec_id", "part_of").withColumn("at", F.row_number().over(place) - 1) \
        .withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("part_of"))).where("size > 1").drop("part_of")
    side = saved(side, "side")
    bundles = side.where(F.col("size") <= SMALL).count() // BLOCK + 1
    rows = vectors.join(side, "vec_id").withColumns({
        "small": F.col("size") <= SMALL, "block": F.floor(F.col("at") / 1024).cast("long"),
        "bundle": F.when(F.col("size") <= SMALL, F.pmod(F.xxhash64("part_of"), F.lit(bundles))).otherwise(F.col("part_of"))}) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / 1024).cast("long"))))
    pair = [F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")]

    def count(group: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(group["v"]).astype(np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near, block, part = x @ x.T >= threshold, group["block"].to_numpy(), group["part_of"].to_numpy()
        near &= part[:, None] == part[None, :]
        np.fill_diagonal(near, False)
        if group["i"].iloc[0] != group["j"].iloc[0]:  # pairs within a block are counted on their own
            near &= block[:, None] != block[None, :]
        return pd.DataFrame({"vec_id": group["vec_id"], "n": near @ group["copies"].to_numpy()})

    found = rows.select("small", "bundle", "part_of", "vec_id", "v", "copies", "block", *pair).groupBy("small", "bundle", "i", "j") \
        .applyInPandas(count, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    return vectors.select("vec_id", "part_of", "copies").join(found, "vec_id", "left") \
        .select(F.col("vec_id").alias("head"), "part_of", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))


def link_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept``, one row per vector."""
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("v"))
    whole = rows.where(F.col("vec_id").isNotNull() & F.exists("v", lambda x: x != 0)
                       & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    usual = whole.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = saved(whole.where(F.size("v") == (usual["n"] if usual else 0)).dropDuplicates(["vec_id"])
                  .withColumns({"same": F.xxhash64("v"), "same2": F.xxhash64(F.lit(1), "v")}), "whole")
    heads = saved(whole.groupBy("same", "same2").agg(F.min("vec_id").alias("head"), F.count(F.lit(1)).alias("copies")), "heads")
    vectors = saved(join_side(whole.select("vec_id", "v"), heads.select(F.col("head").alias("vec_id"), "copies"), ["vec_id"], "inner"), "vectors")
    found = saved(_count_in_components(find_components(vectors, threshold), threshold).where("n > 0"), "found")
    repeated = heads.where("copies > 1").select("same", "same2", "head")
    own = join_side(whole.select("vec_id", "same", "same2"), repeated, ["same", "same2"]) \
        .select("vec_id", F.coalesce("head", "vec_id").alias("head"))
    each = join_side(own, found, ["head"], "inner").drop("head")
    ids = embeddings.select("vec_id").distinct()
    return join_side(ids, each, ["vec_id"]).select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("part_of", "vec_id").alias("component_id"),
        F.coalesce(F.col("part_of") == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
