"""Documents whose word shingles have a Jaccard similarity of 85 % or more, joined exactly.

Jaccard distance is a metric, and the join uses it as one.  Pivots split the documents
into Voronoi regions; a document near a border is copied into every region in which a
partner could live; then each region is joined on its own.

*Pivots.*  In shingle space almost all documents are at distance 1 from each other, so
documents make useless pivots.  The pivots are single shingles instead: all shingles have
one global order, and a document's home region is its first shingle.

*Windows.*  A partner within the distance can lack only so many of a document's
``n`` shingles, so one of the first ``n - ceil(0.85 n) + 1`` is shared.  The document is
copied into the regions of exactly these.  No pair can be missed.  Very common shingles come
last in the order, which keeps the regions of shared passages small.

*Inside a region* all documents are compared with one of them, its hub.  The hub is the smallest id, so the
regions of a group of near copies mostly name the same few hubs, and a group costs about as many comparisons as it has
members.  By the triangle inequality only sizes within a factor of 0.85 can pair up.  Each document also
carries 256 parity bits: whether it has an odd number of shingles in each of 256 fixed classes.  Each bit
in which two documents differ stands for a shingle that only one of them has, so pairs with too many
such bits cannot link.  Of the pairs that are left, those not yet connected get their exact
similarity computed.

*Recursion.*  What these links connect is one component.  Regions that still hold several components are joined
again, with another hub: the document that is close to most others by its parity bits, as edited copies of
one text are closer to it than to each other.  Documents that are then still in different
components are compared with each other, until all are compared or connected.  So no component is missed.

Documents with equal shingle sets are joined once.  Null and empty texts have no shingles
and link with nothing.  Rows that repeat a ``doc_id`` count as one document with the
larger shingle set.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import kernels as k
from tidewater.llm.tables import join_side
from tidewater.operators.graph import connected_components
from tidewater.session import saved

#: Columns with the parity bits of a shingle set, 64 each.
BITS = ["bits0", "bits1", "bits2", "bits3"]
WIDE = 1024
#: Documents with more shingles have too many odd ones for :data:`BITS`.
LONG = 500
#: Parity bits of long documents that are still apart after their region's hubs; enough for texts of some 12,000 words.
FINE = 4096
#: Following documents of a region that tell how central a document is.
AROUND = 11
#: Slots of the table of common shingles.
COMMON = 1 << 22


class Similarity:
    """The shingle length and the threshold, as a percentage."""

    def __init__(self, words: int = 4, percent: int = 85):
        self.words, self.percent = words, percent

    def sets(self, texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
        """``(first row, sorted shingle sets)`` for slices of a text column."""
        for row, data, offsets in k.slices(texts):
            data = k.lower(data)
            starts, ends, first = k.words(data, offsets)
            hashes, at = k.shingles(k.range_hashes(data, starts, ends), first, self.words)
            yield row, [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]

    def window(self, n: int) -> int:
        return n + (self.percent * n) // -100 + 1 if n else 0

    def most_apart(self, total):
        """How many shingles two linked sets of ``total`` shingles together may not share; for numbers and arrays."""
        if isinstance(total, Column):
            return total - 2 * F.ceil(self.percent * total / (100 + self.percent))
        return total - 2 * -(-self.percent * total // (100 + self.percent))

    def may_link(self, a: str, b: str) -> Column:
        """Whether size and parity bits of the rows ``a`` and ``b`` let them link."""
        apart = " + ".join(f"bit_count({a}.{c} ^ {b}.{c})" for c in BITS)
        least, total = f"least({a}.n, {b}.n)", f"({a}.n + {b}.n)"
        shared = f"(({self.percent} * {total} + {99 + self.percent}) div {100 + self.percent})"
        return F.expr(f"100 * {least} >= {self.percent} * greatest({a}.n, {b}.n) AND {apart} <= {total} - 2 * {shared}")


def _common_shingles(docs: DataFrame, like: Similarity) -> np.ndarray:
    """Slots of shingles that are in over 0.2 % of the documents of some input partition.

    Only the order of the pivots depends on them, not the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(COMMON, np.uint16), 0
        for batch in batches:
            rows += batch.num_rows
            for _, sets in like.sets(batch.column(0)):
                slots, n = np.unique(np.concatenate(sets) % np.uint64(COMMON), return_counts=True)
                seen[slots] += np.minimum(n, 60000 - seen[slots]).astype(np.uint16)
        slots = np.flatnonzero(seen > max(12, rows // 500))
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64())], ["slot"])

    slots = docs.select("text").mapInArrow(run, "slot long").distinct()
    table = np.zeros(COMMON, bool)  # at most COMMON slots come back, whatever the input
    table[[r[0] for r in slots.collect()]] = True
    return table


def _profiles(docs: DataFrame, like: Similarity) -> DataFrame:
    """``doc_id, n, same, pivots`` and :data:`BITS`: size and identity of a set, its regions and its parity bits."""
    common = docs.sparkSession.sparkContext.broadcast(np.packbits(_common_shingles(docs, like)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(common.value).astype(bool)
        for batch in batches:
            for row, sets in like.sets(batch.column(1)):
                pivots, same, odd = [], [], []
                for s in sets:
                    last = table[s % np.uint64(COMMON)]
                    pivots.append(np.concatenate([s[~last], s[last]])[:like.window(len(s))])
                    both = (s.sum(dtype=np.uint64), k.mix(s).sum(dtype=np.uint64))
                    same.append(b"".join(int(x).to_bytes(8, "big") for x in both))
                    odd.append(np.bincount((s >> np.uint64(40)) % np.uint64(64 * len(BITS)), minlength=64 * len(BITS)) & 1)
                bits = np.packbits(np.array(odd, np.uint8), axis=1).view(np.int64)
                sizes = np.array([len(p) for p in pivots])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(same, pa.binary()), k.list_array(np.concatenate(pivots).view(np.int64), np.concatenate([[0], np.cumsum(sizes)])),
                    *(pa.array(np.ascontiguousarray(column)) for column in bits.T)],
                    ["doc_id", "n", "same", "pivots", *BITS])

    return docs.mapInArrow(run, "doc_id long, n long, same binary, pivots array<long>, " + ", ".join(f"{c} long" for c in BITS))


def _join_regions(like: Similarity):
    """Each document of a region with the region's first one, from rows ``pivot, n, doc_id`` and :data:`BITS` sorted by pivot and id.

    Adds that ``hub``, whether the two ``may_link``, and how many documents ``around`` in the region may link.
    """

    def close(n: np.ndarray, p: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        apart = np.bitwise_count((p[i] ^ p[j]).view(np.uint64)).sum(1, dtype=np.int64)
        return (100 * np.minimum(n[i], n[j]) >= like.percent * np.maximum(n[i], n[j])) & (apart <= like.most_apart(n[i] + n[j]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = None
        for batch in batches:
            now = [batch.column(c).to_numpy(zero_copy_only=False) for c in range(3)]
            now.append(np.stack([batch.column(3 + c).to_numpy() for c in range(len(BITS))], axis=1))
            if hub is not None:  # the last region may go on
                now = [np.concatenate([x, y]) for x, y in zip(hub, now)]
            pivot, n, doc, bits = now
            if not len(pivot):
                continue
            begin = np.flatnonzero(np.concatenate([[True], pivot[1:] != pivot[:-1]]))
            first = np.repeat(begin, np.diff(np.append(begin, len(pivot))))
            hub = [x[begin[-1]:begin[-1] + 1] for x in now]
            around = np.zeros(len(pivot), np.int64)
            for step in range(1, AROUND + 1):
                i = np.flatnonzero(pivot[step:] == pivot[:-step])
                if not len(i):
                    break
                i = i[close(n, bits, i, i + step)]
                around[i] += 1
                around[i + step] += 1
            i = np.flatnonzero(doc != doc[first])
            columns = [pivot[i], n[i], doc[i], *bits[i].T, doc[first[i]], close(n, bits, first[i], i), around[i]]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                             ["pivot", "n", "doc_id", *BITS, "hub", "may_link", "around"])

    return run


def _compare_with_hub(like: Similarity):
    """Of rows ``hub, part, member, doc_id, text``, each hub before its members: the pairs that link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, np.uint64)
        for batch in batches:
            hub, member = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            keep = np.zeros(batch.num_rows, bool)
            for row, sets in like.sets(batch.column(4)):
                for i, s in enumerate(sets, row):
                    if not member[i]:
                        own = s
                        continue
                    both = len(np.intersect1d(own, s, assume_unique=True))
                    keep[i] = 100 * both >= like.percent * (len(own) + len(s) - both)
            yield pa.RecordBatch.from_arrays([pa.array(hub[keep]), batch.column(3).filter(pa.array(keep))], ["a", "b"])

    return run


def verified(pairs: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """Those of the pairs ``a, b`` whose exact similarity reaches the threshold.

    The texts ``b`` go to their ``a``, which is read first; a task holds one set and reads
    the others one by one.  An ``a`` with many pairs is read in several parts.
    """
    pairs = pairs.withColumn("part", F.row_number().over(Window.partitionBy("a").orderBy("b")) / 256) \
        .withColumn("part", F.floor("part").cast("long"))
    hubs = pairs.select("a", "part").distinct().select(F.col("a").alias("doc_id"), F.struct(F.col("a").alias("hub"), "part", F.lit(False).alias("member")).alias("at"))
    members = pairs.select(F.col("b").alias("doc_id"), F.struct(F.col("a").alias("hub"), "part", F.lit(True).alias("member")).alias("at"))
    side = hubs.unionByName(members).groupBy("doc_id").agg(F.collect_list("at").alias("at"))
    rows = join_side(docs, side, ["doc_id"], "inner").select(F.explode("at").alias("at"), "doc_id", "text") \
        .select("at.hub", "at.part", "at.member", "doc_id", "text")
    return rows.repartition("hub", "part").sortWithinPartitions("hub", "part", "member") \
        .mapInArrow(_compare_with_hub(like), "a long, b long")


def _narrowed(pairs: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """The candidate pairs whose shingle counts are also close in ``WIDE`` classes, which long texts need."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in like.sets(batch.column(1)):
                wide = [np.minimum(np.bincount((s >> np.uint64(40)) % np.uint64(WIDE), minlength=WIDE), 255).astype(np.uint8).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets]), pa.array(wide, pa.binary())], ["id", "n", "wide"])

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for total, x, y in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4)):
                p, q = (np.frombuffer(v.as_buffer(), np.uint8).astype(np.int16) for v in (x, y))
                keep.append(np.abs(p - q).sum() <= like.most_apart(total))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wide = saved(join_side(docs, ids, ["doc_id"], "inner").mapInArrow(count, "id long, n long, wide binary"), "wide")
    x, y = (wide.select(F.col("id").alias(e), F.col("n").alias(f"n_{e}"), F.col("wide").alias(f"w_{e}")) for e in "ab")
    return pairs.join(x, "a").join(y, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "w_a", "w_b") \
        .mapInArrow(close, "a long, b long")


def connect(pairs: DataFrame, links: DataFrame | None, docs: DataFrame, like: Similarity) -> tuple[DataFrame, DataFrame]:
    """``links, groups``: enough links among the candidate ``pairs`` (``a < b``) to connect all that belong together.

    Each document is first compared with up to 128 candidates.  Pairs that this connects need no
    comparison; of the others, each round compares eight times as many, until none is left.
    """
    pairs, most = _narrowed(saved(pairs, "candidates"), docs, like), 128
    while True:
        turn = Window.partitionBy("b").orderBy("a")
        ranked = saved(pairs.withColumn("turn", F.row_number().over(turn)), "candidates")
        new = saved(verified(ranked.where(F.col("turn") <= most).select("a", "b"), docs, like), "links")
        links = new if links is None else links.unionByName(new)
        groups = saved(connected_components(links, "a", "b"), "groups")
        of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
        pairs = ranked.where(F.col("turn") > most).join(of("a"), "a", "left").join(of("b"), "b", "left") \
            .where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b")
        pairs, most = saved(pairs, "candidates"), most * 8
        if pairs.limit(1).count() == 0:
            return links, groups


def components(docs: DataFrame, like: Similarity) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``)."""
    profiles = saved(_profiles(docs, like), "profiles")
    first = saved(profiles.where("n > 0").groupBy("same", "n").agg(F.min("doc_id").alias("doc_id")), "first")
    rows = join_side(profiles, first.select("doc_id"), ["doc_id"], "inner")
    regions = rows.select(F.explode("pivots").alias("pivot"), "n", "doc_id", *BITS)
    schema = ", ".join(["pivot long, n long, doc_id long", *(f"{c} long" for c in BITS), "hub long, may_link boolean, around long"])
    inside = saved(regions.repartition("pivot").sortWithinPartitions("pivot", "doc_id").mapInArrow(_join_regions(like), schema), "inside")
    pairs = inside.where("may_link").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links, groups = connect(pairs, None, docs, like)
    links, groups = connect(_hub_pairs(inside, groups, like), links, docs, like)
    links, groups = connect(_far_pairs(inside, groups, docs, like), links, docs, like)
    heads = first.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("same", "n", F.coalesce("component", "doc_id").alias("head"))
    return profiles.select("doc_id", "n", "same").join(heads, ["same", "n"], "left") \
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("head", "doc_id").alias("component_id"))


def _fine_parity(docs: DataFrame, ids: DataFrame, like: Similarity) -> DataFrame:
    """``doc_id, fine``: :data:`FINE` parity bits of the documents ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in like.sets(batch.column(1)):
                odd = [np.packbits(np.bincount((s >> np.uint64(40)) % np.uint64(FINE), minlength=FINE) & 1) for s in sets]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), k.list_array(
                    np.concatenate(odd).view(np.int64), np.arange(len(sets) + 1) * (FINE // 64))], ["doc_id", "fine"])

    return join_side(docs, ids, ["doc_id"], "inner").select("doc_id", "text").mapInArrow(run, "doc_id long, fine array<long>")


def _mixed_regions(inside: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of regions that hold several components so far, with their ``component``.

    A region's first hub is not among them, as all others have been compared with it.  Of regions with the same
    documents, like those of one shared passage, one is enough.
    """
    rows = inside.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    mixed = rows.groupBy("pivot").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count(F.lit(1)).alias("size"),
                                      F.expr("bit_xor(xxhash64(doc_id))").alias("members")).where("lo < hi") \
        .groupBy("lo", "hi", "size", "members").agg(F.min("pivot").alias("pivot")).select("pivot")
    return saved(join_side(rows, mixed, ["pivot"], "inner"), "open")


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    """The rows ``a`` and ``b`` of a join as pairs of ids, the smaller one first, once each."""
    return pairs.select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct()


def _hub_pairs(inside: DataFrame, groups: DataFrame, like: Similarity) -> DataFrame:
    """Candidate pairs of each open region's most central document and those in other components."""
    rows = _mixed_regions(inside, groups)
    central = rows.groupBy("doc_id").agg(F.sum("around").alias("central"))
    row = F.struct("central", "doc_id", "n", "component", *BITS)
    hubs = rows.join(central, "doc_id").groupBy("pivot").agg(F.max(row).alias("hub")).select("pivot", "hub.*")
    return _ordered_pairs(rows.alias("a").join(hubs.alias("b"), (F.col("a.pivot") == F.col("b.pivot"))
                                               & (F.col("a.component") != F.col("b.component")) & like.may_link("a", "b")))


def _far_pairs(inside: DataFrame, groups: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """Candidate pairs of documents of a region that are in different components so far."""
    rows = _mixed_regions(inside, groups)
    long = _fine_parity(docs, rows.where(F.col("n") > LONG).select("doc_id").distinct(), like)
    rows = saved(join_side(rows, long, ["doc_id"]), "open")
    in_order = F.struct("a.n", "a.doc_id") < F.struct("b.n", "b.doc_id")
    apart = F.aggregate(F.zip_with("a.fine", "b.fine", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    return _ordered_pairs(rows.alias("a").join(rows.alias("b"), (F.col("a.pivot") == F.col("b.pivot"))
                                               & (F.col("a.component") != F.col("b.component")) & in_order & like.may_link("a", "b")
                                               & (F.coalesce(apart, F.lit(0)) <= like.most_apart(F.col("a.n") + F.col("b.n")))))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The size of each document's shingle set and the smallest document it is connected with."""
    return components(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"), Similarity())


def keep_first_of_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Near copies share 80 % of their five-word shingles.  Documents without words all stay.
    """
    found = components(docs.select("doc_id", "text"), Similarity(5, 80))
    dropped = found.where("component_id != doc_id").select("doc_id").distinct()
    return join_side(docs, dropped, ["doc_id"], "left_anti")
