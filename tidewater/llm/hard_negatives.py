"""Hard negatives for contrastive training: rows of another label that an anchor almost takes for its own.

For each anchor its nearest rows of the same label are the positives.  A negative must score
between two shares of the positive's score: nearer ones are likely mislabelled positives,
farther ones teach nothing.  Scores are inner products of vectors rounded down to
``1 / scale``, hence whole numbers that every machine adds up alike.

Every vector is stored with the mean and deviation of its segments.  For two segments of ``n``
components the inner product lies within ``n * mean * mean`` plus or minus
``n * deviation * deviation``, so sums over segments bound a score from both sides.  Rows
whose bounds miss every range that is still open are dropped after a look at long segments,
more after short ones, and only the rest are scored exactly.  How much that saves depends on
the vectors; the result does not.

Anchors are searched in blocks of bounded size, each against all rows: a task passes once over
its part of the rows and keeps the best few per anchor and positive, whatever the labels hold,
so no label is gathered anywhere.  Each block's result is written before the next block starts.

Rows with a null label, a null vector or a null or non-finite component take no part, nor do
vectors so long (2^31 after scaling) that a score might not fit 64 bits.  A shorter vector
counts as ending in zeros.  Ties go to the smaller id.  Repeated rows give repeated results,
an anchor without positives or negatives gives none, and an empty table an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import saved, scratch_path

#: Components of a short segment, and short segments in a long one.
SEGMENT, JOINED = 4, 4
#: Components of all anchors that are searched together.
BLOCK_NUMBERS = 1 << 20
#: Scores that a task holds at once.
TILE = 1 << 21
_STORED = "id long, label long, anchor boolean, vector array<double>, means array<double>, deviations array<double>"
_FOUND = ("slot long, anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")


def _matrix(lists: pa.Array, width: int = 0) -> np.ndarray:
    """A list column as rows of equal length, filled up with zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _lists(rows: np.ndarray) -> pa.Array:
    cuts = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(rows.reshape(-1)))


def _summaries(scale: int):
    """Scaled vectors with the mean and deviation of their short segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(3))
            rows = np.floor(np.pad(rows, ((0, 0), (0, -rows.shape[1] % (SEGMENT * JOINED)))) * scale)
            with np.errstate(over="ignore"):
                fits = np.flatnonzero((rows ** 2).sum(1) < 2.0 ** 62)
            rows = rows[fits]
            parts = rows.reshape(len(rows), rows.shape[1] // SEGMENT, SEGMENT)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(pa.array(fits)) for i in range(3)), _lists(rows), _lists(parts.mean(2)), _lists(parts.std(2))],
                ["id", "label", "anchor", "vector", "means", "deviations"])
    return run


@dataclass
class Vectors:
    """Rows with the summaries of their segments."""
    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @staticmethod
    def of(table: pa.Table | pa.RecordBatch, width: int = 0) -> Vectors:
        column = lambda name: table.column(name)
        return Vectors(column("id").to_numpy(), column("label").to_numpy(), _matrix(column("vector"), width),
                       _matrix(column("means"), width // SEGMENT), _matrix(column("deviations"), width // SEGMENT))

    def __len__(self) -> int:
        return len(self.ids)

    def take(self, which) -> Vectors:
        return Vectors(self.ids[which], self.labels[which], self.rows[which], self.means[which], self.deviations[which])

    def long_segments(self) -> tuple[np.ndarray, np.ndarray]:
        """Means and deviations of long segments, from those of their short ones."""
        shape = (len(self), self.means.shape[1] // JOINED, JOINED)
        mean = self.means.reshape(shape).mean(2)
        square = (self.deviations ** 2 + self.means ** 2).reshape(shape).mean(2)
        return mean, np.sqrt(np.maximum(square - mean ** 2, 0))

    def longest(self) -> float:
        return float(np.sqrt((self.rows ** 2).sum(1)).max(initial=0))


def exact_scores(a: Vectors, b: Vectors) -> np.ndarray:
    """Inner products of whole numbers; doubles hold them exactly below 2^53."""
    if a.longest() * b.longest() < 2.0 ** 53:
        return (a.rows @ b.rows.T).astype(np.int64)
    return a.rows.astype(np.int64) @ b.rows.astype(np.int64).T


def candidates(a: Vectors, b: Vectors, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` outside which no score lies between ``low`` and ``high`` of its ``a``."""
    left, right = np.arange(len(a)), np.arange(len(b))
    for long in (True, False):
        (m, d), (n, e) = (v.long_segments() if long else (v.means, v.deviations) for v in (a.take(left), b.take(right)))
        size = SEGMENT * JOINED if long else SEGMENT
        middle, reach = size * (m @ n.T), size * (d @ e.T)
        reach += 1 + 1e-9 * (np.abs(middle).max(initial=0) + reach.max(initial=0))  # rounding errors of the sums
        open_ = (middle + reach >= low[left, None]) & (middle - reach <= high[left, None])
        left, right = left[open_.any(1)], right[open_.any(0)]
    return left, right


class Search:
    """The best ``keep`` rows for each anchor and each of its score ranges."""

    def __init__(self, anchors: Vectors, low: np.ndarray, high: np.ndarray, same_label: bool, keep: int):
        self.anchors, self.low, self.high, self.same_label, self.keep = anchors, low.astype(float), high, same_label, keep
        self.found = np.zeros((3, 0), np.int64)  # range, negated score, id

    def add(self, rows: Vectors) -> None:
        step = max(1, TILE // max(1, len(self.anchors)))
        for at in range(0, len(rows), step):
            self._add(rows.take(slice(at, at + step)))

    def _add(self, rows: Vectors) -> None:
        left, right = candidates(self.anchors, rows, self.low.min(1), self.high.max(1))
        if not len(left) or not len(right):
            return
        anchors, rows = self.anchors.take(left), rows.take(right)
        scores = exact_scores(anchors, rows)
        fits = (anchors.labels[:, None] == rows.labels) == self.same_label
        fits &= anchors.ids[:, None] != rows.ids
        for k in range(self.low.shape[1]):
            i, j = np.nonzero(fits & (scores >= self.low[left, k, None]) & (scores <= self.high[left, k, None]))
            new = np.stack([left[i] * self.low.shape[1] + k, -scores[i, j], rows.ids[j]])
            self._keep_best(np.concatenate([self.found, new], 1))

    def _keep_best(self, found: np.ndarray) -> None:
        found = found[:, np.lexsort(found[::-1])]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        last = found[:, place == self.keep - 1]
        # only as good a score can still enter a full list
        self.low.reshape(-1)[last[0]] = -last[1]
        self.found = found[:, place < self.keep]


def _best(stored: DataFrame, search: Search, positives: np.ndarray, scores: np.ndarray) -> DataFrame:
    """The best rows over all tasks; ``positives`` and ``scores`` belong to the ranges of ``search``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            search.add(Vectors.of(batch, search.anchors.rows.shape[1]))
        slot, negated, other = search.found
        anchor = search.anchors.ids[slot // search.low.shape[1]]
        columns = [slot, anchor, positives.reshape(-1)[slot], scores.reshape(-1)[slot], other, -negated]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                         ["slot", "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    order = Window.partitionBy("slot").orderBy(F.desc("negative_score"), "negative_id")
    return stored.mapInArrow(run, _FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.keep)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, lowest: int = 30,
                        highest: int = 90, scale: int = 256, vec_id: str = "vec_id", label: str = "label",
                        vector: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchor`` selects the anchors.  Each has up to ``positives`` positives, and each of these
    up to ``negatives`` negatives that score ``lowest`` to ``highest`` percent of it, best first.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(vector).cast("array<double>").alias("vector"))
    stored = saved(rows.mapInArrow(_summaries(scale), _STORED), "vectors")
    chosen = stored.where("anchor")
    count, width = chosen.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = -(-count * max(width, 1) // BLOCK_NUMBERS)

    out = scratch_path(spark, "negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for block in range(blocks):
        part = Vectors.of(chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow(), width)
        every = np.full((len(part), 1), np.inf)
        none = np.zeros((len(part), 1), np.int64)
        near = _best(stored, Search(part, -every, every, True, positives), none, none).toArrow()
        slot, place = near.column("slot").to_numpy(), near.column("rank").to_numpy() - 1
        ids, scores = np.zeros((2, len(part), positives), np.int64)
        ids[slot, place], scores[slot, place] = near.column("negative_id").to_numpy(), near.column("negative_score").to_numpy()
        low, high = np.full((2, len(part), positives), [[[np.inf]], [[-np.inf]]])
        # whole scores between the two shares of the positive's
        low[slot, place] = -(-lowest * scores[slot, place] // 100)
        high[slot, place] = highest * scores[slot, place] // 100
        _best(stored, Search(part, low, high, False, negatives), ids, scores) \
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score") \
            .write.parquet(f"{out}/block={block}")
    return spark.read.schema(schema).parquet(out).drop("block") if blocks else spark.createDataFrame([], schema)
