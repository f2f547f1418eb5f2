"""Periodic runs of words inside texts, such as a sentence that a scraper saved ten times.

A run is a stretch of consecutive words that repeats with period ``q``, is at least
``max(shortest, 2 q)`` words long and cannot be extended on either side.

Squares are caught over blocks whose sizes are powers of two.  Any stretch of ``2 b - 1`` words
holds a whole block of ``b`` words, so a repetition with a period near ``2 b`` to ``4 b`` shows
up as such a block that occurs again at that distance.  Each word completes the last ``b``
words of every level, and these are compared with the two blocks whose distance fits the level;
the words of many texts advance together as arrays.  A caught square is extended both ways by
comparing ever smaller blocks, and squares with the same ends merge into one run with the
smallest period.  The work grows with ``n log n`` words.

Words are the byte strings between blanks, tabs and line ends; case and punctuation count.
A null, empty or blank text has no words and no runs, repeated rows give repeated rows, an
empty table gives an empty one, and columns other than id and text are ignored.  A task holds
one slice of texts, or its longest single text, at about 150 bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.kernels import mix

#: Words that are worked on together.
SLICE_WORDS = 200_000
#: Levels of blocks kept for extending squares; longer matches take several steps of the largest.
KEPT_LEVELS = 13
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _joined(blocks: np.ndarray, width: int) -> np.ndarray:
    """Hashes of twice as long blocks from those of ``width`` words."""
    return mix(blocks[:-width] * np.uint64(0x9E3779B97F4A7C15) + blocks[width:])


def _alike(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words from places ``a`` and ``b`` on (with ``back``: before them) are equal; ``a < b``."""
    done = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        blocks, width = levels[k], 1 << k
        left = np.arange(len(a))
        while len(left):
            shift = -done[left] - width if back else done[left]
            left = left[(a[left] + shift >= 0) & (b[left] + shift < len(blocks))]
            shift = -done[left] - width if back else done[left]
            left = left[blocks[a[left] + shift] == blocks[b[left] + shift]]
            done[left] += width
            if k < len(levels) - 1:
                break
    return done


def _block_size(period: int, shortest: int) -> int:
    """The largest block that every run of this period repeats in whole."""
    return 1 << ((max(shortest, 2 * period) - period + 1) // 2).bit_length() - 1


def periodic_runs(words: np.ndarray, longest: int, shortest: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, periods)`` of all runs in ``words``, ordered by start and period.

    ``words`` holds one number per word, unequal for words of different texts; no text has
    more than ``longest`` words.
    """
    first = 1  # periods from here on belong to the level with 2 b - 1 <= period < 4 b - 1
    while 2 * first < shortest:
        first = 2 * first + 1
    blocks, width = words, 1
    levels, places, periods = [words], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def catch(start: np.ndarray, period: np.ndarray) -> None:
        # a block whose left neighbour repeats as well belongs to the same square
        before = np.maximum(start - width, 0)
        new = (start < width) | (blocks[before] != blocks[before + period])
        places.append(start[new])
        periods.append(period[new])

    while True:
        for q in range(1, min(first, len(blocks))):
            if _block_size(q, shortest) == width:
                start = np.arange(0, len(blocks) - q, width)
                start = start[blocks[start] == blocks[start + q]]
                catch(start, np.full(len(start), q))
        if 2 * width - 1 >= first:
            for near in (2 * width - 1, 3 * width - 1):
                if near < len(blocks):
                    fixed = np.repeat(blocks[:-near:width], width)[:len(blocks) - near]
                    hit = np.flatnonzero(fixed == blocks[near:])
                    start = hit // width * width
                    catch(start, hit + near - start)
        if len(blocks) <= width or 2 * width - 1 >= first and 4 * width - 1 > longest // 2:
            break
        blocks = _joined(blocks, width)
        width *= 2
        if len(levels) < KEPT_LEVELS:
            levels.append(blocks)

    start, period = np.concatenate(places), np.concatenate(periods)
    begin = start - _alike(levels, start, start + period, True)
    end = start + period + _alike(levels, start, start + period, False)
    enough = end - begin >= np.maximum(shortest, 2 * period)
    begin, end, period = begin[enough], end[enough], period[enough]
    order = np.lexsort((period, end, begin))
    begin, end, period = begin[order], end[order], period[order]
    new = np.ones(len(begin), bool)  # the same stretch with a multiple of its period comes later
    new[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    begin, end, period = begin[new], end[new], period[new]
    order = np.lexsort((period, begin))
    return begin[order], end[order], period[order]


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """``(first row, words of each text)`` for runs of rows of up to :data:`SLICE_WORDS` words."""
    first, held, size = 0, [], 0
    for row, text in enumerate(texts):
        words = (text.as_py() or b"").split()
        if held and size + len(words) > SLICE_WORDS:
            yield first, held
            first, held, size = row, [], 0
        held.append(words)
        size += len(words)
    if held:
        yield first, held


def _collapse(texts: list[list[bytes]], shortest: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text and its words without the repeats."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    # equal words have equal hashes within a process; the number of the text keeps texts apart
    words = np.fromiter((hash(w) for t in texts for w in t), np.int64, int(ends[-1])).view(np.uint64)
    words = mix(mix(words) + np.repeat(np.arange(len(texts), dtype=np.uint64), sizes))
    keep = np.ones(len(words), bool)
    start = end = period = np.zeros(0, np.int64)
    if len(words):
        start, end, period = periodic_runs(words, int(sizes.max()), shortest)
    for a, b, q in zip(start.tolist(), end.tolist(), period.tolist()):
        keep[a + q:b] = False
    owner = np.searchsorted(ends, start, "right")
    rows = pa.StructArray.from_arrays([pa.array(start - (ends - sizes)[owner]), pa.array(end - start), pa.array(period)],
                                      fields=list(_RUN))
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    kept = [b" ".join(compress(t, keep[e - len(t):e].tolist())) for t, e in zip(texts, ends.tolist())]
    return pa.ListArray.from_arrays(pa.array(cuts), rows), pa.array(kept, pa.binary())


def collapse_runs(docs: DataFrame, shortest: int = 12, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, runs, collapsed`` for every row.

    ``runs`` lists ``start, length, period`` in words, by start and period; ``collapsed`` is the
    text with one period of each run left, its words joined by single blanks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in _slices(batch.column(1)):
                runs, kept = _collapse(texts, shortest)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), runs, kept],
                                                 ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    found = rows.mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def report_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Per document the number of runs, its longest run and checksums of the runs and the collapsed text.

    Of equally long runs the first counts, then that of the smaller period.  Without a run
    ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 x length / period) are null.
    """
    found = collapse_runs(docs, shortest)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                              (-r["period"]).alias("period"))))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.expr("(1000 * best.length) div -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
