"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

BPE encoding works off an agenda: the best adjacent pair is merged first.  With dropout,
a candidate merge is skipped with a small chance, so the same word is split in
different ways and a model learns its parts.  The chance is decided by a keyed hash of
seed, document, pass, the word's position in the text and the place in the word, so each
occurrence of a word is split on its own, and a run can be repeated exactly, on any number of
executors.  With a rate of 0 the result equals that of the library.

No piece of the vocabulary goes on after a word's end, so words are encoded on their own,
many at the same time in array operations.  Runs of more than ``LONG`` characters without a blank, as in
Chinese text or encoded data, keep their agenda in a heap, so time follows their length.  Without dropout each
different word is encoded once.

Every text decodes to itself.  Characters outside the vocabulary become bytes, also the
character that stands for a blank inside the vocabulary.  Null texts give null lists and
count as lossless; empty texts give empty lists.  Rows are encoded one by one, so
repeated rows do no harm.  Other columns stay in :func:`encode`, except those named like a result.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import kernels as k

RATE = 0.1
#: Characters of a word from which its merges are kept in a heap.
LONG = 128
#: Characters that are merged at the same time.
PART = 1 << 18
#: Encoded words that a worker keeps at most; it starts anew beyond, which costs only time.
KEPT_UNITS = 200_000
BLANK = "▁"
#: Stands for a literal ``BLANK`` of a text while it is encoded; no valid text has it.
LITERAL = "\ud800"
_units = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+").findall
_NEVER = np.int64(1 << 62)


class MergeDropout:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str, rate: float = RATE, seed: int = 0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.rate, self.seed = rate, seed
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.surface = [p.replace(BLANK, " ").encode() for p in pieces]
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])
        ids = {p: i for i, p in enumerate(pieces) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.chars = np.full(0x110000, -1, np.int32)
        for p, i in ids.items():
            if len(p) == 1:
                self.chars[ord(p)] = i
        order = sorted(ids.values(), key=lambda i: -model.get_score(i))
        self.rank = np.zeros(size, np.int64)
        self.rank[order] = np.arange(len(order))
        merges = {(ids[p[:c]] << 32) | ids[p[c:]]: i for p, i in ids.items() for c in range(1, len(p)) if p[:c] in ids and p[c:] in ids}
        self.merges, self.ranks = merges, array("q", self.rank.tobytes())
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[x] for x in self.pairs.tolist()], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.seen: dict[str, int] = {}
        self.ids, self.cuts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _dropped(self, unit: np.ndarray, place: np.ndarray, piece: np.ndarray) -> np.ndarray:
        h = k.mix(unit + k.mix(place.astype(np.uint64) * np.uint64(65536 * 65536) + piece.astype(np.uint64)))
        return (h >> np.uint64(11)) < np.uint64(int(self.rate * (1 << 53)))

    def _merge_long(self, key: int, piece: np.ndarray, rank: np.ndarray, made: np.ndarray) -> np.ndarray:
        """Pieces of one long word in their places, -2 where a merge has swallowed a character.

        ``rank`` and ``made`` are those of merging each character with the next one.
        """
        size, limit = len(piece), int(self.rate * (1 << 53))
        piece, made, best = array("q", piece.tobytes()), array("q", made.tobytes()), array("q", (rank >> 36).tobytes())
        after, before = array("q", range(1, size + 1)), array("q", range(-1, size - 1))
        never = int(_NEVER) >> 36
        agenda = (rank | np.arange(size))[rank < _NEVER].tolist()
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            i = entry & ((1 << 36) - 1)
            if best[i] != entry >> 36:
                continue  # one of the two has been merged since
            j = after[i]
            piece[i], piece[j], best[j] = made[i], -2, never
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            for a in (i, before[i]):
                b = after[a] if a >= 0 else size
                if a < 0:
                    continue
                new = self.merges.get((piece[a] << 32) | piece[b]) if b < size and piece[a] >= 0 and piece[b] >= 0 else None
                if new is None or limit and k.mix_one(key + k.mix_one((a << 32) + new)) >> 11 < limit:
                    best[a] = never
                else:
                    best[a], made[a] = self.ranks[new], new
                    heappush(agenda, (best[a] << 36) | a)
        return np.frombuffer(piece, np.int64)

    def split_units(self, units: list[str], own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all units in a row, and where each unit starts in them; ``own`` decides each unit's dropout."""
        text = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)
        length = np.fromiter(map(len, units), np.int64, len(units))
        start = np.cumsum(length) - length
        codes = text.astype(np.uint64)
        key = k.range_hashes_of(codes, start, start + length)
        key = k.mix(key + own * np.uint64(0xD6E8FEB86659FD93) + np.uint64(self.seed))
        piece, at, unit = self.chars[text].astype(np.int64), np.arange(len(text)), np.repeat(np.arange(len(units)), length)
        final = np.full(len(text), -2, np.int64)  # a character that a merge swallows stays at -2

        def candidates(i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Rank and result of merging symbol ``i`` with the next one."""
            j = np.minimum(i + 1, len(piece) - 1)
            pair = (piece[i] << 32) | piece[j]
            hit = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            ok = (self.pairs[hit] == pair) & (piece[i] >= 0) & (i < j) & (unit[i] == unit[j])
            made = self.merged[hit]
            if self.rate:
                ok &= ~self._dropped(key[unit[i]], at[i] - start[unit[i]], made)
            return np.where(ok, self.rank[made] << 36, _NEVER), made

        rank, made = candidates(np.arange(len(piece)))
        long = np.flatnonzero(length > LONG)
        for u in long.tolist():
            own = slice(start[u], start[u] + length[u])
            final[own] = self._merge_long(int(key[u]), piece[own], rank[own], made[own])
        if len(long):
            short = np.repeat(length <= LONG, length)
            piece, at, unit, rank, made = piece[short], at[short], unit[short], rank[short], made[short]
        while len(piece):
            heads = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))
            best = np.minimum.reduceat(rank | np.arange(len(piece)), heads)
            going = best < _NEVER
            left = best[going] & ((1 << 36) - 1)
            piece[left] = made[left]
            stay = np.repeat(going, np.diff(np.append(heads, len(piece))))
            final[at[~stay]] = piece[~stay]
            stay[left + 1] = False
            moved = np.cumsum(stay)[left] - 1
            piece, at, unit, rank, made = piece[stay], at[stay], unit[stay], rank[stay], made[stay]
            # only the pairs on both sides of a merge are new
            new = np.concatenate([moved, moved[moved > 0] - 1])
            if len(new):
                rank[new], made[new] = candidates(new)
        kept = np.flatnonzero(final > -2)
        return self._with_bytes(final[kept], text[kept], np.searchsorted(kept, np.append(start, len(text))))

    def _with_bytes(self, piece: np.ndarray, char: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece as the pieces of their UTF-8 bytes."""
        count = np.ones(len(piece), np.int64)
        unknown = np.flatnonzero(piece < 0)
        raw = [(BLANK if c == ord(LITERAL) else chr(c)).encode() for c in char[unknown].tolist()]
        count[unknown] = [len(b) for b in raw]
        begin = np.concatenate([[0], np.cumsum(count)])
        out = np.repeat(piece, count).astype(np.int32)
        if raw:
            where = np.repeat(piece < 0, count)
            out[where] = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        return out, begin[cuts]

    def encode(self, texts: list[str], keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the texts' offsets in them."""
        found = [_units(BLANK + t.replace(BLANK, LITERAL).replace(" ", BLANK)) if t else [] for t in texts]
        count = np.fromiter(map(len, found), np.int64, len(found))
        ends = np.concatenate([[0], np.cumsum(count)])
        units = list(chain.from_iterable(found))
        if self.rate:
            place = np.arange(len(units)) - np.repeat(ends[:-1], count)
            own = k.mix(np.repeat(k.mix(np.array(keys, np.int64).view(np.uint64)), count) + place.astype(np.uint64))
            ids, cuts = self._split_in_parts(units, own)
            return ids, cuts[ends]
        if len(self.cuts) > KEPT_UNITS:
            self._forget()
        new = list(set(units).difference(self.seen))
        if new:
            self.seen.update(zip(new, range(len(self.cuts) - 1, len(self.cuts) - 1 + len(new))))
            ids, cuts = self._split_in_parts(new, np.zeros(len(new), np.uint64))
            self.cuts = np.concatenate([self.cuts, cuts[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        ids, cuts, unit = self.ids, self.cuts, np.array([self.seen[u] for u in units], np.int64)
        count = np.diff(cuts)[unit]
        begin = np.concatenate([[0], np.cumsum(count)])
        flat = np.arange(begin[-1]) - np.repeat(begin[:-1] - cuts[:-1][unit], count)
        return ids[flat], begin[ends]

    def _split_in_parts(self, units: list[str], own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`split_units` for about ``PART`` characters at a time, which bounds its memory."""
        part = np.cumsum(np.fromiter(map(len, units), np.int64, len(units))) // PART
        at = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(units)] if units else [0]
        ids, cuts, total = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
        for a, b in zip(at[:-1], at[1:]):
            some, ends = self.split_units(units[a:b], own[a:b])
            ids.append(some), cuts.append(ends[1:] + total)
            total += len(some)
        return np.concatenate(ids), np.concatenate(cuts)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.surface.__getitem__, ids)).decode()[1:]


@lru_cache(maxsize=2)
def coder(path: str, rate: float, seed: int) -> MergeDropout:
    """One coder per worker process and setting."""
    return MergeDropout(path, rate, seed)


def encode(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id", rate: float = RATE, seed: int = 0,
           turn: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, ``n_tokens`` and ``lossless`` (the ids decode to the text).

    ``turn`` names a column that tells repeats of a document apart, so each is split anew.
    """
    docs = docs.drop("token_ids", "n_tokens", "lossless")
    names, column = docs.columns, docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column(column).to_pylist()
                c = coder(path, rate, seed)
                ids, ends = c.encode([t or "" for t in texts], part.column(len(names)).to_pylist())
                flat = ids.tolist()
                same = [c.decode(flat[a:b]) == (t or "") for a, b, t in zip(ends[:-1], ends[1:], texts)]
                null = pa.array([t is None for t in texts])
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids), mask=null)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(names)], lists, pa.array(np.diff(ends)), pa.array(same)],
                                                 [*names, "token_ids", "n_tokens", "lossless"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    keyed = docs.withColumn("_key", F.xxhash64(F.lit(seed), F.col(key), F.col(turn) if turn else F.lit(0)))
    return keyed.mapInArrow(run, f"{fields}, token_ids array<int>, n_tokens long, lossless boolean")


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """The token ids of every document under merge dropout."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")
