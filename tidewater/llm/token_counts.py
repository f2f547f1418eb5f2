"""Token counts of whole texts under a byte-level BPE vocabulary, without encoding most words.

A word is merged in full only if it needs to be.  When a worker loads the vocabulary, it
encodes every vocabulary string once and keeps those that come out as one token.  A
pre-token in that set counts as one; only the others are merged, by the tokenizer itself,
and their counts are kept for the next text.

The pre-tokens come from the vocabulary's published split pattern.  Texts with
characters whose class differs between Unicode versions, or with an added token such as
``<|endoftext|>``, go to the tokenizer whole, so every count equals its own.

A null text counts as empty: 0 bytes and 0 tokens.  Repeated rows give repeated rows;
other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Letters of the common blocks: Latin, Greek, Cyrillic, kana, Han.
LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0391-\u03a1\u03a3-\u03f5\u0400-\u0481\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5"
#: The vocabulary's published split pattern, for texts of these letters, ASCII, Latin-1 signs and dashes.
PATTERN = rf" ?[{LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\s0-9{LETTERS}]+|\s+(?!\S)|\s+"
#: A character that PATTERN does not class.
OTHER = rf"[^\x00-\x1b\x20-\xb1\xb4-\xb8\xbb\xbf\xd7\xf7\u2010-\u2027{LETTERS}]"
#: Counts of merged words that a worker keeps at most; it starts anew beyond, which costs only time.
KEPT_WORDS = 700_000


class TokenCounter:
    """Counts tokens as the tokenizer in ``path`` does."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.split = re.compile(PATTERN).findall
        self.whole_only = re.compile("|".join([OTHER, *map(re.escape, added)])).search
        strings = [self.tokenizer.decode([i], skip_special_tokens=False) for i in range(self.tokenizer.get_vocab_size())]
        self.single = {s for s, n in zip(strings, self._encoded(strings)) if n == 1 and s not in added}
        self.merged: dict[str, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge(self, words: list[str]) -> None:
        """Learn the counts of new pre-tokens; those that are a blank and letters can share one text."""
        plain = [w for w in words if w[0] == " " and w[1:].isalpha()]
        for at in range(0, len(plain), 4096):
            part = plain[at:at + 4096]
            tokens = self.tokenizer.encode("".join(part), add_special_tokens=False)
            self.merged.update(zip(part, np.bincount(tokens.word_ids, minlength=len(part)).tolist()))
        rest = [w for w in words if w not in self.merged]
        self.merged.update(zip(rest, self._encoded(rest)))

    def count(self, texts: list[str]) -> list[int]:
        out, whole, rest = [0] * len(texts), [], []
        single, merged = self.single, self.merged
        if len(merged) > KEPT_WORDS:
            merged.clear()
        for i, text in enumerate(texts):
            if self.whole_only(text):
                whole.append(i)
                continue
            parts = self.split(text)
            out[i] = len(parts)
            if more := [p for p in parts if p not in single]:
                rest.append((i, more))
        new = list({p for _, more in rest for p in more if p not in merged})
        self._merge(new)
        for i, more in rest:
            out[i] += sum(map(merged.__getitem__, more)) - len(more)
        for i, n in zip(whole, self._encoded([texts[i] for i in whole])):
            out[i] = n
        return out


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter per worker process and vocabulary."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, path: str, limit: int = 1024, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row; ``path`` is readable by all workers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = pc.fill_null(part.column(1), "").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(counter(path).count(texts), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), size)
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long") \
        .withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all documents, with those over 1,024 tokens marked."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
