"""A training corpus from raw documents: clean, deduplicate, anonymise, mix, encode.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents its predecessor
kept.  :func:`run` writes every stage's result to the shared checkpoint folder as Parquet
and reads it again for the next one, so a lost executor never costs an earlier stage.
All stages but the last return the columns of ``documents``; the source mix adds ``pass``, which
tells the repeats of a document apart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import jaccard_join, merge_dropout, mixing, quality_rules, surrogates
from tidewater.session import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_first_of_group(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates; ``SURROGATE_KEY`` sets the key."""
    return surrogates.replace_personal_data(docs, os.environ.get("SURROGATE_KEY", "tidewater"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, each document at least once."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return merge_dropout.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), turn="pass").drop("pass")


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
