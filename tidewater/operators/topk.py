"""Top-n per group with ties, in two phases.

``rank = 1 + the number of items of the group with a larger score`` (SQL ``RANK``
with a descending order) and every item with ``rank <= n`` is kept.

Ranking a whole group in one window would put every item of a busy group into one
task.  Instead items are first ranked inside ``shards`` hash shards of each group and
only shard ranks ``<= n`` survive; the survivors are ranked again per group.  This is
exact: every item with more score than a global top-n item is itself a survivor of
its shard, and if a shard drops an item that beats some candidate, that shard keeps at
least ``n`` items beating the candidate as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_with_ties(df: DataFrame, group: list[str], item: str, score: str, n: int,
                    shards: int = 16, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose ``score`` ranks within the top ``n`` of their ``group``."""
    sharded = df.withColumn("_shard", F.pmod(F.xxhash64(item), F.lit(shards)))
    local = Window.partitionBy(*group, "_shard").orderBy(F.col(score).desc())
    candidates = sharded.withColumn("_r", F.rank().over(local)).where(F.col("_r") <= n)
    glob = Window.partitionBy(*group).orderBy(F.col(score).desc())
    ranked = candidates.withColumn(rank_col, F.rank().over(glob).cast("int"))
    return ranked.where(F.col(rank_col) <= n).drop("_shard", "_r")
