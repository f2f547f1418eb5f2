"""Connected components of the device-block graph: each record links its id to its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.graph import connected_components
from tidewater.session import saved


def block_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``id, component, devices, blocks`` for the edges ``id, key`` (exact strings).

    The component is the smallest block key in it.
    """
    # the first letter keeps blocks apart from devices of the same name, and before them
    ends = edges.select(F.concat(F.lit("b"), "key").alias("src"), F.concat(F.lit("d"), "id").alias("dst"))
    nodes = saved(connected_components(ends), "components")
    block = F.col("node").startswith("b")
    sizes = nodes.groupBy("component").agg(F.count_if(~block).alias("devices"), F.count_if(block).alias("blocks"))
    return nodes.where(~block).join(sizes, "component").select(
        F.substring("node", 2, 1 << 30).alias("id"), F.substring("component", 2, 1 << 30).alias("component"), "devices", "blocks")
