"""Connected components of a link table that only the cluster as a whole can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.text import materialize


def _with_least(links: DataFrame) -> DataFrame:
    """Each (node, other) with the smallest of the node and all its others.

    The minimum combines before its shuffle and the join may split a hot node.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; the component is its smallest node.

    ``links`` has the columns ``node`` and ``other``, in any direction; links
    to itself and null ends are ignored.  Union-find by alternating stars:
    every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows, until nothing moves.  Rounds grow with the
    logarithm of the longest path; each is written to the shared work folder.
    """
    links = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    links = materialize(spark, links.where("node != other").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("other", "node"))
        larger = _with_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        smaller = _with_least(larger.where("node != other").distinct())
        joined = smaller.select("other", "least").union(smaller.select("node", "least")).toDF("node", "other")
        links = materialize(spark, joined.where("node != other").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return links.union(links.select("other", "other").distinct()).toDF("node", "component")
        state = now
