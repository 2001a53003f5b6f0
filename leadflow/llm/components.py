"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: each node tells its larger neighbours,
then its smaller ones, about the smallest node it knows. The links turn into stars
around the smallest node of each component in a few rounds, also for long chains.
All of it is joins and partial aggregates; nothing is gathered in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.sources.workspace import new_run_dir, persist


def _larger_neighbours(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node next to it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("root").alias("low"))


def _smaller_neighbours(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("root"))
    near = links.join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return near.union(least.select("high", F.col("root").alias("low"))).where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link, from links (a, b).

    The component is its smallest node. Loops and repeated links change nothing.
    """
    spark = links.sparkSession
    a, b = links.columns
    current = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    current = persist(current, new_run_dir(spark, "links"))
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
        current = persist(_smaller_neighbours(_larger_neighbours(current)), new_run_dir(spark, "links"))
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.toDF("node", "component").union(roots)
