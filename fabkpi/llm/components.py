"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabkpi.session import checkpoint_root


def _with_least(links: DataFrame) -> DataFrame:
    """Links (u, v) with the smallest v of each u as `least`."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("least")), "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = _with_least(both).where("v > u")
    return near.select(F.col("v").alias("u"), F.least("u", "least").alias("v")).where("u != v").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v")
    near = _with_least(down)
    moved = near.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("least").alias("v")), F.struct("u", F.col("least").alias("v")))).alias("x"))
    return moved.select("x.*").where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for each node of `links` (a, b) but the smallest ones.

    Each round hangs every node on the smallest neighbour it knows of, until nothing moves; a
    component of n nodes takes about log n rounds. Rounds are cut by checkpoints in the shared
    folder, and only two numbers about each come to the driver.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    state = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = links.agg(state).first()[0]
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        now = links.agg(state).first()[0]
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
