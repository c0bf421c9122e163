"""Connected components of a graph that is too large for one machine.

Alternating star contraction: every round links each node's larger neighbours to its smallest one
(large star), then each node and its smaller neighbours to the smallest of them (small star). The
graph turns into stars around the smallest node of each component within a few rounds, also when
one node has most of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import stage


def _centres(edges: DataFrame) -> DataFrame:
    """Smallest neighbour of every ``u``, itself included; a partial aggregate carries hot nodes."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("_n"), F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    joined = both.join(_centres(both), both.u == F.col("_n"))
    return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    joined = down.join(_centres(down), down.u == F.col("_n"))
    to_centre = joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return to_centre.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``u``, ``v``: long) that has a link to another.

    ``component`` is the smallest node that can be reached. Repeated links and links from a node to
    itself change nothing; links with a null end are left out. Each round writes its links as a
    table, so a lost executor costs a re-read.
    """
    links = stage(edges.where("u <> v").select("u", "v"), "components")
    before = None
    while True:
        links = stage(_small_star(_large_star(links)), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
