"""Graphs held as tables of links, without gathering one anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.sources.store import work_root


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest node reachable from every linked node: (node, component).

    ``links`` holds undirected links between two columns of one orderable
    type. Links with a NULL end, links of a node to itself and repeated
    links are ignored; nodes without a link are not returned.

    Alternates two rewritings until nothing changes: every node passes the
    smallest node it knows to its larger neighbours, then to its smaller
    ones. Each keeps components whole and never adds links, so the table
    shrinks to stars around the smallest nodes in a logarithmic number of
    rounds. Rounds are cut by a reliable checkpoint.
    """
    work_root(links.sparkSession)
    a, b = F.col(left), F.col(right)
    edges = (
        links.where(a != b)
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hubs = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (
            both.where("v > u")
            .join(hubs, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        hubs = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (
            large.join(hubs, "u")
            .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), "m")
            .select("u", F.col("m").alias("v"))
            .distinct()
            .checkpoint()
        )
        state = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def reachable(links: DataFrame, start: str, end: str) -> DataFrame:
    """Different pairs (``start``, ``end``) that a path of one or more links
    joins, along their direction; a node on a circle reaches itself.

    Every round joins the paths found so far with each other, so that the
    longest path takes a logarithmic number of rounds. The result is as large
    as the number of such pairs.
    """
    work_root(links.sparkSession)
    paths, before = links.select(start, end).dropna().distinct().checkpoint(), -1
    while (found := paths.count()) != before:
        before = found
        onward = paths.select(F.col(start).alias(end), F.col(end).alias("_end"))
        longer = paths.join(onward, end).select(start, F.col("_end").alias(end))
        paths = paths.union(longer).distinct().checkpoint()
    return paths


def levels(links: DataFrame, node: str, needs: str) -> DataFrame:
    """(``node``, level) of every linked node of which all needs can be met.

    What needs nothing has level 1, and the level of any other node is one
    above the highest of its needs. Nodes on a circle, and those that need
    them, have no level and are left out. One round for each level.
    """
    work_root(links.sparkSession)
    waiting = links.select(node, needs).dropna().distinct().checkpoint()
    ground = waiting.select(F.col(needs).alias(node)).distinct().join(waiting, node, "left_anti")
    met = new = ground.withColumn("level", F.lit(1)).checkpoint()
    while not new.isEmpty():
        known = waiting.join(met.withColumnRenamed(node, needs), needs, "left").groupBy(node)
        ready = known.agg(F.max("level").alias("level"), F.count_if(F.col("level").isNull()).alias("open"))
        new = ready.where("open = 0").select(node, (F.col("level") + 1).alias("level")).checkpoint()
        waiting = waiting.join(new, node, "left_anti").checkpoint()
        met = met.union(new)
    return met
