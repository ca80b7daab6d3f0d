"""Tightly knit groups of the mail network: mutual reach and cores."""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.operators.graph import (address_nodes, both_directions, directed_links, join_few, numbered, undirected_links,
                                     with_self_links)
from missive.session import checkpoint_root, scratch_dir, stored


def spread_least(values: DataFrame, links: DataFrame) -> DataFrame:
    """(node, value) after values moved along ``links`` (src, dst) until each
    node has the least that reaches it; null is no value.

    A round is one join and one aggregation, combined before the shuffle, and is
    checkpointed.
    """
    steps = with_self_links(links, values).persist(StorageLevel.MEMORY_AND_DISK)
    changed = True
    while changed:
        new = (steps.join(values.select(F.col("node").alias("src"), "value"), "src").groupBy(F.col("dst").alias("node"))
               .agg(F.min("value").alias("value"), F.max(F.when(F.col("is_self"), F.col("value"))).alias("_old")).checkpoint())
        changed = not new.filter("not (value <=> _old)").isEmpty()
        values = new.select("node", "value")
    steps.unpersist()
    return values


def strongly_connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, group): group is the smallest node that the node reaches along
    directed ``links`` (src, dst) and that reaches it.

    Forward and backward colouring: the smallest node that reaches a node is its
    colour. Nodes of a colour that reach the node it is named for form that
    node's group. They are taken out and the rest is coloured again. Before each
    colouring, nodes without links in or out go, each a group of its own; most
    people only receive mail, so this leaves few.
    """
    checkpoint_root(nodes.sparkSession)
    links = links.select("src", "dst").distinct().checkpoint()
    done = []
    while True:
        while True:
            inner = links.select(F.col("src").alias("node")).distinct().join(links.select(F.col("dst").alias("node")).distinct(), "node")
            left = (links.join(inner.withColumnRenamed("node", "src"), "src", "left_semi")
                    .join(inner.withColumnRenamed("node", "dst"), "dst", "left_semi").select("src", "dst").checkpoint())
            trimmed = left.count() < links.count()
            links = left
            if not trimmed:
                break
        if links.isEmpty():
            break
        rest = links.select(F.col("src").alias("node")).distinct()
        colours = spread_least(rest.select("node", F.col("node").alias("value")), links)
        at = lambda end: colours.select(F.col("node").alias(end), F.col("value").alias(f"{end}_colour"))
        coloured = links.join(at("src"), "src").join(at("dst"), "dst")
        back = coloured.filter("src_colour = dst_colour").select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        roots = colours.select("node", F.when(F.col("node") == F.col("value"), F.col("node")).alias("value"))
        found = spread_least(roots, back).filter("value is not null").checkpoint()
        done.append(found)
        links = (links.join(found.select(F.col("node").alias("src")), "src", "left_anti")
                 .join(found.select(F.col("node").alias("dst")), "dst", "left_anti").select("src", "dst").checkpoint())
    groups = nodes.select("node", F.lit(None).cast("string").alias("value"))
    for found in done:
        groups = groups.unionByName(found)
    return groups.groupBy("node").agg(F.coalesce(F.min("value"), F.col("node")).alias("group"))


def mutual_reach_groups(edges: DataFrame) -> DataFrame:
    """Groups of people in which mail leads from everyone to everyone."""
    groups = strongly_connected(address_nodes(edges), directed_links(edges)).checkpoint()
    sizes = groups.groupBy("group").agg(F.count("*").alias("group_size"))
    return join_few(groups, sizes, "group").select(F.col("node").alias("address"), F.col("group").alias("group_id"), "group_size")


def core_numbers(edges: DataFrame) -> DataFrame:
    """Each address with the greatest k for which it belongs to a set of people
    who all have k correspondents or more within the set.

    Every node starts from its number of links and lowers it to the greatest k
    for which k neighbours have k or more, until nothing changes; that limit is
    the core number (Lü et al., "The H-index of a network node", 2016). A node's
    neighbours are counted by their value first, so a hub is never one group.
    """
    spark = edges.sparkSession
    path = scratch_dir(spark, "cores")
    ids, links = numbered(address_nodes(edges), undirected_links(edges), path)
    steps = (with_self_links(both_directions(links), ids.select(F.col("id").alias("node")))
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").persist(StorageLevel.MEMORY_AND_DISK))
    cores = stored(steps.groupBy(F.col("src").alias("node")).agg(F.count_if(~F.col("is_self")).cast("int").alias("core")), f"{path}/cores-0")
    falling = Window.partitionBy("node").orderBy(F.desc("core"))
    for round_no in count(1):
        counted = (steps.join(cores.select(F.col("node").alias("src"), "core"), "src").groupBy(F.col("dst").alias("node"), "core")
                   .agg(F.count_if(~F.col("is_self")).alias("n"), F.max("is_self").alias("is_old")))
        new = stored(counted.withColumn("reach", F.least("core", F.sum("n").over(falling)))
                     .groupBy("node").agg(F.max("reach").cast("int").alias("core"), F.max(F.when(F.col("is_old"), F.col("core"))).alias("old")),
                     f"{path}/cores-{round_no}")
        cores = new.select("node", "core")
        if new.filter("core != old").isEmpty():
            break
    steps.unpersist()
    return ids.join(cores.withColumnRenamed("node", "id"), "id").select(F.col("node").alias("address"), F.col("core").alias("core_number"))
