"""Connected components of large graphs, and the identities of source files that share content.

Components are found by alternating two star steps until nothing changes. The large star links each node's larger
neighbours to its smallest neighbour, the small star does the same with its smaller ones. Long chains shorten by
about half each round, so the number of rounds grows with the logarithm of the longest chain. Each round is
checkpointed to the shared folder, so plans stay short and a lost executor recomputes little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixlake.sources.tables import ensure_checkpoint_dir


def star_components(edges: DataFrame) -> DataFrame:
    """``node, component``: for each node of ``edges`` (columns a, b) the smallest node that it is connected with."""
    ensure_checkpoint_dir(edges.sparkSession)
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    # Always from the larger to the smaller node.
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = small.union(smallest).distinct().checkpoint()
    return nodes.join(links.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))


def edges_of(history: DataFrame) -> DataFrame:
    """Distinct (source_path, image_hash) edges of rows with a hash."""
    return history.filter("image_hash is not null and source_path is not null").select("source_path", "image_hash").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``source_path, component`` where component is the smallest source path reachable through shared hashes."""
    first = edges.groupBy("image_hash").agg(F.min("source_path").alias("b"))
    linked = edges.join(first, "image_hash").select(F.col("source_path").alias("a"), "b")
    return star_components(linked).withColumnRenamed("node", "source_path")


def image_identity_components(history: DataFrame) -> DataFrame:
    """Every source path with its identity (smallest source path of its component) and the component's size."""
    comps = connected_components(edges_of(history))
    sizes = comps.groupBy("component").agg(F.count("*").alias("n_sources"))
    return comps.join(sizes, "component").select("source_path", "component", "n_sources")
