"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (src, dst).

    Returns (node, component), component being the smallest node reachable; nodes
    without a link to another node are left out.  Alternating star contraction:
    each pass ties the neighbours of a node to its smallest one, so long chains
    halve, and a node with very many links is a plain skewed join key.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select("src", "dst").where("src <> dst").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("dst", "src"))
        least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
        edges = both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        edges = edges.where("src <> dst").distinct()
        down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        least = down.groupBy("src").agg(F.min("dst").alias("low"))
        edges = down.join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        edges = edges.union(least.select("src", "low")).where("src <> dst").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        before = now
