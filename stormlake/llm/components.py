"""Connected components of a link table that is never brought to one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormlake.sources.staging import drop_staged, stage


def _pull_neighbours(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest one (itself included)."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("hub")) \
        .select("node", F.least("node", "hub").alias("hub"))
    larger = links.select(F.col("low").alias("node"), F.col("high").alias("far"))
    return larger.join(smallest, "node").select(F.col("far").alias("high"), F.col("hub").alias("low"))


def _pull_lower(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("hub"))
    moved = links.join(smallest, "high").where("low != hub") \
        .select(F.col("low").alias("high"), F.col("hub").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("hub").alias("low")))


def connected_components(spark: SparkSession, links: DataFrame) -> tuple[DataFrame, list[str]]:
    """``(node, component)`` for every linked node, and the staging folders behind it.

    ``links`` has two columns of integer node ids; their order, self links and
    repeats do not matter, and links with a null end are ignored.  ``component``
    is the smallest id reachable.  Nodes without a link are absent.  Each round
    re-links neighbours towards smaller ids until every component is a star
    around its smallest node, which takes a logarithmic number of rounds; hot
    nodes only meet map-side combined minimums and joins that Spark can split.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")) \
        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    links, folder = stage(spark, links, "links")
    before = None
    while True:
        # Unchanged links are stars: a round only moves links of nodes that are not.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")) \
                .unionByName(links.select(F.col("low").alias("node"),
                                          F.col("low").alias("component")).distinct()), [folder]
        before, previous = state, folder
        links, folder = stage(spark, _pull_lower(_pull_neighbours(links).distinct()).distinct(), "links")
        drop_staged(spark, previous)
