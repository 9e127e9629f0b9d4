"""Connected components of a graph given by its links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.scratch import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    return both.join(least, "a").filter("b > a").select(F.least("a", "low").alias("a"), "b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("low"))
    moved = links.join(least, "b").select(F.col("low").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    return moved.filter("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node with a link that is not itself a root.

    ``links`` has two columns of one ordered type; nulls, self links and repeated links are ignored. Every round writes
    its links, so neither the driver nor one task ever holds a component.
    """
    a, b = links.columns
    links = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter("a < b").distinct()
    links, seen = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        links, seen = stored(_small_star(_large_star(links)), "links"), state
