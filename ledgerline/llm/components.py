"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import written


def _around(links: DataFrame) -> DataFrame:
    """``(u, v, low)`` for every link out of ``u``, with the smallest node next to ``u``."""
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    return links.join(lowest, "u")


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _around(both).filter("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    near = _around(links)
    return near.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                         F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("x")
                       ).select("x.*").filter("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(u, v)``: every linked node but a component's smallest, with that smallest node.

    ``links`` has two columns of one orderable type; self links and nulls are ignored, direction and
    repeats do not matter.  Each round turns the links into flatter stars and writes them to shared
    storage; rounds grow with the logarithm of the longest chain.  No node's links are ever gathered
    in one row, and nothing but a row count and a checksum reaches the driver.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = written(links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                    "links")
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if found == state or not found[0]:
            return links
        state = found
        links = written(_small_star(_large_star(links)), "links")
