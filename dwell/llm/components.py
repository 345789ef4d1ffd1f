"""Connected components of a large graph by alternating stars.

Each round hangs the neighbours of every node on the smallest of them,
first the larger neighbours, then the smaller ones, until nothing moves and
every component is a star around its smallest node.  The number of rounds
grows with the logarithm of the graph's size.  Neighbours are never
gathered: a minimum per node is joined back to the links, so a hub with
very many links is spread over tasks.  There can be as many minima as nodes,
so they are merged rather than broadcast, which would pass them through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import settle


def _hang(directed: DataFrame) -> DataFrame:
    """Each (``u``, ``v``) with ``low``, the smallest of ``u`` and its ``v``s."""
    lows = directed.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return directed.join(lows.hint("merge"), "u")


def _round(links: DataFrame) -> DataFrame:
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
        links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    large = _hang(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
    hung = _hang(large)
    small = hung.select(F.col("v").alias("a"), F.col("low").alias("b")).unionAll(
        hung.select(F.col("u").alias("a"), F.col("low").alias("b")))
    return small.where("a != b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for every node that is not its own root.

    ``links`` has two columns of comparable nodes, ``a`` and ``b``; direction,
    repeats and links of a node to itself do not matter.
    """
    links, last = settle(links.where("a != b").select("a", "b")), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links, last = settle(_round(links)), state
