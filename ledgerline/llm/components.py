"""Connected components of a graph of links, without ever gathering it.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest one, then its smaller neighbours likewise.  The
links shrink to stars around the smallest node of each component in a
number of rounds that grows with the logarithm of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import save


def connect(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``, of one ordered type, not null).

    ``root`` is the smallest node that can be reached.  Links to itself are allowed.
    """
    links = save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        links = save(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = now
