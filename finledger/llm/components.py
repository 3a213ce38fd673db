"""Connected components of a table of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finledger.llm.storage import written


def label_components(links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links`` (a, b), as columns ``node`` and ``component``.

    In each round every node joins the neighbour (or itself) whose hash under
    that round's seed is smallest, and the links between the joined nodes remain.
    The number of nodes shrinks by a constant share on average, whatever the
    shape, and no task ever holds a node's neighbours. NULLs and self-links are
    left out; no links give no rows.
    """
    left = written(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    rounds = []
    while not left.isEmpty():
        seed = F.lit(len(rounds))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def order(node: str):
            return F.struct(F.xxhash64(seed, F.col(node)).alias("h"), F.col(node).alias("n"))

        joined = both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("other"))
        joined = written(joined.select("node", F.least(F.col("other"), order("node"))["n"].alias("into")), "links-joined")
        rounds.append(joined)
        a = joined.select(F.col("node").alias("a"), F.col("into").alias("into_a"))
        b = joined.select(F.col("node").alias("b"), F.col("into").alias("into_b"))
        moved = left.join(a, "a").join(b, "b").where("into_a != into_b")
        left = written(moved.select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    # From the last round back, every node takes the final place of the one it joined.
    final = rounds[-1].select("node", F.col("into").alias("component"))
    for joined in reversed(rounds[:-1]):
        later = final.select(F.col("node").alias("into"), F.col("component").alias("last"))
        final = written(joined.join(later, "into", "left").select("node", F.coalesce("last", "into").alias("component")), "links-final")
    return final
