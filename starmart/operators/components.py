"""Connected components of a table of links, whatever its size or the length of its chains.

Links are re-hung step by step: first every larger neighbour of a node on the node's
smallest neighbour, then the rest of its neighbours likewise. Long chains halve with each
step, and a component ends as a star around its smallest id. Only minimums meet at a
node, so an id with many links never gathers them in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum of their hashes: equal only when a step changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id of its component) of every id that links
    directly or through others to a smaller one. Ids may be of any type that has an order;
    links with NULL link nothing. Ids absent from the result are the smallest of theirs.

    Each step is checkpointed, so a lost executor costs no more than the running step.
    """
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    stars = pairs.distinct().checkpoint()
    before, state = None, _state(stars)
    while state != before:
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        centre = _smallest_neighbour(both).select("high", F.least("high", "least").alias("least"))
        upper = (both.join(centre, "high").where("low > high")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        centre = _smallest_neighbour(upper)
        stars = (upper.join(centre, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionByName(centre.select("high", F.col("least").alias("low"))).distinct().checkpoint())
        before, state = state, _state(stars)
    return stars.select(F.col("high").alias("id"), F.col("low").alias("component"))
