"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); nodes share a root if linked at all.

    In each round every node joins the neighbour with the least hash, and the
    links between the joined nodes go to the next round.  The hash differs from
    round to round, so a fixed share of the nodes goes each time, however the
    graph looks.  Each round's tables are written to the shared folder.
    """
    joined = []
    while True:
        rank = F.xxhash64("b", F.lit(len(joined)))
        both = links.union(links.select("b", "a"))
        both = both.union(both.select("a", "a").distinct())
        step = materialize(both.groupBy("a").agg(F.min(F.struct(rank, "b"))["b"].alias("to")), "joined")
        joined.append(step.toDF("node", "to"))
        left, right = step.toDF("a", "to_a"), step.toDF("b", "to_b")
        links = materialize(
            links.join(left, "a")
            .join(right, "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(),
            "links",
        )
        if links.isEmpty():
            break
    return reduce(_follow, reversed(joined[:-1]), joined[-1]).withColumnRenamed("to", "root")


def _follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Where the nodes of a round end up, from where the next round's nodes do."""
    later = later.toDF("to", "last")
    return earlier.join(later, "to", "left").select("node", F.coalesce("last", "to").alias("to"))
