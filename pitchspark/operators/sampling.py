"""Exact, repeatable samples that touch few rows of a huge group.

Rows are ordered by a seeded hash of their values.  A row's level is the number
of times its hash lies in the lower half of what is left, so half of the rows
have level 0, a quarter level 1, and so on, and the rows from a level on are a
prefix of the order.  Counting rows per level, which combines before any
shuffle, tells the highest level from which a group still has the rows it needs;
only those (about twice as many as needed) are fetched and ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_LEVEL = 64


def row_hash(seed: int, cols) -> Column:
    """A 64-bit hash of a row's values and a seed, the same on any partitioning."""
    return F.xxhash64(F.lit(seed), *cols)


def hash_level(h: Column) -> Column:
    """Level of a signed 64-bit hash (higher level = earlier in hash order)."""
    u = (h.cast("double") + 2.0**63) / 2.0**64
    return (
        F.when(u <= 0, F.lit(MAX_LEVEL))
        .otherwise(F.least(F.lit(MAX_LEVEL), F.floor(-F.log2(u))))
        .cast("int")
    )


def first_levels(levels: DataFrame, groups, n: Column) -> DataFrame:
    """Per group, ``_from``: the highest level from which it has ``n`` rows, or all it has.

    ``levels`` holds row counts ``_rows`` per group and ``_level``; ``n`` is
    constant within a group.
    """
    group = Window.partitionBy(*groups)
    down = group.orderBy(F.desc("_level")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        levels.withColumn("_so_far", F.sum("_rows").over(down))
        .withColumn("_all", F.sum("_rows").over(group))
        .where(F.col("_so_far") >= F.least(n, F.col("_all")))
        .groupBy(*groups)
        .agg(F.max("_level").alias("_from"))
    )
