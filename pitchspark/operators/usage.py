"""How pitchers use their pitch types: over seasons, under pressure, and around the zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.functions.rounding import pct, round1
from pitchspark.schema import KEYS

TYPE = ("pitch_type", "pitch_name_clean")


def pitch_mix_drift(shares: DataFrame) -> DataFrame:
    """Usage of each type against the pitcher's previous season with pitches.

    ``shares`` comes from ``usage_share``.  A type thrown in only one of the two
    seasons counts as 0 in the other; a pitcher's first season has no rows.
    """
    by_season = Window.partitionBy("pitcher").orderBy("season")
    seasons = (
        shares.select(*KEYS)
        .distinct()
        .withColumn("prior_season", F.lag("season").over(by_season))
        .where(F.col("prior_season").isNotNull())
    )
    # Every share counts for its own season and for the one that follows it.
    now = shares.join(seasons, list(KEYS)).select(
        *KEYS, "prior_season", *TYPE, "count", "uso_pct", F.lit(0).alias("prior_count"), F.lit(0.0).alias("prior_uso_pct")
    )
    before = shares.withColumnRenamed("season", "prior_season").join(seasons, ["pitcher", "prior_season"])
    before = before.select(
        *KEYS, "prior_season", *TYPE, F.lit(0), F.lit(0.0), F.col("count"), F.col("uso_pct")
    )
    both = now.union(before).groupBy(*KEYS, "prior_season", *TYPE)
    sums = both.agg(*[F.sum(c).alias(c) for c in ("count", "prior_count", "uso_pct", "prior_uso_pct")])
    change = F.when(F.col("prior_count") == 0, "added").when(F.col("count") == 0, "dropped")
    return sums.select(
        *KEYS,
        "prior_season",
        *TYPE,
        "count",
        "prior_count",
        "uso_pct",
        "prior_uso_pct",
        round1(F.col("uso_pct") - F.col("prior_uso_pct")).alias("drift"),
        change.otherwise("kept").alias("change"),
    )


def count_leverage_usage(clean: DataFrame) -> DataFrame:
    """Each type's share with two strikes and with three balls, against its overall share."""
    kinds = {"two_strike": F.col("strikes") == 2, "three_ball": F.col("balls") == 3}
    counted = clean.groupBy(*KEYS, *TYPE).agg(
        F.count(F.lit(1)).alias("count"), *[F.count_if(c).alias(f"{k}_count") for k, c in kinds.items()]
    )
    season = Window.partitionBy(*KEYS)
    columns = [F.col("count"), F.col("uso_pct")]
    out = counted.withColumn("uso_pct", pct(F.col("count"), F.sum("count").over(season)))
    for k in kinds:
        n = F.col(f"{k}_count")
        out = out.withColumn(f"{k}_pct", pct(n, F.sum(n).over(season)))
        columns += [n, F.col(f"{k}_pct"), round1(F.col(f"{k}_pct") - F.col("uso_pct")).alias(f"{k}_diff")]
    return out.select(*KEYS, *TYPE, *columns)


def plate_discipline(clean: DataFrame) -> DataFrame:
    """How often each type is in the zone, and how batters swing and miss in and out of it.

    Zones 1 to 9 are the strike zone and 11 to 14 lie outside; others are neither.
    """
    inside, outside = F.col("zone").between(1, 9), F.col("zone").between(11, 14)
    swing, whiff = F.col("is_swing"), F.col("is_whiff")
    n_in, n_out = F.count_if(inside), F.count_if(outside)
    return clean.groupBy(*KEYS, *TYPE).agg(
        n_in.alias("in_zone"),
        n_out.alias("outside"),
        pct(n_in, n_in + n_out).alias("zone_pct"),
        pct(F.count_if(outside & swing), n_out).alias("chase_rate"),
        pct(F.count_if(inside & whiff), F.count_if(inside & swing)).alias("zone_whiff_rate"),
        pct(F.count_if(outside & whiff), F.count_if(outside & swing)).alias("chase_whiff_rate"),
    )
