"""Arsenal metrics: what each pitcher throws and how well each pitch works.

All per-type figures come from one grouped aggregate of additive parts
(counts, conditional counts, exact sums).  Spark splits it into a map-side
partial aggregate and a final one, so a pitcher who throws a large share of
all pitches still ships only one small row per pitch type and task.  Shares
and the two-strike rule need the pitcher-season total; they are window sums
over the already aggregated rows, so that exchange carries a few rows per type.

Because the parts are additive, ``type_parts`` grouped finer (for instance
by batter side) can be summed again later and finished the same way; the
report-request plans use this to avoid re-reading raw pitches per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.functions import outcomes, sql_text
from pitchspark.functions.rounding import exact_sum, mean_from_parts, pct, round0, round1
from pitchspark.schema import KEYS

# Additive parts of the per-type metrics, summed when groups are combined.
PART_COLUMNS = (
    "count",
    "total_swings",
    "total_whiffs",
    "total_called_strikes",
    "speed_sum",
    "speed_n",
    "spin_sum",
    "spin_n",
    "two_strike_count",
    "strikeouts",
)


def type_parts(clean: DataFrame, group_cols) -> DataFrame:
    """Additive per-group parts of the arsenal metrics."""
    two = F.col("strikes") == outcomes.PUT_AWAY_STRIKES
    return clean.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if("is_swing").alias("total_swings"),
        F.count_if("is_whiff").alias("total_whiffs"),
        F.count_if("is_called_strike").alias("total_called_strikes"),
        exact_sum(F.col("release_speed")).alias("speed_sum"),
        F.count("release_speed").alias("speed_n"),
        exact_sum(F.col("release_spin_rate")).alias("spin_sum"),
        F.count("release_spin_rate").alias("spin_n"),
        F.count_if(two).alias("two_strike_count"),
        F.count_if(two & (F.col("events") == outcomes.STRIKEOUT)).alias("strikeouts"),
    )


def sum_parts(parts: DataFrame, group_cols) -> DataFrame:
    """Combine finer parts into coarser groups."""
    return parts.groupBy(*group_cols).agg(*[F.sum(c).alias(c) for c in PART_COLUMNS])


def _avg_velocity():
    return round1(mean_from_parts(F.col("speed_sum"), F.col("speed_n")))


def _avg_spin():
    return round0(mean_from_parts(F.col("spin_sum"), F.col("spin_n"))).cast("long")


def metrics_from_parts(parts: DataFrame, keys=KEYS) -> DataFrame:
    """Finish per-type parts (one row per key and type) into the arsenal table."""
    w = Window.partitionBy(*keys)
    n2 = F.col("two_strike_count")
    two_strike = (
        F.when(n2 > 0, n2).when(F.sum(n2).over(w) == 0, F.lit(0)).cast("long")
    )
    ranked = Window.partitionBy(*keys).orderBy(
        F.desc("uso_pct"), F.desc("count"), F.asc("pitch_type")
    )
    return (
        parts.withColumn("uso_pct", pct(F.col("count"), F.sum("count").over(w)))
        .withColumn("avg_velocity", _avg_velocity())
        .withColumn("avg_spin_rate", _avg_spin())
        .withColumn("whiff_rate", pct(F.col("total_whiffs"), F.col("total_swings")))
        .withColumn(
            "called_strike_pct", pct(F.col("total_called_strikes"), F.col("count"))
        )
        .withColumn("two_strike_count", two_strike)
        .withColumn("put_away_rate", pct(F.col("strikeouts"), F.col("two_strike_count")))
        .withColumn("rank", F.row_number().over(ranked))
        .select(
            *keys,
            "pitch_type",
            "pitch_name_clean",
            "count",
            "uso_pct",
            "avg_velocity",
            "avg_spin_rate",
            "whiff_rate",
            "called_strike_pct",
            "put_away_rate",
            "two_strike_count",
            "rank",
        )
    )


def pitch_metrics(clean: DataFrame, keys=KEYS) -> DataFrame:
    """Flagship arsenal table: usage, speed, spin, whiff, called-strike and put-away
    rates per pitch type, ranked by usage (ties: more pitches, then smaller code)."""
    parts = type_parts(clean, (*keys, "pitch_type", "pitch_name_clean"))
    return metrics_from_parts(parts, keys)


def pitch_type_totals(clean: DataFrame, keys=KEYS) -> DataFrame:
    """Pitches, swings, whiffs, called strikes, mean speed and spin per type."""
    return type_parts(clean, (*keys, "pitch_type", "pitch_name_clean")).select(
        *keys,
        "pitch_type",
        "pitch_name_clean",
        "count",
        "total_swings",
        "total_whiffs",
        "total_called_strikes",
        _avg_velocity().alias("avg_velocity"),
        _avg_spin().alias("avg_spin_rate"),
    )


def usage_share(clean: DataFrame, keys=KEYS) -> DataFrame:
    """Each type's share of the pitcher-season's pitches."""
    counts = clean.groupBy(*keys, "pitch_type", "pitch_name_clean").agg(
        F.count(F.lit(1)).alias("count")
    )
    total = F.sum("count").over(Window.partitionBy(*keys))
    return counts.withColumn("uso_pct", pct(F.col("count"), total))


def whiff_rate(clean: DataFrame, keys=KEYS) -> DataFrame:
    """Whiffs per swing for each type; null when the type drew no swing."""
    return (
        clean.groupBy(*keys, "pitch_type", "pitch_name_clean")
        .agg(
            F.count_if("is_swing").alias("total_swings"),
            F.count_if("is_whiff").alias("total_whiffs"),
        )
        .withColumn("whiff_rate", pct(F.col("total_whiffs"), F.col("total_swings")))
    )


def called_strike_rate(clean: DataFrame, keys=KEYS) -> DataFrame:
    """Called strikes per pitch of each type, swung at or not."""
    return (
        clean.groupBy(*keys, "pitch_type", "pitch_name_clean")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.count_if("is_called_strike").alias("total_called_strikes"),
        )
        .withColumn(
            "called_strike_pct", pct(F.col("total_called_strikes"), F.col("count"))
        )
    )


def put_away_rate(clean: DataFrame, keys=KEYS) -> DataFrame:
    """Among two-strike pitches of each type, the share ending in a strikeout."""
    return (
        clean.where(F.col("strikes") == outcomes.PUT_AWAY_STRIKES)
        .groupBy(*keys, "pitch_type", "pitch_name_clean")
        .agg(
            F.count(F.lit(1)).alias("two_strike_count"),
            F.count_if(F.col("events") == outcomes.STRIKEOUT).alias("strikeouts"),
        )
        .withColumn("put_away_rate", pct(F.col("strikeouts"), F.col("two_strike_count")))
    )


_S = sql_text
_GROUP = "pitcher, season, pitch_type, pitch_name_clean"

PITCH_TYPE_TOTALS_SQL = _S.with_clean(f"""
SELECT {_GROUP}, count(*) AS count,
       count(*) FILTER (WHERE is_swing) AS total_swings,
       count(*) FILTER (WHERE is_whiff) AS total_whiffs,
       count(*) FILTER (WHERE is_called_strike) AS total_called_strikes,
       {_S.round1(_S.mean('release_speed'))} AS avg_velocity,
       CAST(round_even({_S.mean('release_spin_rate')}, 0) AS BIGINT) AS avg_spin_rate
FROM pitch_ingest GROUP BY {_GROUP}
""")

USAGE_SHARE_SQL = _S.with_clean(f"""
SELECT {_GROUP}, count(*) AS count,
       {_S.pct('count(*)', 'sum(count(*)) OVER (PARTITION BY pitcher, season)')} AS uso_pct
FROM pitch_ingest GROUP BY {_GROUP}
""")

WHIFF_RATE_SQL = _S.with_clean(f"""
SELECT {_GROUP}, count(*) FILTER (WHERE is_swing) AS total_swings,
       count(*) FILTER (WHERE is_whiff) AS total_whiffs,
       {_S.pct('count(*) FILTER (WHERE is_whiff)', 'count(*) FILTER (WHERE is_swing)')} AS whiff_rate
FROM pitch_ingest GROUP BY {_GROUP}
""")

CALLED_STRIKE_RATE_SQL = _S.with_clean(f"""
SELECT {_GROUP}, count(*) AS count,
       count(*) FILTER (WHERE is_called_strike) AS total_called_strikes,
       {_S.pct('count(*) FILTER (WHERE is_called_strike)', 'count(*)')} AS called_strike_pct
FROM pitch_ingest GROUP BY {_GROUP}
""")

PUT_AWAY_RATE_SQL = _S.with_clean(f"""
SELECT {_GROUP}, count(*) AS two_strike_count,
       count(*) FILTER (WHERE events = 'strikeout') AS strikeouts,
       {_S.pct("count(*) FILTER (WHERE events = 'strikeout')", 'count(*)')} AS put_away_rate
FROM pitch_ingest WHERE strikes = 2 GROUP BY {_GROUP}
""")


def metrics_sql(source: str, keys: str) -> str:
    """Arsenal table over rows of ``source`` grouped by ``keys`` (reference SQL)."""
    return f"""
SELECT {keys}, pitch_type, pitch_name_clean, count, uso_pct, avg_velocity, avg_spin_rate,
       whiff_rate, called_strike_pct, {_S.pct('strikeouts', 'two_strike_count')} AS put_away_rate,
       two_strike_count,
       CAST(row_number() OVER (PARTITION BY {keys}
            ORDER BY uso_pct DESC, count DESC, pitch_type) AS INTEGER) AS rank
FROM (
  SELECT {keys}, pitch_type, pitch_name_clean, count(*) AS count,
         {_S.pct('count(*)', f'sum(count(*)) OVER (PARTITION BY {keys})')} AS uso_pct,
         {_S.round1(_S.mean('release_speed'))} AS avg_velocity,
         CAST(round_even({_S.mean('release_spin_rate')}, 0) AS BIGINT) AS avg_spin_rate,
         {_S.pct('count(*) FILTER (WHERE is_whiff)', 'count(*) FILTER (WHERE is_swing)')} AS whiff_rate,
         {_S.pct('count(*) FILTER (WHERE is_called_strike)', 'count(*)')} AS called_strike_pct,
         CASE WHEN count(*) FILTER (WHERE strikes = 2) > 0 THEN count(*) FILTER (WHERE strikes = 2)
              WHEN sum(count(*) FILTER (WHERE strikes = 2)) OVER (PARTITION BY {keys}) = 0 THEN 0
         END AS two_strike_count,
         count(*) FILTER (WHERE strikes = 2 AND events = 'strikeout') AS strikeouts
  FROM {source} GROUP BY {keys}, pitch_type, pitch_name_clean)
"""


PITCH_METRICS_SQL = _S.with_clean(metrics_sql("pitch_ingest", "pitcher, season"))
