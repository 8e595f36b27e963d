"""Left/right batter splits per pitch type.

Usage within a side is rounded to the one-decimal number nearest the exact
double (``round1_nearest``), unlike every other share, which rounds the
scaled product half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.functions import sql_text
from pitchspark.functions.rounding import (
    exact_sum,
    mean_from_parts,
    pct,
    ratio_pct,
    round1,
    round1_nearest,
)
from pitchspark.schema import KEYS

MATCHUP_METRICS = ("whiff_rate", "uso_pct")

MATCHUP_COLUMNS = (
    "pitch_type",
    "pitch_name_clean",
    "stand",
    "count",
    "total_swings",
    "total_whiffs",
    "avg_velocity",
    "uso_pct",
    "whiff_rate",
)


def side_parts(clean: DataFrame, group_cols) -> DataFrame:
    """Additive parts of the split metrics."""
    return clean.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if("is_swing").alias("total_swings"),
        F.count_if("is_whiff").alias("total_whiffs"),
        exact_sum(F.col("release_speed")).alias("speed_sum"),
        F.count("release_speed").alias("speed_n"),
    )


def matchup_from_parts(parts: DataFrame, keys=KEYS) -> DataFrame:
    """Finish per-(type, side) parts into the matchup table."""
    side_total = F.sum("count").over(Window.partitionBy(*keys, "stand"))
    return (
        parts.withColumn(
            "avg_velocity", round1(mean_from_parts(F.col("speed_sum"), F.col("speed_n")))
        )
        .withColumn("uso_pct", round1_nearest(ratio_pct(F.col("count"), side_total)))
        .withColumn("whiff_rate", pct(F.col("total_whiffs"), F.col("total_swings")))
        .select(*keys, *MATCHUP_COLUMNS)
    )


def matchup_metrics(clean: DataFrame, keys=KEYS) -> DataFrame:
    """Per type and batter side: pitches, swings, whiffs, speed, usage within the
    side and whiff rate."""
    parts = side_parts(clean, (*keys, "pitch_type", "pitch_name_clean", "stand"))
    return matchup_from_parts(parts, keys)


def _order_window(keys):
    return Window.partitionBy(*keys).orderBy(F.desc("mean_uso"), F.asc("pitch_name_clean"))


def matchup_order(matchup: DataFrame, keys=KEYS) -> DataFrame:
    """Pitch names ranked by the plain mean of their rounded usage over the sides present."""
    return (
        matchup.groupBy(*keys, "pitch_name_clean")
        .agg(F.avg("uso_pct").alias("mean_uso"))
        .withColumn("position", F.row_number().over(_order_window(keys)))
    )


def matchup_pivot(matchup: DataFrame, metric: str = "whiff_rate", keys=KEYS) -> DataFrame:
    """Left and right values of one metric side by side, in usage order."""
    if metric not in MATCHUP_METRICS:
        raise ValueError(f"metric must be one of {MATCHUP_METRICS}")
    return pivot_sides(matchup.withColumn("_metric", F.col(metric)), keys)


def pivot_sides(matchup: DataFrame, keys=KEYS) -> DataFrame:
    """Pivot ``_metric`` by side in usage order; one pass, no join."""
    side = F.col("stand")
    return (
        matchup.groupBy(*keys, "pitch_name_clean")
        .agg(
            F.avg("uso_pct").alias("mean_uso"),
            F.max(F.when(side == "L", F.col("_metric"))).alias("left"),
            F.max(F.when(side == "R", F.col("_metric"))).alias("right"),
        )
        .withColumn("position", F.row_number().over(_order_window(keys)))
        .select(*keys, "pitch_name_clean", "position", "left", "right")
    )


_S = sql_text

_MATCHUP = f"""
SELECT pitcher, season, pitch_type, pitch_name_clean, stand, count(*) AS count,
       count(*) FILTER (WHERE is_swing) AS total_swings,
       count(*) FILTER (WHERE is_whiff) AS total_whiffs,
       {_S.round1(_S.mean('release_speed'))} AS avg_velocity,
       {_S.round1_nearest(_S.ratio('count(*)', 'sum(count(*)) OVER (PARTITION BY pitcher, season, stand)'))}
         AS uso_pct,
       {_S.pct('count(*) FILTER (WHERE is_whiff)', 'count(*) FILTER (WHERE is_swing)')} AS whiff_rate
FROM pitch_ingest GROUP BY pitcher, season, pitch_type, pitch_name_clean, stand
"""

MATCHUP_METRICS_SQL = _S.with_clean(_MATCHUP)

MATCHUP_ORDER_SQL = _S.with_clean_and(
    f"matchup AS ({_MATCHUP})",
    """
SELECT pitcher, season, pitch_name_clean, avg(uso_pct) AS mean_uso,
       CAST(row_number() OVER (PARTITION BY pitcher, season
            ORDER BY avg(uso_pct) DESC, pitch_name_clean) AS INTEGER) AS position
FROM matchup GROUP BY pitcher, season, pitch_name_clean
""",
)


def matchup_pivot_sql(metric: str) -> str:
    """Reference SQL of ``matchup_pivot`` for one metric."""
    return _S.with_clean_and(
        f"matchup AS ({_MATCHUP})",
        f"""
SELECT pitcher, season, pitch_name_clean,
       CAST(row_number() OVER (PARTITION BY pitcher, season
            ORDER BY avg(uso_pct) DESC, pitch_name_clean) AS INTEGER) AS position,
       max(CASE WHEN stand = 'L' THEN {metric} END) AS "left",
       max(CASE WHEN stand = 'R' THEN {metric} END) AS "right"
FROM matchup GROUP BY pitcher, season, pitch_name_clean
""",
    )


MATCHUP_PIVOT_SQL = matchup_pivot_sql("whiff_rate")
