"""League-wide views: pitch types per season, whiff leaders, velocity trends,
game logs and approximate distributions.

Every aggregate here is map-side combinable, so the largest groups (a whole
season, or a pitcher with a third of all pitches) are reduced before they
are shuffled.  The leaderboard's per-season ranking keeps only the top k of
each season map-side.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.functions import dates, sql_text
from pitchspark.functions.rounding import exact_sum, mean_from_parts, pct, round1
from pitchspark.operators.arsenal import pitch_type_totals
from pitchspark.operators.quality import MIN_PITCHES
from pitchspark.operators.summary import overall_whiff_rate
from pitchspark.schema import KEYS

DEFAULT_LEADERS = 10
QUANTILES = (0.1, 0.5, 0.9)
# Percentile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Base-2 logarithm of the buckets of a stored sketch; its error is below 1%.
SKETCH_BITS = 14


def league_pitch_type_summary(clean: DataFrame) -> DataFrame:
    """Per season and type: pitchers throwing it, pitches, share of the season,
    mean speed, whiff and called-strike rates."""
    # Per pitcher first (combined map-side, so a hot pitcher ships one row per
    # code and task), then per code: the pitcher count is a plain row count.
    per_pitcher = clean.groupBy("season", "pitch_type", "pitch_name_clean", "pitcher").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if("is_swing").alias("_swings"),
        F.count_if("is_whiff").alias("_whiffs"),
        F.count_if("is_called_strike").alias("_called"),
        exact_sum(F.col("release_speed")).alias("_speed_sum"),
        F.count("release_speed").alias("_speed_n"),
    )
    per_type = per_pitcher.groupBy("season", "pitch_type", "pitch_name_clean").agg(
        F.count(F.lit(1)).alias("pitchers"),
        *[F.sum(c).alias(c) for c in ("count", "_swings", "_whiffs", "_called", "_speed_sum", "_speed_n")],
    )
    season_total = F.sum("count").over(Window.partitionBy("season"))
    return per_type.select(
        "season",
        "pitch_type",
        "pitch_name_clean",
        "pitchers",
        "count",
        pct(F.col("count"), season_total).alias("uso_pct"),
        round1(mean_from_parts(F.col("_speed_sum"), F.col("_speed_n"))).alias("avg_velocity"),
        pct(F.col("_whiffs"), F.col("_swings")).alias("whiff_rate"),
        pct(F.col("_called"), F.col("count")).alias("called_strike_pct"),
    )


def whiff_leaderboard(clean: DataFrame, k: int = DEFAULT_LEADERS) -> DataFrame:
    """Top ``k`` pitchers of each season by overall whiff rate, among samples of at
    least 50 pitches; ties by more swings, then smaller id."""
    per_key = (
        clean.groupBy("pitcher", "season")
        .agg(
            F.count(F.lit(1)).alias("total_pitches"),
            F.count_if("is_swing").alias("total_swings"),
            F.count_if("is_whiff").alias("_whiffs"),
        )
        .where(F.col("total_pitches") >= MIN_PITCHES)
        .withColumn(
            "global_whiff_rate", overall_whiff_rate(F.col("_whiffs"), F.col("total_swings"))
        )
    )
    w = Window.partitionBy("season").orderBy(
        F.desc("global_whiff_rate"), F.desc("total_swings"), F.asc("pitcher")
    )
    return (
        per_key.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("season", "rank", "pitcher", "total_pitches", "total_swings", "global_whiff_rate")
    )


def velocity_trend(clean: DataFrame) -> DataFrame:
    """Change in mean speed per pitcher and type since the previous timed season."""
    timed = pitch_type_totals(clean).where(F.col("avg_velocity").isNotNull())
    w = Window.partitionBy("pitcher", "pitch_type").orderBy("season")
    return (
        timed.select(
            "pitcher",
            "pitch_type",
            "season",
            F.lag("season").over(w).alias("prior_season"),
            "avg_velocity",
            F.lag("avg_velocity").over(w).alias("prior_avg_velocity"),
        )
        .where(F.col("prior_season").isNotNull())
        .withColumn("delta", round1(F.col("avg_velocity") - F.col("prior_avg_velocity")))
    )


def pitcher_game_log(clean: DataFrame) -> DataFrame:
    """Per pitcher and game day: pitches, swings, whiffs, called strikes, mean speed."""
    return clean.groupBy("pitcher", "game_date", "season").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.count_if("is_swing").alias("swings"),
        F.count_if("is_whiff").alias("whiffs"),
        F.count_if("is_called_strike").alias("called_strikes"),
        round1(
            mean_from_parts(exact_sum(F.col("release_speed")), F.count("release_speed"))
        ).alias("avg_velocity"),
    )


def approx_velocity_quantiles(clean: DataFrame, keys=KEYS) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile speeds per type (values from the data)."""
    speed = F.col("release_speed")
    return (
        clean.where(speed.isNotNull())
        .groupBy(*keys, "pitch_type")
        .agg(
            F.count(speed).alias("n"),
            F.percentile_approx(speed, list(QUANTILES), QUANTILE_ACCURACY).alias("_q"),
        )
        .select(
            *keys,
            "pitch_type",
            "n",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def approx_distinct_batters(kept_raw: DataFrame, keys=KEYS) -> DataFrame:
    """Approximate number of different batters per pitcher-season (sketch, about 1% error)."""
    return kept_raw.groupBy(*keys).agg(
        F.greatest(F.lit(1), F.approx_count_distinct("batter", DISTINCT_RSD)).alias(
            "batters_approx"
        )
    )


def daily_batter_sketches(kept_raw: DataFrame) -> DataFrame:
    """(pitcher, day, batters): one small summary of the batters faced per pitcher and game day."""
    day = dates.parse_game_date(F.col("game_date"), kept_raw.schema["game_date"].dataType)
    return kept_raw.groupBy("pitcher", day.alias("day")).agg(F.hll_sketch_agg("batter", F.lit(SKETCH_BITS)).alias("batters"))


def distinct_batters_by_range(daily: DataFrame, ranges: Iterable[tuple[date, date]]) -> DataFrame:
    """About how many batters each pitcher faced in each range of days, from ``daily`` summaries alone.

    Summaries of days merge without counting a batter twice.  Both days belong to a range.
    """
    asked = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in sorted(set(ranges))])
    inside = F.filter(asked, lambda r: F.col("day").between(r["first_day"], r["last_day"]))
    return (
        daily.select("pitcher", "batters", F.explode(inside).alias("range"))
        .groupBy("range", "pitcher")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("batters")).alias("n"))
        .select("range.*", "pitcher", F.greatest("n", F.lit(1)).alias("batters_approx"))
    )


_S = sql_text

LEAGUE_PITCH_TYPE_SUMMARY_SQL = _S.with_clean(f"""
SELECT season, pitch_type, pitch_name_clean, count(DISTINCT pitcher) AS pitchers, count(*) AS count,
       {_S.pct('count(*)', 'sum(count(*)) OVER (PARTITION BY season)')} AS uso_pct,
       {_S.round1(_S.mean('release_speed'))} AS avg_velocity,
       {_S.pct('count(*) FILTER (WHERE is_whiff)', 'count(*) FILTER (WHERE is_swing)')} AS whiff_rate,
       {_S.pct('count(*) FILTER (WHERE is_called_strike)', 'count(*)')} AS called_strike_pct
FROM pitch_ingest GROUP BY season, pitch_type, pitch_name_clean
""")

WHIFF_LEADERBOARD_SQL = _S.with_clean(f"""
SELECT season, CAST(rank AS INTEGER) AS rank, pitcher, total_pitches, total_swings, global_whiff_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY season
              ORDER BY global_whiff_rate DESC, total_swings DESC, pitcher) AS rank
  FROM (SELECT pitcher, season, count(*) AS total_pitches,
               count(*) FILTER (WHERE is_swing) AS total_swings,
               coalesce({_S.pct('count(*) FILTER (WHERE is_whiff)', 'count(*) FILTER (WHERE is_swing)')}, 0.0)
                 AS global_whiff_rate
        FROM pitch_ingest GROUP BY pitcher, season HAVING count(*) >= 50))
WHERE rank <= 10
""")

VELOCITY_TREND_SQL = _S.with_clean(f"""
SELECT pitcher, pitch_type, season, prior_season, avg_velocity, prior_avg_velocity,
       {_S.round1('avg_velocity - prior_avg_velocity')} AS delta
FROM (SELECT pitcher, pitch_type, season, avg_velocity,
             lag(season) OVER (PARTITION BY pitcher, pitch_type ORDER BY season) AS prior_season,
             lag(avg_velocity) OVER (PARTITION BY pitcher, pitch_type ORDER BY season) AS prior_avg_velocity
      FROM (SELECT pitcher, pitch_type, season, {_S.round1(_S.mean('release_speed'))} AS avg_velocity
            FROM pitch_ingest GROUP BY pitcher, pitch_type, season)
      WHERE avg_velocity IS NOT NULL)
WHERE prior_season IS NOT NULL
""")

PITCHER_GAME_LOG_SQL = _S.with_clean(f"""
SELECT pitcher, game_date, season, count(*) AS pitches, count(*) FILTER (WHERE is_swing) AS swings,
       count(*) FILTER (WHERE is_whiff) AS whiffs,
       count(*) FILTER (WHERE is_called_strike) AS called_strikes,
       {_S.round1(_S.mean('release_speed'))} AS avg_velocity
FROM pitch_ingest GROUP BY pitcher, game_date, season
""")
