"""What happens within and between at-bats: pitch order, and batters met again in a game.

Pitches are dealt out by game once; removing repeated rows, ordering pitches
and counting at-bats all work within a game, so none of them shuffles again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.functions import dates, outcomes, sql_text
from pitchspark.functions.rounding import exact_sum, mean_from_parts, pct
from pitchspark.operators.cleaning import clean_pitches
from pitchspark.schema import KEYS, PITCH_KEY
from pitchspark.session import deal


def _by_game(raw: DataFrame) -> DataFrame:
    """Each pitch once, all pitches of a game in one partition."""
    return deal(raw, "game_pk").dropDuplicates(list(PITCH_KEY))


def pitch_sequencing(raw: DataFrame) -> DataFrame:
    """How often each pitcher follows one type with another, and how often that one is missed.

    Only pitches numbered directly after each other in an at-bat make a pair; a
    pitch that cleaning drops leaves a gap.
    """
    at_bat = Window.partitionBy("game_pk", "at_bat_number", "pitcher").orderBy("pitch_number")
    following = F.lead(F.struct("pitch_number", "pitch_type", "is_whiff", "is_swing")).over(at_bat)
    pairs = (
        clean_pitches(_by_game(raw), carry=PITCH_KEY)
        .withColumn("next", following)
        .where("next.pitch_number = pitch_number + 1")
        .groupBy(*KEYS, "pitch_type", F.col("next.pitch_type").alias("next_pitch_type"))
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_if("next.is_whiff").alias("whiffs"),
            F.count_if("next.is_swing").alias("swings"),
        )
    )
    first = Window.partitionBy(*KEYS, "pitch_type")
    return pairs.select(
        *KEYS,
        "pitch_type",
        "next_pitch_type",
        "pairs",
        pct(F.col("pairs"), F.sum("pairs").over(first)).alias("follow_pct"),
        pct(F.col("whiffs"), F.col("swings")).alias("next_whiff_rate"),
    )


def times_through_order(raw: DataFrame) -> DataFrame:
    """Speed and misses by how often the pitcher has faced the batter in the game so far.

    At-bats count as faced even if cleaning drops all their pitches.
    """
    met = Window.partitionBy("game_pk", "pitcher", "batter").orderBy("at_bat_number")
    faced = _by_game(raw).withColumn("time_faced", F.dense_rank().over(met))
    group = (*KEYS, "time_faced")
    at_bats = (
        clean_pitches(faced, carry=("game_pk", "at_bat_number", "time_faced"))
        .groupBy("game_pk", "at_bat_number", *group)
        .agg(
            F.count(F.lit(1)).alias("pitches"),
            F.count_if("is_swing").alias("swings"),
            F.count_if("is_whiff").alias("whiffs"),
            exact_sum(F.col("release_speed")).alias("speed_sum"),
            F.count("release_speed").alias("speed_n"),
        )
    )
    return at_bats.groupBy(*group).agg(
        F.sum("pitches").alias("pitches"),
        F.count(F.lit(1)).alias("at_bats"),
        F.sum("swings").alias("swings"),
        F.sum("whiffs").alias("whiffs"),
        pct(F.sum("whiffs"), F.sum("swings")).alias("whiff_rate"),
        mean_from_parts(F.sum("speed_sum"), F.sum("speed_n")).alias("mean_velocity"),
    )


# Counts in which a pitch can be thrown, as balls * 3 + strikes; then the two ways out.
_COUNTS = 12
_STRUCK_OUT, _OTHERWISE = _COUNTS, _COUNTS + 1


def count_steps(raw: DataFrame) -> DataFrame:
    """How often each pitcher-season's at-bats went from one count to the next, or ended.

    At-bats are taken whole, whatever cleaning would drop; a repeated pitch counts once.
    Pitches without a possible count are passed over.
    """
    day = dates.parse_game_date(F.col("game_date"), raw.schema["game_date"].dataType)
    possible = F.col("balls").between(0, 3) & F.col("strikes").between(0, 2)
    at_bats = (
        raw.withColumn("_day", day)
        .where(dates.in_season_window(F.col("_day")))
        .groupBy("pitcher", F.year("_day").alias("season"), "game_pk", "at_bat_number")
        .agg(
            F.sort_array(
                F.collect_set(F.when(possible, F.struct("pitch_number", (F.col("balls") * 3 + F.col("strikes")).alias("count"))))
            ).alias("pitches"),
            F.coalesce(F.bool_or(F.col("events") == outcomes.STRIKEOUT), F.lit(False)).alias("struck_out"),
        )
    )
    end = F.when(F.col("struck_out"), _STRUCK_OUT).otherwise(_OTHERWISE)
    steps = F.transform(
        "pitches",
        lambda p, i: F.struct(p["count"].alias("count"), F.coalesce(F.get("pitches", i + 1)["count"], end).alias("next")),
    )
    return at_bats.select(*KEYS, F.explode(steps).alias("step")).groupBy(*KEYS, "step").agg(F.count(F.lit(1)).alias("pitches")).select(*KEYS, "step.*", "pitches")


def chances_from_steps(steps: list[list[dict]]) -> np.ndarray:
    """For each list of steps, the chance of a strikeout from each count (0 where none was thrown)."""
    moves = np.zeros((len(steps), _COUNTS, _COUNTS + 2))
    for own, found in zip(moves, steps, strict=True):
        for s in found:
            own[s["count"], s["next"]] += s["pitches"]
    moves /= np.maximum(moves.sum(axis=2, keepdims=True), 1)
    return np.linalg.solve(np.eye(_COUNTS) - moves[:, :, :_COUNTS], moves[:, :, _STRUCK_OUT, None])[:, :, 0]


def strikeout_chance_by_count(raw: DataFrame) -> DataFrame:
    """How likely each pitcher is to strike the batter out from every count.

    Counts follow each other as in the pitcher's at-bats, each step depending only on the
    count before it (an absorbing Markov chain), so rare counts gain from what is known
    of the ones they lead to.
    """
    seasons = count_steps(raw).groupBy(*KEYS).agg(F.collect_list(F.struct("count", "next", "pitches")).alias("steps"))

    def run(batches):
        for batch in batches:
            chances = chances_from_steps(batch.column("steps").to_pylist())
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * _COUNTS, chances.ravel())
            yield batch.append_column("chances", lists)

    steps = "array<struct<count:int,next:int,pitches:long>>"
    solved = seasons.mapInArrow(run, f"pitcher long, season int, steps {steps}, chances array<double>")
    thrown = F.aggregate(
        "steps", F.lit(0).cast("long"), lambda n, s: n + F.when(s["count"] == F.col("number"), s["pitches"]).otherwise(0)
    )
    return (
        solved.select(*KEYS, "steps", F.posexplode("chances").alias("number", "strikeout_chance"))
        .withColumn("pitches", thrown)
        .where("pitches > 0")
        .select(
            *KEYS,
            F.expr("int(number div 3)").alias("balls"),
            (F.col("number") % 3).alias("strikes"),
            "pitches",
            "strikeout_chance",
        )
    )



_S = sql_text
_KEY = ", ".join(PITCH_KEY)

PITCH_SEQUENCING_SQL = f"""
WITH pitches AS (
  SELECT DISTINCT {_KEY}, pitcher, season, pitch_type, is_whiff, is_swing
  FROM ({_S.clean_rows(carry=_KEY)}))
SELECT a.pitcher, a.season, a.pitch_type, b.pitch_type AS next_pitch_type, count(*) AS pairs,
       {_S.pct('count(*)', 'sum(count(*)) OVER (PARTITION BY a.pitcher, a.season, a.pitch_type)')} AS follow_pct,
       {_S.pct('count(*) FILTER (WHERE b.is_whiff)', 'count(*) FILTER (WHERE b.is_swing)')} AS next_whiff_rate
FROM pitches a JOIN pitches b
  ON a.game_pk = b.game_pk AND a.at_bat_number = b.at_bat_number AND a.pitcher = b.pitcher
 AND b.pitch_number = a.pitch_number + 1
GROUP BY a.pitcher, a.season, a.pitch_type, b.pitch_type
"""

TIMES_THROUGH_ORDER_SQL = f"""
WITH met AS (SELECT DISTINCT game_pk, pitcher, batter, at_bat_number FROM raw_pitches),
faced AS (
  SELECT m.game_pk, m.pitcher, m.batter, m.at_bat_number, CAST(count(*) AS INTEGER) AS time_faced
  FROM met m JOIN met e USING (game_pk, pitcher, batter)
  WHERE e.at_bat_number <= m.at_bat_number GROUP BY ALL),
pitches AS (
  SELECT DISTINCT {_KEY}, batter, pitcher, season, is_swing, is_whiff, release_speed
  FROM ({_S.clean_rows(carry=_KEY + ', batter')}))
SELECT pitcher, season, time_faced, count(*) AS pitches,
       count(DISTINCT (game_pk, at_bat_number)) AS at_bats,
       count(*) FILTER (WHERE is_swing) AS swings, count(*) FILTER (WHERE is_whiff) AS whiffs,
       {_S.pct('count(*) FILTER (WHERE is_whiff)', 'count(*) FILTER (WHERE is_swing)')} AS whiff_rate,
       {_S.mean('release_speed')} AS mean_velocity
FROM pitches JOIN faced USING (game_pk, pitcher, batter, at_bat_number)
GROUP BY pitcher, season, time_faced
"""
