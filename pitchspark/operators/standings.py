"""Where each pitcher's pitches stand in the league."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.functions import sql_text
from pitchspark.functions.rounding import MEASURE_DECIMAL, pct
from pitchspark.operators import arsenal
from pitchspark.schema import KEYS

# Fewest pitches of a pitcher-season that is compared.
FEWEST_PITCHES = 50

_TYPE = (*KEYS, "pitch_type", "pitch_name_clean")
_MEASURES = {
    "velocity": "mean_velocity",
    "whiff": "whiff_rate",
    "called_strike": "called_strike_pct",
    "put_away": "put_away_rate",
}


def pitch_league_standing(clean: DataFrame) -> DataFrame:
    """Share of the season's other pitchers of a type who are below each pitcher.

    Values are counted by tenths first and ordered only within a tenth, so no
    task sorts a whole league.
    """
    season = Window.partitionBy(*KEYS)
    # Whole millionths divided once: means that are equal have equal doubles.
    millionths = (F.col("speed_sum") * 1_000_000).cast("long")
    thrown = (
        arsenal.type_parts(clean, _TYPE)
        .withColumn("thrown", F.sum("count").over(season))
        .where(F.col("thrown") >= FEWEST_PITCHES)
        .select(
            *_TYPE,
            F.try_divide(millionths, F.col("speed_n")).alias("mean_velocity"),
            pct(F.col("total_whiffs"), F.col("total_swings")).alias("whiff_rate"),
            pct(F.col("total_called_strikes"), F.col("count")).alias("called_strike_pct"),
            pct(F.col("strikeouts"), F.col("two_strike_count")).alias("put_away_rate"),
        )
    )
    league = ("season", "pitch_type", "measure")
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(c).alias("value")) for m, c in _MEASURES.items()]
    present = F.struct(F.lit("peers").alias("measure"), F.lit(0.0).alias("value"))
    scale = F.when(F.col("measure") == "velocity", 100_000).otherwise(0.1)
    values = (
        thrown.select(*_TYPE, F.inline(F.array(*pairs, present)))
        .where(F.col("value").isNotNull())
        .withColumn("tenth", F.floor(F.col("value") / scale))
    )
    tenths = values.groupBy(*league, "tenth").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*league)
    tenths = tenths.select(
        *league,
        "tenth",
        F.sum("n").over(whole).alias("peers"),
        (F.sum("n").over(whole.orderBy("tenth")) - F.col("n")).alias("below"),
    )
    within = F.rank().over(Window.partitionBy(*league, "tenth").orderBy("value")) - 1
    placed = values.withColumn("within", within).join(tenths, [*league, "tenth"])
    standing = pct(F.col("below") + F.col("within"), F.col("peers") - 1)

    def of(measure, column):
        return F.max(F.when(F.col("measure") == measure, column))

    return placed.groupBy(*_TYPE).agg(
        of("peers", F.col("peers")).alias("peers"), *[of(m, standing).alias(f"{m}_standing") for m in _MEASURES]
    )


_BEST_BY = ("avg_velocity", "avg_spin_rate", "whiff_rate")
# A league's pitches of a type are first compared within so many parts.
LEAGUE_PARTS = 16


def unbeaten_rows(values: np.ndarray) -> np.ndarray:
    """Positions of the rows that no other beats: none is as high everywhere and higher somewhere."""
    order = np.lexsort(-values.T[::-1])
    kept = values[:0]
    unbeaten = []
    for at in order:
        # Only rows that come earlier can beat this one.
        better = (kept >= values[at]).all(axis=1) & (kept > values[at]).any(axis=1)
        if not better.any():
            unbeaten.append(at)
            kept = np.concatenate([kept, values[at : at + 1]])
    return np.array(unbeaten, int)


def _unbeaten(candidates: DataFrame, *group: str) -> DataFrame:
    def run(table: pa.Table) -> pa.Table:
        return table.take(unbeaten_rows(np.stack([table[c].to_numpy().astype(float) for c in _BEST_BY], axis=1)))

    return candidates.groupBy(*group).applyInArrow(run, candidates.schema)


def unbeaten_pitches(metrics: DataFrame) -> DataFrame:
    """Each season's pitches that no other of their type beats in speed, spin and whiff rate together.

    ``metrics`` is the arsenal table.  A pitch counts from ``FEWEST_PITCHES`` on.  What is
    beaten within its part of the league goes first, so few are left to compare overall.
    """
    candidates = metrics.where(F.col("count") >= FEWEST_PITCHES).dropna(subset=_BEST_BY)
    columns = [*KEYS, "pitch_type", "pitch_name_clean", "count", *_BEST_BY]
    parts = candidates.select(*columns, F.pmod(F.xxhash64("pitcher"), F.lit(LEAGUE_PARTS)).alias("part"))
    return _unbeaten(_unbeaten(parts, "season", "pitch_type", "part").drop("part"), "season", "pitch_type")


UNBEATEN_PITCHES_SQL = f"""
WITH candidates AS (
  SELECT pitcher, season, pitch_type, pitch_name_clean, count, avg_velocity, avg_spin_rate, whiff_rate
  FROM ({arsenal.PITCH_METRICS_SQL})
  WHERE count >= {FEWEST_PITCHES} AND avg_velocity IS NOT NULL AND avg_spin_rate IS NOT NULL AND whiff_rate IS NOT NULL)
SELECT * FROM candidates a WHERE NOT EXISTS (
  FROM candidates b WHERE a.season = b.season AND a.pitch_type = b.pitch_type
    AND b.avg_velocity >= a.avg_velocity AND b.avg_spin_rate >= a.avg_spin_rate AND b.whiff_rate >= a.whiff_rate
    AND (b.avg_velocity, b.avg_spin_rate, b.whiff_rate) <> (a.avg_velocity, a.avg_spin_rate, a.whiff_rate))
"""



def _standing_sql(measure: str, value: str) -> str:
    others = "p.season = t.season AND p.pitch_type = t.pitch_type AND p.pitcher <> t.pitcher"
    below = f"(SELECT count(*) FILTER (WHERE p.{value} < t.{value}) FROM thrown p WHERE {others})"
    valued = f"(SELECT count(p.{value}) FROM thrown p WHERE {others})"
    return f"CASE WHEN t.{value} IS NOT NULL THEN {sql_text.pct(below, valued)} END AS {measure}_standing"


PITCH_LEAGUE_STANDING_SQL = sql_text.with_clean_and(
    f"""
metrics AS ({arsenal.metrics_sql('pitch_ingest', 'pitcher, season')}),
speeds AS (
  SELECT pitcher, season, pitch_type,
         CAST(sum(CAST(release_speed AS {MEASURE_DECIMAL})) * 1000000 AS BIGINT) / count(release_speed) AS speed
  FROM pitch_ingest GROUP BY pitcher, season, pitch_type),
thrown AS (
  SELECT * FROM metrics JOIN speeds USING (pitcher, season, pitch_type)
  WHERE (pitcher, season) IN (
    SELECT (pitcher, season) FROM pitch_ingest GROUP BY pitcher, season HAVING count(*) >= {FEWEST_PITCHES}))""",
    f"""
SELECT t.pitcher, t.season, t.pitch_type, t.pitch_name_clean,
       (SELECT count(*) FROM thrown p WHERE p.season = t.season AND p.pitch_type = t.pitch_type) AS peers,
       {_standing_sql('velocity', 'speed')},
       {_standing_sql('whiff', 'whiff_rate')},
       {_standing_sql('called_strike', 'called_strike_pct')},
       {_standing_sql('put_away', 'put_away_rate')}
FROM thrown t
""",
)
