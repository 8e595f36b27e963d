"""Nightly correction of the arsenal table after late and revised deliveries.

The exported and the corrected pitches are counted in one pass into additive
cells that also tell whether a delivery touched them.  The report and the
corrected table both come from those cells, which are few next to the pitches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchspark.functions import sql_text
from pitchspark.functions.rounding import mean_from_parts, pct
from pitchspark.operators import arsenal
from pitchspark.operators.cleaning import clean_pitches
from pitchspark.operators.feed import FEED_UPSERT_SQL
from pitchspark.plans import loading
from pitchspark.plans.storage import merge_feed
from pitchspark.schema import KEYS, PITCH_KEY
from pitchspark.session import fresh_dir, materialize, path_exists
from pitchspark.sources.store import write_by_season

FIGURES = ("count", "uso_pct", "mean_velocity", "whiff_rate", "put_away_rate")


def touched_cells(exported: DataFrame, corrected: DataFrame, feed: DataFrame) -> DataFrame:
    """Parts of the arsenal metrics before (``corrected`` false) and after, for touched pitcher-seasons.

    A pitcher-season is touched if a delivery names one of its clean pitches, before or after.
    """
    delivered = feed.select(*PITCH_KEY).distinct().withColumn("delivered", F.lit(True))
    before = exported.dropDuplicates(list(PITCH_KEY)).withColumn("corrected", F.lit(False))
    both = before.unionByName(corrected.withColumn("corrected", F.lit(True)))
    pitches = clean_pitches(both, carry=(*PITCH_KEY, "corrected")).join(delivered, list(PITCH_KEY), "left")
    types = (*KEYS, "corrected", "pitch_type", "pitch_name_clean")
    cells = materialize(arsenal.type_parts(pitches, (*types, "delivered")), "restated-cells")
    touched = cells.where("delivered").select(*KEYS).distinct()
    return arsenal.sum_parts(cells.join(touched, list(KEYS), "left_semi"), types)


def restated_figures(cells: DataFrame) -> DataFrame:
    """Old next to new figures of each touched pitcher-season and type."""
    whole = Window.partitionBy(*KEYS, "corrected")
    figures = cells.select(
        *KEYS,
        "pitch_type",
        "corrected",
        "count",
        pct(F.col("count"), F.sum("count").over(whole)).alias("uso_pct"),
        mean_from_parts(F.col("speed_sum"), F.col("speed_n")).alias("mean_velocity"),
        pct(F.col("total_whiffs"), F.col("total_swings")).alias("whiff_rate"),
        pct(F.col("strikeouts"), F.col("two_strike_count")).alias("put_away_rate"),
    )
    sides = {"old": ~F.col("corrected"), "new": F.col("corrected")}
    out = figures.groupBy(*KEYS, "pitch_type").agg(
        *[F.max(F.when(is_side, F.col(c))).alias(f"{side}_{c}") for c in FIGURES for side, is_side in sides.items()]
    )
    return out.fillna(0, ["old_count", "new_count"])


def correct_table(cells: DataFrame, table_path: str) -> None:
    """Replace the touched pitcher-seasons in the stored arsenal table; others stay as they are."""
    spark = cells.sparkSession
    touched = materialize(cells.select(*KEYS).distinct(), "touched")
    seasons = [r["season"] for r in touched.select("season").distinct().collect()]
    if not seasons:
        return
    new = arsenal.metrics_from_parts(cells.where("corrected").drop("corrected"))
    stored = spark.read.schema(new.schema).parquet(table_path).where(F.col("season").isin(*seasons))
    kept = stored.join(touched, list(KEYS), "left_anti")
    # Written aside first, since the seasons it reads are the ones it replaces.
    write_by_season(materialize(kept.unionByName(new), "corrected"), table_path, seasons)


def restate(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Merge the feed, correct the arsenal table under ``out_path``, and report old against new.

    The table starts from the export if it isn't there yet.  The same feed
    again gives the same table and report.
    """
    raw = loading.raw_pitches(spark, tables_dir)
    table = f"{out_path}/pitch_metrics"
    if not path_exists(spark, table):
        write_by_season(arsenal.pitch_metrics(clean_pitches(raw)), table)
    corrected = merge_feed(spark, tables_dir, f"{out_path}/raw-store").current()
    cells = materialize(touched_cells(raw, corrected, loading.pitch_feed(spark, tables_dir)), "touched-cells")
    correct_table(cells, table)
    return restated_figures(cells)


def metrics_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``restate`` into a new folder."""
    return restate(spark, tables_dir, fresh_dir(spark, "restatement"))


_S = sql_text
_KEY = ", ".join(PITCH_KEY)


def _figures_sql(source: str) -> str:
    return f"""
  SELECT pitcher, season, pitch_type, count(*) AS count,
         {_S.pct('count(*)', 'sum(count(*)) OVER (PARTITION BY pitcher, season)')} AS uso_pct,
         {_S.mean('release_speed')} AS mean_velocity,
         {_S.pct('count(*) FILTER (WHERE is_whiff)', 'count(*) FILTER (WHERE is_swing)')} AS whiff_rate,
         {_S.pct("count(*) FILTER (WHERE strikes = 2 AND events = 'strikeout')", 'count(*) FILTER (WHERE strikes = 2)')} AS put_away_rate
  FROM {source} SEMI JOIN touched USING (pitcher, season) GROUP BY pitcher, season, pitch_type"""


METRICS_RESTATEMENT_SQL = f"""
WITH exported AS (SELECT DISTINCT ON ({_KEY}) * FROM raw_pitches),
merged AS ({FEED_UPSERT_SQL}),
before AS ({_S.clean_rows('exported', _KEY)}),
after AS ({_S.clean_rows('merged', _KEY)}),
touched AS (
  SELECT DISTINCT pitcher, season
  FROM (SELECT {_KEY}, pitcher, season FROM before UNION ALL SELECT {_KEY}, pitcher, season FROM after)
  SEMI JOIN pitch_feed USING ({_KEY})),
o AS ({_figures_sql('before')}),
n AS ({_figures_sql('after')})
SELECT pitcher, season, pitch_type, coalesce(o.count, 0) AS old_count, coalesce(n.count, 0) AS new_count,
       {', '.join(f'o.{c} AS old_{c}, n.{c} AS new_{c}' for c in FIGURES[1:])}
FROM o FULL JOIN n USING (pitcher, season, pitch_type)
"""
