"""Count strategy: pitch mix within each balls-strikes count.

Rows with an unknown count are left out of both numerator and denominator.
Totals per count are window sums over the aggregated rows, not a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.functions import sql_text
from pitchspark.functions.rounding import pct, round0
from pitchspark.schema import KEYS

# The count grid drawn in reports: balls 0-3 by strikes 0-2.
GRID_BALLS = (0, 3)
GRID_STRIKES = (0, 2)

COUNT_COLUMNS = (
    "balls",
    "strikes",
    "pitch_type",
    "pitch_name_clean",
    "count",
    "total_in_count",
    "pct_in_count",
)


def count_distribution(clean: DataFrame, keys=KEYS) -> DataFrame:
    """Per count and type: pitches, pitches in that count, and the type's share."""
    counted = (
        clean.where(F.col("balls").isNotNull() & F.col("strikes").isNotNull())
        .groupBy(*keys, "balls", "strikes", "pitch_type", "pitch_name_clean")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return shares_in_count(counted, keys)


def shares_in_count(counted: DataFrame, keys=KEYS) -> DataFrame:
    """Add the count total and the share to per-(count, type) pitch counts."""
    total = F.sum("count").over(Window.partitionBy(*keys, "balls", "strikes"))
    return (
        counted.withColumn("total_in_count", total)
        .withColumn("pct_in_count", pct(F.col("count"), F.col("total_in_count")))
        .select(*keys, *COUNT_COLUMNS)
    )


def dominant_pitch(distribution: DataFrame, keys=KEYS) -> DataFrame:
    """The leading type of each count: highest share, then more pitches, then smaller code."""
    w = Window.partitionBy(*keys, "balls", "strikes").orderBy(
        F.desc("pct_in_count"), F.desc("count"), F.asc("pitch_type")
    )
    return (
        distribution.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def count_grid(dominant: DataFrame, keys=KEYS) -> DataFrame:
    """The leading pitch spread over all twelve cells of the count grid.

    Empty cells get no type, a share of 0.0 and an empty label; counts outside
    the grid (such as four balls) are left out.  Each pitcher-season's leaders
    (one per count seen, so a handful) are gathered into one row and the
    twelve cells looked up from it: one pass, no join.
    """
    leaders = dominant.groupBy(*keys).agg(
        F.collect_list(F.struct("balls", "strikes", "pitch_type", "pct_in_count")).alias("_cells")
    )
    grid = leaders.withColumn(
        "balls", F.explode(F.sequence(F.lit(GRID_BALLS[0]), F.lit(GRID_BALLS[1])))
    ).withColumn("strikes", F.explode(F.sequence(F.lit(GRID_STRIKES[0]), F.lit(GRID_STRIKES[1]))))
    hit = F.get(
        F.filter(
            F.col("_cells"),
            lambda c: (c["balls"] == F.col("balls")) & (c["strikes"] == F.col("strikes")),
        ),
        0,
    )
    filled = grid.withColumn("_hit", hit)
    label = F.when(
        F.col("_hit.pitch_type").isNotNull(),
        F.concat(
            F.col("_hit.pitch_type"),
            F.lit(" "),
            F.format_string("%.0f", round0(F.col("_hit.pct_in_count"))),
            F.lit("%"),
        ),
    ).otherwise(F.lit(""))
    return filled.select(
        *keys,
        "balls",
        "strikes",
        F.col("_hit.pitch_type").alias("pitch_type"),
        F.coalesce(F.col("_hit.pct_in_count"), F.lit(0.0)).alias("pct_in_count"),
        label.alias("label"),
    )


_S = sql_text

_DISTRIBUTION = f"""
SELECT pitcher, season, balls, strikes, pitch_type, pitch_name_clean, count(*) AS count,
       sum(count(*)) OVER (PARTITION BY pitcher, season, balls, strikes) AS total_in_count,
       {_S.pct('count(*)', 'sum(count(*)) OVER (PARTITION BY pitcher, season, balls, strikes)')}
         AS pct_in_count
FROM pitch_ingest WHERE balls IS NOT NULL AND strikes IS NOT NULL
GROUP BY pitcher, season, balls, strikes, pitch_type, pitch_name_clean
"""

_DOMINANT = """
SELECT pitcher, season, balls, strikes, pitch_type, pitch_name_clean, count, total_in_count,
       pct_in_count
FROM (SELECT *, row_number() OVER (PARTITION BY pitcher, season, balls, strikes
                ORDER BY pct_in_count DESC, count DESC, pitch_type) AS rn FROM distribution)
WHERE rn = 1
"""

COUNT_DISTRIBUTION_SQL = _S.with_clean(_DISTRIBUTION)

DOMINANT_PITCH_SQL = _S.with_clean_and(f"distribution AS ({_DISTRIBUTION})", _DOMINANT)

COUNT_GRID_SQL = _S.with_clean_and(
    f"distribution AS ({_DISTRIBUTION}), dominant AS ({_DOMINANT}),"
    " cells AS (SELECT k.pitcher, k.season, b.balls, s.strikes"
    " FROM (SELECT DISTINCT pitcher, season FROM dominant) k,"
    " range(0, 4) b(balls), range(0, 3) s(strikes))",
    """
SELECT c.pitcher, c.season, CAST(c.balls AS INTEGER) AS balls, CAST(c.strikes AS INTEGER) AS strikes,
       d.pitch_type, coalesce(d.pct_in_count, 0.0) AS pct_in_count,
       CASE WHEN d.pitch_type IS NULL THEN ''
            ELSE d.pitch_type || ' ' || printf('%.0f', round_even(d.pct_in_count, 0)) || '%' END AS label
FROM cells c LEFT JOIN dominant d
  ON c.pitcher = d.pitcher AND c.season = d.season AND c.balls = d.balls AND c.strikes = d.strikes
""",
)
