"""Report tables: the data behind each chart and table of a pitcher report.

Each takes an already aggregated table (a few rows per pitcher-season), so
its windows and reshapes move little data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.functions import sql_text
from pitchspark.operators.arsenal import metrics_sql
from pitchspark.functions.text import one_decimal, pitch_option_label
from pitchspark.schema import KEYS

# Display headings of the arsenal table, keyed by metric column.
METRICS_TABLE_HEADINGS = {
    "pitch_name_clean": "Pitch Type",
    "count": "Pitches",
    "uso_pct": "Usage %",
    "avg_velocity": "Avg Velocity (MPH)",
    "avg_spin_rate": "Spin Rate (RPM)",
    "whiff_rate": "Whiff Rate %",
    "called_strike_pct": "Called Strike %",
    "put_away_rate": "Put-Away Rate %",
}

SERIES_WHIFF = "Whiff Rate %"
SERIES_CALLED = "Called Strike %"

# Gap between the slowest pitch and the baseline of the velocity chart, in mph.
VELOCITY_BASELINE_GAP = 3


def metrics_table(metrics: DataFrame, keys=KEYS) -> DataFrame:
    """The arsenal table under its display headings, most used type first."""
    return metrics.orderBy(*keys, "rank").select(
        *keys, *[F.col(c).alias(h) for c, h in METRICS_TABLE_HEADINGS.items()]
    )


def usage_ranking(metrics: DataFrame, keys=KEYS) -> DataFrame:
    """Types from least to most used with a ``33.3%`` style label."""
    w = Window.partitionBy(*keys).orderBy(F.asc("uso_pct"), F.asc("pitch_type"))
    return metrics.select(
        *keys,
        "pitch_type",
        "pitch_name_clean",
        "count",
        "uso_pct",
        F.format_string("%.1f%%", F.col("uso_pct")).alias("label"),
        F.row_number().over(w).alias("position"),
    )


def effectiveness_series(metrics: DataFrame, keys=KEYS) -> DataFrame:
    """Whiff and called-strike rates as two series; types without a whiff rate leave both."""
    w = Window.partitionBy(*keys).orderBy(
        F.desc("uso_pct"), F.desc("count"), F.asc("pitch_type")
    )
    rated = metrics.where(F.col("whiff_rate").isNotNull()).withColumn(
        "position", F.row_number().over(w)
    )
    return rated.select(
        *keys,
        "pitch_type",
        "pitch_name_clean",
        F.explode(
            F.array(
                F.struct(F.lit(SERIES_WHIFF).alias("series"), F.col("whiff_rate").alias("value")),
                F.struct(
                    F.lit(SERIES_CALLED).alias("series"),
                    F.col("called_strike_pct").alias("value"),
                ),
            )
        ).alias("_s"),
        "position",
    ).select(*keys, "pitch_type", "pitch_name_clean", "_s.series", "_s.value", "position")


def velocity_ranking(metrics: DataFrame, keys=KEYS) -> DataFrame:
    """Timed types from slowest to fastest, with a baseline 3 mph under the slowest."""
    timed = metrics.where(F.col("avg_velocity").isNotNull())
    order = Window.partitionBy(*keys).orderBy(F.asc("avg_velocity"), F.asc("pitch_type"))
    whole = Window.partitionBy(*keys)
    return timed.select(
        *keys,
        "pitch_type",
        "pitch_name_clean",
        "avg_velocity",
        one_decimal(F.col("avg_velocity")).alias("label"),
        F.row_number().over(order).alias("position"),
        (F.min("avg_velocity").over(whole) - VELOCITY_BASELINE_GAP).alias("baseline"),
    )


def pitch_catalog(clean: DataFrame, keys=KEYS) -> DataFrame:
    """Each pitcher-season's codes, names and ``CODE — Name`` selector labels."""
    w = Window.partitionBy(*keys).orderBy(F.asc("pitch_type"))
    return (
        clean.select(*keys, "pitch_type", "pitch_name_clean")
        .distinct()
        .select(
            *keys,
            "pitch_type",
            "pitch_name_clean",
            pitch_option_label(F.col("pitch_type"), F.col("pitch_name_clean")).alias("label"),
            F.row_number().over(w).alias("position"),
        )
    )


_S = sql_text


def _over_metrics(body: str) -> str:
    return _S.with_clean_and(f"metrics AS ({metrics_sql('pitch_ingest', 'pitcher, season')})", body)


METRICS_TABLE_SQL = _over_metrics(
    "SELECT pitcher, season, "
    + ", ".join(f'{c} AS "{h}"' for c, h in METRICS_TABLE_HEADINGS.items())
    + " FROM metrics"
)

USAGE_RANKING_SQL = _over_metrics("""
SELECT pitcher, season, pitch_type, pitch_name_clean, count, uso_pct,
       printf('%.1f', uso_pct) || '%' AS label,
       CAST(row_number() OVER (PARTITION BY pitcher, season ORDER BY uso_pct, pitch_type) AS INTEGER)
         AS position
FROM metrics
""")

EFFECTIVENESS_SERIES_SQL = _over_metrics("""
SELECT pitcher, season, pitch_type, pitch_name_clean, s.series,
       CASE WHEN s.series = 'Whiff Rate %' THEN whiff_rate ELSE called_strike_pct END AS value,
       position
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY pitcher, season
                     ORDER BY uso_pct DESC, count DESC, pitch_type) AS INTEGER) AS position
      FROM metrics WHERE whiff_rate IS NOT NULL) m,
     (VALUES ('Whiff Rate %'), ('Called Strike %')) s(series)
""")

VELOCITY_RANKING_SQL = _over_metrics("""
SELECT pitcher, season, pitch_type, pitch_name_clean, avg_velocity,
       printf('%.1f', avg_velocity) AS label,
       CAST(row_number() OVER (PARTITION BY pitcher, season ORDER BY avg_velocity, pitch_type)
            AS INTEGER) AS position,
       min(avg_velocity) OVER (PARTITION BY pitcher, season) - 3 AS baseline
FROM metrics WHERE avg_velocity IS NOT NULL
""")

PITCH_CATALOG_SQL = _S.with_clean("""
SELECT pitcher, season, pitch_type, pitch_name_clean, pitch_type || ' — ' || pitch_name_clean AS label,
       CAST(row_number() OVER (PARTITION BY pitcher, season ORDER BY pitch_type) AS INTEGER) AS position
FROM (SELECT DISTINCT pitcher, season, pitch_type, pitch_name_clean FROM pitch_ingest)
""")
