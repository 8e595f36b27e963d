"""Data-quality checks: sample size, small batter-side splits, repeated export
rows and pitcher ids the registry cannot resolve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchspark.functions import dates, sql_text
from pitchspark.operators.cleaning import VALID_STANDS, has_pitch_type
from pitchspark.schema import KEYS, PITCH_KEY

# Fewest clean pitches for a reliable pitcher-season analysis.
MIN_PITCHES = 50
# Fewest pitches to one batter side before a report warns about the split.
MIN_SIDE_PITCHES = 20

NO_DATA_MESSAGE = "No data found for this pitcher and season."
NO_TYPE_COLUMN_MESSAGE = "The pitch data has no pitch_type column."
OK_MESSAGE = "OK"
SIDE_WORDS = {"L": "left-handed", "R": "right-handed"}


def validation_columns(pitch_count: Column) -> list[Column]:
    """``valid`` and ``message`` for a number of clean pitches."""
    message = (
        F.when(pitch_count == 0, F.lit(NO_DATA_MESSAGE))
        .when(
            pitch_count < MIN_PITCHES,
            F.format_string(
                f"Only %d pitches found. Minimum {MIN_PITCHES} required for reliable analysis.",
                pitch_count,
            ),
        )
        .otherwise(F.lit(OK_MESSAGE))
    )
    return [(pitch_count >= MIN_PITCHES).alias("valid"), message.alias("message")]


def sample_validation(raw: DataFrame) -> DataFrame:
    """Per pitcher and season seen in the raw export, whether enough pitches survive
    cleaning.  One pass over the raw rows: a season with no clean rows reports 0.
    Data without a ``pitch_type`` column is reported unusable rather than failing."""
    dtype = raw.schema["game_date"].dataType
    d = dates.parse_game_date(F.col("game_date"), dtype)
    if "pitch_type" not in raw.columns:
        return raw.select("pitcher", F.year(d).alias("season")).distinct().select(
            "pitcher",
            "season",
            F.lit(False).alias("valid"),
            F.lit(NO_TYPE_COLUMN_MESSAGE).alias("message"),
            F.lit(0).cast("long").alias("pitch_count"),
        )
    kept = dates.in_season_window(d) & has_pitch_type(F.col("pitch_type")) & F.col(
        "stand"
    ).isin(*VALID_STANDS)
    counts = (
        raw.select("pitcher", F.year(d).alias("season"), F.coalesce(kept, F.lit(False)).alias("_k"))
        .groupBy("pitcher", "season")
        .agg(F.count_if("_k").alias("pitch_count"))
    )
    return counts.select(
        "pitcher", "season", *validation_columns(F.col("pitch_count")), "pitch_count"
    )


def side_message(side: Column, n: Column) -> Column:
    words = F.when(side == "L", F.lit(SIDE_WORDS["L"])).otherwise(F.lit(SIDE_WORDS["R"]))
    return F.format_string(
        "Only %d pitches against %s batters. Consider switching to 'All'.", n, words
    )


def side_warning_columns(side: Column, n: Column) -> list[Column]:
    warn = n < MIN_SIDE_PITCHES
    return [warn.alias("warn"), F.when(warn, side_message(side, n)).alias("message")]


def small_split_warning(clean: DataFrame, keys=KEYS) -> DataFrame:
    """For each pitcher-season and side, warn when under 20 pitches went to that side."""
    per_key = clean.groupBy(*keys).agg(
        F.count_if(F.col("stand") == "L").alias("L"),
        F.count_if(F.col("stand") == "R").alias("R"),
    )
    long = per_key.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("L").alias("side"), F.col("L").alias("side_pitches")),
                F.struct(F.lit("R").alias("side"), F.col("R").alias("side_pitches")),
            )
        ).alias("_s"),
    ).select(*keys, "_s.side", "_s.side_pitches")
    return long.select(
        *keys,
        "side",
        "side_pitches",
        *side_warning_columns(F.col("side"), F.col("side_pitches")),
    )


def repeated_pitch_audit(raw: DataFrame) -> DataFrame:
    """Natural keys the export delivered more than once, with the number of copies.

    Rows sharing a natural key are whole copies, so grouping by the key with
    its pitcher and date forms the same groups; the only aggregate is a count,
    which Spark runs as a hash aggregate rather than sorting every row.
    """
    return (
        raw.groupBy(*PITCH_KEY, "pitcher", "game_date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*PITCH_KEY, "pitcher", "game_date", "copies")
    )


def registry_coverage(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Pitcher ids with no registry row, and how many raw rows each has.

    Raw rows are counted per pitcher first (map-side partial counts), so the
    anti-join sees one row per pitcher rather than one per pitch.
    """
    per_pitcher = raw.groupBy("pitcher").agg(F.count(F.lit(1)).alias("raw_rows"))
    known = players.where(F.col("key_mlbam").isNotNull()).select(
        F.col("key_mlbam").alias("pitcher")
    ).distinct()
    return per_pitcher.join(known, "pitcher", "left_anti")


_S = sql_text
_D = "CAST(game_date AS DATE)"


def validation_sql(count: str) -> str:
    return f"""{count} >= 50 AS valid,
       CASE WHEN {count} = 0 THEN '{NO_DATA_MESSAGE}'
            WHEN {count} < 50 THEN 'Only ' || CAST({count} AS VARCHAR)
                 || ' pitches found. Minimum 50 required for reliable analysis.'
            ELSE 'OK' END AS message"""


SAMPLE_VALIDATION_SQL = f"""
SELECT pitcher, season, {validation_sql('pitch_count')}, pitch_count
FROM (SELECT pitcher, CAST(year({_D}) AS INTEGER) AS season,
             count(*) FILTER (WHERE {_S.IN_WINDOW.format(d=_D)} AND pitch_type IS NOT NULL
                              AND pitch_type <> '' AND stand IN ('L', 'R')) AS pitch_count
      FROM raw_pitches GROUP BY ALL)
"""


def side_warning_sql(side: str, n: str) -> str:
    return f"""{n} < 20 AS warn,
       CASE WHEN {n} < 20 THEN 'Only ' || CAST({n} AS VARCHAR) || ' pitches against '
            || CASE WHEN {side} = 'L' THEN 'left-handed' ELSE 'right-handed' END
            || ' batters. Consider switching to ''All''.' END AS message"""


SMALL_SPLIT_WARNING_SQL = _S.with_clean_and(
    "sides AS (SELECT pitcher, season, s.side,"
    " count(*) FILTER (WHERE stand = s.side) AS side_pitches"
    " FROM pitch_ingest, (VALUES ('L'), ('R')) s(side) GROUP BY pitcher, season, s.side)",
    f"SELECT pitcher, season, side, side_pitches, {side_warning_sql('side', 'side_pitches')}"
    " FROM sides",
)

REPEATED_PITCH_AUDIT_SQL = """
SELECT game_pk, at_bat_number, pitch_number, any_value(pitcher) AS pitcher,
       any_value(game_date) AS game_date, count(*) AS copies
FROM raw_pitches GROUP BY game_pk, at_bat_number, pitch_number HAVING count(*) > 1
"""

REGISTRY_COVERAGE_SQL = """
SELECT pitcher, count(*) AS raw_rows FROM raw_pitches
WHERE pitcher NOT IN (SELECT key_mlbam FROM players WHERE key_mlbam IS NOT NULL)
GROUP BY pitcher
"""
