"""Cleaning: from the raw export to the clean pitch table.

A clean pitch has a pitch-type code, a left- or right-handed batter and a game
date inside the regular-season window of its year.  Cleaning adds the outcome
flags, the display name of the code and the season.  Repeated rows are kept:
the cleaned columns carry no pitch id, so equal rows are different pitches.

Every step is a narrow transformation; the whole ingest is one stage with no
shuffle, fused by whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchspark.functions import dates, outcomes, sql_text
from pitchspark.schema import ANALYSIS_COLUMNS, CLEAN_COLUMNS, MEASUREMENTS

# Reasons for setting a raw row aside, in the order they are tested.
OUT_OF_WINDOW = "out_of_window"
NO_PITCH_TYPE = "no_pitch_type"
BAD_STAND = "bad_stand"

VALID_STANDS = ("L", "R")


def project_columns(raw: DataFrame) -> DataFrame:
    """Keep the sixteen analysis columns that exist, in their fixed order."""
    present = set(raw.columns)
    return raw.select(*[c for c in ANALYSIS_COLUMNS if c in present])


def has_pitch_type(pitch_type: Column) -> Column:
    return pitch_type.isNotNull() & (pitch_type != "")


def drop_untyped(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty code; spaces and unknown codes stay."""
    return df.where(has_pitch_type(F.col("pitch_type")))


def valid_stand(df: DataFrame) -> DataFrame:
    """Keep batters recorded exactly as ``L`` or ``R``."""
    return df.where(F.col("stand").isin(*VALID_STANDS))


def parse_game_date(df: DataFrame) -> DataFrame:
    """Turn ``game_date`` text into a date; bad text fails the job."""
    dtype = df.schema["game_date"].dataType
    return df.withColumn("game_date", dates.parse_game_date(F.col("game_date"), dtype))


def season_window(df: DataFrame) -> DataFrame:
    """Keep dates from 20 March to 5 October of their year and add ``season``."""
    parsed = parse_game_date(df)
    return parsed.where(dates.in_season_window(F.col("game_date"))).withColumn(
        "season", F.year("game_date")
    )


def with_outcome_flags(df: DataFrame) -> DataFrame:
    d = F.col("description")
    return (
        df.withColumn("is_whiff", outcomes.is_whiff(d))
        .withColumn("is_swing", outcomes.is_swing(d))
        .withColumn("is_called_strike", outcomes.is_called_strike(d))
    )


def outcome_flags(raw: DataFrame) -> DataFrame:
    """Each raw row's outcome text with its whiff, swing and called-strike flags."""
    return with_outcome_flags(raw.select("description"))


def pitch_names(raw: DataFrame) -> DataFrame:
    """Distinct usable codes with their display names."""
    return (
        drop_untyped(raw.select("pitch_type"))
        .distinct()
        .withColumn("pitch_name_clean", outcomes.pitch_name_clean(F.col("pitch_type")))
    )


def clean_pitches(raw: DataFrame, carry=()) -> DataFrame:
    """The whole ingest: raw export rows to clean pitches.

    ``carry`` names extra input columns (such as ids) kept in front of the
    clean columns.  The date test comes first so that every row's date is
    parsed (and bad text fails the job) before other tests can discard it.
    """
    present = set(raw.columns)
    df = raw.select(*carry, *[c for c in ANALYSIS_COLUMNS if c in present])
    df = parse_game_date(df)
    for c in MEASUREMENTS:
        if c in df.columns:
            df = df.withColumn(c, F.nanvl(F.col(c), F.lit(None).cast("double")))
    df = df.where(
        dates.in_season_window(F.col("game_date"))
        & has_pitch_type(F.col("pitch_type"))
        & F.col("stand").isin(*VALID_STANDS)
    )
    df = with_outcome_flags(df)
    df = df.withColumn("pitch_name_clean", outcomes.pitch_name_clean(F.col("pitch_type")))
    df = df.withColumn("season", F.year("game_date"))
    return df.select(*carry, *[c for c in CLEAN_COLUMNS if c in df.columns])


def kept_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows cleaning keeps, with every export column and the season."""
    dtype = raw.schema["game_date"].dataType
    d = dates.parse_game_date(F.col("game_date"), dtype)
    return (
        raw.withColumn("_date", d)
        .where(
            dates.in_season_window(F.col("_date"))
            & has_pitch_type(F.col("pitch_type"))
            & F.col("stand").isin(*VALID_STANDS)
        )
        .withColumn("season", F.year("_date"))
        .drop("_date")
    )


def reject_reason(game_date: Column, pitch_type: Column, stand: Column) -> Column:
    """First reason cleaning drops a row, or null when it keeps it."""
    return (
        F.when(
            game_date.isNull() | ~dates.in_season_window(game_date), F.lit(OUT_OF_WINDOW)
        )
        .when(~has_pitch_type(pitch_type), F.lit(NO_PITCH_TYPE))
        .when(~F.coalesce(stand.isin(*VALID_STANDS), F.lit(False)), F.lit(BAD_STAND))
    )


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Add ``season`` (year of the date) and ``reason`` to raw rows."""
    dtype = raw.schema["game_date"].dataType
    d = dates.parse_game_date(F.col("game_date"), dtype)
    return raw.withColumn("_date", d).withColumn("season", F.year("_date")).withColumn(
        "reason", reject_reason(F.col("_date"), F.col("pitch_type"), F.col("stand"))
    ).drop("_date")


def pitch_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows cleaning drops, each with the first reason that applies."""
    return with_reject_reason(raw).where(F.col("reason").isNotNull()).select(
        "game_pk",
        "at_bat_number",
        "pitch_number",
        "pitcher",
        F.col("game_date").cast("string").alias("game_date"),
        "pitch_type",
        "stand",
        "reason",
    )


def raw_quality_report(raw: DataFrame, keys=("pitcher", "season")) -> DataFrame:
    """Per pitcher-season: raw rows, rows dropped for each reason, and rows kept."""
    r = F.col("reason")
    return (
        with_reject_reason(raw)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(r == OUT_OF_WINDOW).alias("out_of_window"),
            F.count_if(r == NO_PITCH_TYPE).alias("no_pitch_type"),
            F.count_if(r == BAD_STAND).alias("bad_stand"),
            F.count_if(r.isNull()).alias("kept"),
        )
    )


_PROJECTED = ", ".join(ANALYSIS_COLUMNS)
_D = "CAST(game_date AS DATE)"

PROJECT_COLUMNS_SQL = f"SELECT {_PROJECTED} FROM raw_pitches"

DROP_UNTYPED_SQL = (
    f"SELECT {_PROJECTED} FROM raw_pitches WHERE pitch_type IS NOT NULL AND pitch_type <> ''"
)

VALID_STAND_SQL = f"SELECT {_PROJECTED} FROM raw_pitches WHERE stand IN ('L', 'R')"

PARSE_GAME_DATE_SQL = (
    f"SELECT {_D} AS game_date, "
    + ", ".join(ANALYSIS_COLUMNS[1:])
    + " FROM raw_pitches"
)

SEASON_WINDOW_SQL = (
    f"SELECT {_D} AS game_date, "
    + ", ".join(ANALYSIS_COLUMNS[1:])
    + f", CAST(year({_D}) AS INTEGER) AS season FROM raw_pitches"
    + f" WHERE {sql_text.IN_WINDOW.format(d=_D)}"
)

OUTCOME_FLAGS_SQL = f"""
SELECT description,
       coalesce(description IN ({sql_text.WHIFF_LIST}), false) AS is_whiff,
       coalesce(description IN ({sql_text.quoted(outcomes.SWING_OUTCOMES)}), false) AS is_swing,
       coalesce(description = 'called_strike', false) AS is_called_strike
FROM raw_pitches
"""

PITCH_NAMES_SQL = f"""
SELECT DISTINCT pitch_type, {sql_text.PITCH_NAME_CASE} AS pitch_name_clean
FROM raw_pitches WHERE pitch_type IS NOT NULL AND pitch_type <> ''
"""

PITCH_INGEST_SQL = sql_text.CLEAN_PITCHES

_REASON_SQL = f"""
CASE WHEN {_D} IS NULL OR NOT {sql_text.IN_WINDOW.format(d=_D)} THEN 'out_of_window'
     WHEN pitch_type IS NULL OR pitch_type = '' THEN 'no_pitch_type'
     WHEN stand IS NULL OR stand NOT IN ('L', 'R') THEN 'bad_stand' END
"""

PITCH_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT game_pk, at_bat_number, pitch_number, pitcher, game_date, pitch_type, stand,
         {_REASON_SQL} AS reason
  FROM raw_pitches) WHERE reason IS NOT NULL
"""

RAW_QUALITY_REPORT_SQL = f"""
SELECT pitcher, season, count(*) AS raw_rows,
       count(*) FILTER (WHERE reason = 'out_of_window') AS out_of_window,
       count(*) FILTER (WHERE reason = 'no_pitch_type') AS no_pitch_type,
       count(*) FILTER (WHERE reason = 'bad_stand') AS bad_stand,
       count(*) FILTER (WHERE reason IS NULL) AS kept
FROM (SELECT pitcher, CAST(year({_D}) AS INTEGER) AS season, {_REASON_SQL} AS reason
      FROM raw_pitches)
GROUP BY pitcher, season
"""
