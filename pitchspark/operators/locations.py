"""Plate locations: filtered points, a capped repeatable sample, and counts per plate cell.

The sample ranks each pitcher-season's points by a seeded hash of the row's
values, so the same input, cap and seed give the same rows however the data
is partitioned.  Equal rows share a hash and are interchangeable.  Only the
part of that order that can be in the sample is ranked (see ``sampling``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.functions import outcomes, sql_text
from pitchspark.operators import filters
from pitchspark.operators.sampling import first_levels, hash_level, row_hash
from pitchspark.schema import KEYS
from pitchspark.session import deal

# Display cap of location points and the seed of the sample.
DEFAULT_CAP = 1500
MIN_CAP, MAX_CAP = 100, 3000
DEFAULT_SEED = 42

LOCATION_COLUMNS = (
    "plate_x",
    "plate_z",
    "pitch_type",
    "pitch_name_clean",
    "description",
    "stand",
)


def pitch_locations(
    clean: DataFrame,
    types: Sequence[str] | None = None,
    result_filter: str | None = "all",
    keys=KEYS,
) -> DataFrame:
    """Located clean pitches, optionally limited to codes and an outcome class."""
    df = filters.filter_outcome(filters.filter_pitch_types(clean, types), result_filter)
    return df.where(F.col("plate_x").isNotNull() & F.col("plate_z").isNotNull()).select(
        *keys, *LOCATION_COLUMNS
    )


def sample_order(seed: int, keys) -> list:
    """Hash-first total order over location rows (hash, then the row's values)."""
    return [F.col("_h"), *[F.asc_nulls_first(c) for c in (*keys, *LOCATION_COLUMNS)]]


def with_sample_hash(df: DataFrame, seed: int, keys) -> DataFrame:
    return df.withColumn("_h", row_hash(seed, [F.col(c) for c in (*keys, *LOCATION_COLUMNS)]))


def location_sample(
    locations: DataFrame, n: int = DEFAULT_CAP, seed: int = DEFAULT_SEED, keys=KEYS
) -> DataFrame:
    """At most ``n`` points per pitcher-season, drawn without replacement, repeatably."""
    hashed = with_sample_hash(locations, seed, keys).withColumn("_level", hash_level(F.col("_h")))
    levels = hashed.groupBy(*keys, "_level").agg(F.count(F.lit(1)).alias("_rows"))
    first = hashed.join(first_levels(levels, keys, F.lit(n)), list(keys)).where("_level >= _from")
    ranked = Window.partitionBy(*keys).orderBy(*sample_order(seed, keys))
    return (
        first.withColumn("_rn", F.row_number().over(ranked))
        .where(F.col("_rn") <= n)
        .select(*locations.columns)
    )


# Width and height of a plate cell, in feet.
CELL_FEET = 0.25


def location_density(locations: DataFrame, keys=KEYS) -> DataFrame:
    """Pitches per plate cell, type and outcome: a chart of every point, however many.

    A cell's number is the largest whole number not above the coordinate over
    ``CELL_FEET``.  Outcomes are whiff, hit, called_strike and other.
    """
    d = F.col("description")
    outcome = (
        F.when(outcomes.outcome_filter(d, "whiff"), "whiff")
        .when(outcomes.outcome_filter(d, "hit"), "hit")
        .when(outcomes.is_called_strike(d), "called_strike")
        .otherwise("other")
    )
    return locations.groupBy(
        *keys,
        "pitch_type",
        "pitch_name_clean",
        outcome.alias("outcome"),
        F.floor(F.col("plate_x") / CELL_FEET).cast("int").alias("cell_x"),
        F.floor(F.col("plate_z") / CELL_FEET).cast("int").alias("cell_z"),
    ).agg(F.count(F.lit(1)).alias("pitches"))


# The widest cells of an adaptive map, in feet, how often they may be halved, and the
# most pitches of a cell that stays whole.
WIDEST_FEET = 4.0
HALVINGS = 5
CELL_PITCHES = 20


def adaptive_location_map(locations: DataFrame, most: int = CELL_PITCHES, keys=KEYS) -> DataFrame:
    """Pitches, swings and whiffs per cell, in fine cells where a type has many pitches.

    Each type's map starts from cells of ``WIDEST_FEET``; one with more than ``most``
    pitches is split into four, and so on, ``HALVINGS`` times at most.  Pitches are counted
    once, in the finest cells; the wider ones are sums of these.  They are dealt out by
    map, so every step works within a task.
    """
    finest = WIDEST_FEET / 2**HALVINGS
    what = F.col("description")
    group = (*keys, "pitch_type")
    placed = locations.select(
        *group,
        *[F.floor(F.col(f"plate_{c}") / finest).cast("int").alias(f"cell_{c}") for c in ("x", "z")],
        outcomes.is_swing(what).alias("is_swing"),
        outcomes.is_whiff(what).alias("is_whiff"),
    )
    cells = deal(placed, *group).groupBy(*group, "cell_x", "cell_z").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.count_if("is_swing").alias("swings"),
        F.count_if("is_whiff").alias("whiffs"),
    )
    level = F.lit(HALVINGS)
    for wider in range(1, HALVINGS + 1):
        around = Window.partitionBy(*group, *[F.shiftright(c, wider) for c in ("cell_x", "cell_z")])
        cells = cells.withColumn(f"_in_{wider}", F.sum("pitches").over(around))
        level = F.when(F.col(f"_in_{wider}") <= most, F.lit(HALVINGS - wider)).otherwise(level)
    halvings_left = F.lit(HALVINGS) - F.col("level")
    return (
        cells.withColumn("level", level)
        .groupBy(*group, "level", *[F.call_function("shiftright", F.col(c), halvings_left).alias(c) for c in ("cell_x", "cell_z")])
        .agg(*[F.sum(c).alias(c) for c in ("pitches", "swings", "whiffs")])
    )


_S = sql_text

# Every cell of every width that is small enough, inside one that is not.
ADAPTIVE_LOCATION_MAP_SQL = _S.with_clean(f"""
, points AS (
  SELECT pitcher, season, pitch_type, plate_x, plate_z, is_swing, is_whiff FROM pitch_ingest
  WHERE plate_x IS NOT NULL AND plate_z IS NOT NULL),
cells AS (
  SELECT pitcher, season, pitch_type, level, CAST(floor(plate_x / width) AS INTEGER) AS cell_x,
         CAST(floor(plate_z / width) AS INTEGER) AS cell_z, count(*) AS pitches,
         count(*) FILTER (WHERE is_swing) AS swings, count(*) FILTER (WHERE is_whiff) AS whiffs
  FROM points, (SELECT CAST(unnest(range({HALVINGS + 1})) AS INTEGER) AS level, {WIDEST_FEET} / 2 ** level AS width)
  GROUP BY ALL)
SELECT c.* FROM cells c LEFT JOIN cells p
  ON (c.pitcher, c.season, c.pitch_type, c.level - 1) = (p.pitcher, p.season, p.pitch_type, p.level)
 AND floor(c.cell_x / 2) = p.cell_x AND floor(c.cell_z / 2) = p.cell_z
WHERE (c.pitches <= {CELL_PITCHES} OR c.level = {HALVINGS}) AND coalesce(p.pitches > {CELL_PITCHES}, c.level = 0)
""")


def pitch_locations_sql(types: Sequence[str] | None = None, result_filter: str | None = "all") -> str:
    """Reference SQL of ``pitch_locations`` for one set of parameters."""
    conds = ["plate_x IS NOT NULL", "plate_z IS NOT NULL"]
    if types:
        conds.append(f"pitch_type IN ({_S.quoted(types)})")
    lists = {"whiff": _S.WHIFF_LIST, "strike": _S.STRIKE_LIST, "hit": _S.IN_PLAY_LIST}
    if result_filter in lists:
        conds.append(f"description IN ({lists[result_filter]})")
    return _S.with_clean(
        "SELECT pitcher, season, " + ", ".join(LOCATION_COLUMNS)
        + " FROM pitch_ingest WHERE " + " AND ".join(conds)
    )


PITCH_LOCATIONS_SQL = pitch_locations_sql()

LOCATION_DENSITY_SQL = _S.with_clean(f"""
SELECT pitcher, season, pitch_type, pitch_name_clean,
       CASE WHEN description IN ({_S.WHIFF_LIST}) THEN 'whiff'
            WHEN description IN ({_S.IN_PLAY_LIST}) THEN 'hit'
            WHEN description = 'called_strike' THEN 'called_strike' ELSE 'other' END AS outcome,
       CAST(floor(plate_x * 4) AS INTEGER) AS cell_x, CAST(floor(plate_z * 4) AS INTEGER) AS cell_z,
       count(*) AS pitches
FROM pitch_ingest WHERE plate_x IS NOT NULL AND plate_z IS NOT NULL
GROUP BY ALL
""")
