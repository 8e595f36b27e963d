"""Small hand-built pitch tables for unit tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchspark.schema import RAW_PITCH_SCHEMA

GOLDEN_COLUMNS = (
    "game_date",
    "pitch_type",
    "release_speed",
    "release_spin_rate",
    "plate_x",
    "plate_z",
    "description",
    "balls",
    "strikes",
    "stand",
    "events",
)

# One pitcher's 2023 season, worked by hand: rows 11-15 are dropped by cleaning
# (null type, empty type, switch-hitter side, a day before and a day after the window).
GOLDEN_ROWS = [
    ("2023-03-20", "FF", 95.0, 2300.0, 0.0, 2.5, "called_strike", 0, 0, "R", None),
    ("2023-03-20", "FF", 96.0, 2301.0, 0.5, 3.0, "foul_tip", 0, 1, "R", None),
    ("2023-03-20", "SL", 85.0, 2500.0, 1.0, 1.25, "swinging_strike", 0, 2, "R", "strikeout"),
    ("2023-03-20", "FF", 94.0, None, -1.25, 2.0, "ball", 0, 0, "L", None),
    ("2023-06-01", "SL", 86.0, 2503.0, None, 2.0, "missed_bunt", 0, 0, "L", None),
    ("2023-06-01", "SL", 87.0, None, 0.25, 1.0, "swinging_strike_blocked", 3, 2, "L",
     "strikeout_double_play"),
    ("2023-06-01", "FF", 96.0, None, 0.0, 2.0, "hit_into_play", 3, 2, "R", "single"),
    ("2023-10-05", "ZZ", None, None, 2.0, 4.0, "ball", 4, 1, "R", None),
    ("2023-10-05", "FF", None, None, 0.25, 2.25, None, None, 1, "L", None),
    ("2023-10-05", "CH", 88.0, 1800.0, -0.5, 1.75, "foul", 1, 1, "R", None),
    ("2023-06-01", None, 90.0, 2000.0, 0.0, 2.0, "ball", 0, 0, "R", None),
    ("2023-06-01", "", 90.0, 2000.0, 0.0, 2.0, "ball", 0, 0, "R", None),
    ("2023-06-01", "FF", 90.0, 2000.0, 0.0, 2.0, "ball", 0, 0, "S", None),
    ("2023-03-19", "FF", 90.0, 2000.0, 0.0, 2.0, "ball", 0, 0, "R", None),
    ("2023-10-06", "FF", 90.0, 2000.0, 0.0, 2.0, "ball", 0, 0, "R", None),
]

GOLDEN_PITCHER = 543210


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A raw pitch table from dicts; absent columns are null, pitch ids are numbered."""
    full = []
    for i, r in enumerate(rows):
        row = {f.name: None for f in RAW_PITCH_SCHEMA.fields}
        row.update({"game_pk": 1, "at_bat_number": 1, "pitch_number": i + 1, "batter": 1})
        row.update(r)
        full.append(tuple(row[f.name] for f in RAW_PITCH_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_PITCH_SCHEMA)


def golden_raw(spark: SparkSession, pitcher: int = GOLDEN_PITCHER) -> DataFrame:
    rows = [dict(zip(GOLDEN_COLUMNS, r), pitcher=pitcher) for r in GOLDEN_ROWS]
    return raw_frame(spark, rows)


def pitch(**kw) -> dict:
    """One clean-looking raw pitch with defaults, overridden by ``kw``."""
    base = {
        "game_date": "2023-05-01",
        "pitcher": 1,
        "pitch_type": "FF",
        "release_speed": 95.0,
        "release_spin_rate": 2300.0,
        "plate_x": 0.0,
        "plate_z": 2.5,
        "description": "ball",
        "balls": 0,
        "strikes": 0,
        "stand": "R",
    }
    base.update(kw)
    return base
