"""Random raw tables (nulls, NaN, odd codes and sides, dates outside the window,
repeated rows) give the same reports as the reference SQL."""

from __future__ import annotations

import math

import pytest
from builders import raw_frame
from support import assert_same_rows, duck
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitchspark.operators import  quality

DATES = ["2023-03-19", "2023-03-20", "2023-06-01", "2023-10-05", "2023-10-06", "2024-04-02"]
CODES = ["FF", "SL", "CH", "ff", " FF", "", None, "ZZ"]
OUTCOMES = ["ball", "called_strike", "foul", "foul_tip", "swinging_strike", "missed_bunt",
            "bunt_foul_tip", "hit_into_play", None]
SPEEDS = [None, math.nan, 88.1, 90.25, 95.3, 95.2]

row = st.fixed_dictionaries({
    "game_date": st.sampled_from(DATES),
    "pitcher": st.sampled_from([1, 2, 3]),
    "pitch_type": st.sampled_from(CODES),
    "release_speed": st.sampled_from(SPEEDS),
    "release_spin_rate": st.sampled_from([None, math.nan, 2200.0, 2301.0]),
    "plate_x": st.sampled_from([None, math.nan, -0.5, 0.0, 1.25]),
    "plate_z": st.sampled_from([None, 2.0, 3.5]),
    "description": st.sampled_from(OUTCOMES),
    "balls": st.sampled_from([None, 0, 1, 3, 4]),
    "strikes": st.sampled_from([None, 0, 1, 2]),
    "stand": st.sampled_from(["L", "R", "S", "l", None]),
    "events": st.sampled_from([None, "strikeout", "strikeout_double_play", "single"]),
})


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=40))
def test_validation_matches_sql(spark, tmp_path, rows):
    folder = tmp_path / f"v{abs(hash(str(rows))) % 10**8}"
    raw_frame(spark, rows).write.mode("overwrite").parquet(str(folder / "raw_pitches.parquet"))
    con = duck(str(folder), tables=("raw_pitches",))
    raw = spark.read.parquet(str(folder / "raw_pitches.parquet"))
    assert_same_rows(quality.sample_validation(raw), con, quality.SAMPLE_VALIDATION_SQL)
