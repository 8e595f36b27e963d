"""Pitch pairs, batters met again and league standings on pitches worked by hand."""

from __future__ import annotations

from builders import pitch, raw_frame

from pitchspark.operators import at_bats, standings
from pitchspark.operators.cleaning import clean_pitches


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_dropped_pitch_is_not_bridged(spark):
    rows = [
        pitch(pitch_number=1, pitch_type="FF"),
        pitch(pitch_number=2, pitch_type="SL", description="swinging_strike"),
        pitch(pitch_number=3, pitch_type=None),
        pitch(pitch_number=4, pitch_type="FF"),
        pitch(pitch_number=5, pitch_type="FF", description="foul"),
        # Another pitcher finishes the at-bat; another at-bat starts.
        pitch(pitch_number=6, pitcher=2),
        pitch(at_bat_number=2, pitch_number=6),
    ]
    assert rows_of(at_bats.pitch_sequencing(raw_frame(spark, rows + rows[:2]))) == [
        (1, 2023, "FF", "FF", 1, 50.0, 0.0),
        (1, 2023, "FF", "SL", 1, 50.0, 100.0),
    ]


def test_an_at_bat_without_clean_pitches_counts_as_faced(spark):
    rows = [
        pitch(at_bat_number=1, pitch_number=1, release_speed=95.0),
        pitch(at_bat_number=1, pitch_number=2, release_speed=None, description="foul"),
        pitch(at_bat_number=5, pitch_number=1, pitch_type=""),
        pitch(at_bat_number=9, pitch_number=1, release_speed=93.0, description="swinging_strike"),
        pitch(at_bat_number=9, pitch_number=2, batter=7, release_speed=96.0),
    ]
    assert rows_of(at_bats.times_through_order(raw_frame(spark, rows + rows[:1]))) == [
        (1, 2023, 1, 3, 2, 1, 0, 0.0, 95.5),
        (1, 2023, 3, 1, 1, 1, 1, 100.0, 93.0),
    ]


def test_equal_means_stand_equally(spark):
    # Pitchers 1 and 2 average 95.1 over different numbers of pitches; 4 has too few to count.
    speeds = {1: [95.1] * 50, 2: [95.0, 95.2] * 30, 3: [95.2] * 50, 4: [80.0] * 49, 5: [None] * 50}
    rows = [pitch(pitcher=p, release_speed=v) for p, values in speeds.items() for v in values]
    out = standings.pitch_league_standing(clean_pitches(raw_frame(spark, rows)))
    assert rows_of(out.select("pitcher", "peers", "velocity_standing", "called_strike_standing", "whiff_standing")) == [
        (1, 4, 0.0, 0.0, None),
        (2, 4, 0.0, 0.0, None),
        (3, 4, 100.0, 0.0, None),
        (5, 4, None, 0.0, None),
    ]


def test_a_single_pitcher_has_no_standing(spark):
    (r,) = standings.pitch_league_standing(clean_pitches(raw_frame(spark, [pitch()] * 50))).collect()
    assert (r["peers"], r["velocity_standing"]) == (1, None)
