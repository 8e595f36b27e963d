"""A hand-worked pitcher-season: 15 raw rows, 10 clean, every report checked.

The FF means are 95.25 mph and 2300.5 rpm, so half-up rounding would fail.
"""

from __future__ import annotations

import pytest
from builders import golden_raw

from pitchspark.operators import (
    arsenal,
    cleaning,
    counts,
    locations,
    matchups,
    quality,
)


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_pitches(golden_raw(spark)).cache()


def by_type(df):
    return {r["pitch_type"]: r.asDict() for r in df.collect()}


def test_cleaning_keeps_ten_rows(clean):
    assert clean.count() == 10
    assert {r["season"] for r in clean.collect()} == {2023}


def test_pitch_metrics(clean):
    m = by_type(arsenal.pitch_metrics(clean))
    want = {
        "FF": ("4-Seam Fastball", 5, 50.0, 95.2, 2300, 50.0, 20.0, 0.0, 1, 1),
        "SL": ("Slider", 3, 30.0, 86.0, 2502, 66.7, 0.0, 50.0, 2, 2),
        "CH": ("Changeup", 1, 10.0, 88.0, 1800, 0.0, 0.0, None, None, 3),
        "ZZ": ("ZZ", 1, 10.0, None, None, None, 0.0, None, None, 4),
    }
    cols = (
        "pitch_name_clean",
        "count",
        "uso_pct",
        "avg_velocity",
        "avg_spin_rate",
        "whiff_rate",
        "called_strike_pct",
        "put_away_rate",
        "two_strike_count",
        "rank",
    )
    assert set(m) == set(want)
    for t, values in want.items():
        assert tuple(m[t][c] for c in cols) == values, t


def test_count_distribution_and_dominant(clean):
    dist = counts.count_distribution(clean)
    got = sorted(
        (r["balls"], r["strikes"], r["pitch_type"], r["count"], r["total_in_count"], r["pct_in_count"])
        for r in dist.collect()
    )
    assert got == [
        (0, 0, "FF", 2, 3, 66.7),
        (0, 0, "SL", 1, 3, 33.3),
        (0, 1, "FF", 1, 1, 100.0),
        (0, 2, "SL", 1, 1, 100.0),
        (1, 1, "CH", 1, 1, 100.0),
        (3, 2, "FF", 1, 2, 50.0),
        (3, 2, "SL", 1, 2, 50.0),
        (4, 1, "ZZ", 1, 1, 100.0),
    ]
    dom = sorted(
        (r["balls"], r["strikes"], r["pitch_type"]) for r in counts.dominant_pitch(dist).collect()
    )
    assert dom == [(0, 0, "FF"), (0, 1, "FF"), (0, 2, "SL"), (1, 1, "CH"), (3, 2, "FF"), (4, 1, "ZZ")]


def test_matchup_metrics(clean):
    got = sorted(
        (
            r["pitch_type"],
            r["stand"],
            r["count"],
            r["total_swings"],
            r["total_whiffs"],
            r["avg_velocity"],
            r["uso_pct"],
            r["whiff_rate"],
        )
        for r in matchups.matchup_metrics(clean).collect()
    )
    assert got == [
        ("CH", "R", 1, 1, 0, 88.0, 16.7, 0.0),
        ("FF", "L", 2, 0, 0, 94.0, 50.0, None),
        ("FF", "R", 3, 2, 1, 95.7, 50.0, 50.0),
        ("SL", "L", 2, 2, 1, 86.5, 50.0, 50.0),
        ("SL", "R", 1, 1, 1, 85.0, 16.7, 100.0),
        ("ZZ", "R", 1, 0, 0, None, 16.7, None),
    ]


def test_validation_says_too_few(spark):
    (v,) = quality.sample_validation(golden_raw(spark)).collect()
    assert (v["valid"], v["pitch_count"]) == (False, 10)
    assert v["message"] == "Only 10 pitches found. Minimum 50 required for reliable analysis."


@pytest.mark.parametrize("result_filter,expected", [("all", 9), ("whiff", 3), ("strike", 4), ("hit", 1)])
def test_location_filters(clean, result_filter, expected):
    assert locations.pitch_locations(clean, None, result_filter).count() == expected


def test_count_grid(clean):
    grid = counts.count_grid(counts.dominant_pitch(counts.count_distribution(clean))).collect()
    assert len(grid) == 12
    filled = sorted((r["balls"], r["strikes"], r["label"]) for r in grid if r["pitch_type"])
    assert filled == [(0, 0, "FF 67%"), (0, 1, "FF 100%"), (0, 2, "SL 100%"), (1, 1, "CH 100%"),
                      (3, 2, "FF 50%")]
    empty = [r for r in grid if r["pitch_type"] is None]
    assert all(r["pct_in_count"] == 0.0 and r["label"] == "" for r in empty)
