"""Tasks stay small when tables grow: more rows make more tasks, not larger ones."""

from __future__ import annotations

import pytest
from builders import pitch, raw_frame

from pitchspark import session
from pitchspark.operators import at_bats, cleaning, intervals, locations, staleness
from pitchspark.schema import FEED_SCHEMA

ROWS = 600


@pytest.fixture
def raw(spark, monkeypatch):
    """Pitches of many games, with tasks of 20 rows."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    return raw_frame(spark, [pitch(game_pk=i // 6, at_bat_number=1, pitch_number=i % 6, pitcher=i % 50) for i in range(ROWS)])


def as_feed(raw):
    rows = raw.selectExpr("game_pk * 10 + pitch_number as feed_seq", "timestamp'2024-06-01' as received_at", "*")
    return rows.select(*FEED_SCHEMA.names)


def tasks(df) -> int:
    return df.rdd.getNumPartitions()


def test_pitches_of_a_game(raw):
    assert tasks(at_bats._by_game(raw)) > ROWS // 20


def test_location_maps(raw):
    found = locations.adaptive_location_map(locations.pitch_locations(cleaning.clean_pitches(raw)))
    assert tasks(found) > ROWS // 20


def test_outdated_states(raw):
    assert tasks(staleness.outdated_states(raw, as_feed(raw))) > ROWS // 20


def test_interval_draws_see_one_pitcher_season_at_a_time(raw):
    plan = intervals.rate_intervals(cleaning.clean_pitches(raw))._jdf.queryExecution().toString()
    assert "FlatMapGroupsInArrow" in plan and "collect_list" not in plan
