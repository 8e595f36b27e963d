"""Edge cases of the metric rules: empty denominators, NaN, thresholds, names, rounding."""

from __future__ import annotations

import pytest
from builders import pitch, raw_frame
from pyspark.sql import functions as F

from pitchspark.functions.outcomes import PITCH_TYPE_NAMES
from pitchspark.operators import (
    arsenal,
    cleaning,
    counts,
    filters,
    matchups,
    players,
    quality,
)


def clean_of(spark, rows):
    return cleaning.clean_pitches(raw_frame(spark, rows))


def test_no_two_strike_pitch_in_group(spark):
    c = clean_of(spark, [pitch(pitch_type="FF"), pitch(pitch_type="SL", strikes=1)])
    rows = arsenal.pitch_metrics(c).collect()
    assert all(r["two_strike_count"] == 0 and r["put_away_rate"] is None for r in rows)


def test_two_strike_null_when_another_type_had_one(spark):
    c = clean_of(spark, [pitch(pitch_type="FF", strikes=2), pitch(pitch_type="SL")])
    m = {r["pitch_type"]: r for r in arsenal.pitch_metrics(c).collect()}
    assert m["FF"]["two_strike_count"] == 1 and m["SL"]["two_strike_count"] is None


def test_nan_counts_as_missing(spark):
    nan = float("nan")
    with_nan = clean_of(spark, [pitch(release_speed=nan, plate_x=nan), pitch(release_speed=90.0)])
    with_null = clean_of(spark, [pitch(release_speed=None, plate_x=None), pitch(release_speed=90.0)])
    a = arsenal.pitch_metrics(with_nan).collect()
    b = arsenal.pitch_metrics(with_null).collect()
    assert a == b and a[0]["avg_velocity"] == 90.0


@pytest.mark.parametrize("n,valid,message", [
    (49, False, "Only 49 pitches found. Minimum 50 required for reliable analysis."),
    (50, True, "OK"),
])
def test_validation_threshold(spark, n, valid, message):
    (v,) = quality.sample_validation(raw_frame(spark, [pitch()] * n)).collect()
    assert (v["valid"], v["message"], v["pitch_count"]) == (valid, message, n)


def test_validation_reports_season_without_clean_rows(spark):
    raw = raw_frame(spark, [pitch(game_date="2023-11-01")])
    (v,) = quality.sample_validation(raw).collect()
    assert (v["valid"], v["pitch_count"]) == (False, 0)
    assert v["message"] == "No data found for this pitcher and season."


@pytest.mark.parametrize("n,warn", [(0, True), (19, True), (20, False)])
def test_small_split_threshold(spark, n, warn):
    rows = [pitch(stand="L")] * n + [pitch(stand="R")]
    c = clean_of(spark, rows)
    w = {r["side"]: r for r in quality.small_split_warning(c).collect()}
    assert w["L"]["warn"] is warn and w["L"]["side_pitches"] == n
    if warn:
        assert w["L"]["message"] == (
            f"Only {n} pitches against left-handed batters. Consider switching to 'All'."
        )
    else:
        assert w["L"]["message"] is None


def test_matchup_share_rounds_the_exact_double(spark):
    rows = [pitch(pitch_type="SL")] * 3 + [pitch(pitch_type="FF")] * 1997
    c = clean_of(spark, rows)
    a6 = {r["pitch_type"]: r["uso_pct"] for r in arsenal.pitch_metrics(c).collect()}
    a8 = {r["pitch_type"]: r["uso_pct"] for r in matchups.matchup_metrics(c).collect()}
    assert a6["SL"] == 0.2 and a8["SL"] == 0.1


def test_grid_label_rounds_half_to_even(spark):
    rows = [pitch(pitch_type="FF")] * 5 + [pitch(pitch_type="SL")] * 3
    c = clean_of(spark, rows)
    grid = counts.count_grid(counts.dominant_pitch(counts.count_distribution(c)))
    labels = [r["label"] for r in grid.where("balls = 0 AND strikes = 0").collect()]
    assert labels == ["FF 62%"]


def test_empty_type_list_and_unknown_outcome_keep_all(spark):
    c = clean_of(spark, [pitch(), pitch(description="foul")])
    assert filters.filter_pitch_types(c, []).count() == 2
    assert filters.filter_pitch_types(c, None).count() == 2
    assert filters.filter_outcome(c, "nonsense").count() == 2
    assert filters.filter_outcome(c, None).count() == 2


def test_missing_and_surplus_columns(spark):
    raw = raw_frame(spark, [pitch()]).drop("zone").withColumn("surplus", F.lit(1))
    projected = cleaning.project_columns(raw)
    assert "zone" not in projected.columns and "surplus" not in projected.columns
    assert cleaning.clean_pitches(raw).count() == 1


def test_every_code_named_and_unknown_names_itself(spark):
    rows = [pitch(pitch_type=c) for c in [*PITCH_TYPE_NAMES, "ff", " FF", "QQ"]]
    names = {r["pitch_type"]: r["pitch_name_clean"] for r in cleaning.pitch_names(raw_frame(spark, rows)).collect()}
    for code, name in PITCH_TYPE_NAMES.items():
        assert names[code] == name
    assert names["ff"] == "ff" and names[" FF"] == " FF" and names["QQ"] == "QQ"


def test_recent_players_threshold(spark):
    reg = spark.createDataFrame(
        [("a", 1, "X", "Y", 2014), ("b", 2, "X", "Y", 2015), ("c", 3, "X", "Y", None)],
        "key_person string, key_mlbam bigint, name_first string, name_last string, mlb_played_last int",
    )
    assert [r["key_mlbam"] for r in players.recent_players(reg).collect()] == [2]


def test_search_terms(spark):
    # Names made up for the test.
    reg = spark.createDataFrame(
        [("p1", 1, "Sam", "Birch", 2020), ("p2", 2, "Alex", "Birch", 2020),
         ("p3", 3, "Sam", "Van Birch", 2020), ("p4", 4, "sam ", " BIRCH", 2020)],
        "key_person string, key_mlbam bigint, name_first string, name_last string, mlb_played_last int",
    )

    def ids(q):
        return sorted(r["key_mlbam"] for r in players.player_search(reg, q).collect())

    assert ids("Birch") == [1, 2, 4]
    assert ids("Sam Birch") == [1, 4]
    assert ids("  sam   q  BIRCH ") == [1, 4]
    assert ids("Bi") == [] and ids("   ") == [] and ids("\t\t\t") == []


def test_bad_game_date_fails_the_job(spark):
    raw = raw_frame(spark, [pitch(game_date="not a date")])
    with pytest.raises(Exception, match="game_date is not a date"):
        cleaning.clean_pitches(raw).collect()


def test_validation_of_data_without_pitch_types(spark):
    raw = raw_frame(spark, [pitch()] * 60).drop("pitch_type")
    (v,) = quality.sample_validation(raw).collect()
    assert (v["valid"], v["pitch_count"], v["message"]) == (
        False, 0, quality.NO_TYPE_COLUMN_MESSAGE
    )
