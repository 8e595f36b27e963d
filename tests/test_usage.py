"""Usage reports and plate cells on small pitch tables worked by hand."""

from __future__ import annotations

import pytest
from builders import pitch, raw_frame

from pitchspark.operators import arsenal, locations, players, usage
from pitchspark.operators.cleaning import clean_pitches


def clean_of(spark, rows):
    return clean_pitches(raw_frame(spark, rows))


def values(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_mix_drift_bridges_a_missed_year(spark):
    rows = [pitch(game_date="2020-05-01", pitch_type=t) for t in ("FF", "FF", "FF", "SL")]
    rows += [pitch(game_date="2022-05-01", pitch_type=t) for t in ("FF", "CH", "CH")]
    drift = usage.pitch_mix_drift(arsenal.usage_share(clean_of(spark, rows)))
    assert values(drift, "season", "prior_season", "pitch_type", "count", "prior_count", "drift", "change") == [
        (2022, 2020, "CH", 2, 0, 66.7, "added"),
        (2022, 2020, "FF", 1, 3, -41.7, "kept"),
        (2022, 2020, "SL", 0, 1, -25.0, "dropped"),
    ]


def test_full_count_belongs_to_both_kinds(spark):
    rows = [
        pitch(pitch_type="FF", strikes=2, balls=3),
        pitch(pitch_type="FF"),
        pitch(pitch_type="SL", strikes=2),
        pitch(pitch_type="SL", strikes=None, balls=None),
        pitch(pitch_type="CH", strikes=2),
    ]
    out = usage.count_leverage_usage(clean_of(spark, rows))
    assert values(out, "pitch_type", "count", "uso_pct", "two_strike_pct", "two_strike_diff", "three_ball_pct", "three_ball_diff") == [
        ("CH", 1, 20.0, 33.3, 13.3, 0.0, -20.0),
        ("FF", 2, 40.0, 33.3, -6.7, 100.0, 60.0),
        ("SL", 2, 40.0, 33.3, -6.7, 0.0, -40.0),
    ]
    calm = usage.count_leverage_usage(clean_of(spark, [pitch()])).first()
    assert calm["two_strike_pct"] is None and calm["two_strike_diff"] is None


def test_plate_discipline(spark):
    rows = [
        pitch(zone=1, description="swinging_strike"),
        pitch(zone=9, description="foul"),
        pitch(zone=11, description="swinging_strike"),
        pitch(zone=14),
        pitch(zone=13),
        pitch(zone=10),
        pitch(zone=None, description="foul"),
    ]
    (r,) = usage.plate_discipline(clean_of(spark, rows)).collect()
    assert (r["in_zone"], r["outside"], r["zone_pct"], r["chase_rate"]) == (2, 3, 40.0, 33.3)
    assert (r["zone_whiff_rate"], r["chase_whiff_rate"]) == (50.0, 100.0)


def test_density_counts_every_point_of_a_large_season(spark):
    x = [0.0, 0.24, 0.25, -0.01]
    rows = [pitch(plate_x=x[i % 4], plate_z=1.0, description="called_strike") for i in range(2000)]
    where = locations.pitch_locations(clean_of(spark, rows + [pitch(plate_x=None)]))
    cells = locations.location_density(where)
    assert values(cells, "outcome", "cell_x", "cell_z", "pitches") == [
        ("called_strike", -1, 4, 500),
        ("called_strike", 0, 4, 1000),
        ("called_strike", 1, 4, 500),
    ]


def test_sample_with_one_pitcher_holding_most_rows(spark):
    rows = [pitch(pitcher=1, plate_x=i / 1000) for i in range(3000)] + [pitch(pitcher=2)] * 7
    where = locations.pitch_locations(clean_of(spark, rows))
    drawn = locations.location_sample(where, n=200)
    assert {r["pitcher"]: r["count"] for r in drawn.groupBy("pitcher").count().collect()} == {1: 200, 2: 7}
    assert drawn.where("pitcher = 1").distinct().count() == 200


def test_names_are_found_by_their_beginnings(spark):
    people = [
        ("a", 1, "Ana", "Rivers", 2020),
        ("b", 2, None, " River ", 2019),
        ("c", 3, "Ana", "Rivers", 2014),
        ("d", 4, "Bo", "Stone", 2021),
    ]
    registry = spark.createDataFrame(
        people, "key_person string, key_mlbam long, name_first string, name_last string, mlb_played_last int"
    )
    asked = [(1, "RIV"), (2, "an ri"), (3, "ri"), (4, "river"), (5, "Ana x rivers"), (6, "   ")]
    log = spark.createDataFrame(asked, "lookup_id long, query_text string")
    found = players.partial_name_lookup(log, registry)
    assert values(found, "lookup_id", "key_person", "full_match") == [
        (1, "a", False), (1, "b", False), (2, "a", False), (4, "a", False), (4, "b", True), (5, "a", True),
    ]


@pytest.mark.parametrize("text", ["2023-5", "2023", "2023-05-01 junk", "2023-02-30"])
def test_dates_in_another_form_fail_the_job(spark, text):
    with pytest.raises(Exception, match="not a date"):
        clean_of(spark, [pitch(game_date=text)]).collect()
