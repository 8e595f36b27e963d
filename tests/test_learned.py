"""Learned reports: codes for untyped pitches, chance of a miss, arsenal archetypes."""

from __future__ import annotations

import pytest
from builders import pitch, raw_frame
from pyspark.sql import functions as F

from pitchspark.operators import learned
from pitchspark.operators.cleaning import clean_pitches
from pitchspark.plans import loading, storage
from pitchspark.schema import PITCH_KEY


def test_untyped_pitch_gets_a_type_of_its_own_pitcher(spark):
    rows = [pitch(pitcher=1, pitch_type="FF", release_speed=95.0 + i % 3) for i in range(9)]
    rows += [pitch(pitcher=1, pitch_type="CH", release_speed=84.0 + i % 3) for i in range(9)]
    rows += [pitch(pitcher=2, pitch_type="SL", release_speed=84.0 + i % 3) for i in range(9)]
    untyped = {"release_speed": 85.0, "at_bat_number": 9}
    rows += [
        pitch(pitcher=1, pitch_type=None, pitch_number=1, **untyped),
        pitch(pitcher=1, pitch_type=None, pitch_number=1, **untyped),
        pitch(pitcher=2, pitch_type="", pitch_number=2, **untyped),
        pitch(pitcher=3, pitch_type=None, pitch_number=3, **untyped),
        pitch(pitcher=1, pitch_type=None, pitch_number=4, at_bat_number=9, release_speed=float("nan")),
    ]
    found = {r["pitch_number"]: r for r in learned.pitch_type_classifier(raw_frame(spark, rows)).collect()}
    assert {n: r["pitch_type"] for n, r in found.items() if n < 4} == {1: "CH", 2: "SL", 3: None}
    assert found[1]["likelihood"] > 0.99 and found[3]["likelihood"] is None
    assert found[4]["pitch_type"] in ("FF", "CH")


def test_type_without_readings_gains_nothing_from_it(spark):
    rows = [pitch(pitcher=1, pitch_type="FF", release_spin_rate=2300.0 + i % 5) for i in range(100)]
    rows += [pitch(pitcher=1, pitch_type="SL", release_spin_rate=None) for _ in range(10)]
    rows += [pitch(pitcher=2, pitch_type="SL", release_spin_rate=2600.0 + i % 5) for i in range(20)]
    rows += [pitch(pitcher=1, pitch_type=None, release_spin_rate=2301.0)]
    (found,) = learned.pitch_type_classifier(raw_frame(spark, rows)).collect()
    assert found["pitch_type"] == "FF" and found["likelihood"] > 0.9


def test_hidden_codes_are_found_again(spark, mid_dir):
    typed = loading.raw_pitches(spark, mid_dir).where("pitch_type != ''")
    hidden = F.pmod(F.xxhash64(*PITCH_KEY), F.lit(10)) == 0
    found = learned.pitch_type_classifier(
        typed.withColumn("pitch_type", F.when(~hidden, F.col("pitch_type")))
    ).withColumnRenamed("pitch_type", "found")
    both = found.join(typed.where(hidden).select(*PITCH_KEY, "pitch_type").distinct(), list(PITCH_KEY))
    assert both.agg(F.avg((F.col("found") == F.col("pitch_type")).cast("int"))).first()[0] > 0.85


def test_chances_after_a_season_store_was_written(spark, small_dir, tmp_path):
    storage.ingest(spark, f"{small_dir}/raw_pitches.parquet", str(tmp_path / "store"))
    out = learned.whiff_probability_model(loading.raw_pitches(spark, small_dir))
    assert out.where("whiff_probability between 0 and 1").count() == loading.clean(spark, small_dir).count()


def test_far_pitches_are_missed_more_often(spark):
    rows = [
        pitch(plate_x=x, description="swinging_strike" if (i < 8) == (abs(x) > 1) else "foul")
        for x in (-1.5, 0.0, 1.5)
        for i in range(10)
    ]
    rows += [pitch(plate_x=None, release_speed=None, balls=None)]
    out = learned.whiff_probability_model(raw_frame(spark, rows)).collect()
    assert len(out) == 31
    chance = {rows[r["pitch_number"] - 1]["plate_x"]: r["whiff_probability"] for r in out}
    assert chance[-1.5] == pytest.approx(0.8, abs=0.05) and chance[0.0] == pytest.approx(0.2, abs=0.05)


@pytest.mark.parametrize("description, chance", [("ball", None), ("foul", 0.0), ("swinging_strike", 1.0)])
def test_swings_of_one_kind_only(spark, description, chance):
    rows = [pitch(description=description) for _ in range(3)]
    out = learned.whiff_probability_model(raw_frame(spark, rows)).collect()
    assert [r["whiff_probability"] for r in out] == [chance if chance is None else pytest.approx(chance, abs=0.01)] * 3


def test_like_arsenals_share_a_cluster(spark):
    rows = [pitch(pitcher=p, pitch_type="FF" if p % 2 else "SL", release_speed=90.0 + p % 2) for p in range(8) for _ in range(4)]
    clean = clean_pitches(raw_frame(spark, rows))
    out = learned.arsenal_clusters(clean, 2).collect()
    assert {(r["pitcher"] % 2, r["cluster_size"], r["cluster_lead"]) for r in out} == {(1, 4, "FF"), (0, 4, "SL")}
    assert learned.arsenal_clusters(clean.limit(0)).collect() == []
