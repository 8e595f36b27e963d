"""Corrections change only the pitcher-seasons that deliveries touch, and only once."""

from __future__ import annotations

from builders import pitch, raw_frame
from pyspark.sql import functions as F

from pitchspark.plans import restatement
from pitchspark.session import fresh_dir


def write_tables(spark, rows, delivered):
    """A folder with an export and a feed made up for the test."""
    folder = fresh_dir(spark, "tables")
    raw_frame(spark, rows).write.parquet(f"{folder}/raw_pitches.parquet")
    feed = raw_frame(spark, delivered).withColumn("received_at", F.lit("2023-06-01").cast("timestamp"))
    feed.withColumn("feed_seq", F.col("pitch_number").cast("long")).write.parquet(f"{folder}/pitch_feed.parquet")
    return folder


def test_a_revision_moves_a_pitch_to_another_pitcher(spark):
    rows = [
        pitch(game_pk=1, pitch_number=1, pitch_type="FF", release_speed=90.0),
        pitch(game_pk=1, pitch_number=2, pitch_type="SL", release_speed=80.0),
        pitch(game_pk=2, pitcher=2, pitch_number=1, pitch_type="FF"),
        pitch(game_pk=3, pitcher=3, pitch_number=1, pitch_type="FF"),
    ]
    # Pitch 2 of game 1 was thrown by pitcher 2.
    revised = [pitch(game_pk=1, pitcher=2, pitch_number=2, pitch_type="SL", release_speed=81.0)]
    folder = write_tables(spark, rows + rows[:1], revised * 2)
    out = fresh_dir(spark, "restated")
    columns = ["pitcher", "pitch_type", "old_count", "new_count", "old_uso_pct", "new_uso_pct", "new_mean_velocity"]
    want = [
        (1, "FF", 1, 1, 50.0, 100.0, 90.0),
        (1, "SL", 1, 0, 50.0, None, None),
        (2, "FF", 1, 1, 100.0, 50.0, 95.0),
        (2, "SL", 0, 1, None, 50.0, 81.0),
    ]
    stored = []
    for _ in range(2):
        report = restatement.restate(spark, folder, out)
        assert sorted(tuple(r) for r in report.select(columns).collect()) == want
        table = spark.read.parquet(f"{out}/pitch_metrics").select("pitcher", "season", "pitch_type", "count")
        stored.append(sorted(tuple(r) for r in table.collect()))
    assert stored[0] == stored[1] == [(1, 2023, "FF", 1), (2, 2023, "FF", 1), (2, 2023, "SL", 1), (3, 2023, "FF", 1)]
