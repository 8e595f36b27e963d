"""Stores when nothing is left of their input, and deliveries that are sent again later."""

from __future__ import annotations

import datetime

from builders import pitch, raw_frame

from pitchspark.operators.cleaning import clean_pitches
from pitchspark.plans import publish


def test_republishing_an_emptied_season_removes_its_rows(spark, tmp_path):
    out = str(tmp_path / "published")
    rows = [pitch(game_date=f"{year}-05-01") for year in (2021, 2022)]
    publish.publish_season_tables(clean_pitches(raw_frame(spark, rows)), out)
    left = clean_pitches(raw_frame(spark, rows[1:]))
    paths = publish.publish_season_tables(left, out, seasons=[2021])
    for path in paths.values():
        assert [r["season"] for r in spark.read.parquet(path).select("season").distinct().collect()] == [2022]
