"""The clean pitch store: whole-season replacement, reruns, empty seasons, CSV input."""

from __future__ import annotations

import pytest
from builders import pitch, raw_frame
from pyspark.sql import functions as F

from pitchspark.operators import cleaning
from pitchspark.plans import loading, storage
from pitchspark.sources.tables import read_raw_pitches, table_path


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_season_refresh_job_is_idempotent(spark, small_dir):
    a = rows(storage.season_refresh(spark, small_dir))
    b = rows(storage.season_refresh(spark, small_dir))
    assert a == b == rows(loading.clean(spark, small_dir).where("season IN (2023, 2024)"))


def test_csv_export_binds_by_header(spark, small_dir, tmp_path):
    raw = loading.raw_pitches(spark, small_dir)
    path = str(tmp_path / "csv")
    # Columns reversed and one extra, to check binding by name rather than position.
    raw.select(*reversed(raw.columns), F.lit("x").alias("extra")).write.option("header", True).csv(path)
    from_csv = cleaning.clean_pitches(read_raw_pitches(spark, path, fmt="csv"))
    assert rows(from_csv) == rows(loading.clean(spark, small_dir))


def test_quarantine_and_clean_account_for_every_row(spark, small_dir):
    raw = read_raw_pitches(spark, table_path(small_dir, "raw_pitches"))
    q = storage.pitch_quarantine(spark, small_dir).count()
    assert q + loading.clean(spark, small_dir).count() == raw.count()


def test_integers_written_as_decimals_in_csv(spark, tmp_path):
    path = str(tmp_path / "csv")
    df = raw_frame(spark, [pitch()]).select(
        *[F.col(c).cast("double").alias(c) if c in ("balls", "strikes") else F.col(c)
          for c in raw_frame(spark, [pitch()]).columns]
    )
    df.write.option("header", True).csv(path)
    (r,) = read_raw_pitches(spark, path, fmt="csv").collect()
    assert (r["balls"], r["strikes"]) == (0, 0)
