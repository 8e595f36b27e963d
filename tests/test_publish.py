"""Published season tables equal the direct reports; whole request reports nest them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchspark.plans import batch, loading, publish


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def published(spark, mid_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("published"))
    return publish.publish_season_tables(loading.clean(spark, mid_dir), out)


@pytest.mark.parametrize("name", publish.PUBLISHED_TABLES)
def test_published_tables_equal_direct_reports(spark, mid_dir, published, name):
    direct = getattr(batch, name)(spark, mid_dir)
    stored = spark.read.parquet(published[name]).select(*direct.columns)
    assert rows(stored) == rows(direct)


def test_republishing_one_season_leaves_others(spark, mid_dir, published):
    before = rows(spark.read.parquet(published["pitch_metrics"]))
    out = published["pitch_metrics"].rsplit("/", 1)[0]
    publish.publish_season_tables(loading.clean(spark, mid_dir), out, seasons=[2021])
    assert rows(spark.read.parquet(published["pitch_metrics"])) == before


def test_filtered_report_nests_the_request_tables(spark, mid_dir):
    report = publish.filtered_report_job(spark, mid_dir).cache()
    valid = batch.request_validation(spark, mid_dir).where("valid")
    assert rows(report.select("request_id", "pitch_count")) == rows(valid.select("request_id", "pitch_count"))
    for section, table in (
        ("arsenal", batch.request_pitch_metrics),
        ("count_leaders", batch.request_dominant_pitch),
        ("matchups", batch.request_matchup_metrics),
    ):
        direct = table(spark, mid_dir)
        flat = report.select("request_id", F.explode(section).alias("a")).select("request_id", "a.*")
        assert rows(flat.select(*direct.columns)) == rows(direct), section
    kpis = batch.request_summary_kpis(spark, mid_dir)
    assert rows(report.where("total_pitches is not null").select(*kpis.columns)) == rows(kpis)
    warning = batch.request_side_warning(spark, mid_dir).select("request_id", "message").where("message is not null")
    assert rows(report.select("request_id", "side_warning").where("side_warning is not null")) == rows(warning)
    pts = report.select("request_id", F.size("locations").alias("n"))
    caps = batch.request_locations(spark, mid_dir).groupBy("request_id").count()
    joined = pts.join(caps, "request_id", "left").where(F.coalesce("count", F.lit(0)) != F.greatest("n", F.lit(0)))
    assert joined.count() == 0
