"""Physical plans: no Python in the hot path, filters reach the scan, one scan per report."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from pitchspark.operators.sampling import first_levels
from pitchspark.plans import batch


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        batch.pitch_metrics,
        batch.summary_kpis,
        batch.count_grid,
        batch.matchup_pivot,
        batch.request_pitch_metrics,
        batch.request_locations,
        batch.location_sample,
        batch.player_search,
    ],
)
def test_no_python_evaluation(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pitch_metrics_reads_raw_once_with_pushed_filters(spark, small_dir):
    plan = plan_of(batch.pitch_metrics(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [IsNotNull(pitch_type), Not(EqualTo(pitch_type,)), In(stand, [L,R])]" in plan
    assert "ReadSchema: struct<game_date:string,pitcher:bigint,pitch_type:string" in plan


@pytest.mark.parametrize("job", [batch.summary_kpis, batch.request_summary_kpis])
def test_summary_kpis_scan_pitches_once_without_joins_on_pitches(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert plan.count("raw_pitches.parquet") <= 2
    assert plan.count("Exchange hashpartitioning") <= 6


def test_samples_start_from_the_highest_level_with_enough_rows(spark):
    counts = [("a", 0, 50), ("a", 1, 25), ("a", 2, 12), ("a", 4, 9), ("b", 3, 2)]
    levels = spark.createDataFrame(counts, "k string, _level int, _rows long")
    for n, want in ((9, {"a": 4, "b": 3}), (22, {"a": 1, "b": 3}), (1000, {"a": 0, "b": 3})):
        found = first_levels(levels, ["k"], F.lit(n)).collect()
        assert {r["k"]: r["_from"] for r in found} == want


def test_season_totals_use_plain_hash_aggregates_on_pitches(spark, small_dir):
    plan = plan_of(batch.season_totals(spark, small_dir))
    assert "collect_set" not in plan
    assert "game_date" in plan.split("partial_count")[-1]


def test_command_line_lists_every_report():
    from pitchspark.__main__ import report_jobs

    jobs = report_jobs()
    assert {"pitch_metrics", "filtered_report", "season_metrics_publish", "parse_game_date"} <= set(jobs)
    assert "merge_feed" not in jobs and "most_asked_name" not in jobs


def test_command_line_run_writes_the_report(spark, small_dir, tmp_path):
    from pitchspark.__main__ import main

    out = str(tmp_path / "kpis")
    assert main(["run", "summary_kpis", "--tables", small_dir, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == batch.summary_kpis(spark, small_dir).count()
