"""Laws that hold for any input: counts nest, shares add up, groups are isolated,
samples have the promised size and do not depend on partitioning."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchspark.operators import arsenal, counts, locations, matchups
from pitchspark.plans import loading


@pytest.fixture(scope="module")
def clean(spark, mid_dir):
    return loading.clean(spark, mid_dir).cache()


def test_whiffs_within_swings_within_pitches(clean):
    totals = arsenal.pitch_type_totals(clean)
    assert totals.where(
        (F.col("total_whiffs") > F.col("total_swings")) | (F.col("total_swings") > F.col("count"))
    ).count() == 0


def test_shares_add_to_hundred(clean):
    sums = arsenal.pitch_metrics(clean).groupBy("pitcher", "season").agg(
        F.sum("uso_pct").alias("s"), F.count(F.lit(1)).alias("k")
    )
    # Each share is off by at most 0.05 after rounding.
    assert sums.where(F.abs(F.col("s") - 100) > F.col("k") * 0.05 + 1e-9).count() == 0


def test_grid_has_twelve_cells_per_group(clean):
    grid = counts.count_grid(counts.dominant_pitch(counts.count_distribution(clean)))
    per = grid.groupBy("pitcher", "season").count()
    assert per.where("count != 12").count() == 0


def test_groups_are_isolated(clean):
    """Running over all groups equals running over each group alone."""
    keys = [tuple(r) for r in clean.select("pitcher", "season").distinct().orderBy("pitcher", "season").take(4)]
    together = arsenal.pitch_metrics(clean)
    for p, s in keys:
        one = clean.where((F.col("pitcher") == p) & (F.col("season") == s))
        alone = sorted(map(tuple, arsenal.pitch_metrics(one).collect()))
        part = sorted(map(tuple, together.where((F.col("pitcher") == p) & (F.col("season") == s)).collect()))
        assert alone == part
        m_alone = sorted(map(tuple, matchups.matchup_metrics(one).collect()))
        m_part = sorted(
            map(tuple, matchups.matchup_metrics(clean).where((F.col("pitcher") == p) & (F.col("season") == s)).collect())
        )
        assert m_alone == m_part


@pytest.mark.parametrize("cap", [100, 250])
def test_location_sample_size_and_subset(clean, cap):
    locs = locations.pitch_locations(clean)
    sample = locations.location_sample(locs, n=cap)
    sizes = {(r[0], r[1]): r[2] for r in locs.groupBy("pitcher", "season").count().collect()}
    got = {(r[0], r[1]): r[2] for r in sample.groupBy("pitcher", "season").count().collect()}
    assert got == {k: min(v, cap) for k, v in sizes.items()}
    full = Counter(map(tuple, locs.collect()))
    drawn = Counter(map(tuple, sample.collect()))
    assert all(full[row] >= n for row, n in drawn.items())


def test_location_sample_ignores_partitioning(clean):
    locs = locations.pitch_locations(clean)
    a = sorted(map(tuple, locations.location_sample(locs.repartition(1), n=150).collect()))
    b = sorted(map(tuple, locations.location_sample(locs.repartition(13, "stand"), n=150).collect()))
    assert a == b
