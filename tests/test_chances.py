"""Strikeout chances, rate intervals and stored batter summaries, each by a second way."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import product
from math import exp, factorial

import pytest
from builders import pitch, raw_frame
from pyspark.sql import functions as F

from pitchspark.operators import at_bats, cleaning, intervals, league
from pitchspark.plans import batch, loading


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_strikeout_chances_are_means_of_what_follows(spark, folder, request):
    tables = request.getfixturevalue(folder)
    at_bat = defaultdict(dict)
    for r in loading.raw_pitches(spark, tables).collect():
        if "03-20" <= r.game_date[5:] <= "10-05":
            at_bat[r.pitcher, int(r.game_date[:4]), r.game_pk, r.at_bat_number][r.pitch_number] = r
    chance = {(r.pitcher, r.season, r.balls, r.strikes): r for r in batch.strikeout_chance_by_count(spark, tables).collect()}
    means = defaultdict(list)
    for (pitcher, season, *_), pitches in at_bat.items():
        end = float(any(p.events == "strikeout" for p in pitches.values()))
        counts = [(p.balls, p.strikes) for _, p in sorted(pitches.items()) if p.balls in range(4) and p.strikes in range(3)]
        for i, count in enumerate(counts):
            after = chance[pitcher, season, *counts[i + 1]].strikeout_chance if i + 1 < len(counts) else end
            means[pitcher, season, *count].append(after)
    assert means.keys() == chance.keys()
    for key, r in chance.items():
        assert r.pitches == len(means[key])
        assert r.strikeout_chance == pytest.approx(sum(means[key]) / len(means[key]), abs=1e-9)


def test_strikeout_chance_of_a_worked_at_bat(spark):
    # Two at-bats: 0-0, 0-1, strikeout; and 0-0, 1-0, 0-1 (as recorded), walk.
    rows = [
        pitch(at_bat_number=1, pitch_number=1),
        pitch(at_bat_number=1, pitch_number=2, strikes=1, events="strikeout", stand="S"),
        pitch(at_bat_number=2, pitch_number=1),
        pitch(at_bat_number=2, pitch_number=2, balls=1, pitch_type=None),
        pitch(at_bat_number=2, pitch_number=3, strikes=1, events="walk"),
        pitch(at_bat_number=2, pitch_number=4, balls=4),
    ]
    found = at_bats.strikeout_chance_by_count(raw_frame(spark, rows + rows[:2])).collect()
    assert {(r.balls, r.strikes): (r.pitches, r.strikeout_chance) for r in found} == {(0, 0): (2, 0.5), (1, 0): (1, 0.5), (0, 1): (2, 0.5)}


def test_interval_ends_among_all_draws(spark):
    days = [(4, 1), (10, 6), (3, 0), (8, 3)]  # swings and misses of four game days
    rows = [
        pitch(game_date=f"2023-05-0{d + 1}", description="swinging_strike" if i < missed else "foul", strikes=2 * (i < 2), events="strikeout" if i == 0 else None)
        for d, (swings, missed) in enumerate(days)
        for i in range(swings)
    ]
    clean = cleaning.clean_pitches(raw_frame(spark, rows + [pitch(pitch_type="SL")]))
    found = {r.pitch_type: r for r in intervals.rate_intervals(clean).collect()}
    assert tuple(found["SL"])[3:] == (None,) * 6
    chance, total = Counter(), 0.0
    for times in product(range(8), repeat=len(days)):
        if any(times):
            p = 1.0
            for k in times:
                p *= exp(-1) / factorial(k)
            rate = 100 * sum(k * m for k, (_, m) in zip(times, days)) / sum(k * s for k, (s, _) in zip(times, days))
            chance[rate] += p
            total += p
    low, high = found["FF"].whiff_low, found["FF"].whiff_high

    def share(fits):
        return sum(p for rate, p in chance.items() if fits(rate)) / total

    assert share(lambda r: r < low - 1e-3) <= 0.045 and share(lambda r: r <= low + 1e-3) >= 0.005
    assert share(lambda r: r > high + 1e-3) <= 0.045 and share(lambda r: r >= high - 1e-3) >= 0.005
    assert (found["FF"].put_away_low, found["FF"].put_away_high) == (50.0, 50.0)
    again = intervals.rate_intervals(clean.repartition(3)).collect()
    assert {r.pitch_type: r for r in again} == found


def test_batters_of_any_range_from_daily_summaries(spark, mid_dir):
    kept = cleaning.kept_raw_rows(loading.raw_pitches(spark, mid_dir))
    daily = league.daily_batter_sketches(kept.union(kept)).cache()
    ranges = [(date(2019, 3, 20), date(2024, 10, 5)), (date(2021, 7, 1), date(2022, 6, 30)), (date(2020, 1, 1), date(2020, 2, 1))]
    found = {tuple(r)[:3]: r.batters_approx for r in league.distinct_batters_by_range(daily, ranges).collect()}
    want = {}
    for first, last in ranges:
        inside = kept.where(F.col("game_date").between(str(first), str(last)))
        want |= {(first, last, r.pitcher): r.n for r in inside.groupBy("pitcher").agg(F.count_distinct("batter").alias("n")).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in want.items())
    alone = league.distinct_batters_by_range(daily, ranges[1:2]).collect()
    assert all(found[tuple(r)[:3]] == r.batters_approx for r in alone) and alone
