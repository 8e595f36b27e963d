"""Stretches of steady speed against every possible cut of the game days."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

from builders import pitch, raw_frame

from pitchspark.operators.change_points import best_cut, velocity_change_points
from pitchspark.operators.cleaning import clean_pitches


def cheapest_cut(days: list[list[int]], penalty: int) -> list[int]:
    """Ends of the best stretches of days of whole speeds, by trying all of them."""
    found = []
    for n in range(len(days)):
        for cuts in combinations(range(1, len(days)), n):
            ends, cost = [*cuts, len(days)], Fraction(penalty * (n + 1))
            for start, end in zip([0, *cuts], ends):
                speeds = [x for day in days[start:end] for x in day]
                mean = Fraction(sum(speeds), len(speeds))
                cost += sum((x - mean) ** 2 for x in speeds)
            found.append((cost, n, ends))
    return min(found)[2]


def test_least_cost_and_ties():
    r = random.Random(1)
    for _ in range(300):
        days = [[r.choice([90, 91, 92, 95]) for _ in range(r.randrange(1, 4))] for _ in range(r.randrange(1, 8))]
        penalty = r.choice([0, 1, 2, 5])
        sums = [sum(x * 10**6 for x in day) for day in days]
        squares = [sum((x * 10**6) ** 2 for x in day) for day in days]
        assert best_cut([*map(len, days)], sums, squares, penalty) == cheapest_cut(days, penalty), (days, penalty)


def test_a_lasting_drop_is_found(spark):
    dates = ["2022-09-30", "2023-04-01", "2023-04-06", "2023-05-01", "2023-05-06"]
    rows = [pitch(game_date=d, release_speed=95.3 - 2.1 * (i > 2)) for i, d in enumerate(dates) for _ in range(6)]
    rows += [pitch(game_date="2023-06-01", release_speed=s) for s in (None, float("nan"))]
    rows += [pitch(pitcher=2, pitch_type="SL", release_speed=None)]
    out = velocity_change_points(clean_pitches(raw_frame(spark, rows[::-1]))).collect()
    assert [(r.stretch, str(r.first_day), str(r.last_day), r.pitches) for r in out] == [
        (1, dates[0], dates[2], 18),
        (2, dates[3], dates[4], 12),
    ]
    assert [round(r.mean_velocity, 9) for r in out] == [95.3, 93.2]
    assert out[0].change is None and round(out[1].change, 9) == -2.1
