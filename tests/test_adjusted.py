"""Adjusted whiff rates against the solved least-squares problem."""

from __future__ import annotations

import numpy as np
import pytest

from pitchspark.operators import adjusted
from pitchspark.plans import loading


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_rates_solve_the_least_squares_problem(spark, folder, request):
    raw = loading.raw_pitches(spark, request.getfixturevalue(folder))
    cells = adjusted.swing_cells(raw).collect()
    types = {k: i for i, k in enumerate({(c.pitcher, c.season, c.pitch_type) for c in cells})}
    batters = {k: len(types) + i for i, k in enumerate({(c.season, c.batter) for c in cells})}
    normal, right = np.zeros((len(types) + len(batters),) * 2), np.zeros(len(types) + len(batters))
    for c in cells:
        both = [types[c.pitcher, c.season, c.pitch_type], batters[c.season, c.batter]]
        normal[np.ix_(both, both)] += c.swings
        right[both] += c.whiffs
    at = [*batters.values()]
    normal[at, at] += 100
    rates = np.linalg.solve(normal, right) * 100
    found = adjusted.batter_adjusted_whiff_rate(raw).collect()
    assert len(found) == len(types)
    for r in found:
        assert r.adjusted_whiff_rate == pytest.approx(rates[types[r.pitcher, r.season, r.pitch_type]], abs=1e-5)


def test_no_swings(spark, small_dir):
    assert adjusted.batter_adjusted_whiff_rate(loading.raw_pitches(spark, small_dir).where("description = 'ball'")).collect() == []
