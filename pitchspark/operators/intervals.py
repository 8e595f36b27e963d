"""Rates with 95% intervals, so that a few lucky games aren't taken for skill.

The intervals come from a Poisson bootstrap over game days: in each draw every day counts
as often as a Poisson number says.  A day's numbers follow from the pitcher and the date
alone, so every run draws the same.  Pitches are summed by day and type first; the draws
then work on these sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.functions import outcomes
from pitchspark.functions.rounding import pct
from pitchspark.schema import KEYS

DRAWS = 2000
TAIL = 0.025

_PARTS = ("whiffs", "swings", "strikeouts", "two_strike")
_ENDS = ("whiff_low", "whiff_high", "put_away_low", "put_away_high")


def day_counts(seeds: list[int]) -> np.ndarray:
    """How often each day counts in each draw."""
    return np.stack([np.random.default_rng(seed).poisson(1.0, DRAWS) for seed in seeds])


def rate_ends(hits: np.ndarray, chances: np.ndarray) -> tuple[float | None, float | None]:
    """The ends between which the middle 95% of the drawn rates lie, in percent."""
    drawn = chances > 0
    if not drawn.any():
        return None, None
    rates = np.sort(hits[drawn] / chances[drawn] * 100)
    tail = int(len(rates) * TAIL)
    return float(rates[tail]), float(rates[len(rates) - 1 - tail])


def _intervals(rows: list[dict]) -> list[dict]:
    """The interval ends of each type of one pitcher-season's (day, type) sums."""
    seeds = sorted({r["seed"] for r in rows})
    times = dict(zip(seeds, day_counts(seeds), strict=True))
    totals: dict[str, np.ndarray] = {}
    for r in rows:
        sums = np.array([r[p] for p in _PARTS])[:, None] * times[r["seed"]]
        totals[r["pitch_type"]] = totals.get(r["pitch_type"], 0) + sums
    return [
        {"pitch_type": code, **dict(zip(_ENDS, (*rate_ends(t[0], t[1]), *rate_ends(t[2], t[3])), strict=True))}
        for code, t in totals.items()
    ]


def rate_intervals(clean: DataFrame) -> DataFrame:
    """Whiff and put-away rate of each pitcher-season's types, with 95% intervals.

    A rate without chances is null, and so are its ends.
    """
    two = F.col("strikes") == outcomes.PUT_AWAY_STRIKES
    days = clean.groupBy(*KEYS, "pitch_type", "game_date").agg(
        F.count_if("is_whiff").alias("whiffs"),
        F.count_if("is_swing").alias("swings"),
        F.count_if(two & (F.col("events") == outcomes.STRIKEOUT)).alias("strikeouts"),
        F.count_if(two).alias("two_strike"),
    )
    seed = F.shiftrightunsigned(F.xxhash64("pitcher", "game_date"), 1).alias("seed")
    kinds = pa.schema([("pitcher", pa.int64()), ("season", pa.int32()), ("pitch_type", pa.string()), *[(e, pa.float64()) for e in _ENDS]])

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        own = dict(zip(KEYS, (k.as_py() for k in key), strict=True))
        return pa.Table.from_pylist([own | found for found in _intervals(rows.to_pylist())], kinds)

    # One pitcher-season at a time is in a Python process, however many there are.
    ends = ", ".join(f"{e} double" for e in _ENDS)
    seasons = days.select(*KEYS, "pitch_type", seed, *_PARTS).groupBy(*KEYS)
    intervals = seasons.applyInArrow(run, f"pitcher long, season int, pitch_type string, {ends}")
    rates = days.groupBy(*KEYS, "pitch_type").agg(
        pct(F.sum("whiffs"), F.sum("swings")).alias("whiff_rate"),
        pct(F.sum("strikeouts"), F.sum("two_strike")).alias("put_away_rate"),
    )
    return rates.join(intervals, [*KEYS, "pitch_type"]).select(
        *KEYS, "pitch_type", "whiff_rate", "whiff_low", "whiff_high", "put_away_rate", "put_away_low", "put_away_high"
    )
