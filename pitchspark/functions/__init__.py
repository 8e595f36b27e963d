"""Column expressions shared by the operators: rounding, outcomes, text and dates."""

from pitchspark.functions.dates import in_season_window, parse_game_date, utc_date
from pitchspark.functions.outcomes import (
    is_called_strike,
    is_swing,
    is_whiff,
    outcome_filter,
    pitch_name_clean,
)
from pitchspark.functions.rounding import (
    exact_mean,
    exact_sum,
    mean_from_parts,
    pct,
    round0,
    round1,
    round1_nearest,
)

__all__ = [
    "exact_mean",
    "exact_sum",
    "in_season_window",
    "is_called_strike",
    "is_swing",
    "is_whiff",
    "mean_from_parts",
    "outcome_filter",
    "parse_game_date",
    "pct",
    "pitch_name_clean",
    "round0",
    "round1",
    "round1_nearest",
    "utc_date",
]
