"""Report filters on clean pitches: batter side, pitch types and outcome class.

All are narrow row filters on literal values, pushed to the scan where the
column is stored as is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.functions import outcomes

SIDES = ("L", "R")


def filter_side(clean: DataFrame, side: str | None = None) -> DataFrame:
    """Keep one batter side (``L`` or ``R``); ``None`` keeps all."""
    if side is None:
        return clean
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES} or None")
    return clean.where(F.col("stand") == side)


def filter_pitch_types(clean: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Keep the listed codes exactly; a null or empty list keeps all."""
    if not types:
        return clean
    return clean.where(F.col("pitch_type").isin(*types))


def filter_outcome(clean: DataFrame, result_filter: str | None = "all") -> DataFrame:
    """Keep whiffs, strikes (whiffs and called strikes) or balls in play; any
    other name keeps every row."""
    return clean.where(outcomes.outcome_filter(F.col("description"), result_filter))
