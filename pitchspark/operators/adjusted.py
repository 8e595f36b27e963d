"""Whiff rates corrected for the batters that each pitch type met.

Every pitch type of a pitcher has a rate and every batter an effect; together they come as
close to the swings as they can, with a charge on large effects.  For given effects the
rates are plain means, which leaves one linear system for the effects.  It is solved by
conjugate gradients: each step sends the effects through the table of who met whom, once
to the pitch types and once back, so no task ever holds a season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.functions.rounding import pct
from pitchspark.operators import cleaning
from pitchspark.schema import KEYS
from pitchspark.session import materialize

# The charge on a batter's squared effect counts like so many swings.
CHARGE = 100.0
# How far the effects' equations may be off, as a root of summed squares.  The charge
# bounds how far the effects then are: by a hundredth of it.
TOLERANCE = 1e-6

_TYPE = (*KEYS, "pitch_type")
_BATTER = ("season", "batter")


def swing_cells(raw: DataFrame) -> DataFrame:
    """Swings and misses per pitcher-season, pitch type and batter."""
    swings = cleaning.with_outcome_flags(cleaning.kept_raw_rows(raw)).where("is_swing")
    return swings.groupBy(*_TYPE, "batter").agg(F.count(F.lit(1)).alias("swings"), F.count_if("is_whiff").alias("whiffs"))


def _less_type_means(cells: DataFrame, value: str) -> DataFrame:
    """Per batter, the sum of ``value`` over the swings less its mean for each swing's pitch type."""
    means = cells.groupBy(*_TYPE).agg((F.sum(value) / F.sum("swings")).alias("mean"))
    return (
        cells.join(means, list(_TYPE))
        .groupBy(*_BATTER)
        .agg(F.sum(F.col(value) - F.col("swings") * F.col("mean")).alias("left"), F.sum("swings").alias("met"))
    )


def batter_effects(cells: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(season, batter, effect): how much more often than others each batter misses, from 0 to 1."""
    scale = F.col("met") + CHARGE
    state = materialize(
        _less_type_means(cells.withColumn("missed", F.col("whiffs").cast("double")), "missed").select(
            *_BATTER, "met", F.lit(0.0).alias("effect"), F.col("left").alias("off"), (F.col("left") / scale).alias("step")
        ),
        "batter-effects",
    )
    off, through = F.col("off"), F.col("through")
    while True:
        sent = _less_type_means(cells.join(state.select(*_BATTER, "step"), list(_BATTER)).withColumn("part", F.col("swings") * F.col("step")), "part")
        moved = materialize(
            state.join(sent.select(*_BATTER, "left"), list(_BATTER))
            .withColumn("through", F.col("left") + CHARGE * F.col("step"))
            .drop("left"),
            "batter-effects",
        )
        sums = moved.agg(
            F.sum(off * off / scale).alias("now"),
            F.sum(off * through / scale).alias("both"),
            F.sum(through * through / scale).alias("sent"),
            F.sum(F.col("step") * through).alias("bend"),
            F.sum(off * off).alias("error"),
        ).first()
        if not sums["bend"] or sums["error"] <= tolerance**2:
            return moved.select(*_BATTER, "effect")
        length = sums["now"] / sums["bend"]
        after = sums["now"] - 2 * length * sums["both"] + length**2 * sums["sent"]
        left = off - length * through
        state = moved.select(
            *_BATTER,
            "met",
            (F.col("effect") + length * F.col("step")).alias("effect"),
            left.alias("off"),
            (left / scale + max(after, 0.0) / sums["now"] * F.col("step")).alias("step"),
        )


def batter_adjusted_whiff_rate(raw: DataFrame) -> DataFrame:
    """Whiff rate of each pitcher-season's types, plain and against average batters.

    The adjusted rate isn't rounded and can lie below 0 or above 100.
    """
    cells = materialize(swing_cells(raw), "swing-cells")
    return (
        cells.join(batter_effects(cells), list(_BATTER))
        .groupBy(*_TYPE)
        .agg(
            F.sum("swings").alias("total_swings"),
            pct(F.sum("whiffs"), F.sum("swings")).alias("whiff_rate"),
            (100 * F.sum(F.col("whiffs") - F.col("swings") * F.col("effect")) / F.sum("swings")).alias("adjusted_whiff_rate"),
        )
    )
