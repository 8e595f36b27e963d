"""Days on which a pitcher's speed shifted for good.

Pitches are summed by game day first, so a pitcher's whole career is a short list of
days whatever the number of pitches.  Sums are whole numbers (millionths of a mile per
hour), and cuts that cost nearly the same are compared as exact fractions.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a further stretch must save, in squared miles per hour summed over pitches.
PENALTY = 5.0

_UNIT = 10**6
# Costs as close as this may be equal but for rounding.
_NEAR = 1e-6


def best_cut(counts: list[int], sums: list[int], squares: list[int], penalty: float = PENALTY) -> list[int]:
    """Ends (exclusive) of the stretches of days with the least cost.

    ``sums`` and ``squares`` are in millionths.  The cost is each pitch's squared distance
    from its stretch's mean plus ``penalty`` per stretch.  Among equal costs the fewest
    stretches win, then the first one to end earlier.
    """
    days = len(counts)
    # Distances from the overall mean keep the floating-point numbers small.
    middle = sum(sums) // sum(counts)
    n, s, q = [0], [0], [0]
    for count, total, square in zip(counts, sums, squares, strict=True):
        n.append(n[-1] + count)
        s.append(s[-1] + total - count * middle)
        q.append(q[-1] + square - 2 * middle * total + count * middle**2)
    pitches = np.array(n, float)
    off = np.array([x / _UNIT for x in s])
    spread = np.array([x / _UNIT**2 for x in q])
    cost, stretches, ends = np.zeros(days + 1), np.zeros(days + 1, int), [days] * (days + 1)
    exact = {days: Fraction(0)}
    price = Fraction(str(penalty))

    def exact_cost(start: int, end: int) -> Fraction:
        apart = Fraction((q[end] - q[start]) * (n[end] - n[start]) - (s[end] - s[start]) ** 2, (n[end] - n[start]) * _UNIT**2)
        return apart + price + rest(end)

    def rest(start: int) -> Fraction:
        path = []
        while start not in exact:
            path.append(start)
            start = ends[start]
        for at in reversed(path):
            exact[at] = exact_cost(at, ends[at])
        return exact[path[0]] if path else exact[start]

    for start in range(days - 1, -1, -1):
        end = np.arange(start + 1, days + 1)
        within = spread[end] - spread[start] - (off[end] - off[start]) ** 2 / (pitches[end] - pitches[start])
        total = within + penalty + cost[end]
        near = end[total <= total.min() + _NEAR].tolist()
        if len(near) > 1:
            near = [min(near, key=lambda e: (exact_cost(start, e), stretches[e], e))]
        ends[start] = near[0]
        cost[start] = total[near[0] - start - 1]
        stretches[start] = stretches[near[0]] + 1
    cuts = [ends[0]]
    while cuts[-1] < days:
        cuts.append(ends[cuts[-1]])
    return cuts


def _stretches(days: list[dict], penalty: float) -> list[dict]:
    days = sorted(days, key=lambda d: d["game_date"])
    counts, sums = [d["n"] for d in days], [int(d["total"]) for d in days]
    found, start = [], 0
    for end in best_cut(counts, sums, [int(d["squares"]) for d in days], penalty):
        pitches = sum(counts[start:end])
        mean = sum(sums[start:end]) / (pitches * _UNIT)
        found.append(
            {
                "stretch": len(found) + 1,
                "first_day": days[start]["game_date"],
                "last_day": days[end - 1]["game_date"],
                "pitches": pitches,
                "mean_velocity": mean,
                "change": mean - found[-1]["mean_velocity"] if found else None,
            }
        )
        start = end
    return found


def velocity_change_points(clean: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Each pitcher's game days per pitch type in stretches of steady speed, over all seasons.

    ``change`` is the stretch's mean speed minus that of the one before.
    """
    millionths = (F.col("release_speed").cast("decimal(18,6)") * _UNIT).cast("decimal(18,0)")
    days = (
        clean.where("release_speed is not null")
        .groupBy("pitcher", "pitch_type", "game_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(millionths).alias("total"), F.sum(millionths * millionths).alias("squares"))
        .groupBy("pitcher", "pitch_type")
        .agg(F.collect_list(F.struct("game_date", "n", "total", "squares")).alias("days"))
    )
    fields = [("stretch", pa.int32()), ("first_day", pa.date32()), ("last_day", pa.date32())]
    fields += [("pitches", pa.int64()), ("mean_velocity", pa.float64()), ("change", pa.float64())]
    kind = pa.list_(pa.struct(fields))

    def run(batches):
        for batch in batches:
            found = pa.array([_stretches(d, penalty) for d in batch.column("days").to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([batch.column("pitcher"), batch.column("pitch_type"), found], ["pitcher", "pitch_type", "found"])

    schema = (
        "pitcher long, pitch_type string, found array<struct<stretch:int,first_day:date,last_day:date,"
        "pitches:long,mean_velocity:double,change:double>>"
    )
    return days.mapInArrow(run, schema).select("pitcher", "pitch_type", F.inline("found"))
