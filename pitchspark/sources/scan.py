"""Scan raw pitches of a set of pitchers between two dates, as exported."""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.functions.dates import parse_game_date


def pitch_scan(
    raw: DataFrame,
    pitchers: DataFrame | Iterable[int],
    start: str | datetime.date,
    end: str | datetime.date,
) -> DataFrame:
    """Raw rows of ``pitchers`` whose game date lies from ``start`` to ``end`` inclusive.

    ``pitchers`` is a list of ids (pushed to the Parquet scan as an ``IN``
    filter) or a DataFrame with a ``pitcher`` column (a semi-join, which Spark
    broadcasts when the id set is small).  Values are returned unchanged.
    """
    lo, hi = F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))
    d = parse_game_date(F.col("game_date"), raw.schema["game_date"].dataType)
    if isinstance(pitchers, DataFrame):
        ids = pitchers.select("pitcher").where(F.col("pitcher").isNotNull()).distinct()
        scoped = raw.join(ids, "pitcher", "left_semi")
    else:
        scoped = raw.where(F.col("pitcher").isin(*list(pitchers)))
    return scoped.where(d.between(lo, hi)).select(*raw.columns)
