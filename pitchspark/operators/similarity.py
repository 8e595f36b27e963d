"""Pitch-mix neighbours: for each pitcher-season, the most alike pitchers of that season.

A pitcher-season's mix is how often it used each pitch code; likeness is the cosine of
two mixes.  Mixes are made of few codes, most of them common, so nearly every pair of a
season shares one and has to be compared.  Each season's pitchers are dealt into blocks
of bounded size, and each pair of blocks is compared as one product of two small
matrices, in a task of its own.  A pair of blocks passes on only the best partners of
each pitcher; the best of these are the answer.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.functions.sql_text import CLEAN_PITCHES
from pitchspark.operators.quality import MIN_PITCHES
from pitchspark.session import materialize

DEFAULT_NEIGHBOURS = 5
# Most pitchers of a block, on average, and how many of them are compared at a time.
BLOCK_PITCHERS = 8192
ROWS_AT_ONCE = 64

_PARTNERS = pa.schema(
    [("season", pa.int32()), ("pitcher", pa.int64()), ("other_pitcher", pa.int64()), ("similarity", pa.float64())]
)


def pitch_mixes(clean: DataFrame, min_pitches: int = MIN_PITCHES) -> DataFrame:
    """One row per pitcher-season with enough pitches: its pitches of each code."""
    per_code = clean.groupBy("season", "pitcher", "pitch_type").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_code.where(F.col("pitcher").isNotNull())
        .groupBy("season", "pitcher")
        .agg(F.sum("n").alias("total"), F.collect_list(F.struct("pitch_type", "n")).alias("mix"))
        .where(F.col("total") >= min_pitches)
        .drop("total")
    )


def _matrix(block: pa.Table, codes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pitchers in order of their ids, their pitches of each of ``codes``, and their squared lengths.

    Pitches are divided by their greatest common divisor, so equal shares give equal rows.
    """
    mixes = block.column("mix").combine_chunks()
    entries, row = mixes.flatten(), pc.list_parent_indices(mixes).to_numpy()
    n = entries.field("n").to_numpy()
    common = np.ones(len(mixes), dtype=n.dtype)
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    common[row[starts]] = np.gcd.reduceat(n, starts)
    n = (n // common[row]).astype(float)
    place = pc.fill_null(pc.index_in(entries.field("pitch_type"), value_set=codes), -1).to_numpy()
    counts = np.zeros((len(mixes), len(codes)))
    counts[row[place >= 0], place[place >= 0]] = n[place >= 0]
    pitchers = block.column("pitcher").to_numpy()
    order = np.argsort(pitchers)
    return pitchers[order], counts[order], np.bincount(row, n * n, len(mixes))[order]


def _best_partners(k: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Compares two blocks: each pitcher of the first with its ``k`` best partners of the second."""

    def compare(key: tuple, block: pa.Table, partners: pa.Table) -> pa.Table:
        season, first, second = key
        if not (len(block) and len(partners)):  # hashing can leave a block without pitchers
            return _PARTNERS.empty_table()
        partners = partners.rename_columns([c.removeprefix("other_") for c in partners.column_names])
        codes = pc.unique(partners.column("mix").combine_chunks().flatten().field("pitch_type"))
        pitchers, counts, lengths = _matrix(block, codes)
        others, other_counts, other_lengths = _matrix(partners, codes)
        found = []
        for start in range(0, len(pitchers), ROWS_AT_ONCE):
            part = slice(start, start + ROWS_AT_ONCE)
            alike = counts[part] @ other_counts.T
            alike /= np.sqrt(lengths[part, None] * other_lengths)
            row = np.arange(len(alike))
            if first == second:
                alike[row, start + row] = -1.0  # nobody is their own partner
            for _ in range(min(k, len(others))):
                best = alike.argmax(axis=1)  # the first of equals has the smallest id
                found.append((pitchers[part], others[best], alike[row, best]))
                alike[row, best] = -1.0
        pitcher, other, similarity = (np.concatenate(c) for c in zip(*found, strict=True))
        real = similarity >= 0
        seasons = pa.repeat(season, int(real.sum()))
        return pa.table([seasons, pitcher[real], other[real], similarity[real]], schema=_PARTNERS)

    return compare


def similar_pitchers(
    clean: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    min_pitches: int = MIN_PITCHES,
    block_pitchers: int = BLOCK_PITCHERS,
) -> DataFrame:
    """For each pitcher-season with enough pitches, its ``k`` most alike pitchers of
    the same season by cosine of usage shares (ties: smaller id)."""
    # Both sides of the comparison read the mixes; written once, they are counted once.
    mixes = materialize(pitch_mixes(clean, min_pitches), "pitch-mixes")
    blocks = mixes.groupBy("season").agg(F.ceil(F.count(F.lit(1)) / block_pitchers).cast("int").alias("blocks"))
    dealt = mixes.join(blocks, "season").withColumn("own", F.pmod(F.hash("pitcher"), "blocks"))
    dealt = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    partners = dealt.toDF(*[f"other_{c}" for c in dealt.columns])
    scored = (
        dealt.groupBy("season", "own", "met")
        .cogroup(partners.groupBy("other_season", "other_met", "other_own"))
        .applyInArrow(_best_partners(k), "season int, pitcher long, other_pitcher long, similarity double")
    )
    top = Window.partitionBy("season", "pitcher").orderBy(F.desc("similarity"), F.asc("other_pitcher"))
    return (
        scored.withColumn("rank", F.row_number().over(top))
        .where(F.col("rank") <= k)
        .select("pitcher", "season", "rank", "other_pitcher", "similarity")
    )


# Reference SQL: every pair of a season compared (a check for small data only).
SIMILAR_PITCHERS_SQL = """
WITH pitch_ingest AS ({clean}),
counts AS (SELECT season, pitcher, pitch_type, count(*) AS n FROM pitch_ingest GROUP BY ALL),
cand AS (SELECT season, pitcher, sum(n) AS total FROM counts GROUP BY ALL HAVING sum(n) >= 50),
shares AS (SELECT c.season, c.pitcher, c.pitch_type, c.n / k.total AS share
           FROM counts c JOIN cand k USING (season, pitcher)),
unit AS (SELECT season, pitcher, pitch_type,
                share / sqrt(sum(share * share) OVER (PARTITION BY season, pitcher)) AS w FROM shares),
pairs AS (SELECT a.season, a.pitcher, b.pitcher AS other_pitcher FROM cand a JOIN cand b
          ON a.season = b.season AND a.pitcher <> b.pitcher),
dots AS (SELECT p.season, p.pitcher, p.other_pitcher, coalesce(sum(x.w * y.w), 0.0) AS similarity
         FROM pairs p LEFT JOIN unit x ON x.season = p.season AND x.pitcher = p.pitcher
         LEFT JOIN unit y ON y.season = p.season AND y.pitcher = p.other_pitcher
                         AND y.pitch_type = x.pitch_type
         GROUP BY ALL)
SELECT pitcher, season, CAST(rank AS INTEGER) AS rank, other_pitcher, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY season, pitcher
                               ORDER BY similarity DESC, other_pitcher) AS rank FROM dots)
WHERE rank <= 5
""".format(clean=CLEAN_PITCHES)
