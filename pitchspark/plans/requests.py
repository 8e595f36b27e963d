"""Report requests: each analyst request answered as one group, for all requests at once.

A request names a pitcher-season, a batter side, a list of codes, an outcome
filter, a point cap and a matchup metric.  Its report covers the clean pitches
of that pitcher-season kept by side and then by codes.

Joining requests to raw pitches would copy a pitcher-season's pitches once
per request, and about a third of requests name one hot pitcher.  Instead,
clean pitches are first aggregated into additive cells keyed by
pitcher-season, side and code (plus count or game days where needed).  A
request's filters select whole cells, so each request joins only to the cells
of its pitcher-season and the cells are summed per request.  The work grows
with requests times cells (a few dozen per pitcher-season), not with pitches.

Location points are sampled in two steps: each cell (pitcher-season, side,
code, outcome class) keeps its first points in hash order, as many as the
largest cap asked of that pitcher-season; each request then keeps its first
``max_pitches`` among the cells it selects.  A request's first points are
always among the first points of their cells, so the result is exact.

Many requests ask the same thing, above all about the hot pitcher.
``answer_once`` computes a report once for each distinct question.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.functions import outcomes
from pitchspark.functions import sql_text as S
from pitchspark.functions.text import pitch_option_label
from pitchspark.operators import arsenal, counts, matchups, quality, summary
from pitchspark.operators.arsenal import metrics_sql
from pitchspark.operators.locations import (
    DEFAULT_SEED,
    LOCATION_COLUMNS,
    sample_order,
    with_sample_hash,
)
from pitchspark.operators.sampling import first_levels, hash_level
from pitchspark.operators.quality import side_warning_columns, validation_columns
from pitchspark.operators.summary import kpis_sql

KEYS = ("pitcher", "season")
RID = ("request_id",)

# Batter-hand choices of a request and the side each keeps ("All" keeps both).
HAND_SIDES = {"Left (L)": "L", "Right (R)": "R"}


def request_side(batter_hand: Column) -> Column:
    """``L``, ``R`` or null (all sides) for a request's batter-hand choice."""
    side = F.lit(None).cast("string")
    for hand, s in HAND_SIDES.items():
        side = F.when(batter_hand == hand, F.lit(s)).otherwise(side)
    return side


def answer_once(
    report: Callable[[DataFrame, DataFrame], DataFrame],
    requests: DataFrame,
    clean: DataFrame,
    options: tuple[str, ...] = (),
) -> DataFrame:
    """``report(requests, clean)``, computed once for requests that ask the same.

    Requests ask the same when they agree in pitcher, season, batter side, set
    of codes and the report's own ``options``.  The smallest request id stands
    for them in the report.
    """
    codes = F.coalesce(F.sort_array(F.array_distinct("pitch_types")), F.array().cast("array<string>"))
    question = [*KEYS, "batter_hand", "pitch_types", *options]
    asked = requests.withColumn("pitch_types", codes).select("request_id", *question)
    distinct = asked.groupBy(*question).agg(F.min("request_id").alias("_first"))
    answers = report(distinct.withColumnRenamed("_first", "request_id"), clean)
    same = asked.join(distinct, question).select(F.col("request_id").alias("_asker"), F.col("_first").alias("request_id"))
    return same.join(answers, "request_id").select(
        *[F.col("_asker").alias(c) if c == "request_id" else c for c in answers.columns]
    )


def request_validation(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Every request with the size of its pitcher-season and whether it is usable."""
    return validation_from_cells(requests, clean.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("count")))


def validation_from_cells(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Validated requests from pitches per pitcher-season, or finer."""
    sizes = cells.groupBy(*KEYS).agg(F.sum("count").alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return requests.join(sizes, list(KEYS), "left").select(
        "request_id", "pitcher", "season", *validation_columns(n), n.alias("pitch_count")
    )


def valid_requests(requests: DataFrame, clean: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Usable requests with their filters: ``_side`` (null for all) and ``pitch_types``.

    A request is usable when its pitcher-season has at least 50 clean pitches.
    Given ``cells`` (any per-key cells with a ``count`` column), the sizes come
    from them, so the report and its gate share one scan of the pitches.
    """
    source = clean if cells is None else cells
    weight = F.lit(1) if cells is None else F.col("count")
    sizes = source.groupBy(*KEYS).agg(F.sum(weight).alias("_n")).where(
        F.col("_n") >= quality.MIN_PITCHES
    )
    return requests.join(sizes.select(*KEYS), list(KEYS), "left_semi").select(
        "request_id",
        *KEYS,
        request_side(F.col("batter_hand")).alias("_side"),
        "pitch_types",
        "result_filter",
        "max_pitches",
        "matchup_metric",
    )


def keeps(side: Column, types: Column, stand: Column, pitch_type: Column) -> Column:
    """Whether a request with ``side`` and ``types`` keeps a cell of ``stand`` and code."""
    by_side = side.isNull() | (stand == side)
    by_type = (
        types.isNull()
        | (F.size(types) == 0)
        | F.coalesce(F.array_contains(types, pitch_type), F.lit(False))
    )
    return by_side & by_type


def _attach(requests: DataFrame, cells: DataFrame, extra=()) -> DataFrame:
    """Each usable request joined to the cells of its pitcher-season that it keeps.

    The gate is computed on the same rows: a request's pitch count is the sum
    of ``count`` over all cells of its pitcher-season, before its filters, so
    the pitches are scanned once for both the gate and the report.
    """
    asked = requests.select(
        "request_id",
        *KEYS,
        request_side(F.col("batter_hand")).alias("_side"),
        "pitch_types",
        *extra,
    )
    joined = asked.join(cells, list(KEYS))
    size = F.sum("count").over(Window.partitionBy("request_id"))
    return (
        joined.withColumn("_size", size)
        .where(F.col("_size") >= quality.MIN_PITCHES)
        .where(keeps(F.col("_side"), F.col("pitch_types"), F.col("stand"), F.col("pitch_type")))
        .drop(*KEYS, "_side", "pitch_types", "_size")
    )


def request_pitch_metrics(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Arsenal table of each usable request; shares are of the selected pitches."""
    return metrics_from_cells(
        requests, arsenal.type_parts(clean, (*KEYS, "stand", "pitch_type", "pitch_name_clean"))
    )


def metrics_from_cells(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Arsenal tables from additive parts per pitcher-season, side and code."""
    joined = _attach(requests, cells)
    parts = arsenal.sum_parts(joined, (*RID, "pitch_type", "pitch_name_clean"))
    return arsenal.metrics_from_parts(parts, RID)


def request_summary_kpis(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Headline numbers of each usable request with at least one selected pitch.

    Game days travel as the set of dates per cell (at most the days of one
    season), so distinct days per request need no per-pitch rows.
    """
    return kpis_from_cells(requests, summary.type_rows(clean, (*KEYS, "stand")))


def kpis_from_cells(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Headline numbers from parts and game days per pitcher-season, side and code."""
    joined = _attach(requests, cells)
    types = joined.groupBy(*RID, "pitch_type", "pitch_name_clean").agg(
        *[F.sum(c).alias(c) for c in ("count", "swings", "whiffs", "speed_sum", "speed_n")],
        F.flatten(F.collect_list("days")).alias("days"),
    )
    return summary.kpis_from_types(types, RID)


def request_dominant_pitch(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Leading code in each count for each usable request.

    Pitches with an unknown count stay in the cells until the gate has counted
    them, and only then leave the shares.
    """
    cells = clean.groupBy(
        *KEYS, "stand", "balls", "strikes", "pitch_type", "pitch_name_clean"
    ).agg(F.count(F.lit(1)).alias("count"))
    return leaders_from_cells(requests, cells)


def leaders_from_cells(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Leading codes from pitches per pitcher-season, side, balls-strikes count and code."""
    joined = _attach(requests, cells).where(
        F.col("balls").isNotNull() & F.col("strikes").isNotNull()
    )
    counted = joined.groupBy(*RID, "balls", "strikes", "pitch_type", "pitch_name_clean").agg(
        F.sum("count").alias("count")
    )
    return counts.dominant_pitch(counts.shares_in_count(counted, RID), RID)


def _side_cells(clean: DataFrame) -> DataFrame:
    return matchups.side_parts(clean, (*KEYS, "pitch_type", "pitch_name_clean", "stand"))


def matchups_from_cells(requests: DataFrame, cells: DataFrame, options: tuple[str, ...] = ()) -> DataFrame:
    """Batter-side splits from additive parts per pitcher-season, side and code."""
    joined = _attach(requests, cells, extra=options)
    # Options are constant per request, so they can ride along as keys.
    return matchups.matchup_from_parts(joined, (*RID, *options))


def request_matchup_metrics(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Batter-side splits per code for each usable request."""
    return matchups_from_cells(requests, _side_cells(clean))


def request_matchup_pivot(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Left/right values of the metric each request chose, per pitch name in usage order."""
    m = matchups_from_cells(requests, _side_cells(clean), ("matchup_metric",))
    chosen = F.when(F.col("matchup_metric") == "uso_pct", F.col("uso_pct")).otherwise(
        F.col("whiff_rate")
    )
    return matchups.pivot_sides(m.withColumn("_metric", chosen), RID)


def request_side_warning(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """For usable one-side requests, warn when that side has under 20 pitches.

    Clean pitches face only L or R batters, so the two side counts also give
    the pitcher-season's size for the gate: one pass over the pitches.
    """
    return side_warning_from_cells(requests, clean.groupBy(*KEYS, "stand").agg(F.count(F.lit(1)).alias("count")))


def side_warning_from_cells(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Warnings from pitches per pitcher-season and side, or finer."""
    on_side = [F.sum(F.when(F.col("stand") == s, F.col("count")).otherwise(0)) for s in "LR"]
    sides = cells.groupBy(*KEYS).agg(on_side[0].alias("_l"), on_side[1].alias("_r"))
    one_side = requests.select(
        "request_id", *KEYS, request_side(F.col("batter_hand")).alias("_side")
    ).where(F.col("_side").isNotNull())
    joined = one_side.join(sides, list(KEYS)).where(
        F.col("_l") + F.col("_r") >= quality.MIN_PITCHES
    )
    n = F.when(F.col("_side") == "L", F.col("_l")).otherwise(F.col("_r")).cast("long")
    return joined.select(
        "request_id",
        F.col("_side").alias("side"),
        n.alias("side_pitches"),
        *side_warning_columns(F.col("_side"), n),
    )


def request_pitch_catalog(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Code choices offered to each usable request, before its filters."""
    catalog = clean.groupBy(*KEYS, "pitch_type", "pitch_name_clean").agg(
        F.count(F.lit(1)).alias("count")
    )
    joined = requests.select("request_id", *KEYS).join(catalog, list(KEYS))
    size = F.sum("count").over(Window.partitionBy("request_id"))
    return (
        joined.withColumn("_size", size)
        .where(F.col("_size") >= quality.MIN_PITCHES)
        .select(
            "request_id",
            "pitch_type",
            "pitch_name_clean",
            pitch_option_label(F.col("pitch_type"), F.col("pitch_name_clean")).alias("label"),
        )
    )


def request_locations(
    requests: DataFrame, clean: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Capped, repeatable plate-location samples for each usable request.

    Rows are ranked by a seeded hash of their values.  One pass counts them per
    cell (side, code, outcome class) and hash level; from these counts each
    request gets the level from which its cells hold the rows that it needs.
    Only pitches that some request needs are fetched, filed by level so that a
    request finds its own with an equi-join.
    """
    located = F.col("plate_x").isNotNull() & F.col("plate_z").isNotNull()
    tagged = with_sample_hash(
        clean.select(
            *KEYS, *LOCATION_COLUMNS, outcomes.outcome_class(F.col("description")).alias("_class")
        ),
        seed,
        KEYS,
    ).withColumn("_level", F.when(located, hash_level(F.col("_h"))))
    cell = (*KEYS, "stand", "pitch_type", "_class")
    # One pass over all clean pitches gives both the 50-pitch gate (every row)
    # and the level histogram of located rows (unlocated rows have no level).
    levels = tagged.groupBy(*cell, "_level").agg(F.count(F.lit(1)).alias("_rows"))
    rows = tagged.where(located)
    wanted = requests.select(
        "request_id",
        *KEYS,
        request_side(F.col("batter_hand")).alias("_side"),
        "pitch_types",
        outcomes.classes_kept(F.col("result_filter")).alias("_classes"),
        F.col("max_pitches").alias("_n"),
    )
    size = F.sum("_rows").over(Window.partitionBy("request_id"))
    picked_cells = (
        wanted.join(levels, list(KEYS))
        .withColumn("_size", size)
        .where(
            (F.col("_size") >= quality.MIN_PITCHES)
            & F.col("_level").isNotNull()
            & keeps(F.col("_side"), F.col("pitch_types"), F.col("stand"), F.col("pitch_type"))
            & F.array_contains(F.col("_classes"), F.col("_class"))
        )
        .select("request_id", *cell, "_level", "_rows", "_n")
    )
    per_level = picked_cells.groupBy("request_id", "_n", "_level").agg(F.sum("_rows").alias("_rows"))
    probes = (
        picked_cells.select("request_id", *cell, "_n")
        .distinct()
        .join(first_levels(per_level, ["request_id"], F.col("_n")), "request_id")
    )
    lowest = probes.groupBy(*cell).agg(F.min("_from").alias("_lowest"))
    # A row is filed under each level, from the lowest that is asked for up to its own.
    filed = (
        rows.join(lowest, list(cell))
        .where("_level >= _lowest")
        .withColumn("_from", F.explode(F.sequence("_lowest", "_level")))
    )
    fetched = probes.join(filed, [*cell, "_from"])
    ranked = Window.partitionBy("request_id").orderBy(*sample_order(seed, KEYS))
    return (
        fetched.withColumn("_rn", F.row_number().over(ranked))
        .where(F.col("_rn") <= F.col("_n"))
        .select("request_id", *LOCATION_COLUMNS)
    )


# Reference SQL: requests joined straight to their clean pitches.  Simple and
# quadratic in the hot pitcher's requests, it states what the cell-based plan
# above must return.

_VALIDATION = """
SELECT r.request_id, r.pitcher, r.season, coalesce(c.n, 0) AS pitch_count
FROM report_requests r
LEFT JOIN (SELECT pitcher, season, count(*) AS n FROM pitch_ingest GROUP BY ALL) c
  USING (pitcher, season)
"""

_VALID = """
SELECT r.*, CASE r.batter_hand WHEN 'Left (L)' THEN 'L' WHEN 'Right (R)' THEN 'R' END AS side
FROM report_requests r JOIN checked c USING (request_id) WHERE c.pitch_count >= 50
"""

_ROWS = """
SELECT v.request_id, v.matchup_metric, v.result_filter, v.max_pitches, p.*
FROM valid v JOIN pitch_ingest p USING (pitcher, season)
WHERE (v.side IS NULL OR p.stand = v.side)
  AND (v.pitch_types IS NULL OR len(v.pitch_types) = 0 OR list_contains(v.pitch_types, p.pitch_type))
"""


def _over_request_rows(body: str) -> str:
    return S.with_clean_and(
        f"checked AS ({_VALIDATION}), valid AS ({_VALID}), request_rows AS ({_ROWS})", body
    )



REQUEST_VALIDATION_SQL = S.with_clean_and(
    f"checked AS ({_VALIDATION})",
    f"SELECT request_id, pitcher, season, {quality.validation_sql('pitch_count')}, pitch_count"
    " FROM checked",
)
REQUEST_SIDE_WARNING_SQL = _over_request_rows(f"""
SELECT v.request_id, v.side, coalesce(c.n, 0) AS side_pitches,
   {quality.side_warning_sql('v.side', 'coalesce(c.n, 0)')}
FROM valid v LEFT JOIN (SELECT pitcher, season, stand, count(*) AS n FROM pitch_ingest GROUP BY ALL) c
  ON c.pitcher = v.pitcher AND c.season = v.season AND c.stand = v.side
WHERE v.side IS NOT NULL
""")
REQUEST_SUMMARY_KPIS_SQL = _over_request_rows(kpis_sql("request_rows", "request_id"))
REQUEST_PITCH_METRICS_SQL = _over_request_rows(metrics_sql("request_rows", "request_id"))
REQUEST_DOMINANT_PITCH_SQL = _over_request_rows(f"""
SELECT request_id, balls, strikes, pitch_type, pitch_name_clean, count, total_in_count, pct_in_count
FROM (SELECT *, row_number() OVER (PARTITION BY request_id, balls, strikes
            ORDER BY pct_in_count DESC, count DESC, pitch_type) AS rn
  FROM (SELECT request_id, balls, strikes, pitch_type, pitch_name_clean, count(*) AS count,
               sum(count(*)) OVER (PARTITION BY request_id, balls, strikes) AS total_in_count,
               {S.pct('count(*)', 'sum(count(*)) OVER (PARTITION BY request_id, balls, strikes)')}
                 AS pct_in_count
        FROM request_rows WHERE balls IS NOT NULL AND strikes IS NOT NULL
        GROUP BY request_id, balls, strikes, pitch_type, pitch_name_clean))
WHERE rn = 1
""")
_MATCHUP_BODY = f"""
SELECT request_id, pitch_type, pitch_name_clean, stand, count(*) AS count,
   count(*) FILTER (WHERE is_swing) AS total_swings,
   count(*) FILTER (WHERE is_whiff) AS total_whiffs,
   {S.round1(S.mean('release_speed'))} AS avg_velocity,
   {S.round1_nearest(S.ratio('count(*)', 'sum(count(*)) OVER (PARTITION BY request_id, stand)'))}
     AS uso_pct,
   {S.pct('count(*) FILTER (WHERE is_whiff)', 'count(*) FILTER (WHERE is_swing)')} AS whiff_rate,
   any_value(matchup_metric) AS matchup_metric
FROM request_rows GROUP BY request_id, pitch_type, pitch_name_clean, stand
"""
REQUEST_MATCHUP_METRICS_SQL = _over_request_rows(
    f"SELECT * EXCLUDE (matchup_metric) FROM ({_MATCHUP_BODY})"
)
REQUEST_MATCHUP_PIVOT_SQL = _over_request_rows(f"""
SELECT request_id, pitch_name_clean,
   CAST(row_number() OVER (PARTITION BY request_id
        ORDER BY avg(uso_pct) DESC, pitch_name_clean) AS INTEGER) AS position,
   max(CASE WHEN stand = 'L' THEN m END) AS "left",
   max(CASE WHEN stand = 'R' THEN m END) AS "right"
FROM (SELECT *, CASE WHEN matchup_metric = 'uso_pct' THEN uso_pct ELSE whiff_rate END AS m
  FROM ({_MATCHUP_BODY}))
GROUP BY request_id, pitch_name_clean
""")
REQUEST_PITCH_CATALOG_SQL = _over_request_rows("""
SELECT v.request_id, c.pitch_type, c.pitch_name_clean, c.pitch_type || ' — ' || c.pitch_name_clean AS label
FROM valid v JOIN (SELECT DISTINCT pitcher, season, pitch_type, pitch_name_clean FROM pitch_ingest) c
  USING (pitcher, season)
""")
