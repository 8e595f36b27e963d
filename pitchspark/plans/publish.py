"""Nightly publication of the season tables, and whole reports per request.

``publish_season_tables`` reads the clean pitches once.  A single grouped
aggregate with two grouping sets produces (a) additive cells per
pitcher-season, code, batter side and count, and (b) the game days of each
pitcher-season.  That cell table, a few hundred rows per pitcher-season
whatever its number of pitches, is written once to the output folder (cutting
the lineage), and the arsenal, count, matchup and headline tables are derived
from it and published by season with whole-season replacement.

``filtered_report`` gathers, for each usable report request, its headline
numbers, arsenal, count leaders, batter-side splits and capped location points
into one row.  All but the points come from one such cell table, written once.  Every nested list is bounded: by the codes thrown, the counts,
two sides, and the request's point cap.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.functions import outcomes
from pitchspark.functions.rounding import exact_sum
from pitchspark.operators import arsenal, counts, matchups, summary
from pitchspark.plans import loading
from pitchspark.plans import requests as request_plans
from pitchspark.schema import KEYS
from pitchspark.session import fresh_dir, materialize
from pitchspark.sources.store import write_by_season

PUBLISHED_TABLES = ("pitch_metrics", "count_distribution", "dominant_pitch", "matchup_metrics", "summary_kpis")

_CELL = (*KEYS, "pitch_type", "pitch_name_clean", "stand", "balls", "strikes")
_DAY = (*KEYS, "game_date")


def season_cells(clean: DataFrame, days_by: tuple[str, ...] = ()) -> DataFrame:
    """Additive cells per (key, code, side, count) and per (key, game day), one pass.

    ``days_by`` names further columns that the game days are told apart by.
    """
    two = F.col("strikes") == outcomes.PUT_AWAY_STRIKES
    cells = clean.groupingSets(
        [list(_CELL), [*_DAY, *days_by]],
        *KEYS, "pitch_type", "pitch_name_clean", "stand", "balls", "strikes", "game_date",
    ).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if("is_swing").alias("total_swings"),
        F.count_if("is_whiff").alias("total_whiffs"),
        F.count_if("is_called_strike").alias("total_called_strikes"),
        exact_sum(F.col("release_speed")).alias("speed_sum"),
        F.count("release_speed").alias("speed_n"),
        exact_sum(F.col("release_spin_rate")).alias("spin_sum"),
        F.count("release_spin_rate").alias("spin_n"),
        F.count_if(two & (F.col("events") == outcomes.STRIKEOUT)).alias("strikeouts"),
        (F.grouping("strikes") == 1).alias("_day_row"),
    )
    return cells


def tables_from_cells(cells: DataFrame) -> dict[str, DataFrame]:
    """The published tables, derived from the cell table."""
    detail = cells.where(~F.col("_day_row"))
    days = cells.where(F.col("_day_row"))
    two = F.col("strikes") == outcomes.PUT_AWAY_STRIKES
    type_parts = detail.groupBy(*KEYS, "pitch_type", "pitch_name_clean").agg(
        *[
            F.sum(c).alias(c)
            for c in (
                "count",
                "total_swings",
                "total_whiffs",
                "total_called_strikes",
                "speed_sum",
                "speed_n",
                "spin_sum",
                "spin_n",
                "strikeouts",
            )
        ],
        F.sum(F.when(two, F.col("count")).otherwise(0)).alias("two_strike_count"),
    )
    metrics = arsenal.metrics_from_parts(type_parts, KEYS)
    counted = (
        detail.where(F.col("balls").isNotNull() & F.col("strikes").isNotNull())
        .groupBy(*KEYS, "balls", "strikes", "pitch_type", "pitch_name_clean")
        .agg(F.sum("count").alias("count"))
    )
    distribution = counts.shares_in_count(counted, KEYS)
    side_parts = detail.groupBy(*KEYS, "pitch_type", "pitch_name_clean", "stand").agg(
        *[F.sum(c).alias(c) for c in ("count", "total_swings", "total_whiffs", "speed_sum", "speed_n")]
    )
    types = type_parts.select(
        *KEYS,
        "pitch_type",
        "pitch_name_clean",
        "count",
        F.col("total_swings").alias("swings"),
        F.col("total_whiffs").alias("whiffs"),
        "speed_sum",
        "speed_n",
        F.array().cast("array<date>").alias("days"),
    )
    games = days.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_games"))
    kpis = (
        summary.kpis_from_types(types, KEYS)
        .join(games, list(KEYS))
        .withColumn("total_games", F.col("_games"))
        .drop("_games")
    )
    return {
        "pitch_metrics": metrics,
        "count_distribution": distribution,
        "dominant_pitch": counts.dominant_pitch(distribution, KEYS),
        "matchup_metrics": matchups.matchup_from_parts(side_parts, KEYS),
        "summary_kpis": kpis,
    }


def publish_season_tables(
    clean: DataFrame, out_path: str, seasons: Iterable[int] | None = None
) -> dict[str, str]:
    """Compute and publish the season tables under ``out_path``; returns their paths.

    With ``seasons``, only those seasons are recomputed and replaced.
    """
    spark = clean.sparkSession
    chosen = None if seasons is None else sorted({int(s) for s in seasons})
    source = clean if chosen is None else clean.where(F.col("season").isin(*chosen))
    cells_path = f"{out_path}/_cells"
    counted = season_cells(source)
    write_by_season(counted, cells_path, chosen)
    cells = spark.read.schema(counted.schema).parquet(cells_path)
    if chosen is not None:
        cells = cells.where(F.col("season").isin(*chosen))
    paths = {}
    for name, table in tables_from_cells(cells).items():
        paths[name] = f"{out_path}/{name}"
        write_by_season(table, paths[name], chosen)
    return paths


def published_summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows and pitcher-seasons of each published table, per season."""
    parts = [
        spark.read.parquet(p)
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("pitcher").alias("pitchers"),
        )
        .select(F.lit(name).alias("table"), "season", "rows", "pitchers")
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def season_metrics_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every season's tables to a new folder and summarise what was published."""
    out = fresh_dir(spark, "season-tables")
    paths = publish_season_tables(loading.clean(spark, tables_dir), out)
    return published_summary(spark, paths)


# --- whole reports per request --------------------------------------------------


def _nest(df: DataFrame, name: str, order_cols) -> DataFrame:
    cols = [c for c in df.columns if c != "request_id"]
    return df.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct(*order_cols, *[c for c in cols if c not in order_cols]))).alias(
            name
        )
    )


def report_cells(clean: DataFrame) -> DataFrame:
    """One row per pitcher-season, side and code, with all that a report's figures need.

    Besides additive parts it lists the game days (``days``) and the pitches in
    each balls-strikes count (``in_counts``), both bounded by a season.
    """
    cells = season_cells(clean, ("stand", "pitch_type", "pitch_name_clean"))
    pitches = F.when(~F.col("_day_row"), F.col("count")).otherwise(0)
    two = F.col("strikes") == outcomes.PUT_AWAY_STRIKES
    parts = [
        F.sum(F.when(~F.col("_day_row"), F.col(c))).alias(c)
        for c in arsenal.PART_COLUMNS
        if c != "two_strike_count"
    ]
    return (
        cells.groupBy(*KEYS, "stand", "pitch_type", "pitch_name_clean")
        .agg(
            *parts,
            F.sum(F.when(two, pitches).otherwise(0)).alias("two_strike_count"),
            F.collect_list("game_date").alias("days"),
            F.collect_list(F.when(~F.col("_day_row"), F.struct("balls", "strikes", "count"))).alias("in_counts"),
        )
        .withColumns({"swings": F.col("total_swings"), "whiffs": F.col("total_whiffs")})
    )


def filtered_report(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per usable request with its whole report nested in columns.

    The pitches are read once for the cell table behind all figures, and again
    only for the location points.
    """
    cells = materialize(report_cells(clean), "report-cells")
    types = cells.drop("in_counts")
    by_count = cells.select(*KEYS, "stand", "pitch_type", "pitch_name_clean", F.inline("in_counts"))
    out = (
        request_plans.validation_from_cells(requests, types)
        .where("valid")
        .select("request_id", "pitcher", "season", "pitch_count")
    )
    leaders = request_plans.leaders_from_cells(requests, by_count)
    warning = request_plans.side_warning_from_cells(requests, types)
    for part in (
        request_plans.kpis_from_cells(requests, types),
        _nest(request_plans.metrics_from_cells(requests, types), "arsenal", ["rank"]),
        _nest(leaders, "count_leaders", ["balls", "strikes"]),
        _nest(request_plans.matchups_from_cells(requests, types), "matchups", ["pitch_type", "stand"]),
        _nest(request_plans.request_locations(requests, clean), "locations", ["plate_x", "plate_z"]),
        warning.select("request_id", F.col("message").alias("side_warning")),
    ):
        out = out.join(part, "request_id", "left")
    return out


def requested_pitches(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """The clean pitches of the requested pitcher-seasons, written once.

    The sections of a report each read a few columns of them, instead of
    cleaning the whole export again.
    """
    asked = requests.select("pitcher", "season").distinct()
    kept = clean.join(asked, ["pitcher", "season"], "left_semi").select(*clean.columns)
    return materialize(kept, "requested-pitches")


def filtered_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole reports of every usable request, from one pass over the export."""
    requests = loading.report_requests(spark, tables_dir)
    subset = requested_pitches(requests, loading.clean(spark, tables_dir))
    return request_plans.answer_once(filtered_report, requests, subset, ("result_filter", "max_pitches"))
