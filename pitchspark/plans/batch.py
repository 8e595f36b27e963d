"""Batch jobs over a folder of tables: one function per report, ``(spark, tables_dir)``.

Each reads the tables it needs with declared schemas, cleans raw pitches on
the fly and returns a lazy DataFrame.  Parameterised reports take their
parameters as keyword arguments with the defaults a report page starts with.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.functions import sql_text
from pitchspark.operators import (
    adjusted,
    arsenal,
    at_bats,
    change_points,
    cleaning,
    counts,
    feed,
    filters,
    intervals,
    league,
    learned,
    locations,
    matchups,
    players,
    similarity,
    quality,
    reports,
    staleness,
    standings,
    summary,
    usage,
)
from pitchspark.plans import loading
from pitchspark.plans import requests as request_plans
from pitchspark.session import materialize
from pitchspark.sources import scan

# Defaults of the parameterised reports.
DEFAULT_SIDE = "L"
DEFAULT_TYPES = ("FF", "SL")
DEFAULT_OUTCOME = "whiff"
DEFAULT_SCAN_START = "2023-03-20"
DEFAULT_SCAN_END = "2023-10-05"
# All seasons, a span across a winter, and a month.
DEFAULT_RANGES = (("2019-03-20", "2024-10-05"), ("2021-07-01", "2022-06-30"), ("2023-05-01", "2023-05-31"))


# --- cleaning steps --------------------------------------------------------


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.project_columns(loading.raw_pitches(spark, tables_dir))


def drop_untyped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_untyped(project_columns(spark, tables_dir))


def parse_game_date_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_game_date(project_columns(spark, tables_dir))


def valid_stand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.valid_stand(project_columns(spark, tables_dir))


def season_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.season_window(project_columns(spark, tables_dir))


def outcome_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.outcome_flags(loading.raw_pitches(spark, tables_dir))


def pitch_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.pitch_names(loading.raw_pitches(spark, tables_dir))


def clean_pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.clean(spark, tables_dir)


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.raw_quality_report(loading.raw_pitches(spark, tables_dir))


def pitch_scan(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_SCAN_START,
    end: str = DEFAULT_SCAN_END,
) -> DataFrame:
    """Raw pitches, as exported, of the pitchers analysts requested, between two dates."""
    asked = loading.report_requests(spark, tables_dir).select("pitcher").distinct()
    return scan.pitch_scan(loading.raw_pitches(spark, tables_dir), asked, start, end)


# --- quality ---------------------------------------------------------------


def sample_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sample_validation(loading.raw_pitches(spark, tables_dir))


def small_split_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.small_split_warning(loading.clean(spark, tables_dir))


def repeated_pitch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_pitch_audit(loading.raw_pitches(spark, tables_dir))


def registry_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.registry_coverage(
        loading.raw_pitches(spark, tables_dir), loading.players(spark, tables_dir)
    )


# --- filters and locations -------------------------------------------------


def filter_side(spark: SparkSession, tables_dir: str, side: str | None = DEFAULT_SIDE) -> DataFrame:
    return filters.filter_side(loading.clean(spark, tables_dir), side)


def filter_pitch_types(
    spark: SparkSession, tables_dir: str, types: Sequence[str] | None = DEFAULT_TYPES
) -> DataFrame:
    return filters.filter_pitch_types(loading.clean(spark, tables_dir), types)


def filter_outcome(
    spark: SparkSession, tables_dir: str, result_filter: str | None = DEFAULT_OUTCOME
) -> DataFrame:
    return filters.filter_outcome(loading.clean(spark, tables_dir), result_filter)


def pitch_locations(
    spark: SparkSession,
    tables_dir: str,
    types: Sequence[str] | None = None,
    result_filter: str | None = "all",
) -> DataFrame:
    return locations.pitch_locations(loading.clean(spark, tables_dir), types, result_filter)


def location_sample(
    spark: SparkSession,
    tables_dir: str,
    n: int = locations.DEFAULT_CAP,
    seed: int = locations.DEFAULT_SEED,
) -> DataFrame:
    return locations.location_sample(pitch_locations(spark, tables_dir), n, seed)


def location_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.location_density(pitch_locations(spark, tables_dir))


# --- arsenal ---------------------------------------------------------------


def pitch_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arsenal.pitch_type_totals(loading.clean(spark, tables_dir))


def usage_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arsenal.usage_share(loading.clean(spark, tables_dir))


def pitch_mix_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.pitch_mix_drift(usage_share(spark, tables_dir))


def count_leverage_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.count_leverage_usage(loading.clean(spark, tables_dir))


def plate_discipline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.plate_discipline(loading.clean(spark, tables_dir))


def pitch_sequencing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return at_bats.pitch_sequencing(loading.raw_pitches(spark, tables_dir))


def times_through_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return at_bats.times_through_order(loading.raw_pitches(spark, tables_dir))


def pitch_league_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.pitch_league_standing(loading.clean(spark, tables_dir))


def partial_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.partial_name_lookup(
        loading.name_lookups(spark, tables_dir), loading.players(spark, tables_dir)
    )


def misspelt_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.misspelt_name_lookup(
        loading.name_lookups(spark, tables_dir), loading.players(spark, tables_dir)
    )


def stale_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that later deliveries made wrong, stored as a table for those who issue them again."""
    found = staleness.stale_reports(
        loading.report_requests(spark, tables_dir),
        loading.raw_pitches(spark, tables_dir),
        loading.pitch_feed(spark, tables_dir),
    )
    return materialize(found, "stale-reports")


def adaptive_location_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.adaptive_location_map(pitch_locations(spark, tables_dir))


def velocity_change_points(
    spark: SparkSession, tables_dir: str, penalty: float = change_points.PENALTY
) -> DataFrame:
    return change_points.velocity_change_points(loading.clean(spark, tables_dir), penalty)


def strikeout_chance_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return at_bats.strikeout_chance_by_count(loading.raw_pitches(spark, tables_dir))


def batter_adjusted_whiff_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adjusted.batter_adjusted_whiff_rate(loading.raw_pitches(spark, tables_dir))


def rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.rate_intervals(loading.clean(spark, tables_dir))


def distinct_batters_by_range(
    spark: SparkSession, tables_dir: str, ranges: Sequence[tuple[str, str]] = DEFAULT_RANGES
) -> DataFrame:
    """Batters faced between any two days, from summaries that are stored once."""
    kept = cleaning.kept_raw_rows(loading.raw_pitches(spark, tables_dir))
    stored = materialize(league.daily_batter_sketches(kept), "daily-batters")
    return league.distinct_batters_by_range(stored, [tuple(map(date.fromisoformat, r)) for r in ranges])


def unbeaten_pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.unbeaten_pitches(pitch_metrics(spark, tables_dir))


def whiff_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arsenal.whiff_rate(loading.clean(spark, tables_dir))


def called_strike_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arsenal.called_strike_rate(loading.clean(spark, tables_dir))


def put_away_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arsenal.put_away_rate(loading.clean(spark, tables_dir))


def pitch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arsenal.pitch_metrics(loading.clean(spark, tables_dir))


def usage_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.usage_ranking(pitch_metrics(spark, tables_dir))


def effectiveness_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.effectiveness_series(pitch_metrics(spark, tables_dir))


def velocity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.velocity_ranking(pitch_metrics(spark, tables_dir))


def metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.metrics_table(pitch_metrics(spark, tables_dir))


def pitch_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pitch_catalog(loading.clean(spark, tables_dir))


# --- counts ----------------------------------------------------------------


def count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.count_distribution(loading.clean(spark, tables_dir))


def dominant_pitch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.dominant_pitch(count_distribution(spark, tables_dir))


def count_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.count_grid(dominant_pitch(spark, tables_dir))


# --- matchups --------------------------------------------------------------


def matchup_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matchups.matchup_metrics(loading.clean(spark, tables_dir))


def matchup_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matchups.matchup_order(matchup_metrics(spark, tables_dir))


def matchup_pivot(spark: SparkSession, tables_dir: str, metric: str = "whiff_rate") -> DataFrame:
    return matchups.matchup_pivot(matchup_metrics(spark, tables_dir), metric)


# --- season summaries ------------------------------------------------------


def season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.season_totals(loading.clean(spark, tables_dir))


def global_whiff_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.global_whiff_rate(loading.clean(spark, tables_dir))


def primary_pitch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.primary_pitch(loading.clean(spark, tables_dir))


def summary_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.summary_kpis(loading.clean(spark, tables_dir))


def named_summary_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.named_summary_kpis(
        summary_kpis(spark, tables_dir), loading.players(spark, tables_dir)
    )


# --- league ----------------------------------------------------------------


def league_pitch_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.league_pitch_type_summary(loading.clean(spark, tables_dir))


def whiff_leaderboard(spark: SparkSession, tables_dir: str, k: int = league.DEFAULT_LEADERS) -> DataFrame:
    return league.whiff_leaderboard(loading.clean(spark, tables_dir), k)


def velocity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.velocity_trend(loading.clean(spark, tables_dir))


def pitcher_game_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.pitcher_game_log(loading.clean(spark, tables_dir))


def approx_velocity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.approx_velocity_quantiles(loading.clean(spark, tables_dir))


def approx_distinct_batters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.approx_distinct_batters(
        cleaning.kept_raw_rows(loading.raw_pitches(spark, tables_dir))
    )


def similar_pitchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.similar_pitchers(loading.clean(spark, tables_dir))


def pitch_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learned.pitch_type_classifier(loading.raw_pitches(spark, tables_dir))


def whiff_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learned.whiff_probability_model(loading.raw_pitches(spark, tables_dir))


def arsenal_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learned.arsenal_clusters(loading.clean(spark, tables_dir))


# --- players ---------------------------------------------------------------


def most_asked_name(spark: SparkSession, tables_dir: str) -> str:
    """The name analysts type most often into the search box (ties: smallest text).

    Aggregated to one row before it reaches the driver.
    """
    top = (
        loading.name_lookups(spark, tables_dir)
        .groupBy("query_text")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("query_text"))
        .first()
    )
    return top["query_text"] if top is not None else ""


def recent_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.recent_players(loading.players(spark, tables_dir))


def player_search(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    """Registry players matching ``query`` (by default the most searched name)."""
    q = most_asked_name(spark, tables_dir) if query is None else query
    return players.player_search(loading.players(spark, tables_dir), q)


def player_options(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    q = most_asked_name(spark, tables_dir) if query is None else query
    return players.player_options(loading.players(spark, tables_dir), q)


def pitches_for_players(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    found = player_search(spark, tables_dir, query)
    return players.pitches_for_players(loading.clean(spark, tables_dir), found)


# --- feed ------------------------------------------------------------------


def pitch_revision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.pitch_revision_log(
        loading.raw_pitches(spark, tables_dir), loading.pitch_feed(spark, tables_dir)
    )


def feed_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_lateness_report(loading.pitch_feed(spark, tables_dir))


# --- report requests -------------------------------------------------------


def _requests(fn, once: bool = True, options: tuple[str, ...] = ()):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        asked, clean = loading.report_requests(spark, tables_dir), loading.clean(spark, tables_dir)
        return request_plans.answer_once(fn, asked, clean, options) if once else fn(asked, clean)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


# The first two and the catalog hold one small row or list for each request anyway.
request_validation = _requests(request_plans.request_validation, once=False)
request_side_warning = _requests(request_plans.request_side_warning, once=False)
request_pitch_catalog = _requests(request_plans.request_pitch_catalog, once=False)
request_summary_kpis = _requests(request_plans.request_summary_kpis)
request_pitch_metrics = _requests(request_plans.request_pitch_metrics)
request_dominant_pitch = _requests(request_plans.request_dominant_pitch)
request_matchup_metrics = _requests(request_plans.request_matchup_metrics)
request_matchup_pivot = _requests(request_plans.request_matchup_pivot, options=("matchup_metric",))
request_locations = _requests(request_plans.request_locations, options=("result_filter", "max_pitches"))


# --- reference SQL of the parameterised reports at their defaults -----------

FILTER_SIDE_SQL = sql_text.with_clean(f"SELECT * FROM pitch_ingest WHERE stand = '{DEFAULT_SIDE}'")

FILTER_PITCH_TYPES_SQL = sql_text.with_clean(
    f"SELECT * FROM pitch_ingest WHERE pitch_type IN ({sql_text.quoted(DEFAULT_TYPES)})"
)

FILTER_OUTCOME_SQL = sql_text.with_clean(
    f"SELECT * FROM pitch_ingest WHERE description IN ({sql_text.WHIFF_LIST})"
)

PITCH_SCAN_SQL = f"""
SELECT * FROM raw_pitches
WHERE pitcher IN (SELECT pitcher FROM report_requests)
  AND CAST(game_date AS DATE) BETWEEN DATE '{DEFAULT_SCAN_START}' AND DATE '{DEFAULT_SCAN_END}'
"""
