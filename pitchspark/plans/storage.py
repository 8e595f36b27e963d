"""Jobs that write: ingest, season refresh, quarantine, resolved lookups, feed merges
and the streaming feed jobs.

Each job takes the folder of input tables and an output folder.  The
``(spark, tables_dir)`` forms write under a new folder inside the cluster's
shared checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pitchspark.functions import sql_text
from pitchspark.operators import arsenal, cleaning, players, summary
from pitchspark.operators.feed import FEED_UPSERT_SQL
from pitchspark.plans import loading
from pitchspark.schema import KEYS
from pitchspark.session import fresh_dir
from pitchspark.sources import store as stores
from pitchspark.sources.tables import read_raw_pitches, table_path
from pitchspark.streaming import at_bats
from pitchspark.streaming import feed as streams

# Seasons the refresh job rebuilds by default: the two most recent.
DEFAULT_REFRESH_SEASONS = (2023, 2024)

METRICS_COLUMNS = (
    *KEYS,
    "pitch_type",
    "pitch_name_clean",
    "count",
    "uso_pct",
    "avg_velocity",
    "avg_spin_rate",
    "whiff_rate",
    "called_strike_pct",
    "put_away_rate",
    "two_strike_count",
    "rank",
)
KPI_COLUMNS = (*KEYS, *summary.KPI_COLUMNS)


# --- batch writers -----------------------------------------------------------


def ingest(spark: SparkSession, raw_path: str, store_path: str, fmt: str = "parquet") -> None:
    """Read a raw export, clean it, and store it by season (whole seasons replaced)."""
    stores.write_clean_store(cleaning.clean_pitches(read_raw_pitches(spark, raw_path, fmt)), store_path)


def refresh_seasons(
    spark: SparkSession, raw_path: str, store_path: str, seasons: Iterable[int], fmt: str = "parquet"
) -> None:
    """Rebuild chosen seasons of the clean store from the raw export; others stay."""
    clean = cleaning.clean_pitches(read_raw_pitches(spark, raw_path, fmt))
    stores.write_clean_store(clean, store_path, seasons)


def quarantine(spark: SparkSession, raw_path: str, out_path: str) -> None:
    """Write the raw rows cleaning rejects, with their reasons, to a separate table."""
    rejected = cleaning.pitch_quarantine(read_raw_pitches(spark, raw_path))
    stores.write_table(rejected, out_path, sort_by=("reason", "pitcher"))


def resolve_lookups(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write every logged search's candidate players as a table sorted by ``lookup_id``."""
    resolved = players.player_lookup(
        loading.name_lookups(spark, tables_dir), loading.players(spark, tables_dir)
    )
    stores.write_table(resolved, out_path, sort_by=("lookup_id",))


def raw_store(spark: SparkSession, tables_dir: str, store_path: str) -> stores.RawPitchStore:
    """A raw store whose base is the export of ``tables_dir``, read in place."""
    return stores.RawPitchStore(spark, store_path, export=table_path(tables_dir, "raw_pitches"))


def merge_feed(spark: SparkSession, tables_dir: str, store_path: str) -> stores.RawPitchStore:
    """Upsert the whole feed, as one batch, into a raw store based on the export."""
    store = raw_store(spark, tables_dir, store_path)
    store.upsert(loading.pitch_feed(spark, tables_dir), batch_id=0)
    return store


# --- (spark, tables_dir) forms -------------------------------------------------


def pitch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the raw export into a new clean store and return the stored rows."""
    out = fresh_dir(spark, "clean-store")
    ingest(spark, table_path(tables_dir, "raw_pitches"), out)
    return stores.read_clean_store(spark, out)


def season_refresh(
    spark: SparkSession, tables_dir: str, seasons: Iterable[int] = DEFAULT_REFRESH_SEASONS
) -> DataFrame:
    """Ingest, then rebuild the chosen seasons, and return those seasons."""
    out = fresh_dir(spark, "clean-store")
    raw_path = table_path(tables_dir, "raw_pitches")
    ingest(spark, raw_path, out)
    refresh_seasons(spark, raw_path, out, seasons)
    return stores.read_clean_store(spark, out, seasons)


def pitch_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "quarantine")
    quarantine(spark, table_path(tables_dir, "raw_pitches"), out)
    return spark.read.parquet(out)


def player_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "lookups")
    resolve_lookups(spark, tables_dir, out)
    return spark.read.parquet(out)


def feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw store after merging the whole feed."""
    return merge_feed(spark, tables_dir, fresh_dir(spark, "raw-store")).current()


# --- streaming forms -------------------------------------------------------------


def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.read_feed_stream(spark, tables_dir, file_glob="pitch_feed.parquet")


def feed_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into a clean store and return what it committed."""
    out = fresh_dir(spark, "feed-clean")
    streams.ingest_feed(_feed_stream(spark, tables_dir), f"{out}/store", f"{out}/checkpoint")
    return streams.read_ingested(spark, f"{out}/store")


def feed_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a raw store current from the feed stream; return the store afterwards."""
    out = fresh_dir(spark, "feed-raw")
    store = raw_store(spark, tables_dir, f"{out}/store")
    streams.upsert_feed(_feed_stream(spark, tables_dir), store, f"{out}/checkpoint")
    return store.current()


def _keyed_stream(spark: SparkSession, tables_dir: str, compute, name: str) -> str:
    """Run a feed stream that keeps a per-pitcher-season table current.

    The store gets a managed base partitioned by season (a one-time copy of
    the export), so each micro-batch reads only the seasons it touches.
    """
    out = fresh_dir(spark, name)
    store = stores.RawPitchStore(spark, f"{out}/store")
    store.create(loading.raw_pitches(spark, tables_dir))
    table = f"{out}/table"
    streams.initial_keyed(store, compute, table)
    hook = streams.refresh_keyed(store, compute, table)
    streams.upsert_feed(_feed_stream(spark, tables_dir), store, f"{out}/checkpoint", on_batch=hook)
    return table


def feed_stream_pitch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arsenal table kept current by the feed stream."""
    table = _keyed_stream(spark, tables_dir, arsenal.pitch_metrics, "feed-metrics")
    return streams.read_keyed(spark, table, METRICS_COLUMNS)


def feed_stream_summary_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline numbers kept current by the feed stream."""
    table = _keyed_stream(spark, tables_dir, summary.summary_kpis, "feed-kpis")
    return streams.read_keyed(spark, table, KPI_COLUMNS)


def feed_stream_game_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pitcher and game day, on-time and late-only pitches from the feed stream."""
    out = fresh_dir(spark, "feed-games")
    streams.track_game_counts(_feed_stream(spark, tables_dir), f"{out}/keys", f"{out}/checkpoint")
    return streams.game_counts(spark, f"{out}/keys")


def finished_at_bats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every finished at-bat of the feed stream with its result."""
    out = fresh_dir(spark, "feed-at-bats")
    at_bats.follow_at_bats(_feed_stream(spark, tables_dir), f"{out}/news", f"{out}/checkpoint")
    return at_bats.read_at_bats(spark, f"{out}/news")


# --- reference SQL ---------------------------------------------------------------

PITCH_INGEST_SQL = sql_text.CLEAN_PITCHES

SEASON_REFRESH_SQL = sql_text.with_clean(
    "SELECT * FROM pitch_ingest WHERE season IN "
    f"({', '.join(str(s) for s in DEFAULT_REFRESH_SEASONS)})"
)

FEED_STREAM_UPSERT_SQL = FEED_UPSERT_SQL

_MERGED_CLEAN = sql_text.CLEAN_PITCHES.replace("FROM raw_pitches", "FROM merged")


def _over_merged(body: str) -> str:
    return f"WITH merged AS ({FEED_UPSERT_SQL}), pitch_ingest AS ({_MERGED_CLEAN})\n{body}"


def _merged_sql(body_sql_with_clean: str) -> str:
    """A query over ``pitch_ingest`` rewritten over the merged (feed-updated) pitches."""
    prefix = sql_text.with_clean("")
    body = body_sql_with_clean[len(prefix):] if body_sql_with_clean.startswith(prefix) else None
    if body is None:
        raise ValueError("query does not start with the clean-table CTE")
    return _over_merged(body)


FEED_STREAM_PITCH_METRICS_SQL = _merged_sql(arsenal.PITCH_METRICS_SQL)
FEED_STREAM_SUMMARY_KPIS_SQL = _merged_sql(summary.SUMMARY_KPIS_SQL)

FEED_STREAM_INGEST_SQL = f"""
WITH feed AS (SELECT DISTINCT * FROM pitch_feed),
cleaned AS ({sql_text.CLEAN_PITCHES.replace('SELECT CAST(game_date AS DATE) AS game_date',
    'SELECT feed_seq, received_at, game_pk, at_bat_number, pitch_number, CAST(game_date AS DATE) AS game_date')
    .replace('FROM raw_pitches', 'FROM feed')})
SELECT * FROM cleaned
"""

FEED_STREAM_GAME_COUNTS_SQL = """
SELECT pitcher, game_date, count(*) FILTER (WHERE on_time) AS pitches,
       count(*) FILTER (WHERE NOT on_time) AS late_only
FROM (SELECT pitcher, CAST(game_date AS DATE) AS game_date, game_pk, at_bat_number, pitch_number,
             bool_or(received_at < timezone('UTC', CAST(CAST(game_date AS DATE) AS TIMESTAMP)) + INTERVAL 72 HOUR)
               AS on_time
      FROM pitch_feed GROUP BY ALL)
GROUP BY pitcher, game_date
"""

PLAYER_LOOKUP_SQL = players.PLAYER_LOOKUP_SQL
PITCH_QUARANTINE_SQL = cleaning.PITCH_QUARANTINE_SQL
