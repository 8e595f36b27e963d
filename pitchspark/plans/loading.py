"""Load the tables of a folder and the clean pitch table derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchspark.operators.cleaning import clean_pitches
from pitchspark.sources.tables import (
    read_name_lookups,
    read_pitch_feed,
    read_players,
    read_raw_pitches,
    read_report_requests,
    table_path,
)


def raw_pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_pitches(spark, table_path(tables_dir, "raw_pitches"))


def pitch_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_pitch_feed(spark, table_path(tables_dir, "pitch_feed"))


def players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_players(spark, table_path(tables_dir, "players"))


def name_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_name_lookups(spark, table_path(tables_dir, "name_lookups"))


def report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_report_requests(spark, table_path(tables_dir, "report_requests"))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pitches straight from the raw export of ``tables_dir``."""
    return clean_pitches(raw_pitches(spark, tables_dir))
