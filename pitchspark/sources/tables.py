"""Readers for the pitch export, the feed, the player registry and the request logs.

Each reader declares its schema so that Parquet columns bind by name.  CSV
exports are read as text by header name and cast, so a wider or reordered
file cannot shift values between columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchspark.schema import (
    FEED_SCHEMA,
    NAME_LOOKUP_SCHEMA,
    PLAYER_SCHEMA,
    RAW_PITCH_SCHEMA,
    REPORT_REQUEST_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _cast_text(c, dtype: T.DataType):
    # Integers may be written as "2.0" by some exporters; go through double.
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return c.cast("double").cast(dtype)
    return c.cast(dtype)


def read_with_schema(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read ``path`` binding the declared columns by name; absent ones become null."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        text = spark.read.option("header", True).option("inferSchema", False).csv(path)
        present = set(text.columns)
        return text.select(
            *[
                (_cast_text(F.col(f.name), f.dataType) if f.name in present
                 else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in schema.fields
            ]
        )
    raise ValueError(f"unsupported format: {fmt}")


def read_raw_pitches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw pitch export, one row per pitch as delivered."""
    return read_with_schema(spark, path, RAW_PITCH_SCHEMA, fmt)


def read_pitch_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Late and revised pitch deliveries with their arrival time and sequence."""
    return read_with_schema(spark, path, FEED_SCHEMA, fmt)


def read_players(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The player id registry."""
    return read_with_schema(spark, path, PLAYER_SCHEMA, fmt)


def read_name_lookups(spark: SparkSession, path: str) -> DataFrame:
    """Names typed into the pitcher search box."""
    return read_with_schema(spark, path, NAME_LOOKUP_SCHEMA)


def read_report_requests(spark: SparkSession, path: str) -> DataFrame:
    """Analyst requests for pitcher-season reports."""
    return read_with_schema(spark, path, REPORT_REQUEST_SCHEMA)
