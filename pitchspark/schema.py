"""Column lists and declared schemas of the pitch, feed and registry tables.

Sources are read with these schemas so that columns bind by name and a file
with extra or reordered columns still lands in the same shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Default grouping keys: every analytic runs per pitcher and season at once.
KEYS = ("pitcher", "season")

# Natural key of one pitch in the export and the feed.
PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")

# The sixteen export columns the analysis uses, in their fixed order.
ANALYSIS_COLUMNS = (
    "game_date",
    "pitcher",
    "player_name",
    "pitch_type",
    "pitch_name",
    "release_speed",
    "release_spin_rate",
    "plate_x",
    "plate_z",
    "description",
    "balls",
    "strikes",
    "stand",
    "events",
    "zone",
    "type",
)

# Measurements in which NaN means "not measured".
MEASUREMENTS = ("release_speed", "release_spin_rate", "plate_x", "plate_z")

RAW_PITCH_SCHEMA = T.StructType(
    [
        T.StructField("game_date", T.StringType()),
        T.StructField("pitcher", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("pitch_type", T.StringType()),
        T.StructField("pitch_name", T.StringType()),
        T.StructField("release_speed", T.DoubleType()),
        T.StructField("release_spin_rate", T.DoubleType()),
        T.StructField("plate_x", T.DoubleType()),
        T.StructField("plate_z", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("balls", T.IntegerType()),
        T.StructField("strikes", T.IntegerType()),
        T.StructField("stand", T.StringType()),
        T.StructField("events", T.StringType()),
        T.StructField("zone", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("game_pk", T.LongType()),
        T.StructField("at_bat_number", T.IntegerType()),
        T.StructField("pitch_number", T.IntegerType()),
        T.StructField("batter", T.LongType()),
        T.StructField("game_type", T.StringType()),
        T.StructField("des", T.StringType()),
        T.StructField("inning", T.IntegerType()),
        T.StructField("inning_topbot", T.StringType()),
        T.StructField("outs_when_up", T.IntegerType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("release_pos_x", T.DoubleType()),
        T.StructField("release_pos_z", T.DoubleType()),
        T.StructField("release_extension", T.DoubleType()),
        T.StructField("pfx_x", T.DoubleType()),
        T.StructField("pfx_z", T.DoubleType()),
        T.StructField("spin_axis", T.DoubleType()),
        T.StructField("effective_speed", T.DoubleType()),
        T.StructField("launch_speed", T.DoubleType()),
        T.StructField("launch_angle", T.DoubleType()),
        T.StructField("hit_distance_sc", T.DoubleType()),
    ]
)

RAW_COLUMNS = tuple(f.name for f in RAW_PITCH_SCHEMA.fields)

ANALYSIS_SCHEMA = T.StructType([RAW_PITCH_SCHEMA[c] for c in ANALYSIS_COLUMNS])

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        *RAW_PITCH_SCHEMA.fields,
    ]
)

PLAYER_SCHEMA = T.StructType(
    [
        T.StructField("key_person", T.StringType()),
        T.StructField("key_mlbam", T.LongType()),
        T.StructField("key_retro", T.StringType()),
        T.StructField("key_bbref", T.StringType()),
        T.StructField("key_fangraphs", T.LongType()),
        T.StructField("name_last", T.StringType()),
        T.StructField("name_first", T.StringType()),
        T.StructField("name_given", T.StringType()),
        T.StructField("name_suffix", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("mlb_played_first", T.IntegerType()),
        T.StructField("mlb_played_last", T.IntegerType()),
    ]
)

NAME_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("query_text", T.StringType()),
    ]
)

REPORT_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("pitcher", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("batter_hand", T.StringType()),
        T.StructField("pitch_types", T.ArrayType(T.StringType())),
        T.StructField("result_filter", T.StringType()),
        T.StructField("max_pitches", T.IntegerType()),
        T.StructField("matchup_metric", T.StringType()),
    ]
)

# Columns of the clean pitch table, in order.
CLEAN_SCHEMA = (
    "game_date date, pitcher long, player_name string, pitch_type string, pitch_name string,"
    " release_speed double, release_spin_rate double, plate_x double, plate_z double,"
    " description string, balls int, strikes int, stand string, events string, zone int,"
    " type string, is_whiff boolean, is_swing boolean, is_called_strike boolean,"
    " pitch_name_clean string, season int"
)

CLEAN_COLUMNS = ANALYSIS_COLUMNS + (
    "is_whiff",
    "is_swing",
    "is_called_strike",
    "pitch_name_clean",
    "season",
)
