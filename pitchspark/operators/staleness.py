"""Reports that later deliveries made wrong.

A report shows its pitches as they were known when it was asked for.  Each pitch that
deliveries touched has had several states; one that differs from the last was wrong for
a span of time, and a report is stale if such a span of one of its pitches holds the
moment it was asked for.

Time is divided into spans of about 72 minutes, these are joined two by two into longer
ones, and so on.  A state's span is made up of a few of these whole, and two cut ones at
its ends.  Whole ones are counted up front; a moment lies in one of each length, so a
report meets a few counts instead of every wrong pitch of its pitcher.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchspark.functions import outcomes, sql_text
from pitchspark.functions.rounding import pct
from pitchspark.operators import cleaning, feed as feed_rows, quality
from pitchspark.plans.requests import HAND_SIDES, keeps, request_side
from pitchspark.schema import ANALYSIS_COLUMNS, CLEAN_COLUMNS, KEYS, MEASUREMENTS, PITCH_KEY, RAW_COLUMNS
from pitchspark.session import deal

# The shortest spans last 2**32 microseconds; 2**20 of them reach from 1970 to 2112.
SHORTEST_BITS = 32
LEVELS = 20
# The level of spans that a state's span covers in part.
CUT = -1

_CELL = ("old_stand", "old_type", "new_stand", "new_type")
_SUMS = ("old_swings", "old_whiffs", "new_swings", "new_whiffs")


def _clean_state(versions: DataFrame) -> Column:
    """A version's clean columns as one value, or null if cleaning drops it."""
    missing = F.lit(None).cast("double")
    kept = [F.nanvl(c, missing).alias(c) if c in MEASUREMENTS else F.col(c) for c in ANALYSIS_COLUMNS]
    what = F.col("description")
    flags = [outcomes.is_swing(what).alias("is_swing"), outcomes.is_whiff(what).alias("is_whiff")]
    return F.when(F.col("reason").isNull(), F.struct("season", *flags, *kept))


def outdated_states(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """(pitch key, since, until, old, new): each span of time in which a pitch was known wrongly.

    Times are in microseconds, 0 for ever before.  ``old`` and ``new`` are the pitch's
    clean columns then and now, null while it was unknown or not clean.
    """
    exported = deal(raw, *PITCH_KEY).join(feed.select(*PITCH_KEY).distinct(), list(PITCH_KEY), "left_semi")
    versions = feed_rows.as_versions(exported).unionByName(feed_rows.feed_versions(feed))
    # A delivered pitch has about one exported version; all steps below work pitch by pitch.
    versions = deal(versions, *PITCH_KEY, rows=2 * feed.count())
    at = F.coalesce(F.unix_micros("_received_at"), F.lit(0))
    states = cleaning.with_reject_reason(versions)
    states = states.select(*PITCH_KEY, at.alias("at"), F.coalesce("_feed_seq", F.lit(-1)).alias("seq"), _clean_state(states).alias("state"))
    newest = states.groupBy(*PITCH_KEY, "at").agg(F.max_by(F.struct("state"), "seq")["state"].alias("state"))
    unknown = F.struct(F.lit(0).cast("long").alias("at"), F.lit(None).cast(states.schema["state"].dataType).alias("state"))
    known = newest.groupBy(*PITCH_KEY).agg(F.sort_array(F.collect_list(F.struct("at", "state"))).alias("known"))
    known = known.withColumn("known", F.when(F.col("known")[0]["at"] > 0, F.concat(F.array(unknown), "known")).otherwise(F.col("known")))
    each = F.transform(
        F.sequence(F.lit(1), F.size("known") - 1),
        lambda i: F.struct(
            F.get("known", i - 1)["at"].alias("since"), F.get("known", i)["at"].alias("until"), F.get("known", i - 1)["state"].alias("old")
        ),
    )
    return (
        known.where(F.size("known") > 1)
        .select(*PITCH_KEY, F.element_at("known", -1)["state"].alias("new"), F.explode(each).alias("span"))
        .select(*PITCH_KEY, "span.*", "new")
        .where(~F.col("old").eqNullSafe(F.col("new")))
    )


def _spans_of(since: Column, until: Column) -> Column:
    """The spans that make up ``since`` to ``until``: (level, span, since, until), the times for cut ones only."""
    first, last = F.shiftright(since, SHORTEST_BITS), F.shiftright(until, SHORTEST_BITS)
    never = F.lit(None).cast("long")

    def span(level: int, number: Column, since: Column = never, until: Column = never) -> Column:
        return F.struct(F.lit(level).alias("level"), number.alias("span"), since.alias("since"), until.alias("until"))

    spans = [span(CUT, first, since, until), F.when(first < last, span(CUT, last, since, until))]
    for level in range(LEVELS):
        begin = F.shiftright(first + (1 << level), level)  # the first whole one after the start
        end = F.shiftright(last, level)
        spans.append(F.when((begin < end) & (begin % 2 == 1), span(level, begin)))
        spans.append(F.when((begin < end) & (end % 2 == 1), span(level, end - 1)))
    return F.array_compact(F.array(*spans))


def outdated_counts(states: DataFrame) -> DataFrame:
    """Wrong pitches per pitcher-season and span of time, by side and code then and now."""
    old, new = F.col("old"), F.col("new")
    reports = F.array_distinct(F.array(*[F.struct(x["pitcher"].alias("pitcher"), x["season"].alias("season")) for x in (old, new)]))
    placed = states.withColumn("report", F.explode(reports)).where("report.pitcher is not null")
    for name, state in (("old", old), ("new", new)):
        here = (state["pitcher"] == F.col("report.pitcher")) & (state["season"] == F.col("report.season"))
        placed = placed.withColumn(f"{name}_here", F.when(here, state))
    return (
        placed.select(
            "report.*",
            F.explode(_spans_of(F.col("since"), F.col("until"))).alias("in"),
            "until",
            *[F.col(f"{x}_here.{c}").alias(f"{x}_{short}") for x in ("old", "new") for c, short in (("stand", "stand"), ("pitch_type", "type"), ("is_swing", "swing"), ("is_whiff", "whiff"))],
        )
        .groupBy(*KEYS, "in", *_CELL)
        .agg(
            F.count(F.lit(1)).alias("pitches"),
            F.min("until").alias("next_change"),
            *[F.count_if(c[:-1]).alias(c) for c in _SUMS],
        )
        .select(*KEYS, "in.*", *_CELL, "pitches", "next_change", *_SUMS)
    )


def stale_reports(requests: DataFrame, raw: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per report with a pitch that later deliveries changed, with its figures then and now.

    A request had a report if at least 50 clean pitches of its pitcher-season were known.
    ``changed_pitches`` counts pitches that the report gained, lost or showed otherwise;
    ``first_change_at`` is when the first of them was next delivered.
    """
    asked = requests.select(
        "request_id", *KEYS, F.unix_micros("requested_at").alias("at"), request_side(F.col("batter_hand")).alias("side"), "pitch_types"
    )
    shortest = F.shiftright("at", SHORTEST_BITS)
    spans = [(CUT, shortest), *[(level, F.shiftright(shortest, level)) for level in range(LEVELS)]]
    moments = asked.withColumn("in", F.explode(F.array(*[F.struct(F.lit(level).alias("level"), s.alias("span")) for level, s in spans])))
    moments = moments.select("request_id", *KEYS, "at", "side", "pitch_types", "in.*")

    def kept(stand: str, code: str) -> Column:
        return F.col(stand).isNotNull() & keeps(F.col("side"), F.col("pitch_types"), F.col(stand), F.col(code))

    was, now = kept("old_stand", "old_type"), kept("new_stand", "new_type")

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    changes = (
        moments.join(outdated_counts(outdated_states(raw, feed)), [*KEYS, "level", "span"])
        .where("since is null or (since <= at and at < until)")
        .groupBy("request_id")
        .agg(
            total("pitches", was | now).alias("changed_pitches"),
            F.timestamp_micros(F.min(F.when(was | now, F.col("next_change")))).alias("first_change_at"),
            (total("pitches", F.col("old_stand").isNotNull()) - total("pitches", F.col("new_stand").isNotNull())).alias("more_known"),
            (total("pitches", was) - total("pitches", now)).alias("more_pitches"),
            (total("old_swings", was) - total("new_swings", now)).alias("more_swings"),
            (total("old_whiffs", was) - total("new_whiffs", now)).alias("more_whiffs"),
        )
        .where("changed_pitches > 0")
    )
    cells = (
        cleaning.clean_pitches(feed_rows.merge_feed(raw, feed))
        .groupBy(*KEYS, F.col("stand").alias("new_stand"), F.col("pitch_type").alias("new_type"))
        .agg(F.count(F.lit(1)).alias("pitches"), F.count_if("is_swing").alias("swings"), F.count_if("is_whiff").alias("whiffs"))
    )
    current = (
        asked.join(cells, list(KEYS))
        .groupBy("request_id")
        .agg(F.sum("pitches").alias("known"), *[total(c, now).alias(c) for c in ("pitches", "swings", "whiffs")])
    )
    both = changes.join(current, "request_id", "left").fillna(0, ["known", "pitches", "swings", "whiffs"])
    old = {c: F.col(c) + F.col(f"more_{c}") for c in ("known", "pitches", "swings", "whiffs")}
    return both.where(old["known"] >= quality.MIN_PITCHES).select(
        "request_id",
        "changed_pitches",
        "first_change_at",
        old["pitches"].alias("old_pitches"),
        F.col("pitches").alias("new_pitches"),
        F.coalesce(pct(old["whiffs"], old["swings"]), F.lit(0.0)).alias("old_whiff_rate"),
        F.coalesce(pct(F.col("whiffs"), F.col("swings")), F.lit(0.0)).alias("new_whiff_rate"),
    )


_KEY = ", ".join(PITCH_KEY)
_SIDE = "CASE batter_hand " + " ".join(f"WHEN '{hand}' THEN '{side}'" for hand, side in HAND_SIDES.items()) + " END"

# Every pitch of every request as known then and as known now.
STALE_REPORTS_SQL = f"""
WITH versions AS (
  SELECT row_number() OVER () AS version, * FROM (
    SELECT {", ".join(RAW_COLUMNS)}, CAST('1970-01-01' AS TIMESTAMP) AS known_at, -1 AS seq FROM raw_pitches
    UNION ALL
    SELECT {", ".join(RAW_COLUMNS)}, CAST(received_at AS TIMESTAMP), feed_seq FROM pitch_feed)),
clean AS ({sql_text.clean_rows("versions", "version")}),
states AS (
  SELECT {_KEY}, known_at, seq, {{'row': CASE WHEN clean.version IS NOT NULL THEN
         {{{", ".join(f"'{c}': clean.{c}" for c in CLEAN_COLUMNS)}}} END}} AS state
  FROM versions LEFT JOIN clean USING (version)),
asked AS (SELECT *, CAST(requested_at AS TIMESTAMP) AS asked_at, {_SIDE} AS side FROM report_requests),
pairs AS (
  SELECT request_id, any_value(asked.pitcher) AS p, any_value(asked.season) AS s, any_value(side) AS side,
         any_value(pitch_types) AS codes, min(known_at) FILTER (WHERE known_at > asked_at) AS next_at,
         arg_max(state, (known_at, seq)) FILTER (WHERE known_at <= asked_at) AS old, arg_max(state, (known_at, seq)) AS new
  FROM asked JOIN (SELECT DISTINCT pitcher, {_KEY} FROM versions) AS theirs USING (pitcher) JOIN states USING ({_KEY})
  GROUP BY request_id, {_KEY}),
known AS (
  SELECT *, coalesce(old.row.pitcher = p AND old.row.season = s, false) AS was_known,
         was_known AND (side IS NULL OR old.row.stand = side) AND (coalesce(len(codes), 0) = 0 OR list_contains(codes, old.row.pitch_type)) AS was,
         coalesce(new.row.pitcher = p AND new.row.season = s, false)
           AND (side IS NULL OR new.row.stand = side) AND (coalesce(len(codes), 0) = 0 OR list_contains(codes, new.row.pitch_type)) AS now
  FROM pairs),
totals AS (
  SELECT request_id, count(*) FILTER (WHERE was_known) AS known,
         count(*) FILTER (WHERE was <> now OR (was AND old.row IS DISTINCT FROM new.row)) AS changed_pitches,
         min(next_at) FILTER (WHERE was <> now OR (was AND old.row IS DISTINCT FROM new.row)) AS first_change_at,
         count(*) FILTER (WHERE was) AS old_pitches, count(*) FILTER (WHERE now) AS new_pitches,
         count(*) FILTER (WHERE was AND old.row.is_swing) AS old_swings, count(*) FILTER (WHERE was AND old.row.is_whiff) AS old_whiffs,
         count(*) FILTER (WHERE now AND new.row.is_swing) AS new_swings, count(*) FILTER (WHERE now AND new.row.is_whiff) AS new_whiffs
  FROM known GROUP BY request_id)
SELECT request_id, changed_pitches, first_change_at, old_pitches, new_pitches,
       coalesce({sql_text.pct("old_whiffs", "old_swings")}, 0.0) AS old_whiff_rate,
       coalesce({sql_text.pct("new_whiffs", "new_swings")}, 0.0) AS new_whiff_rate
FROM totals WHERE known >= 50 AND changed_pitches > 0
"""
