"""Find credentials in texts with built-in Spark functions only.

Known forms are found by patterns.  Other keys are told from ordinary
identifiers by two first-order Markov models of characters, one of random
strings and one of identifiers: a long string is reported when its
log-likelihood ratio speaks for random.  Keys may hold slashes and dots, as paths
do, so a string is first cut where a part of it is an ordinary name.  Both models
are counted from labelled samples.

Spans are {kind, start, end} in code points, end exclusive.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in order, with their patterns.  Runs of a single character class match as a
# whole, so their least length can stand in the pattern.
ASSIGNMENT = (
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ASSIGNED_LENGTH = 8
PATTERNS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
# Strings that the character models judge, and the kind of the spans they add.
LEAST_LENGTH = 20
CANDIDATE = rf"[A-Za-z0-9_+/=-][A-Za-z0-9_+/.=-]{{{LEAST_LENGTH - 2},}}[A-Za-z0-9_+/=-]"
RANDOM = "random"
# Where a path, a host name or an assignment may go on with a key.
SEPARATOR = "[/.=]"
# Least log-likelihood ratio per pair of characters.
LEAST_RATIO = 0.5
# A part between separators is an ordinary name when its whole log-likelihood ratio is below
# this, and its ratio per pair below -LEAST_RATIO.  Shorter parts than a name say too little.
ORDINARY = -3.0
NAME_LENGTH = 4

_FIRST, _CHARS = 33, 94  # visible ASCII
_SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def _matches(text: Column, kind: str, pattern: str, group: int = 0) -> Column:
    """All matches from left to right, with a group's text as their value."""

    def extract(g):
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(g))

    # The pieces between matches give the matches' places.
    pieces = F.transform(F.split(text, pattern, -1), F.char_length)
    found = F.arrays_zip(
        pieces.alias("before"), extract(0).alias("match"), extract(group).alias("value")
    )

    def step(done, m):
        start = done["at"] + m["before"]
        end = start + F.char_length(m["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    nothing = F.expr("array()").cast(_SPAN)
    spans = F.aggregate(
        F.filter(found, lambda m: m["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), nothing.alias("spans")),
        step,
        lambda done: done["spans"],
    )
    return F.when(text.rlike(pattern), spans).otherwise(nothing)


def known_secrets(text: Column) -> Column:
    """Spans of the known forms, kind after kind."""
    assigned = F.filter(
        _matches(text, "assign", ASSIGNMENT, 2), lambda s: F.char_length(s["value"]) >= ASSIGNED_LENGTH
    )
    return F.concat(assigned, *[_matches(text, k, p) for k, p in PATTERNS.items() if k != "assign"])


def labelled_strings(docs: DataFrame) -> DataFrame:
    """(text, random) samples from the documents themselves.

    Values of known secrets are random strings; long words of letters alone are
    ordinary identifiers.
    """
    text = F.coalesce("text", F.lit(""))
    samples = F.concat(
        F.transform(known_secrets(text), lambda s: F.struct(s["value"].alias("text"), F.lit(True).alias("random"))),
        F.transform(
            F.regexp_extract_all(text, F.lit(r"(?<![A-Za-z0-9_+=-])[A-Za-z_]{12,}(?![A-Za-z0-9_+=-])"), F.lit(0)),
            lambda w: F.struct(w.alias("text"), F.lit(False).alias("random")),
        ),
    )
    return docs.select(F.inline(samples))


def fit_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of visible ASCII characters, random to ordinary.

    ``samples`` has text and random.  Rare pairs lean on how
    often their second character occurs; without samples every ratio is 0, so nothing
    is reported.
    """
    pairs = F.transform(
        F.sequence(F.lit(1), F.char_length("text") - 1), lambda i: F.substring(F.col("text"), i, F.lit(2))
    )
    counts = (
        samples.where(F.col("text").rlike(r"^[\x21-\x7E]{2,}$"))
        .select("random", F.explode(pairs).alias("pair"))
        .groupBy("random", "pair")
        .count()
        .collect()
    )
    seen = {True: Counter(), False: Counter()}
    for r in counts:
        seen[r["random"]][r["pair"]] = r["count"]
    first, second = ({k: Counter() for k in seen} for _ in range(2))
    for k, of in seen.items():
        for (a, b), n in of.items():
            first[k][a] += n
            second[k][b] += n
    chars = [chr(_FIRST + i) for i in range(_CHARS)]

    def log(kind, a, b):
        alone = (second[kind][b] + 1) / (second[kind].total() + _CHARS)
        return math.log((seen[kind][a + b] + alone) / (first[kind][a] + 1))

    return [round(log(True, a, b) - log(False, a, b), 4) for a in chars for b in chars]


def _ratio(value: Column, ratios: list[float]) -> Column:
    """Sum of the ratios of the value's pairs of characters."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - _FIRST)
    return F.aggregate(
        F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes)).alias("b")),
        F.lit(0.0),
        lambda t, p: t + F.coalesce(F.get(table, p["a"] * _CHARS + p["b"]), F.lit(0.0)),
    )


def _random_strings(candidate: Column, known: Column, ratios: list[float]) -> Column:
    """{start, end} of the random strings in a candidate, apart from ordinary names and the ``known`` spans."""
    parts = F.transform(
        F.filter(F.split(candidate["value"], f"(?<={SEPARATOR})"), lambda p: p != ""),
        lambda p: F.struct(F.char_length(p).alias("length"), F.regexp_replace(p, f"{SEPARATOR}$", "").alias("name")),
    )
    # Numbers stand in paths and in keys alike.
    scored = F.transform(
        parts,
        lambda p: F.struct(
            p["length"].alias("length"),
            F.char_length(p["name"]).alias("name"),
            F.when(p["name"].rlike("[^0-9]"), _ratio(p["name"], ratios)).otherwise(0.0).alias("ratio"),
        ),
    )

    def run(start, end, ratio):
        return F.array(F.struct(start.alias("start"), end.alias("end"), ratio.alias("ratio")))

    def step(done, p):
        at, name_end, end = done["at"], done["at"] + p["name"], done["at"] + p["length"]
        ordinary = (
            (p["name"] >= NAME_LENGTH)
            & (p["ratio"] < ORDINARY)
            & (p["ratio"] < -LEAST_RATIO * (p["name"] - 1))
        )
        stop = ordinary | F.exists(known, lambda k: (k["start"] < name_end) & (at < k["end"]))
        # A long part is judged alone as well, in case its neighbours outweigh it.
        alone = F.when(~stop & (p["name"] >= LEAST_LENGTH), run(at, name_end, p["ratio"])).otherwise(nothing)
        before = F.when(stop, run(done["start"], done["name_end"], done["ratio"])).otherwise(nothing)
        return F.struct(
            end.alias("at"),
            F.when(stop, end).otherwise(done["start"]).alias("start"),
            F.when(stop, end).otherwise(name_end).alias("name_end"),
            F.when(stop, 0.0).otherwise(done["ratio"] + p["ratio"]).alias("ratio"),
            F.concat(done["runs"], before, alone).alias("runs"),
        )

    nothing = F.expr("array()").cast("array<struct<start:int,end:int,ratio:double>>")
    start = candidate["start"]
    runs = F.aggregate(
        scored,
        F.struct(start.alias("at"), start.alias("start"), start.alias("name_end"), F.lit(0.0).alias("ratio"), nothing.alias("runs")),
        step,
        lambda done: F.concat(done["runs"], run(done["start"], done["at"], done["ratio"])),
    )

    def is_random(r):
        value = F.substring(candidate["value"], r["start"] - start + 1, r["end"] - r["start"])
        return (
            (r["end"] - r["start"] >= LEAST_LENGTH)
            & (r["ratio"] >= LEAST_RATIO * (r["end"] - r["start"] - 1))
            & value.rlike("[0-9]")
            & value.rlike("[A-Za-z]")
        )

    return F.filter(runs, is_random)


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with ``spans``: secrets by start, then kind as in PATTERNS, random ones last.

    A string judged by the models is left out where a known form overlaps it,
    and needs both letters and digits.  A null text has no spans.  A column of
    ``docs`` named spans is replaced, one named random_strings is dropped.
    """
    text = F.coalesce("text", F.lit(""))
    known = docs.drop("spans", "random_strings").withColumn("spans", known_secrets(text))
    candidates = F.filter(
        _matches(text, RANDOM, CANDIDATE), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")
    )
    strings = F.flatten(F.transform(candidates, lambda s: _random_strings(s, F.col("spans"), ratios)))
    known = known.withColumn("random_strings", strings)
    # Of a string and its part, the string.
    widest = F.filter(
        "random_strings",
        lambda s: ~F.exists(
            "random_strings",
            lambda o: (o["start"] <= s["start"]) & (s["end"] <= o["end"]) & (o["end"] - o["start"] > s["end"] - s["start"]),
        ),
    )
    added = F.array_distinct(
        F.transform(widest, lambda s: F.struct(F.lit(RANDOM).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit("").alias("value")))
    )
    kinds = F.array(*[F.lit(k) for k in (*PATTERNS, RANDOM)])
    ordered = F.array_sort(
        F.transform(
            F.concat("spans", added),
            lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("nth"), s["end"].alias("end"), s["kind"].alias("kind")),
        )
    )
    return known.withColumn(
        "spans", F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    ).drop("random_strings")


def mask_secrets(docs: DataFrame, ratios: list[float], mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; other texts stay as they are."""
    text = F.col("text")

    def step(done, s):
        before = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        new = F.when(s["start"] >= done["at"], F.concat(before, F.lit(mask))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], new).alias("out"))

    masked = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        step,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))),
    )
    found = find_secrets(docs, ratios)
    return found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(text)).select(docs.columns)
