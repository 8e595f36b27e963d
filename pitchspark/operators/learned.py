"""Reports that learn from the pitches: missing pitch codes, chance of a miss, archetypes."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.functions import outcomes
from pitchspark.operators import arsenal, cleaning
from pitchspark.schema import KEYS, PITCH_KEY

# What tells one pitch type from another.
SHAPE = ("release_speed", "release_spin_rate", "pfx_x", "pfx_z", "release_extension")
# A pitcher's spread of a type counts as if so many pitches of the league's spread were added.
PRIOR_PITCHES = 10

# What the chance of a miss is learned from, besides the pitch type.
SWING_FEATURES = ("release_speed", "release_spin_rate", "pfx_x", "pfx_z", "plate_x", "plate_z", "balls", "strikes")
# The middle of the strike zone's height, in feet.
ZONE_MIDDLE = 2.5
# Most swings that the whiff model is fitted on; every pitch is scored.
FIT_SWINGS = 2_000_000

ARCHETYPES = 8


def _measured(column: str) -> Column:
    return F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double")).alias(column)


def pitch_shapes(typed: DataFrame) -> DataFrame:
    """Per pitcher, ``types``: the mean and variance of each measurement for every type thrown.

    A type that the pitcher threw without readings of a measurement takes the
    league's mean and variance of that type, or of all types together.
    """

    def moments(m: str, *by: str) -> Column:
        return F.struct(F.count(m).alias("n"), F.avg(m).alias("mean"), F.var_pop(m).alias("var")).alias("".join([m, *by]))

    own = typed.groupBy("pitcher", "pitch_type").agg(F.count(F.lit(1)).alias("n"), *[moments(m) for m in SHAPE])
    spread = own.groupBy("pitch_type").agg(
        *[(F.sum(F.col(f"{m}.n") * F.col(f"{m}.var")) / F.nullif(F.sum(f"{m}.n"), F.lit(0))).alias(f"{m}_spread") for m in SHAPE]
    )
    league = typed.groupBy("pitch_type").agg(*[moments(m, "_league") for m in SHAPE]).join(spread, "pitch_type")
    every = Window.partitionBy()  # one row for each code that has a name
    for m in SHAPE:
        mean, var = F.col(f"{m}_league.mean"), F.col(f"{m}_league.var")
        league = league.withColumn(
            f"{m}_all",
            F.struct(F.avg(mean).over(every).alias("mean"), (F.avg(var).over(every) + F.var_pop(mean).over(every)).alias("var")),
        )

    def blended(m: str) -> Column:
        n = F.col(f"{m}.n")
        var = (n * F.col(f"{m}.var") + PRIOR_PITCHES * F.col(f"{m}_spread")) / (n + PRIOR_PITCHES)
        means = [F.col(f"{m}{of}.mean") for of in ("", "_league", "_all")]
        spreads = [F.when(n > 0, var), F.col(f"{m}_league.var"), F.col(f"{m}_all.var")]
        return F.struct(
            F.coalesce(*means).alias("mean"), F.greatest(F.coalesce(*spreads), F.lit(1e-4)).alias("var")
        ).alias(m)

    return (
        own.join(league, "pitch_type")
        .groupBy("pitcher")
        .agg(F.collect_list(F.struct("pitch_type", "n", *[blended(m) for m in SHAPE])).alias("types"))
    )


def pitch_type_classifier(raw: DataFrame) -> DataFrame:
    """A code for each pitch exported without one, from its pitcher's typed pitches.

    A type is as likely as the pitcher's use of it times normal densities of the
    measurements that the pitch has.  ``likelihood`` is the chosen type's share
    of the total over all the pitcher's types.  Both are null for a pitcher
    without any typed pitch.  A pitch exported twice is listed once.
    """
    pitches = raw.select(*PITCH_KEY, "pitcher", "pitch_type", *[_measured(m) for m in SHAPE])
    has_type = F.coalesce(cleaning.has_pitch_type(F.col("pitch_type")), F.lit(False))
    shapes = pitch_shapes(pitches.where(F.col("pitch_type").isin(*outcomes.PITCH_TYPE_NAMES)))

    def score(t: Column) -> Column:
        total = F.log(t["n"])
        for m in SHAPE:
            off = F.col(m) - t[m]["mean"]
            total = total - F.coalesce(off * off / t[m]["var"] / 2 + F.log(t[m]["var"]) / 2, F.lit(0.0))
        return F.struct(total.alias("score"), t["pitch_type"].alias("code"))

    scored = (
        pitches.where(~has_type)
        .dropDuplicates(list(PITCH_KEY))
        .join(shapes, "pitcher", "left")
        .withColumn("_scores", F.transform("types", score))
        .withColumn("_best", F.array_max("_scores"))
    )
    total = F.aggregate(
        "_scores", F.lit(0.0), lambda t, s: t + F.exp(s["score"] - F.col("_best.score"))
    )
    return scored.select(
        *PITCH_KEY,
        "pitcher",
        F.col("_best.code").alias("pitch_type"),
        outcomes.pitch_name_clean(F.col("_best.code")).alias("pitch_name_clean"),
        (1 / total).alias("likelihood"),
    )


def whiff_probability_model(raw: DataFrame, fit_swings: int = FIT_SWINGS) -> DataFrame:
    """Each clean pitch with the chance that a swing at it misses.

    A logistic regression on type, speed, spin, movement, location and count,
    fitted on at most about ``fit_swings`` swings, picked by a hash of the
    pitch's id.  A missing measurement counts as the mean one.  Without any
    swing the chance is null.
    """
    pitches = cleaning.with_outcome_flags(cleaning.kept_raw_rows(raw)).select(
        *PITCH_KEY, *KEYS, "pitch_type", "is_swing", "is_whiff", *[_measured(c) for c in SWING_FEATURES]
    )
    known = pitches.where("is_swing").agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in SWING_FEATURES]).first()
    ids = (*PITCH_KEY, *KEYS, "pitch_type", "is_swing", "is_whiff")
    if not known["n"]:
        return pitches.select(*ids, F.lit(None).cast("double").alias("whiff_probability"))
    filled = pitches.select(
        *ids, *[F.coalesce(c, F.lit(known[c] or 0.0)).alias(c) for c in SWING_FEATURES]
    )
    # Misses grow with the distance from the zone's middle, on either side of it.
    filled = filled.withColumn("_across", F.col("plate_x") ** 2).withColumn(
        "_updown", (F.col("plate_z") - ZONE_MIDDLE) ** 2
    )
    share = F.lit(min(1.0, fit_swings / known["n"]) * 1_000_000)
    swings = filled.where(F.col("is_swing") & (F.pmod(F.xxhash64(*PITCH_KEY), F.lit(1_000_000)) < share))
    model = Pipeline(
        stages=[
            StringIndexer(inputCol="pitch_type", outputCol="_type", handleInvalid="keep"),
            OneHotEncoder(inputCol="_type", outputCol="_types"),
            VectorAssembler(inputCols=["_types", *SWING_FEATURES, "_across", "_updown"], outputCol="_features"),
            LogisticRegression(
                featuresCol="_features", labelCol="_missed", regParam=1e-4, maxIter=50
            ),
        ]
    ).fit(swings.withColumn("_missed", F.col("is_whiff").cast("double")))
    # Scored from the coefficients: the fitted model itself keeps hold of the session.
    codes, weights = model.stages[0].labels, model.stages[-1].coefficients.toArray().tolist()
    by_type = F.create_map(*[F.lit(x) for pair in zip(codes, weights, strict=False) for x in pair])
    margin = F.lit(model.stages[-1].intercept) + F.coalesce(F.try_element_at(by_type, "pitch_type"), F.lit(0.0))
    for name, weight in zip([*SWING_FEATURES, "_across", "_updown"], weights[len(codes) :], strict=True):
        margin = margin + F.col(name) * weight
    return filled.select(*ids, (1 / (1 + F.exp(-margin))).alias("whiff_probability"))


def arsenal_clusters(clean: DataFrame, archetypes: int = ARCHETYPES) -> DataFrame:
    """Pitcher-seasons in groups of like arsenals, by k-means on pitch mix and speeds.

    Each type adds its share of the pitches and, weighted by that share, how far
    its mean speed is from 90 mph, in tens of mph.  ``cluster_size`` and
    ``cluster_lead`` (the type most used over the group, each member counting
    alike) describe the group.
    """
    mix = arsenal.pitch_metrics(clean).select(
        *KEYS, "pitch_type", (F.col("uso_pct") / 100).alias("share"), "avg_velocity"
    )
    codes = list(outcomes.PITCH_TYPE_NAMES)
    speed = F.coalesce(F.col("share") * (F.col("avg_velocity") - 90) / 10, F.lit(0.0))

    def of(code: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("pitch_type") == code, value)), F.lit(0.0))

    wide = mix.groupBy(*KEYS).agg(
        *[of(c, F.col("share")).alias(f"{c}_share") for c in codes],
        *[of(c, speed).alias(f"{c}_speed") for c in codes],
    )
    features = VectorAssembler(inputCols=[c for c in wide.columns if c not in KEYS], outputCol="_features")
    vectors = features.transform(wide)
    if vectors.isEmpty():
        return wide.select(
            *KEYS, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("cluster_size"), F.lit("").alias("cluster_lead")
        )
    model = KMeans(k=archetypes, seed=7, featuresCol="_features", predictionCol="cluster").fit(vectors)
    members = model.transform(vectors)
    lead = F.array_max(F.array(*[F.struct(F.avg(f"{c}_share").alias("share"), F.lit(c).alias("code")) for c in codes]))
    groups = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"), lead["code"].alias("cluster_lead"))
    return members.join(groups, "cluster").select(*KEYS, "cluster", "cluster_size", "cluster_lead")
