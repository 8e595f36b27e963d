"""Hard negatives for contrastive training: close vectors of other labels.

The search for the highest inner products shares its work among alike anchors.
Anchors are put in clusters.  Within a block of candidates each cluster sorts the
candidates once, by the most that their inner product with any member can be given
the candidate's angle to the cluster's centre.  Every member walks that list and stops
where the bound falls below all that it still looks for, so nothing is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.session import materialize

# Anchors and candidates that meet in one task, about.
BLOCK_ANCHORS = 4096
BLOCK_CANDIDATES = 4096
# Candidates scored at a time on the walk along a list.
STRIDE = 512
# Components are scaled by this and rounded down, so scores are whole and ties exact.
SCALE = 256

_EXACT_DOUBLE = 2.0**53


def anchor_clusters(anchors: np.ndarray) -> np.ndarray:
    """Cluster number of each anchor, by angle to about the root of as many centres."""
    unit = _unit(anchors)
    centres = unit[:: max(1, round(len(unit) ** 0.5))]
    for _ in range(3):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = np.where(np.any(sums, axis=1, keepdims=True), _unit(sums), centres)
    return (unit @ centres.T).argmax(axis=1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _bounds(members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each candidate, the most that its inner product with a member of length one can be."""
    unit = _unit(members)
    centre = _unit(unit.sum(axis=0, keepdims=True))[0]
    spread = np.arccos(np.clip((unit @ centre).min(), -1, 1))
    lengths = np.linalg.norm(candidates, axis=1)
    angles = np.arccos(np.clip(_unit(candidates) @ centre, -1, 1))
    # A little above the bound itself, for rounding.  A zero vector bounds nothing.
    zero = not np.any(members, axis=1).all()
    return lengths * (1 if zero else np.cos(np.maximum(angles - spread, 0))) + 1e-6 * (lengths + 1)


def best_in_bands(anchors, anchor_labels, ids, candidates, labels, low, high, same_label: bool, most: int):
    """(anchor, band, candidate, score) rows: each band's ``most`` best candidates.

    ``low`` and ``high`` hold the bands of scores that each anchor asks for, NaN for
    none.  Higher scores come first, then smaller ids.  Candidates have the anchor's
    label or, without ``same_label``, another one.
    """
    peak = np.abs(anchors).max(initial=0) * np.abs(candidates).max(initial=0) * anchors.shape[1]
    exact = np.float64 if peak < _EXACT_DOUBLE else np.int64
    left, right = anchors.astype(exact), candidates.astype(exact)
    found = []
    clusters = anchor_clusters(anchors.astype(float))
    for cluster in np.unique(clusters):
        members = np.flatnonzero(clusters == cluster)
        bounds = _bounds(anchors[members].astype(float), candidates.astype(float))
        order = np.argsort(-bounds)
        reach = np.linalg.norm(anchors[members].astype(float), axis=1)
        least = np.where(np.isnan(low[members]), np.inf, low[members])
        for start in range(0, len(order), STRIDE):
            # A band is settled once its worst kept score is above all that may follow.
            walking = (reach * bounds[order[start]] >= least.min(axis=1)).nonzero()[0]
            if not len(walking):
                break
            step = order[start : start + STRIDE]
            scores = (left[members[walking]] @ right[step].T).astype(float if exact is np.float64 else np.int64)
            allowed = (labels[step][None, :] == anchor_labels[members[walking]][:, None]) == same_label
            for band in range(low.shape[1]):
                bottom, top = least[walking, band], high[members[walking], band]
                fits = allowed & (scores >= bottom[:, None]) & (scores <= top[:, None])
                if not fits.any():
                    continue
                if len(step) > most:
                    inside = np.where(fits, scores, -np.inf)
                    cut = np.partition(inside, len(step) - most, axis=1)[:, len(step) - most]
                    least[walking, band] = np.maximum(bottom, cut)
                    fits &= scores >= least[walking, band][:, None]
                at, which = fits.nonzero()
                found.append((members[walking][at], np.full(len(at), band), step[which], scores[at, which]))
    if not found:
        return [np.empty(0, np.int64)] * 4
    anchor, band, candidate, score = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids[candidate], -score, band, anchor))
    anchor, band, candidate, score = (x[order] for x in (anchor, band, candidate, score))
    group = anchor * low.shape[1] + band
    first = np.searchsorted(group, group)
    keep = np.arange(len(group)) - first < most
    return [x[keep] for x in (anchor, band, candidate, score)]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1)


def _best_overall(anchors: DataFrame, rows: DataFrame, bands: Column, same_label: bool, most: int, blocks) -> DataFrame:
    """(anchor_id, band, rank, other_id, score): the best of all rows for each anchor and band."""
    packs, parts = blocks
    deal = F.xxhash64("vec_id")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asking = anchors.withColumn("bands", bands).select(
        F.pmod(deal, F.lit(packs)).cast("int").alias("pack"), every(parts).alias("part"), "vec_id", "label", "vector", "bands"
    )
    offered = rows.select(every(packs), F.pmod(deal, F.lit(parts)).cast("int"), "vec_id", "label", "vector").toDF(
        "pack", "part", "vec_id", "label", "vector"
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["anchor_id", "band", "other_id", "score"]
        if not len(left) or not len(right):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64())], names)
        asked = left["bands"].to_pylist()
        width = max(1, max(map(len, asked)))
        low, high = np.full((2, len(asked), width), np.nan)
        for i, pairs in enumerate(asked):
            for j, pair in enumerate(pairs):
                low[i, j], high[i, j] = pair["low"], pair["high"]
        anchor_ids, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        anchor, band, other, score = best_in_bands(
            _matrix(left["vector"]), left["label"].to_numpy(), ids, _matrix(right["vector"]), right["label"].to_numpy(),
            low, high, same_label, most + same_label,
        )
        # An anchor isn't its own positive; one more was kept for that.
        apart = anchor_ids[anchor] != ids[other]
        columns = (anchor_ids[anchor], band.astype(np.int32), ids[other], score.astype(np.int64))
        return pa.table([pa.array(c[apart]) for c in columns], names)

    found = (
        asking.groupBy("pack", "part")
        .cogroup(offered.groupBy("pack", "part"))
        .applyInArrow(search, "anchor_id long, band int, other_id long, score long")
    )
    best_first = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_pct: int = 80
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the anchors.  An
    anchor's positives are the closest other rows of its label.  Each gets the closest
    rows of other labels that score no higher than it and at least ``least_pct`` percent
    of it.  Rows with a null id, label, vector or component, or with a component that is
    not finite, take no part, nor do rows of another length than most.  Of rows that
    share an id the least counts.
    """
    whole = F.transform("embedding", lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * SCALE)))
    rows = (
        vectors.select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor"))
        .where("vec_id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("vec_id", "row.*")
    )
    rows = materialize(rows, "whole-vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_anchor").alias("anchors"))
    usual = lengths.orderBy(F.desc("n"), "length").first()
    length, n, n_anchors = usual or (0, 0, 0)
    rows = rows.where(F.size("vector") == length)
    anchors = rows.where("is_anchor")
    blocks = (-(-n_anchors // BLOCK_ANCHORS) or 1, -(-n // BLOCK_CANDIDATES) or 1)

    def band(low: Column, high: Column) -> Column:
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))

    everything = F.array(band(F.lit(float("-inf")), F.lit(float("inf"))))
    closest = materialize(_best_overall(anchors, rows, everything, True, positives, blocks), "positives")
    asked = closest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    bands = F.transform("found", lambda p: band(F.ceil(p["score"] * least_pct / 100), p["score"]))
    near = _best_overall(anchors.join(asked, "vec_id"), rows, bands, False, negatives, blocks)
    return near.withColumn("place", F.col("band") + 1).join(
        closest.select("anchor_id", F.col("rank").alias("place"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor_id", "place"],
    ).select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
