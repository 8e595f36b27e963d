"""Near duplicates among embeddings, found with p-stable hashing.

A vector is scaled to length one and projected on random directions.  Each
projection is cut into steps of equal width, and the steps of ``PROJECTIONS``
directions together name the vector's bucket in one table.  Vectors that are close
share a bucket in some table; only those are compared, by their exact cosine.

A pair that shares buckets in several tables counts in the first of them, so links
are counted inside the buckets and no pair is ever written.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchspark.llm.components import connected_components
from pitchspark.session import materialize

PROJECTIONS = 16
STEP = 2.0
# Chance that a pair at the threshold itself shares no bucket.
MISSED = 1e-5
# Buckets of more vectors are compared in blocks of two parts of about this size.
PART_ROWS = 1024
# Copies of one vector are dealt out over so many keys.
COPY_PARTS = 32


def tables_needed(threshold: float) -> int:
    """Hash tables after which a pair with cosine ``threshold`` is missed with chance ``MISSED``."""
    steps = STEP / max(math.sqrt(2 - 2 * threshold), 1e-6)
    beside = math.erfc(steps / math.sqrt(2)) + 2 / (math.sqrt(2 * math.pi) * steps) * (1 - math.exp(-(steps**2) / 2))
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-((1 - beside) ** PROJECTIONS))))


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of length one from a list column whose lists are equally long, finite and not zero."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@lru_cache(maxsize=8)
def _directions(dimensions: int, tables: int):
    random = np.random.default_rng(dimensions)
    return (
        random.standard_normal((dimensions, tables * PROJECTIONS)),
        random.uniform(0, STEP, tables * PROJECTIONS),
        random.integers(1, 1 << 62, PROJECTIONS) * 2 + 1,
    )


def bucket_codes(vectors: np.ndarray, tables: int) -> np.ndarray:
    """One 32-bit code for each vector and table."""
    directions, offsets, factors = _directions(vectors.shape[1], tables)
    steps = np.floor((vectors @ directions + offsets) / STEP).astype(np.int64)
    return ((steps.reshape(len(vectors), tables, PROJECTIONS) * factors).sum(axis=2) >> 32).astype(np.int32)


def _with_codes(classes: DataFrame, tables: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                codes = bucket_codes(unit_vectors(part.column("embedding")), tables)
                offsets = np.arange(len(part) + 1, dtype=np.int32) * tables
                yield part.append_column("codes", pa.ListArray.from_arrays(offsets, codes.ravel()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    return classes.mapInArrow(run, f"{schema}, codes array<int>")


def link_block(vectors, codes, table: int, parts, copies, threshold: float):
    """(links, roots) of a block's vectors, for pairs that first meet in ``table``.

    If the block holds two parts, only pairs across them count.  ``links`` counts
    linked rows; ``roots`` gives the least position that links lead to.
    """
    linked = vectors @ vectors.T >= threshold
    np.fill_diagonal(linked, False)
    if parts.min() != parts.max():
        linked &= parts[:, None] != parts[None, :]
    for earlier in codes[:, :table].T:
        linked &= earlier[:, None] != earlier[None, :]
    roots = np.arange(len(vectors))
    while True:
        least = np.minimum(roots, np.where(linked, roots[None, :], len(roots)).min(axis=1))
        least = least[least]
        if (least == roots).all():
            return linked @ copies, roots
        roots = least


def _usable(vector: Column, label: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Rows of one label whose cosine is at least ``threshold`` are linked; n_links counts
    the other rows linked directly, component_id is the smallest vec_id that links lead
    to, its own included, and the row with that vec_id is kept.  Rows without a label or
    vector, with a zero vector or with null or non-finite components link with nothing,
    and neither do vectors of unequal length.  Repeated rows are linked copies.
    """
    vector, label = F.col("embedding"), F.col("label")
    usable = _usable(vector, label)
    rows = vectors.select(
        "vec_id",
        F.when(usable, vector).alias("embedding"),
        "label",
        # Equal vectors of a label are one class, known by 128 bits of hash; other rows stay apart.
        F.when(usable, F.xxhash64(label, vector)).otherwise(F.xxhash64("vec_id")).alias("hash_a"),
        F.when(usable, F.xxhash64(F.lit(1), label, vector)).alias("hash_b"),
        F.pmod(F.xxhash64("vec_id"), F.lit(COPY_PARTS)).cast("int").alias("copy_part"),
    )
    classes = (
        rows.where("hash_b is not null")
        .groupBy("hash_a", "hash_b", "copy_part")
        .agg(F.first("embedding").alias("embedding"), F.first("label").alias("label"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
        .groupBy("hash_a", "hash_b")
        .agg(
            F.first("embedding").alias("embedding"),
            F.first("label").alias("label"),
            F.sum("copies").alias("copies"),
            F.min("first_id").alias("first_id"),
            F.collect_set("copy_part").alias("copy_parts"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    classes = materialize(_with_codes(classes, tables_needed(threshold)), "vector-classes")
    linked = materialize(_links_in_buckets(classes, threshold), "vector-links")
    roots = connected_components(linked.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")).distinct())
    found = (
        classes.select("node", "hash_a", "hash_b", "copies", "first_id", "copy_parts")
        .join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    least = found.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = found.join(least, "root").select(
        "hash_a",
        "hash_b",
        F.explode("copy_parts").alias("copy_part"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    component = F.coalesce("component_id", "vec_id")
    return (
        rows.select("vec_id", "hash_a", "hash_b", "copy_part")
        .join(found, ["hash_a", "hash_b", "copy_part"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.col("vec_id").eqNullSafe(component).alias("kept"),
        )
    )


def _links_in_buckets(classes: DataFrame, threshold: float) -> DataFrame:
    """(node, links, root) for each node of each block of a bucket in which it has links."""
    placed = classes.select("node", F.size("embedding").alias("length"), "label", F.posexplode("codes").alias("table", "code"))
    placed = placed.select("node", "table", F.xxhash64("label", "length", "table", "code").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    n_parts = F.ceil(F.col("size") / PART_ROWS)
    part = F.pmod(F.xxhash64("node"), n_parts)
    blocks = (
        placed.join(shared, "bucket")
        .select("node", "table", "bucket", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), n_parts - 1)).alias("other"))
        .select("node", "table", "bucket", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .join(classes.select("node", "embedding", "codes", "copies"), "node")
    )

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        nodes = block["node"].to_numpy()
        codes = block["codes"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        links, roots = link_block(
            unit_vectors(block["embedding"].combine_chunks()),
            codes,
            block["table"][0].as_py(),
            block["part"].to_numpy(),
            block["copies"].to_numpy(),
            threshold,
        )
        some = links > 0
        return pa.table({"node": nodes[some], "links": links[some], "root": nodes[roots[some]]})

    return blocks.groupBy("bucket", "low", "high").applyInArrow(compare, "node long, links long, root long")
