"""Near duplicates by SimHash fingerprints that differ in few bits.

Pairs are found by pigeonring filtering.  The 64 bits form a ring of segments.
If two fingerprints differ in at most ``t`` bits, then from some segment on,
every chain of consecutive segments keeps to its share of the difference: ``l``
of ``m`` segments differ in at most ``l * t / m`` bits.  The start of such a
chain is equal in both and so serves as a join key; the rest of the chain is
checked on the joined rows before the full distance is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchspark.llm.components import connected_components
from pitchspark.session import materialize

BITS = 64
_BYTE_LANES = np.uint64(0x0101010101010101)


def simhash(words: list[bytes], shingle_words: int) -> int:
    """Fingerprint of a word list: the majority of its shingles' XXH64 hashes, bit by bit."""
    from xxhash import xxh64_intdigest

    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    k = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - k + 1].tolist()
    hashes = np.array(
        [xxh64_intdigest(data[s:e], 42) for s, e in zip(starts, (ends[k - 1 :] - 1).tolist(), strict=True)],
        np.uint64,
    )
    # Counts of eight bits at a time, in the bytes of one number; 255 rows fit.
    ones = np.zeros((8, 8), np.int64)
    for at in range(0, len(hashes), 255):
        part = hashes[at : at + 255]
        for shift in range(8):
            lanes = ((part >> np.uint64(shift)) & _BYTE_LANES).sum(dtype=np.uint64)
            ones[:, shift] += np.frombuffer(int(lanes).to_bytes(8, "little"), np.uint8)
    bits = (ones.ravel() * 2 > len(hashes)).astype(np.uint8)
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of each text, with A-Z lower-cased.

    The fingerprint is a signed 64-bit number.  A text with fewer words than a
    shingle is one shingle; one without words, or null, has fingerprint 0.
    """

    def run(batches):
        for batch in batches:
            prints = [
                simhash((text.as_py() or "").encode().lower().split(), shingle_words)
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def _ring_masks(max_bits: int) -> list[list[int]]:
    """For each segment, the masks of the chains of 1, 2, ... segments from it on."""
    segments = 4 * max_bits
    cuts = [round(BITS * i / segments) for i in range(segments + 1)]
    single = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [
        [sum(single[(i + j) % segments] for j in range(n)) for n in range(1, segments + 1)]
        for i in range(segments)
    ]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b) with a < b: all pairs of distinct ``fingerprint`` values within ``max_bits`` bits."""
    chains = _ring_masks(max(max_bits, 2))
    keys = []
    for i, chain in enumerate(chains):
        # With 4t segments, three must be equal, and the next four differ in at most
        # one bit: so either the first or the last two of those are equal as well.
        for half in (chain[4], chain[2] | (chain[6] & ~chain[4])):
            keys.append(F.struct(F.lit(i).alias("chain"), F.lit(half == chain[4]).alias("half"), F.col("a").bitwiseAND(_signed(half)).alias("bits")))
    keyed = prints.select(F.col("fingerprint").alias("a")).distinct()
    keyed = keyed.select("a", F.explode(F.array(*keys)).alias("key")).select("a", "key.*")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    # The chains' later budgets, by the segment they start from.
    in_budget = F.lit(False)
    for i, chain in enumerate(chains):
        checks = [F.bit_count(differ.bitwiseAND(_signed(chain[n - 1]))) <= n // 4 for n in (7, len(chain) - 1)]
        in_budget = in_budget | ((F.col("chain") == i) & checks[0] & checks[1])
    return (
        keyed.join(keyed.withColumnRenamed("a", "b"), ["chain", "half", "bits"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(differ) <= max_bits) & in_budget)
        .select("a", "b")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id that links lead to, its own included.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    roots = connected_components(materialize(near_links(prints, max_bits), "near-links"))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    classes = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = classes.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
