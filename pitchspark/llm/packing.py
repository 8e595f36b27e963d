"""Pack tokenised documents into as few fixed-size sequences as possible.

Linear grouping: long pieces are cut into groups of equal count and counted at
the longest length of their group, so a few sizes are left for which whole
configurations of a sequence can be chosen; then the real pieces take the
places, and short ones go where they fit best.  All of this needs only how
many pieces have each length, at most ``capacity`` numbers however large the
corpus is.  The result is a list of runs (pieces of one length, in order, to
consecutive sequences), which the tasks apply to their rows.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.llm.ordering import number_rows
from pitchspark.llm.tokenizer import word_tokenizer
from pitchspark.session import materialize

# Pieces longer than a share of a sequence are placed by configurations of a few
# sizes.  Which share and how many sizes serve best depends on the lengths, so a
# plan is made for each pair and the one with the fewest sequences is used.
SHARES_AND_SIZES = ((1 / 2, 32), (1 / 3, 100), (1 / 4, 50))

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"


class _Plan:
    """Runs of pieces, and how much room the sequences opened so far have left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int, int]] = []
        self.placed: dict[int, int] = defaultdict(int)
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(self, length: int, count: int, sequence: int, per_sequence: int, offset: int) -> None:
        rank = self.placed[length]
        self.runs.append((length, rank, rank + count, sequence, per_sequence, offset))
        self.placed[length] = rank + count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count


def _groups(counts: np.ndarray, smallest: int, sizes: int) -> list[list[list[int]]]:
    """Groups of about equal count, longest first, as [length, count] lists."""
    lengths = [int(n) for n in np.flatnonzero(counts)[::-1] if n >= smallest]
    size = max(1, -(-sum(int(counts[n]) for n in lengths) // sizes))
    groups: list[list[list[int]]] = []
    free = 0
    for n in lengths:
        left = int(counts[n])
        while left:
            if not free:
                groups.append([])
                free = size
            take = min(left, free)
            groups[-1].append([n, take])
            left -= take
            free -= take
    return groups


def _place_large(plan: _Plan, groups: list[list[list[int]]]) -> None:
    sizes = [g[0][0] for g in groups]
    left = [sum(c for _, c in g) for g in groups]
    most = plan.capacity // sizes[-1] if sizes else 0
    configurations = [
        c
        for k in range(1, most + 1)
        for c in combinations_with_replacement(range(len(sizes)), k)
        if sum(sizes[g] for g in c) <= plan.capacity
    ]
    # The longest pieces choose first, and take the fullest configuration left.
    configurations.sort(key=lambda c: (c[0], -sum(sizes[g] for g in c), len(c)))
    for c in configurations:
        times = min(left[g] // c.count(g) for g in c)
        if not times:
            continue
        first = plan.open(times)
        places = []
        for g in c:
            left[g] -= times
            places.append(_take(groups[g], times))
        # Stretches of sequences in which every place has one length.
        cuts = sorted({0, *(end for p in places for end, _ in p)})
        for a, b in zip(cuts, cuts[1:]):
            offset = 0
            for p in places:
                length = next(n for end, n in p if end > a)
                plan.put(length, b - a, first + a, 1, offset)
                offset += length
            plan.room[plan.capacity - offset].append((first + a, b - a))


def _take(group: list[list[int]], count: int) -> list[tuple[int, int]]:
    """The group's next ``count`` pieces as (end, length) stretches."""
    out, end = [], 0
    while end < count:
        n, have = group[0]
        use = min(have, count - end)
        end += use
        out.append((end, n))
        if use == have:
            group.pop(0)
        else:
            group[0][1] -= use
    return out


def _place_small(plan: _Plan, counts: np.ndarray, largest: int) -> None:
    """Longest first, each to the sequence in which it leaves the least room."""
    has_room = np.zeros(plan.capacity + 1, bool)
    has_room[[r for r, s in plan.room.items() if s]] = True
    for n in range(largest, 0, -1):
        left = int(counts[n])
        while left:
            fits = np.flatnonzero(has_room[n:])
            if len(fits):
                room = n + int(fits[0])
                first, there = plan.room[room].pop()
                has_room[room] = bool(plan.room[room])
            else:
                room = plan.capacity
                there = -(-left // (room // n))
                first = plan.open(there)
            per = room // n
            full = min(there, left // per)
            ends = []
            if full:
                plan.put(n, full * per, first, per, plan.capacity - room)
                left -= full * per
                ends.append((room - per * n, first, full))
            if full < there and left:
                plan.put(n, left, first + full, left, plan.capacity - room)
                ends.append((room - left * n, first + full, 1))
                full, left = full + 1, 0
            if full < there:
                ends.append((room, first + full, there - full))
            for r, sequence, count in ends:
                if r:
                    plan.room[r].append((sequence, count))
                    has_room[r] = True


def plan_sequences(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Runs for ``counts[length]`` pieces of each length, and the number of sequences.

    A run has the columns length, first rank, end rank, first sequence, pieces
    per sequence, offset; the ranks of a length are covered without gaps.
    """
    plans = []
    for share, sizes in SHARES_AND_SIZES:
        plan = _Plan(capacity)
        largest_small = int(capacity * share)
        _place_large(plan, _groups(counts, largest_small + 1, sizes))
        _place_small(plan, counts, largest_small)
        plans.append(plan)
    best = min(plans, key=lambda p: p.sequences)
    return np.array(sorted(best.runs), np.int64).reshape(-1, 6), best.sequences


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Each document's ids, closed by ``end_id``, cut into pieces of ``capacity``.

    Only documents longer than a sequence are cut.  A null text has just the
    closing id.
    """
    end = end_id.to_bytes(4, "little")

    def pieces(batches):
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = tokenizer.encode((text.as_py() or "").encode()) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """One row per piece with its sequence and its place there.

    Columns: doc_id, piece, start, length, ids_crc32 (of the ids as little-endian
    32-bit integers), sequence_id, offset.  Sequences are filled from 0 without
    gaps; an empty table gives no rows.  Rows that repeat are packed each time.
    """
    pieces = materialize(token_pieces(docs, tokenizer_path, capacity), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    runs, _ = plan_sequences(counts, capacity)
    ranked = number_rows(pieces, ["length", "doc_id", "piece"], "rank")
    first_of_length = np.cumsum(counts) - counts
    starts = runs[:, 1] + first_of_length[runs[:, 0]]

    @F.pandas_udf("sequence_id long, offset long")
    def place(rank: pd.Series, length: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, rank.to_numpy(), "right") - 1
        within = rank.to_numpy() - starts[run]
        sequence = runs[run, 3] + within // runs[run, 4]
        offset = runs[run, 5] + within % runs[run, 4] * length.to_numpy()
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return ranked.withColumn("at", place("rank", "length")).select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        "ids_crc32",
        "at.sequence_id",
        "at.offset",
    )
