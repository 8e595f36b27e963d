"""Shards along a Hilbert curve over several metadata columns.

Each column is quantised so that its cells hold about equally many rows, the
cells of a row give its place on the curve, and the sorted rows are cut into
shards of equal count.  Rows that are alike in all columns lie together, so a
filter on any of them needs few shards.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchspark.llm.ordering import number_rows
from pitchspark.session import materialize

# Cells per column: 2 ** CELL_BITS.
CELL_BITS = 6
_QUANTILE_ACCURACY = 2000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (rows x columns, each < 2**bits)."""
    x = [c.astype(np.int64) for c in cells.T]
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            # Reflect where the bit is set, else exchange the lower bits with the first column.
            swap = np.where(x[i] & q, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(x[i] & q, x[0] ^ (q - 1), x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip = np.where(x[-1] & q, flip ^ (q - 1), flip)
    index = np.zeros_like(flip)
    for b in range(bits - 1, -1, -1):
        for c in x:
            index = index << 1 | ((c ^ flip) >> b & 1)
    return index


def _number(column: str) -> Column:
    """The column as a double in its own order; null and NaN come first."""
    value = F.col(column).cast("double")
    return F.when(value.isNull() | F.isnan(value), float("-inf")).otherwise(value)


def _text_bounds(df: DataFrame, column: str, cells: int) -> list[str]:
    """At most ``cells - 1`` values that part the sorted rows into cells of about equal count.

    Whole values are compared, from a count of each.  Only the sums of the
    sorted partitions and the chosen values reach the driver.
    """
    counts = materialize(
        df.groupBy(F.coalesce(column, F.lit("")).alias("value"))
        .agg(F.count("*").alias("n"))
        .repartitionByRange("value")
        .withColumn("part", F.spark_partition_id()),
        "value-counts",
    )
    sizes = sorted(map(tuple, counts.groupBy("part").agg(F.sum("n")).collect()))
    rows = sum(n for _, n in sizes)
    before = dict(zip((p for p, _ in sizes), accumulate((n for _, n in sizes), initial=0)))
    if not rows:
        return []
    offset = F.get(F.lit([before.get(p, 0) for p in range(max(before) + 1)]).cast("array<bigint>"), F.col("part"))
    up_to = offset + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    steps = (
        counts.withColumn("up_to", up_to)
        .where(F.expr(f"up_to * {cells} div {rows} > (up_to - n) * {cells} div {rows}"))
        .where(F.col("up_to") < rows)
    )
    return sorted(r.value for r in steps.select("value").collect())


def hilbert_shards(df: DataFrame, columns: list[str], unique: str, shards: int) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, from 0).

    Shards hold equally many rows, or one more.  ``unique`` names a column that
    tells rows apart; it orders rows with the same place on the curve.  With
    fewer rows than shards, some shards stay empty.  Select the columns to keep
    beforehand: all of ``df`` is sorted.  A column of ``df`` named like an
    added one is replaced.
    """
    cells = 1 << CELL_BITS
    texts = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    values = {c: F.coalesce(c, F.lit("")) if c in texts else _number(c) for c in columns}
    numbers = [c for c in columns if c not in texts]
    steps = [i / cells for i in range(1, cells)]
    found = df.agg(
        F.count("*"), *[F.percentile_approx(values[c], steps, _QUANTILE_ACCURACY) for c in numbers]
    ).first()
    bounds = {c: np.array(b or [0.0]) for c, b in zip(numbers, found[1:], strict=True)}
    bounds |= {c: np.array(_text_bounds(df, c, cells), object) for c in texts}
    in_order = [bounds[c] for c in columns]

    @F.pandas_udf("long")
    def place(values: pd.DataFrame) -> pd.Series:
        at = [np.searchsorted(b, values[f"v{i}"].to_numpy(b.dtype), "left") for i, b in enumerate(in_order)]
        return pd.Series(hilbert_index(np.stack(at, axis=1), CELL_BITS))

    values = F.struct(*[values[c].alias(f"v{i}") for i, c in enumerate(columns)])
    kept = [c for c in df.columns if c not in ("shard", "slot", "curve_index", "curve_position")]
    ordered = number_rows(
        df.select(*kept, place(values).alias("curve_index")), ["curve_index", unique], "curve_position"
    )
    rows = ordered.count()
    at = F.col("curve_position")
    first = F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")
    return (
        ordered.withColumn("shard", F.expr(f"int(curve_position * {shards} div {max(rows, 1)})"))
        .withColumn("slot", (at - first).cast("long"))
        .drop("curve_position")
    )
