"""Gapless row numbers over a whole table without a single-task window."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def number_rows(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """``df`` with a ``name`` column from 0 in the order of ``order``, without gaps.

    Rows are dealt out by ranges of ``order`` and numbered within their
    partition; only one row count per partition reaches the driver.  Include a
    unique column last in ``order`` so that long runs of equal keys are spread
    over partitions too.
    """
    numbered = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(name, F.monotonically_increasing_id()),
        "numbered",
    )
    sizes = {
        r[0]: r[1]
        for r in numbered.groupBy(F.shiftright(name, _ROW_BITS).cast("int")).count().collect()
    }
    counts = np.array([sizes.get(p, 0) for p in range(max(sizes, default=0) + 1)])
    before = F.lit((counts.cumsum() - counts).tolist()).cast("array<bigint>")
    partition = F.shiftright(name, _ROW_BITS).cast("int")
    row = F.col(name).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return numbered.withColumn(name, row + F.get(before, partition))
