"""Shared steps on embedding tables: which rows count, and groups of sorted rows in a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """Rows whose vector can be compared, and the vectors' length (0 if there are none).

    Left out are vectors that are null, all zero, hold a null, NaN or infinite
    component, or have another length than most.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col(column).isNotNull()).where(finite & F.exists(column, lambda x: x != 0))
    most = good.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return good.where(F.size(column) == (most.n if most else 0)), most.n if most else 0


def runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[pd.DataFrame, bool]]:
    """Stretches of equal ``key`` in batches of sorted rows, each with whether it starts a new key."""
    last = None
    for batch in batches:
        values = batch[key].to_numpy()
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1 if len(values) else []
        for start, end in zip([0, *cuts], [*cuts, len(values)]):
            if end > start:
                yield batch.iloc[start:end], values[start] != last
                last = values[start]


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """All rows of each ``key`` together, from batches of sorted rows; groups must fit in memory."""
    held: list[pd.DataFrame] = []
    for rows, starts in runs(batches, key):
        if starts and held:
            yield held[0] if len(held) == 1 else pd.concat(held)
            held = []
        held.append(rows)
    if held:
        yield held[0] if len(held) == 1 else pd.concat(held)
