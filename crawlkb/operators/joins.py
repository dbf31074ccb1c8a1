"""Join and partitioning helpers: checked broadcasts, partition counts for fan-out work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables up to this size are shipped to every task.
SMALL_TABLE_BYTES = 128 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = SMALL_TABLE_BYTES) -> DataFrame:
    """Hint a broadcast when the values of ``df`` take at most ``max_bytes``, else leave the join to the planner.

    The size is summed up where the rows are, on a cached copy, so a small side is
    computed once. A larger one is released and joined by a shuffle.
    """
    cached = df.cache()
    text = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    row = sum(text, F.lit(16 * len(df.columns)))
    if (cached.agg(F.sum(row.cast("long"))).first()[0] or 0) <= max_bytes:
        return F.broadcast(cached)
    cached.unpersist()
    return df


def work_partitions(spark) -> int:
    """Partitions for data that is small on input but expands in later steps.

    The session's shuffle partitions, and at least four per core, so adaptive
    execution cannot fold a small input onto a few tasks before it fans out.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, 4 * spark.sparkContext.defaultParallelism)
