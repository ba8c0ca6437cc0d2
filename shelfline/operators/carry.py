"""Carry the latest non-null value forward in order, without one task per group.

A plain ``last(ignorenulls) OVER (PARTITION BY key ORDER BY pos)`` puts a whole
group into one task; a collection or one huge record can hold a large share
of all lines.  Here the order column is cut into fixed-size buckets: the
window runs per (key, bucket), and a small per-bucket table carries the last
value of each earlier bucket into the next.  Both parts are bounded by the
bucket size, whatever the skew of the key.  The per-bucket table has one row
per (key, bucket), so for coarse keys such as the collection it is tiny.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of the order column per bucket (order values are line numbers or positions).
DEFAULT_BUCKET = 1 << 20


def carry_last_many(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    values: Mapping[str, Column],
    bucket: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add one column per entry of ``values``: its last non-null value at or before each row.

    All values share one window pass and one per-bucket carry table.
    """
    b = "__carry_bucket"
    names = list(values)
    staged = df.withColumn(b, F.floor(F.col(order_col) / F.lit(bucket)))
    for i, name in enumerate(names):
        staged = staged.withColumn(f"__carry_v{i}", values[name])
    in_bucket = Window.partitionBy(*keys, b).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = staged
    for i in range(len(names)):
        local = local.withColumn(f"__carry_l{i}", F.last(f"__carry_v{i}", ignorenulls=True).over(in_bucket))

    bucket_last = staged.groupBy(*keys, b).agg(
        *[
            F.max_by(F.col(f"__carry_v{i}"), F.when(F.col(f"__carry_v{i}").isNotNull(), F.col(order_col))).alias(
                f"__carry_b{i}"
            )
            for i in range(len(names))
        ]
    )
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_last.select(
        *keys,
        b,
        *[F.last(f"__carry_b{i}", ignorenulls=True).over(earlier).alias(f"__carry_in{i}") for i in range(len(names))],
    )
    joined = local.join(carried, [*keys, b], "left")
    for i, name in enumerate(names):
        joined = joined.withColumn(name, F.coalesce(F.col(f"__carry_l{i}"), F.col(f"__carry_in{i}")))
    drop = [b] + [f"__carry_{k}{i}" for i in range(len(names)) for k in ("v", "l", "in")]
    return joined.drop(*drop)


def carry_last(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    out: str,
    bucket: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row within ``keys`` by ``order_col``."""
    return carry_last_many(df, keys, order_col, {out: value}, bucket=bucket)
