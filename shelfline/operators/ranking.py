"""Distributed 1-based row numbers within groups, in a total order.

A window ``row_number() OVER (PARTITION BY collection ORDER BY ...)`` puts a
whole collection into one task.  Here the rows are range-partitioned on the
full sort key instead, numbered inside each partition, and shifted by the
row counts of the earlier partitions of the same group.  Spark joins the
count table in the way that suits its size.  The sorted rows are checkpointed once to the shared checkpoint folder
so that both passes see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.session import ensure_checkpoint_dir

_PART = "__rank_part"
_SEQ = "__rank_seq"


def rank_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    name: str,
    num_partitions: int | None = None,
    keys: Mapping[str, Column] | None = None,
    rank_type: str = "int",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``group_cols`` by ``order``.

    ``order`` must be a total order (break ties with key columns); each
    element is a sort expression such as ``F.col("x").asc_nulls_first()``.
    ``keys`` are columns that ``order`` may name besides those of ``df``; each is worked out once a row.
    Beyond 2,147,483,647 rows a group needs ``rank_type`` "long".
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    # Range partitioning samples its input before shuffling it; keep the input
    # so the sample and the shuffle do not compute it twice.
    staged = df.withColumns(dict(keys or {})).persist(StorageLevel.MEMORY_AND_DISK)
    ordered = (
        staged.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
        .drop(*(keys or {}))
        .checkpoint(eager=True)
    )
    staged.unpersist()
    spans = ordered.groupBy(_PART, *group_cols).agg(
        F.min(_SEQ).alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    s = spans.alias("s")
    o = ordered.alias("o")
    cond = [F.col(f"o.{_PART}") == F.col(f"s.{_PART}")] + [
        F.col(f"o.`{g}`").eqNullSafe(F.col(f"s.`{g}`")) for g in group_cols
    ]
    joined = o.join(s, cond, "inner")
    rank = (F.col(f"o.{_SEQ}") - F.col("s.__first") + F.col("s.__before") + 1).cast(rank_type)
    return joined.select(*[F.col(f"o.`{c}`") for c in df.columns], rank.alias(name))
