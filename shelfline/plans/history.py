"""When copies entered and left their collection's extract, rebuilt from all known record versions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.plans.extracts import COPY_KEY
from shelfline.plans.staging import newest_versions

# Stands between a record's id and the number of its version; ids never hold it.
VERSION_MARK = "\u0001"


def dated_versions(candidates: DataFrame) -> DataFrame:
    """Each idn's versions in time: idn, fields, version (from 1), valid_from and valid_to.

    A version holds until the next one; one without a time comes first.  Of several with the same time
    only the one that a merge would prefer counts.
    """
    time = F.coalesce(F.col("changed_at").cast("string"), F.lit(""))
    one = newest_versions(candidates.withColumn("__time", time), "__time")
    order = Window.partitionBy("idn").orderBy(F.col("changed_at").asc_nulls_first())
    return one.select(
        "idn", "fields", F.row_number().over(order).alias("version"), F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(order).alias("valid_to"),
    )


def _with_version(fields: Column, version: Column) -> Column:
    """The fields with the version's number added to the record's id."""

    def value(f: Column, s: Column) -> Column:
        is_id = (f["tag"] == F.lit("003@")) & (s["code"] == F.lit("0"))
        return F.when(is_id, F.concat(s["value"], version)).otherwise(s["value"])

    return F.transform(fields, lambda f: f.withField("subs", F.transform(f["subs"], lambda s: s.withField("value", value(f, s)))))


def copy_periods(versions: DataFrame, extract: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per copy and unbroken period in its extract: the copy's key, valid_from and valid_to.

    ``extract`` gives the extracts of records (idn, fields).  It sees every version as a record of its own,
    so all versions run in one plan.
    """
    version = F.concat(F.lit(VERSION_MARK), F.col("version").cast("string"))
    apart = versions.select(F.concat("idn", version).alias("idn"), _with_version(F.col("fields"), version).alias("fields"))
    parts = F.split("idn", VERSION_MARK)
    held = extract(apart).select(
        "collection", parts[0].alias("idn"), "einrichtung", "exemplar", parts[1].cast("int").alias("version")
    )
    held = held.join(versions.drop("fields"), ["idn", "version"])
    # Versions that follow each other without a gap keep the same distance to their place among the copy's rows.
    run = F.col("version") - F.row_number().over(Window.partitionBy(*COPY_KEY).orderBy("version"))
    return held.withColumn("__run", run).groupBy(*COPY_KEY, "__run").agg(
        F.min_by("valid_from", "version").alias("valid_from"), F.max_by("valid_to", "version").alias("valid_to")
    ).drop("__run")
