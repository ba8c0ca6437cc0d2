"""Connected components of links, computed by Spark alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (a, b); the component's id is its smallest member.

    In each round every id moves to the first of its neighbours and itself, and the links move along.
    "First" means smallest in the first round and lowest hash afterwards, so chains shorten by a
    constant factor a round on average.  Each round is checkpointed, and so is the result.  Links may
    repeat or join an id to itself; no links give no rows.

    All tables here grow with the links, so they are merged: a broadcast of several of them at once
    would fill the driver's memory.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").distinct().checkpoint()
    places: DataFrame | None = None
    step = 0
    while places is None or not links.isEmpty():

        def order(c: str, step: int = step) -> Column:
            rank = F.xxhash64(F.col(c), F.lit(step)) if step else F.lit(0)
            return F.struct(rank.alias("rank"), F.col(c).alias("id"))

        sides = links.union(links.select("b", "a"))
        moves = sides.groupBy("a").agg(F.min(order("b")).alias("best"))
        moves = moves.select(F.col("a").alias("old"), F.least("best", order("a")).getField("id").alias("new"))
        moves = moves.checkpoint()
        first, second = (moves.select(F.col("old").alias(c), F.col("new").alias(f"new_{c}")) for c in "ab")
        links = links.join(first.hint("merge"), "a").join(second.hint("merge"), "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        links = links.where("a != b").distinct().checkpoint()
        if places is None:
            places = moves.select(F.col("old").alias("id"), F.col("new").alias("place"))
        else:
            places = places.join(moves.hint("merge"), F.col("place") == F.col("old"), "left").select(
                "id", F.coalesce("new", "place").alias("place")
            )
        step += 1
    smallest = places.groupBy("place").agg(F.min("id").alias("component_id"))
    return places.join(smallest.hint("merge"), "place").select("id", "component_id").checkpoint()
