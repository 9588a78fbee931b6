"""Groups of rows that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.session import checkpoint_root


def linked_groups(members: DataFrame) -> DataFrame:
    """``name`` and ``first``, the smallest name in its group, for ``members``
    (name, trait): two names with a trait in common are in one group, and so are
    all that such pairs connect.

    Names with one trait are tied to the smallest of them, never to each other.
    In every round a name takes the smallest name that a neighbour points to, and
    then the one that points to in turn, so long chains shrink fast. Rounds are
    checkpointed and end when nothing moves."""
    checkpoint_root(members.sparkSession)
    hubs = members.groupBy("trait").agg(F.min("name").alias("hub"))
    ties = (members.join(hubs, "trait").select("name", "hub").where("name != hub")
            .distinct())
    ties = ties.union(ties.select("hub", "name")).distinct().checkpoint()
    names = members.select("name").distinct()
    first = ties.groupBy("name").agg(F.least("name", F.min("hub")).alias("first")).checkpoint()
    moved = not first.isEmpty()
    while moved:
        around = (ties.join(first.select(F.col("name").alias("hub"), "first"), "hub")
                  .groupBy("name").agg(F.min("first").alias("near")))
        nearer = first.join(around, "name").withColumn("to", F.least("first", "near"))
        beyond = first.select(F.col("name").alias("to"), F.col("first").alias("beyond"))
        after = nearer.join(beyond, "to").select(
            "name", F.least("to", "beyond").alias("next"), "first").checkpoint()
        moved = not after.where("next != first").isEmpty()
        first = after.select("name", F.col("next").alias("first"))
    return names.join(first, "name", "left").select("name", F.coalesce("first", "name").alias("first"))
