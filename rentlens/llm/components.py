"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.stored import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is linked to, for every node in
    ``links`` (a, b).

    Each round every node takes the least root around it, then that root's own
    root, so chains shorten by half or more. The rounds end when no root
    changes; each is written out, so none depends on the plans before it."""
    both = store(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = store(both.groupBy(F.col("a").alias("node"))
                  .agg(F.least("a", F.min("b")).alias("root")), "roots")
    while True:
        around = (both.join(roots, F.col("b") == F.col("node")).groupBy("a")
                  .agg(F.min("root").alias("near")))
        lower = roots.join(around, F.col("node") == F.col("a")).select(
            "node", "root", F.least("root", "near").alias("next"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("top"))
        after = store(lower.join(above, "next").select(
            "node", F.least("next", "top").alias("root"),
            (F.least("next", "top") != F.col("root")).alias("moved")), "roots")
        roots = after.select("node", "root")
        if after.where("moved").isEmpty():
            return roots
