"""Connected components of a link table, as distributed label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenwise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, class) for every node of ``links`` (a, b); class is the smallest node it is linked to.

    Each round takes the smallest label among a node's neighbours, then follows that label one step,
    which shortens long chains quickly. Tables are written each round, so a lost executor costs a
    re-read. No links give an empty table.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(
        both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("class")),
        "labels",
    )
    while True:
        offered = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("class").alias("offer"))
        lower = labels.join(offered, labels["node"] == offered["a"]).select(
            "node", "class", F.least("class", "offer").alias("next")
        )
        further = labels.select(F.col("node").alias("next"), F.col("class").alias("further"))
        new = materialize(
            lower.join(further, "next", "left").select(
                "node", F.coalesce(F.least("next", "further"), "next").alias("class"), F.col("class").alias("was")
            ),
            "labels",
        )
        labels = new.select("node", "class")
        if new.where(F.col("class") != F.col("was")).isEmpty():
            return labels
