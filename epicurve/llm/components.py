"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicurve.llm.common import once


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, label``.

    ``links`` has two columns of nodes.  Labels travel along all links at once and
    then jump to the label of their label, so the rounds grow with the logarithm
    of a component's width.  No component is ever gathered in one place.
    """
    x, y = links.columns
    both = links.select(F.col(x).alias("node"), F.col(y).alias("other"))
    both = once(both.union(both.select("other", "node")).where("node <> other").distinct())
    labels = once(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("label")))
    while True:
        seen = labels.select(F.col("node").alias("other"), F.col("label").alias("seen"))
        near = both.join(seen, "other").groupBy("node").agg(F.min("seen").alias("near"))
        low = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("label").alias("next"))
        after = once(low.join(jump, "low", "left").select("node", F.col("label").alias("old"), F.least("low", "next").alias("label")))
        labels = after.select("node", "label")
        if after.where("old <> label").isEmpty():
            return labels
