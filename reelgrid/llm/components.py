"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.text import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``links`` (a, b) to ``node, component``.

    Every round a node takes the smallest label among its neighbours and then that label's own
    label, so chains shrink by half. Each round is written to the shared folder; the only value that
    reaches the driver is whether a label changed. It ends when none does.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both, "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("label"))
    labels = stored(labels, "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        new = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        of = labels.select(F.col("node").alias("via"), F.col("label").alias("further"))
        new = new.join(of, F.col("label") == F.col("via")).select("node", F.least("label", "further").alias("label"), "old")
        new = stored(new, "labels")
        labels = new.select("node", "label")
        if not new.where("label < old").limit(1).count():
            return labels.withColumnRenamed("label", "component")
