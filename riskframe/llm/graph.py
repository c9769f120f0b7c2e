"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node named by a link; component = its smallest node.

    ``links`` has two columns of one orderable type; links with a NULL end and
    self-links say nothing and are ignored, repeated links count once. Nodes
    without links are absent from the result.

    Each pass hangs every node's larger neighbours, then its smaller ones, on
    the smallest node it sees, until only stars remain; the number of passes
    grows with the logarithm of the longest chain. A node may hold most links:
    the smallest neighbours are a table of their own, so that the join back to
    the links is one whose large partitions Spark can split.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = (links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .distinct().checkpoint())
    while True:
        ends = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            stars.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = (ends.groupBy("node")
                    .agg(F.least(F.min("other"), F.first("node")).alias("least"),
                         F.count_if(F.col("other") < F.col("node")).alias("below"),
                         F.count_if(F.col("other") > F.col("node")).alias("above")).checkpoint())
        unfinished = smallest.where((F.col("below") > 1) | ((F.col("below") == 1) & (F.col("above") > 0)))
        if unfinished.isEmpty():
            return smallest.select("node", F.col("least").alias("component"))
        raised = (ends.where(F.col("other") > F.col("node")).join(smallest.select("node", "least"), "node")
                  .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        lowest = raised.groupBy("high").agg(F.min("low").alias("least"))
        lowered = raised.join(lowest, "high")
        stars = (lowered.select("high", F.col("least").alias("low"))
                 .unionByName(lowered.where(F.col("low") != F.col("least"))
                              .select(F.col("low").alias("high"), F.col("least").alias("low")))
                 .distinct().checkpoint())
