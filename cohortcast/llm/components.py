"""Connected components of a table of links, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.sources.sinks import scratch_folder, stage


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of `links` (a long, b long) with the smallest node they reach.

    Returns (node, component), one row per node that has a link. Each round
    joins every component to its smallest neighbour and follows those
    pointers to their end, so the number of components with links left at
    least halves. All tables between rounds are written to the shared
    folder: a lost executor costs a task, and joins read both sides afresh,
    which lets adaptive execution split a component that holds most nodes.
    """
    spark = links.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        return stage(df, scratch_folder(spark, name))

    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                    .distinct(), "links")
    labels = edges.select(F.explode(F.array("high", "low")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        pointers = written(edges.groupBy("high").agg(F.min("low").alias("low")), "pointers")
        while True:
            ahead = pointers.select(F.col("high").alias("low"), F.col("low").alias("further"))
            longer = pointers.join(ahead, "low", "left")
            if longer.where("further is not null").isEmpty():
                break
            pointers = written(longer.select("high", F.coalesce("further", "low").alias("low")), "pointers")
        labels = written(labels.join(pointers.withColumnRenamed("high", "component"), "component", "left")
                         .select("node", F.coalesce("low", "component").alias("component")), "labels")

        def moved(df: DataFrame, end: str) -> DataFrame:
            to = pointers.select(F.col("high").alias(end), F.col("low").alias("_to"))
            return df.join(to, end, "left").withColumn(end, F.coalesce("_to", end)).drop("_to")

        edges = written(moved(moved(edges, "high"), "low").where("high <> low")
                        .select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
                        .distinct(), "links")
    return labels
