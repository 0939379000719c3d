"""Connected components of a graph given as a DataFrame of links.

Every round points each node at its smallest neighbour, follows the pointers to their
ends, and replaces nodes by those ends, which at least halves the nodes that still have
links. All steps are joins and aggregates; only row counts reach the driver. Each step's
table is written to the shared folder, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_folder


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _roots(pointers: DataFrame) -> DataFrame:
    """``node, root`` after following ``node, root`` pointers to their ends."""
    while True:
        onward = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
        pointers = staged(pointers.join(onward, "root", "left")
                          .select("node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                          "roots")
        if pointers.filter("moved").isEmpty():
            return pointers.drop("moved")
        pointers = pointers.drop("moved")


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node, the root being the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Repeated links, links
    to oneself and either direction are fine. Nodes without links, and roots, are left out.
    """
    def ordered(df: DataFrame) -> DataFrame:
        return (df.filter(F.col("a") != F.col("b"))
                .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    left, done = staged(ordered(links), "links"), None
    while not left.isEmpty():
        step = _roots(left.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")))
        if done is None:
            done = step
        else:
            onward = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            moved = done.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            done = staged(moved.unionByName(step.join(done.select("node"), "node", "left_anti")), "components")
        a = step.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        b = step.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        left = staged(ordered(left.join(a, "a", "left").join(b, "b", "left")
                              .select(F.coalesce("ra", "a").alias("a"), F.coalesce("rb", "b").alias("b"))), "links")
    return done if done is not None else left.select(F.col("a").alias("node"), F.col("b").alias("root"))
