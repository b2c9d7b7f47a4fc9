"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links ``a``-``b`` with the smallest node it can reach: ``node``, ``root``.

    Two steps alternate until nothing changes. First every node passes the smallest of its neighbourhood to its
    larger neighbours, then to its smaller ones. The number of links never grows and paths shorten quickly, so a few
    passes do. Each pass is stored, which keeps the plan short and lets a lost executor's work be redone from there.
    """
    spark = links.sparkSession
    base, turn, seen = new_work_dir(spark, "components"), 0, None
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        edges.write.parquet(f"{base}/{turn}")
        edges = spark.read.parquet(f"{base}/{turn}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        seen, turn = state, turn + 1
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        outward = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = inward.select("e.*").where("a > b").distinct()
