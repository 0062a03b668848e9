"""Connected components of a large graph, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.runtime import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and scan it from there.

    What follows starts from files that every executor can reach, so a lost
    executor never sends Spark back to the start of the job.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then links its smaller neighbours and
    itself to the smallest. Both are grouped minima joined back to the edges,
    so a node with very many neighbours is never held in one row. Self-links
    and repeated edges are harmless. Returns (node, component).
    """
    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    now = stored(edges.select(low, high).where("a < b").distinct(), "edges")
    before = None
    while True:
        both = now.select("a", "b").union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("m").alias("a"), "b").where("a < b").distinct()
        down = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(down, "b").select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        now = stored(small.where("a < b").distinct(), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = now.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.union(now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
