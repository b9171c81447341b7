"""Connected components of links between ids, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margelle.session import new_run_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every id to its smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    return moved.where("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every id and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").union(least.select("a", "least")).distinct()


def components(links: DataFrame) -> DataFrame:
    """`node, component` for every id in `links` (`a`, `b` with a > b) but the
    smallest of each component, which names it.

    Every pass writes its links to the shared folder, so lineage stays short and
    no task ever holds a component.
    """
    spark = links.sparkSession
    path, state = new_run_dir(spark, "components"), None
    for turn in range(200):
        links = _small_star(_large_star(links))
        links.write.parquet(f"{path}/{turn}")
        links = spark.read.parquet(f"{path}/{turn}")
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    raise RuntimeError("components did not settle")
