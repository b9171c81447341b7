"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled order. A document's
virtual finish time is the number of words its source has handed out up to and
including it, divided by the source's target; a source that repeats its
documents queues them again behind the first turn. Taking documents by finish
time serves every source in proportion to its target, and the mix ends where the
total budget is used up.

Running totals come from range-sorted partitions: each task adds up its own
rows, and one small row per task and source tells where it starts. So a source
with a third of all documents is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from margelle.llm.words import word_bounds
from margelle.session import new_run_dir

_BEFORE = (Window.unboundedPreceding, -1)


def _with_column(batch: pa.RecordBatch, name: str, values: np.ndarray, drop: tuple = ()) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n not in drop]
    return pa.RecordBatch.from_arrays([*[batch[n] for n in kept], pa.array(values, pa.int64())], names=[*kept, name])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (text.as_buffer() for text in batch["text"])
        sizes = [0 if text is None else len(word_bounds(text)[0]) for text in texts]
        yield _with_column(batch, "size", np.array(sizes, np.int64), drop=("text",))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `upto`: the words of this task's rows up to and including each row."""
    total = 0
    for batch in batches:
        sums = total + np.cumsum(batch["size"].to_numpy(), dtype=np.int64)
        total = int(sums[-1]) if len(sums) else total
        yield _with_column(batch, "upto", sums)


def _add_up_in_order(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Write `rows` range-sorted by `order`, with `part` (the task) and `upto`."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema)
    placed.mapInArrow(_add_up, f"{fields}, upto long").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: int) -> DataFrame:
    """How many words each source gives: `source, source_size, target`.

    `sizes` has one row per source (`source, source_size`). The words of the mix,
    `share` of all, are divided by weight. No source gives more than `most` times
    its size; what it can't give goes to the others, by weight again. A source
    without a positive weight gives nothing.
    """
    weights = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    given = sizes.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").withColumns(
        {"weight": F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)), "most": F.col("source_size") * F.lit(float(most))}
    )
    # Sources in the order in which they run dry as the level (words per weight) rises.
    given = given.withColumn("dry_at", F.when(F.col("weight") > 0, F.col("most") / F.nullif("weight", F.lit(0.0))))
    order = Window.orderBy(F.col("dry_at").asc_nulls_last(), "source")
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    left = budget - F.coalesce(F.sum("most").over(order.rowsBetween(*_BEFORE)), F.lit(0.0))
    among = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    given = given.withColumn("level", F.when(among > 0, left / F.nullif(among, F.lit(0.0))))
    dry = F.col("dry_at") <= F.col("level")
    level = F.max(F.when(~dry, F.col("level"))).over(Window.partitionBy())
    target = F.when(F.col("weight") <= 0, 0.0).when(dry, F.col("most")).otherwise(F.col("weight") * level)
    return given.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, most: int = 3, seed: int = 0, carry: Sequence[str] = ()
) -> DataFrame:
    """How often the mix takes each document.

    `weights` has one row per source (`source`, `weight`; a null source is one of
    its own). The mix holds `share` of all words, and no document more than `most`
    times. Returns a row per document: `doc_id, source, size` (words), `source_size,
    target, upto` (words its source has queued up to it), `copies`, and the columns
    named by `carry` as the struct `carried`.

    A null or empty text has no words and is never taken. Rows that repeat an id
    are documents of their own. The same input gives the same mix, however it is
    partitioned. An empty table gives an empty one.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "mix")
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source")]
    columns += [F.struct(*carry).alias("carried")] if carry else []
    narrow = docs.select(*columns, F.col("text").cast("string").alias("text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema if f.name != "text")
    sized = narrow.mapInArrow(_count_words, f"{fields}, size long").withColumn("turn", F.xxhash64(F.lit(seed), "doc_id"))
    queue = _add_up_in_order(sized, ["source", "turn", "doc_id", "size"], f"{path}/queue")

    # Where each task's share of a source starts in that source's queue.
    parts = queue.groupBy("source", "part").agg(F.sum("size").alias("words"), F.min(F.col("upto") - F.col("size")).alias("skip"))
    start = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("part").rowsBetween(*_BEFORE)), F.lit(0))
    parts = parts.select(F.col("source").alias("of"), F.col("part").alias("in"), (start - F.col("skip")).alias("start"), "words")
    parts.write.parquet(f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")
    sizes = parts.groupBy(F.col("of").alias("source")).agg(F.sum("words").alias("source_size"))
    source_targets(sizes, weights, share, most).withColumnRenamed("source", "by").write.parquet(f"{path}/targets")
    targets = spark.read.parquet(f"{path}/targets")

    queue = queue.join(parts, (F.col("part") == F.col("in")) & F.col("source").eqNullSafe(F.col("of")))
    queue = queue.withColumn("upto", F.col("upto") + F.col("start")).join(targets, F.col("source").eqNullSafe(F.col("by")))
    ends = _last_taken(queue, share, most, path)
    queue = queue.join(ends, F.col("source").eqNullSafe(F.col("last_of")), "left")
    turns = F.expr("(last - upto) div nullif(source_size, 0) + 1")
    copies = F.when((F.col("size") > 0) & (F.col("last") >= F.col("upto")), turns).otherwise(F.lit(0))
    kept = ["carried"] if carry else []
    return queue.select("doc_id", "source", "size", "source_size", "target", "upto", copies.cast("int").alias("copies"), *kept)


def _last_taken(queue: DataFrame, share: float, most: int, path: str) -> DataFrame:
    """Sort all documents by finish time, end at the budget, and return how far
    that takes each source's queue (`last_of`, `last`)."""
    spark = queue.sparkSession
    turns = queue.where("size > 0 and target > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
    rows = turns.withColumn("place", F.col("turn") * F.col("source_size") + F.col("upto"))
    rows = rows.select((F.col("place") / F.col("target")).alias("finish"), "source", "place", "size")
    order = _add_up_in_order(rows, ["finish", "source", "place"], f"{path}/order")
    tasks = order.groupBy("part").agg(F.max("upto").alias("words"))
    before = F.coalesce(F.sum("words").over(Window.orderBy("part").rowsBetween(*_BEFORE)), F.lit(0))
    tasks.select(F.col("part").alias("in"), before.alias("before")).write.parquet(f"{path}/tasks")
    words = spark.read.parquet(f"{path}/targets").agg(F.sum("source_size")).first()[0] or 0
    taken = order.join(spark.read.parquet(f"{path}/tasks"), F.col("part") == F.col("in"))
    taken = taken.where(F.col("before") + F.col("upto") <= words * share).groupBy(F.col("source").alias("last_of")).agg(F.max("place").alias("last"))
    taken.write.parquet(f"{path}/ends")
    return spark.read.parquet(f"{path}/ends")


def in_training_order(mix: DataFrame) -> DataFrame:
    """The mixed documents themselves (the carried columns), each as often as it
    is taken, sorted by finish time: any stretch of them holds the sources in
    about the same proportions."""
    turns = mix.where("copies > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    finish = (F.col("turn") * F.col("source_size") + F.col("upto")) / F.col("target")
    rows = turns.select(finish.alias("finish"), "source", "carried")
    return rows.repartitionByRange("finish", "source").sortWithinPartitions("finish", "source").select("carried.*")
