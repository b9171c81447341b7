"""Near copies: documents whose word shingles overlap almost wholly.

Tensored banding: two small collections of sketches, each made of two minhashes,
give a table for every pair of one sketch from either collection. So 4 n hash
functions serve n * n tables. Documents that share a table key are compared with
one document of that key, on their full shingle sets, rather than all with all.
That settles almost every key. Where documents of a key are still in different
components, those outside the largest one are compared with all others, block by
block: a task holds two bounded blocks and returns links, never pairs to test.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margelle.llm.components import components
from margelle.llm.words import mix, shingles
from margelle.session import new_run_dir

# Documents of a key that all others of it are compared with.
PIVOTS = 4
# Shingles in one side of a block comparison.
BLOCK = 1 << 19
# Chance that a pair right at the threshold shares no key.
MISS = 1e-4


def sketches_needed(similarity: float, miss: float = MISS) -> int:
    """Sketches in each collection: a pair needs one in common in both."""
    return math.ceil(math.log(miss / 2) / math.log(1 - similarity**2))


def _signatures(size: int, n_sketches: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, 4 * n_sketches + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            counts, prints, sketches = [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py() or b"", size)
                counts.append(len(found))
                prints.append((mix(found).sum(), mix(found ^ np.uint64(0x5BD1E995)).sum()))
                lows = [(found * f).min() if len(found) else 0 for f in factors]
                lows = np.array(lows, np.uint64)
                sketches.append(mix(lows[::2] * np.uint64(0x9E3779B97F4A7C15) + lows[1::2]).view(np.int64))
            prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            lists = pa.array([x for x in sketches], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), lists],
                names=["doc_id", "n_shingles", "print1", "print2", "sketches"],
            )

    return signed


def _shingle_lists(size: int):
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [shingles(text.as_py() or b"", size).view(np.int64) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lists, pa.list_(pa.int64()))], names=["node", "shingles"])

    return listed


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (`a`, `b`) whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    rows = pairs.join(left, "a").join(right, "b").withColumn("common", common)
    return rows.where(100 * F.col("common") >= percent * (F.size("set_a") + F.size("set_b") - F.col("common"))).select("a", "b")


def _pair(x: str, y: str) -> list:
    """Two nodes with their set sizes, the larger id first."""
    columns = []
    for name, (one, other) in {"a": (x, y), "b": (y, x)}.items():
        first = F.col(f"{x}.node") > F.col(f"{y}.node")
        columns.append(F.when(first, F.col(f"{one}.node")).otherwise(F.col(f"{other}.node")).alias(name))
        columns.append(F.when(first, F.col(f"{one}.n_shingles")).otherwise(F.col(f"{other}.n_shingles")).alias(f"n_{name}"))
    return columns


def _pivot_pairs(members: DataFrame, ranks: list) -> DataFrame:
    """Each node with the node of its keys that is highest by each rank, where their components differ."""
    node = F.struct("component", "node", "n_shingles")
    chosen = members.groupBy("key").agg(
        F.array(*[F.max_by(node, rank) for rank in ranks]).alias("pivots"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    rows = members.join(chosen.where("low <> high"), "key")
    rows = rows.select("component", F.struct("node", "n_shingles").alias("own"), F.explode("pivots").alias("pivot"))
    return rows.where("component <> pivot.component").select(*_pair("own", "pivot"))


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the length of each list."""
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]), np.concatenate([c.value_lengths().to_numpy() for c in column.chunks])


def _block_links(n_sketches: int, percent: int):
    """Links between the queries and the members of one block comparison.

    A pair is tested where it shares its first sketch, if it also shares one of
    the second collection, and only while its components are still apart.
    """

    def linked(table: pa.Table) -> pa.Table:
        place = table["place"][0].as_py()
        queries, members = table.filter(table["query"]), table.filter(pc.invert(table["query"]))
        if not len(queries) or not len(members):  # few long documents can leave one side of a comparison empty
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        values, sizes = _lists(members["shingles"])
        wanted, wanted_sizes = _lists(queries["shingles"])
        vocabulary, wanted = np.unique(wanted, return_inverse=True)
        codes = np.minimum(np.searchsorted(vocabulary, values), len(vocabulary) - 1)
        codes[vocabulary[codes] != values] = len(vocabulary)
        starts, ends = np.cumsum(sizes) - sizes, np.cumsum(wanted_sizes)
        sketches = _lists(members["sketches"])[0].reshape(len(sizes), -1)
        own_sketches = _lists(queries["sketches"])[0].reshape(len(ends), -1)
        nodes, component = members["node"].to_numpy(), members["component"].to_numpy().copy()
        own_nodes, own_component = queries["node"].to_numpy(), queries["component"].to_numpy().copy()
        links = []
        for row, (end, size) in enumerate(zip(ends, wanted_sizes)):
            apart = component != own_component[row]
            apart &= 100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)
            near = np.flatnonzero(apart)
            same = sketches[near] == own_sketches[row]
            near = near[~same[:, :place].any(axis=1) & same[:, n_sketches:].any(axis=1)]
            if not len(near):
                continue
            flags = np.zeros(len(vocabulary) + 1, np.int64)
            flags[wanted[end - size : end]] = 1
            first = np.cumsum(sizes[near]) - sizes[near]
            spots = np.repeat(starts[near] - first, sizes[near]) + np.arange(sizes[near].sum())
            common = np.add.reduceat(flags[codes[spots]], first)
            for hit in near[100 * common >= percent * (size + sizes[near] - common)]:
                if (old := component[hit]) != own_component[row]:
                    links.append((max(own_nodes[row], nodes[hit]), min(own_nodes[row], nodes[hit])))
                    component[component == old] = own_component[row]
                    own_component[own_component == old] = own_component[row]
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return linked


def _open_links(members: DataFrame, nodes: DataFrame, sets: DataFrame, n_sketches: int, percent: int) -> DataFrame:
    """Every link that is still missing between components that share a key."""
    states = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    unsettled = states.where("n > 2 and low <> high").select("key")  # a pair alone has been compared
    left = members.join(unsettled, "key", "left_semi").select("node", "n_shingles", "component").distinct()
    firsts = F.posexplode(F.slice("sketches", 1, n_sketches)).alias("place", "sketch")
    rows = left.join(nodes.select("node", "sketches"), "node").select("node", "n_shingles", "component", firsts)

    group = ["place", "sketch"]
    volumes = rows.groupBy(*group, "component").agg(F.sum("n_shingles").alias("volume"))
    groups = volumes.groupBy(*group).agg(
        F.max_by("component", F.struct("volume", "component")).alias("main"),
        F.ceil(F.sum("volume") / BLOCK).alias("blocks"),
        F.ceil((F.sum("volume") - F.max("volume")) / BLOCK).alias("query_blocks"),
    )
    # Every link between two components has an end outside the largest one.
    rows = rows.join(groups.where("query_blocks > 0"), group)
    chosen = F.xxhash64("node")

    def side(part: DataFrame, query: bool) -> DataFrame:
        fixed, copied = ("query_blocks", "blocks") if query else ("blocks", "query_blocks")
        return part.select(
            *group, "node", "component", F.lit(query).alias("query"),
            F.pmod(chosen, F.col(fixed)).alias(fixed), F.explode(F.sequence(F.lit(0).cast("long"), F.col(copied) - 1)).alias(copied),
        )

    sides = side(rows, False).unionByName(side(rows.where("component <> main"), True))
    sides = sides.join(sets.join(nodes.select("node", "sketches"), "node"), "node")
    return sides.groupBy(*group, "blocks", "query_blocks").applyInArrow(_block_links(n_sketches, percent), "a long, b long")


def find_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of `percent` or more.

    Returns for each row of `docs`: `doc_id, n_shingles, component_id` (the
    smallest id reachable) and `kept` (true for that document). Sets hold the
    distinct shingles of lower-cased words; a text with fewer words is one
    shingle, an empty or null one has none and is linked with nothing. Rows with
    a null id stand alone and are kept. Rows that repeat an id are one document.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "near-copies")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text")
    )
    n = sketches_needed(percent / 100)

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    schema = "doc_id long, n_shingles long, print1 long, print2 long, sketches array<long>"
    signatures = stored(rows.mapInArrow(_signatures(shingle_words, n), schema), "signatures")
    prints = ["print1", "print2", "n_shingles"]
    # Documents with equal sets are one node, named by the smallest id.
    filled = signatures.where("n_shingles > 0 and doc_id is not null")
    nodes = stored(filled.groupBy(*prints).agg(F.min("doc_id").alias("node"), F.first("sketches").alias("sketches")), "nodes")

    # Only nodes that share a sketch of the first collection can share a key.
    first = nodes.select("node", F.posexplode(F.slice("sketches", 1, n)).alias("place", "sketch"))
    shared = first.groupBy("place", "sketch").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    near = first.join(shared, ["place", "sketch"], "left_semi").select("node").distinct()
    keys = F.flatten(
        F.transform(
            F.slice("sketches", 1, n),
            lambda x, i: F.transform(F.slice("sketches", n + 1, n), lambda y, j: F.xxhash64(x, y, i, j)),
        )
    )
    tables = nodes.join(near, "node", "left_semi").select("node", "n_shingles", F.explode(keys).alias("key"))
    sizes = tables.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    tables = stored(tables.join(sizes, "key"), "tables")
    # Nodes that share their keys with many others are compared with first.
    weights = tables.groupBy("node").agg(F.sum("members").alias("weight"))
    sets = rows.join(weights, rows["doc_id"] == weights["node"], "left_semi").dropDuplicates(["doc_id"])
    sets = stored(sets.mapInArrow(_shingle_lists(shingle_words), "node long, shingles array<long>"), "sets")

    members = stored(tables.join(weights, "node").select("key", "node", "n_shingles", "weight"), "members")
    labels = tested = None

    def with_components() -> DataFrame:
        if labels is None:
            return members.withColumn("component", F.col("node"))
        return members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))

    # The weightiest node of each key first, then those of random quarters, then what is still open.
    quarters = [F.struct(F.pmod(F.xxhash64("node", F.lit(k)), F.lit(4)) == 0, "weight", "node") for k in range(PIVOTS - 1)]
    turns = [[F.struct("weight", "node")], *([quarters] if quarters else []), None]
    for turn, ranks in enumerate(turns):
        here = with_components()
        if ranks is None:
            found = _open_links(here, nodes, sets, n, percent)
        else:
            pairs = _pivot_pairs(here, ranks)
            pairs = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).select("a", "b").distinct()
            if tested is not None:
                pairs = pairs.join(tested, ["a", "b"], "left_anti")
            tested = pairs = stored(pairs, f"pairs-{turn}")
            found = _confirmed(pairs, sets, percent)
        found = stored(found, f"links-{turn}")
        if not found.isEmpty():
            # Components so far are links as well, and fewer than those that made them.
            labels = components(found if labels is None else found.union(labels.select("node", "component")))

    if labels is not None:
        nodes = nodes.join(labels, "node", "left").withColumn("node", F.coalesce("component", "node"))
    named = nodes.select(*prints, F.col("node").alias("component_id"))
    result = signatures.drop("sketches").join(named, prints, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
