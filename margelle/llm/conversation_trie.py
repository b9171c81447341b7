"""The prefix trie of conversations: which openings are shared, and by how many.

Conversations are range-sorted by their turns, so those with a common opening lie
side by side. Each task holds one range as padded matrices of turn ids, a block
of turns at a time, and sorts their rows. Where a row differs from the one above,
in this column or an earlier one, a node of that depth starts; sums over the
stretches between starts give every node of every depth.

A node can go on in another range only if the first or last row of a range is
under it. Those nodes, two paths a range at most, are put together at the end;
all others are whole where they were found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margelle.session import new_run_dir

# Turns in a padded matrix; longer conversations go on in the next one.
BLOCK_TURNS = 16
# Conversation ids hashed at a time where many conversations are the same.
IDS_IN_CHUNK = 1000

_WORD = r"[^\x20\x09-\x0D]+"
_FOUND = (
    "kind string, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, words long, "
    "n_children long, n_leaves long, saved_tokens long, ends string"
)
_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NOTHING = hashlib.sha256().hexdigest()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: `conv_id`, its turns as `path` (two 64-bit
    hashes each) and their `words`."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second"), role, text).alias("b"), F.regexp_count(text, F.lit(_WORD)).alias("words")
    )
    paths = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("t"))
    if conversations is not None:
        paths = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(paths, "conv_id", "full")
        paths = paths.withColumn("t", F.coalesce("t", F.array().cast(paths.schema["t"].dataType)))
    return paths.select("conv_id", F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"]))).alias("path"), F.transform("t", lambda t: t["words"].cast("long")).alias("words"))


class RangeTrie:
    """All nodes of the conversations `ids`, each parent before its children.

    `turns` are the turn ids (0 and up, in sorting order) of all conversations in
    a row, `words` their words, `sizes` the turns of each conversation. Per node:
    `depth`, `parent` (a position), `least` (its smallest member), `members` and
    `last_words`; per conversation: `leaf`, the node of all its turns.
    """

    def __init__(self, ids: np.ndarray, turns: np.ndarray, words: np.ndarray, sizes: np.ndarray):
        start = np.cumsum(sizes) - sizes
        self.leaf, rank = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        nodes = [(np.zeros(1, np.int64), np.full(1, -1), ids.min(keepdims=True), np.array([len(ids)]), np.zeros(1, np.int64))]
        total, first = 1, 0
        while len(rows := np.flatnonzero(sizes > first)):
            # Conversations that ended stand before those that go on from there.
            rank[rows] += np.bincount(rank[sizes <= first], minlength=len(ids))[rank[rows]] if first else 0
            at = first + np.arange(BLOCK_TURNS)
            there = at < sizes[rows, None]
            matrix = np.where(there, turns[np.where(there, start[rows, None] + at, 0)], -1)
            order = np.lexsort((*matrix.T[::-1], rank[rows]))
            rows, matrix = rows[order], matrix[order]
            above = np.ones(len(rows), bool)
            above[1:] = rank[rows][1:] != rank[rows][:-1]
            changed = np.ones(matrix.shape, bool)
            changed[1:] = matrix[1:] != matrix[:-1]
            changed[:, 0] |= above
            changed = np.logical_or.accumulate(changed, axis=1)
            for column in range(BLOCK_TURNS):
                starts = np.flatnonzero(changed[:, column])
                real = matrix[starts, column] >= 0
                if not real.any():
                    break
                members, least = np.diff(np.append(starts, len(rows))), np.minimum.reduceat(ids[rows], starts)
                top, depth = rows[starts[real]], first + column + 1
                nodes.append((np.full(len(top), depth), self.leaf[top], least[real], members[real], words[start[top] + depth - 1]))
                number = np.where(real, total + np.cumsum(real) - 1, -1)
                of_row = np.repeat(number, members)
                self.leaf[rows[of_row >= 0]] = of_row[of_row >= 0]
                total += len(top)
            place = np.arange(len(rows))
            rank[rows] += np.maximum.accumulate(np.where(changed[:, -1], place, 0)) - np.maximum.accumulate(np.where(above, place, 0))
            first += BLOCK_TURNS
        self.depth, self.parent, self.least, self.members, self.last_words = map(np.concatenate, zip(*nodes))
        # The first and the last conversation in sorting order.
        self.edges = int(rank.argmin()), int(rank.argmax())
        self.in_order = np.lexsort((ids, self.leaf))

    def up(self, node: int) -> list[int]:
        """The nodes from the root to `node`."""
        path = []
        while node >= 0:
            path.append(node)
            node = int(self.parent[node])
        return path[::-1]

    def sums(self, open_nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Children, leaves and saved words under each node, itself included. An
        open node counts only what hangs under it and is not open."""
        whole = np.ones(len(self.depth), bool)
        whole[open_nodes] = False
        inner = np.flatnonzero(whole & (self.parent >= 0))
        children = np.bincount(self.parent[inner], minlength=len(whole))
        leaves = (whole & (children == 0)).astype(np.int64)
        saved = np.where(whole, (self.members - 1) * self.last_words, 0)
        edges = np.searchsorted(self.depth, np.arange(1, self.depth[-1] + 2))
        for low, high in zip(edges[-2::-1], edges[:0:-1]):
            level = np.arange(low, high)[whole[low:high]]
            np.add.at(leaves, self.parent[level], leaves[level])
            np.add.at(saved, self.parent[level], saved[level])
        return children, leaves, saved


def _path_keys(path: np.ndarray) -> list[bytes]:
    """A key for each opening of a conversation, the same in every task."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in path.reshape(-1, 2):
        digest.update(turn.tobytes())
        keys.append(digest.digest())
    return keys


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of conversations: whole ones, open ones, and the
    ids of conversations that end in open ones."""
    table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    table = table.combine_chunks()
    ids, paths, words = (table[c].chunk(0) for c in ("conv_id", "path", "words"))
    ids, offsets = ids.to_numpy(), words.offsets.to_numpy()
    turns, pairs = words.flatten().to_numpy(), paths.flatten().to_numpy().reshape(-1, 2)
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    new = np.ones(len(order), np.int64)
    new[1:] = (pairs[order[1:]] != pairs[order[:-1]]).any(axis=1)
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(new) - 1
    trie = RangeTrie(ids, numbers, turns, np.diff(offsets))

    keys: dict[int, bytes] = {}
    for row in trie.edges:
        keys |= zip(trie.up(int(trie.leaf[row])), _path_keys(pairs[offsets[row] - offsets[0] : offsets[row + 1] - offsets[0]]))
    children, leaves, saved = trie.sums(np.array(list(keys)))
    ends_at = np.searchsorted(trie.leaf[trie.in_order], np.arange(len(trie.depth) + 1))
    ended = ids[trie.in_order]

    rows: list[tuple] = []
    for node, parent in enumerate(trie.parent.tolist()):
        ends = ended[ends_at[node] : ends_at[node + 1]]
        up = None if parent < 0 else keys.get(parent)
        figures = [int(x[node]) for x in (trie.members, trie.last_words, children, leaves, saved)]
        if node in keys:
            rows.append(("open", keys[node], up, int(trie.least[node]), int(trie.depth[node]), None, *figures, None))
            for i in range(0, len(ends), IDS_IN_CHUNK):
                part = ends[i : i + IDS_IN_CHUNK]
                rows.append(("ends", keys[node], None, int(part[0]), *[None] * 7, ",".join(map(str, part.tolist()))))
        else:
            digest = hashlib.sha256(",".join(map(str, ends.tolist())).encode()).hexdigest() if len(ends) else _NOTHING
            known = None if up else int(trie.least[parent])
            rows.append(("whole", None, up, int(trie.least[node]), int(trie.depth[node]), known, *figures, digest))
        if len(rows) >= 10_000:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


_TYPES = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}


def _batch(rows: list[tuple], fields: str = _FOUND) -> pa.RecordBatch:
    schema = pa.schema([(name, _TYPES[kind]) for name, kind in (f.split() for f in fields.split(", "))])
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_JOINED = "key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _join_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the open nodes, deepest first: two paths a range at most."""
    nodes = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda r: -r["depth"])
    by_key = {r["key"]: r for r in nodes}
    for r in nodes:
        r["saved_tokens"] += (r["n_convs"] - 1) * r["words"]
        r["n_leaves"] += r["n_children"] == 0
        if r["parent_key"] is not None:
            up = by_key[r["parent_key"]]
            up["n_children"] += 1
            up["n_leaves"] += r["n_leaves"]
            up["saved_tokens"] += r["saved_tokens"]
    for r in nodes:
        r["parent_conv_id"] = by_key[r["parent_key"]]["conv_id"] if r["parent_key"] is not None else None
    yield _batch([tuple(r[f.split()[0]] for f in _JOINED.split(", ")) for r in nodes], _JOINED)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash over the sorted chunks of every key, read as a stream."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for this, ends in zip(batch["key"].to_pylist(), batch["ends"]):
            if this != key:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = this, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.as_buffer())
        yield _batch(done, "of binary, ends_sha256 string")
    if key is not None:
        yield _batch([(key, digest.hexdigest())], "of binary, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations, from the empty one (depth 0).

    `turns` has a row per turn (`conv_id, turn, role, text`), ordered by `turn`
    with null first; turns that tie come in an order of their own, the same in
    every conversation. A null role or text counts as empty, repeated rows are
    repeated turns, and rows without a `conv_id` are left out. `conversations`
    (`conv_id`) may name more conversations, which have no turns.

    Returns per node: `conv_id`, its smallest member; `depth`; `parent_conv_id`;
    `n_convs`; `n_children`; `n_leaves` under it; `saved_tokens`, the words that
    need not be processed again when openings are shared; and `ends_sha256`, a
    hash of the ids of the conversations that end there. No conversations give no
    rows.
    """
    spark, path = turns.sparkSession, new_run_dir(turns.sparkSession, "conversation-trie")
    ranges = _paths(turns, conversations).repartitionByRange("path", "conv_id")
    ranges.mapInArrow(_range_nodes, _FOUND).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")

    partial = found.where("kind = 'open'").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    partial.coalesce(1).mapInArrow(_join_open, _JOINED).write.parquet(f"{path}/open")
    joined = spark.read.parquet(f"{path}/open")
    chunks = found.where("kind = 'ends'").select("key", "conv_id", "ends").repartition("key").sortWithinPartitions("key", "conv_id")
    hashes = chunks.mapInArrow(_hash_ends, "of binary, ends_sha256 string")
    edge = joined.join(hashes, F.col("key") == F.col("of"), "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NOTHING)))

    whole = found.where("kind = 'whole'").withColumnRenamed("ends", "ends_sha256")
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = whole.where("parent_key is not null").drop("parent_conv_id").join(parents, "parent_key")
    return edge.select(_COLUMNS).union(whole.where("parent_key is null").select(_COLUMNS)).union(below.select(_COLUMNS))
