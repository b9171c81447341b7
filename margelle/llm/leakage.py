"""Benchmark items found in training texts, also when edited.

Three-word seeds of the items that are rare in the corpus lead to passages that
may hold an item. A Smith-Waterman alignment of their words then says how much
of the item is there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margelle.llm.words import window_hashes, word_hashes

SEED_WORDS = 3
# Items with fewer words have two-word seeds and keep all of them, as one edit spoils most longer ones.
SHORT_ITEM = 8
# The share of an item's seeds that counts as rare: those least frequent in the corpus.
RARE_SHARE = 0.75
# Aligned score, as a share of the item's words, from which a passage is a leak.
LEAST_SCORE = 0.6
# Items that go to every task at a time; more are searched for in turn.
ITEMS_AT_ONCE = 20_000


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences (match 1, mismatch and gap -1):
    its score and the part of the passage it covers."""
    n = len(passage)
    steps = np.arange(n + 1)
    table = np.zeros((len(item) + 1, n + 1), np.int64)
    for k, word in enumerate(item):
        row = np.zeros(n + 1, np.int64)
        row[1:] = np.maximum(table[k, :-1] + np.where(passage == word, 1, -1), table[k, 1:] - 1)
        # A run of gaps costs one each, so a running maximum settles the row.
        table[k + 1] = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps) - steps, 0)
    i, j = np.unravel_index(table.argmax(), table.shape)
    score, end = int(table[i, j]), int(j)
    while table[i, j] > 0:
        if table[i, j] == table[i - 1, j - 1] + (1 if item[i - 1] == passage[j - 1] else -1):
            i, j = i - 1, j - 1
        elif table[i, j] == table[i - 1, j] - 1:
            i -= 1
        else:
            j -= 1
    return score, int(j), end


def _stretches(first: int, last: int, n_words: int) -> Iterator[tuple[int, int]]:
    """A passage in stretches of up to six times an item's `n_words`.

    An alignment that scores half of an item covers less than twice its words, so
    stretches that overlap by so much lose none, and a seed that keeps recurring
    does not align a whole text at once.
    """
    while last - first > 6 * n_words:
        yield first, first + 6 * n_words
        first += 4 * n_words
    yield first, last


class Items:
    """Benchmark items by their seeds."""

    def __init__(self, rows: list[tuple[int, bytes]]):
        self.ids = [item for item, _ in rows]
        self.words = [word_hashes(text, fold=True) for _, text in rows]
        sizes = [min(SEED_WORDS if len(w) >= SHORT_ITEM else 2, max(len(w), 1)) for w in self.words]
        seeds = [np.unique(window_hashes(w, size)) for w, size in zip(self.words, sizes)]
        owner = np.repeat(np.arange(len(rows)), [len(s) for s in seeds])
        joined = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(joined, kind="stable")
        self.seeds, self.owner = joined[order], owner[order]
        self.short = sorted({size for size in sizes if size < SEED_WORDS})

    def keep_rare(self, counts: np.ndarray) -> None:
        """Keep the seeds of each item that are least frequent in the corpus."""
        counts = counts[np.searchsorted(self.seeds, self.seeds)]  # equal seeds are counted at the first
        order = np.lexsort((counts, self.owner))
        sizes = np.bincount(self.owner, minlength=len(self.ids))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        short = np.array([len(w) < SHORT_ITEM for w in self.words], bool)[self.owner[order]]
        kept = np.sort(order[short | (rank < np.ceil(RARE_SHARE * sizes[self.owner[order]]))])
        self.seeds, self.owner = self.seeds[kept], self.owner[kept]

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in a text at which a seed starts, and each seed's first place here."""
        if not len(self.seeds):
            return np.zeros(0, int), np.zeros(0, int)
        positions, places = [], []
        for size in (*self.short, SEED_WORDS):
            windows = window_hashes(words, size)
            at = np.minimum(np.searchsorted(self.seeds, windows), len(self.seeds) - 1)
            found = np.flatnonzero(self.seeds[at] == windows)
            positions.append(found)
            places.append(at[found])
        return np.concatenate(positions), np.concatenate(places)

    def leaks(self, words: np.ndarray, least_score: float) -> Iterator[tuple[int, int, int, float]]:
        """Item number, first word, word after the last, and score of each leak."""
        near = defaultdict(list)
        for position, place in zip(*self.hits(words)):
            seed = self.seeds[place]
            while place < len(self.seeds) and self.seeds[place] == seed:
                near[int(self.owner[place])].append(int(position))
                place += 1
        for number, positions in near.items():
            item = self.words[number]
            reach, positions = 2 * len(item), sorted(positions)
            best, start = None, 0
            for k, position in enumerate(positions):
                if k + 1 < len(positions) and positions[k + 1] - position <= len(item):
                    continue  # the same passage goes on
                for first, last in _stretches(max(0, positions[start] - reach), min(len(words), position + reach), len(item)):
                    score, a, b = align(item, words[first:last])
                    if score >= least_score * len(item) and (best is None or score > best[0]):
                        best = score, first + a, first + b
                start = k + 1
            if best:
                yield number, best[1], best[2], best[0] / len(item)


def _seed_counts(items: Items):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(items.seeds), np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(items.hits(word_hashes(text.as_py() or b"", fold=True))[1], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["seed", "n"])

    return counted


def _leaks(items: Items, least_score: float):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for number, a, b, score in items.leaks(word_hashes(text.as_py() or b"", fold=True), least_score):
                    out.append((doc, items.ids[number], a, b, score))
            if out:
                types = [pa.int64()] * 4 + [pa.float64()]
                names = ["doc_id", "item_id", "first_word", "end_word", "score"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The distinct items, a bounded number at a time."""
    rows = benchmark.where("text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").cast("binary").alias("text")
    )
    block = []
    for row in rows.distinct().toLocalIterator():
        block.append((row["item_id"], bytes(row["text"])))
        if len(block) == ITEMS_AT_ONCE:
            yield block
            block = []
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Benchmark items in whole texts: one row per text and item found there.

    `first_word` and `end_word` bound the best passage (the first of equally good
    ones), `score` is its aligned share of the item; it should be a half or more. A-Z equal a-z. Null or empty texts and items match
    nothing; repeated documents are each reported. Further columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text")
    )
    schema = "doc_id long, item_id long, first_word long, end_word long, score double"
    found = spark.createDataFrame([], schema)
    for block in _blocks(benchmark):
        items = Items(block)
        totals = rows.mapInArrow(_seed_counts(items), "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
        counts = np.zeros(len(items.seeds), np.int64)
        for row in totals.collect():  # one row per seed of this block at most
            counts[row["seed"]] = row["n"]
        items.keep_rare(counts)
        found = found.unionByName(rows.mapInArrow(_leaks(items, least_score), schema))
    return found
