"""Removing passages that an earlier document already has.

Anchors, the least of the word hashes in every window, show which documents may
share a passage, and the windows at shared anchors show which earlier document
has each passage first. A suffix automaton of that document then reads the later
one word by word: its matching statistics give the exact spans to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margelle.llm.words import window_hashes, word_hashes
from margelle.session import new_run_dir


class SuffixAutomaton:
    """All runs of words of a text, in a number of states linear in its length."""

    def __init__(self, words: list[bytes]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _state(self, follow: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        new, at = self._state({}, 0, self.length[last] + 1), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            after = self.next[at][word]
            if self.length[after] == self.length[at] + 1:
                self.link[new] = after
            else:
                copy = self._state(dict(self.next[after]), self.link[after], self.length[at] + 1)
                self.link[after] = self.link[new] = copy
                while at >= 0 and self.next[at].get(word) == after:
                    self.next[at][word] = copy
                    at = self.link[at]
        return new

    def spans(self, words: list[bytes], least: int) -> list[tuple[int, int]]:
        """Maximal spans of `words` covered by matches of `least` words or more."""
        found: list[tuple[int, int]] = []
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            if matched >= least:
                start = end - matched
                while found and found[-1][1] >= start:
                    start = min(start, found.pop()[0])
                found.append((start, end))
        return found


def _anchors(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's anchor: the least hash of the half-length windows inside it."""
    half = window_hashes(words, (least + 1) // 2)
    width = least - (least + 1) // 2 + 1
    if len(half) < width:
        return np.zeros(0, np.uint64), half
    return np.lib.stride_tricks.sliding_window_view(half, width).min(axis=1), half


def _summaries(least: int):
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                data = text.as_py() or b""
                words = data.split()
                anchors = np.unique(_anchors(word_hashes(data), least)[0]).view(np.int64)
                out.append((len(words), hashlib.sha256(b" ".join(words)).hexdigest(), anchors))
            counts, digests, anchors = zip(*out) if out else ((), (), ())
            columns = [pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(anchors, pa.list_(pa.int64()))]
            names = ["doc_id", "copy", "n_words", "sha256", "anchors"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["copy"], *columns], names=names)

    return summed


def _windows(least: int):
    """Hashes of the windows whose anchor other documents have too."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for text, shared in zip(batch["text"], batch["anchors"]):
                words = word_hashes(text.as_py() or b"")
                shared = np.array(shared.as_py(), np.int64).view(np.uint64)
                lists.append(np.unique(window_hashes(words, least)[np.isin(_anchors(words, least)[0], shared)]).view(np.int64))
            columns = [batch["doc_id"], batch["copy"], pa.array(lists, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "copy", "windows"])

    return windows


def _matched(least: int):
    """Spans of each document found in the earlier one beside it."""

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reference = automaton = None
        for batch in batches:
            spans = []
            for text, earlier in zip(batch["text"], batch["earlier_text"]):
                earlier = earlier.as_py()
                if earlier != reference:  # rows come sorted by the earlier document
                    reference, automaton = earlier, SuffixAutomaton(earlier.split())
                spans.append([x for span in automaton.spans(text.as_py().split(), least) for x in span])
            columns = [batch["doc_id"], batch["copy"], pa.array(spans, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "copy", "spans"])

    return matched


def kept_words(words: list[bytes], spans: list[int]) -> list[bytes]:
    """The words outside all spans, given as start, end, start, end, ..."""
    keep = np.ones(len(words), bool)
    for start, end in zip(spans[::2], spans[1::2]):
        keep[start:end] = False
    return [words[k] for k in np.flatnonzero(keep)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, digests = [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = text.as_py().split()
            kept = kept_words(words, spans.as_py())
            removed.append(len(words) - len(kept))
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        columns = [batch["doc_id"], batch["copy"], pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "copy", "n_removed", "kept_sha256"])


def remove_repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """Remove every word inside a window of `least` words that a document with a
    smaller id also has.

    Returns for each row `doc_id, n_words, n_removed` and `kept_sha256`, the
    digest of the kept words joined by single spaces. Windows are judged on the
    input. Null and empty texts have no words; rows without an id, or repeating
    one, are cut only by smaller ids and rows without an id not at all.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "repeated-passages")
    text = F.col("text").cast("string")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("copy"), text.cast("binary").alias("text")
    )
    key = ["doc_id", "copy"]

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    schema = "doc_id long, copy long, n_words long, sha256 string, anchors array<long>"
    summaries = stored(rows.mapInArrow(_summaries(least), schema), "summaries")
    anchors = summaries.where("doc_id is not null").select(*key, F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    # One list per document, no longer than its text.
    candidates = anchors.join(shared, "anchor", "left_semi").groupBy(*key).agg(F.collect_set("anchor").alias("anchors"))
    texts = stored(rows.dropDuplicates(key).join(candidates, key), "texts")

    windows = texts.mapInArrow(_windows(least), "doc_id long, copy long, windows array<long>")
    windows = stored(windows.select(*key, F.explode("windows").alias("window")), "windows")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("high")).where("earlier < high")
    pairs = windows.join(first, "window").where("doc_id > earlier").select(*key, "earlier").distinct()

    earlier = texts.select(F.col("doc_id").alias("earlier"), F.col("text").alias("earlier_text"))
    pairs = pairs.join(texts.select(*key, "text"), key).join(earlier, "earlier")
    spans = pairs.select(*key, "text", "earlier_text").mapInArrow(_matched(least), "doc_id long, copy long, spans array<long>")
    spans = spans.groupBy(*key).agg(F.flatten(F.collect_list("spans")).alias("spans"))
    cut = texts.select(*key, "text").join(spans, key).mapInArrow(_cut, "doc_id long, copy long, n_removed long, kept_sha256 string")
    return summaries.drop("anchors").join(cut, key, "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256")
    )
