"""Phrases whose words keep company: counting word runs with a multikey quicksort.

Every word of the corpus points to the run of up to four words that starts there.
The pointers are dealt out by their leading words, so that all occurrences of a
phrase meet in one task. There a three-way quicksort divides them by one word at a
time: the part equal to the pivot is a phrase, its size is the phrase's count, and
parts too small to hold a frequent phrase are left alone.

Very common words would send too much to one task. A run is therefore dealt out by
one more word as long as all words before are common, and the shorter phrases of
such a run travel apart, added up before they are sent.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from margelle.llm.words import mix, word_bounds, word_hashes
from margelle.session import new_run_dir

# Bytes of text that a task reads at once, and pointers that it sorts at once.
TEXT_BYTES = 4_000_000
POINTERS = 3_000_000

# Phrases end at these characters, words also at spaces and tabs.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Whole texts of one language, one below the other, in stretches."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            if not text.is_valid:
                continue
            data = text.as_buffer().to_pybytes()
            held[lang].append(data)
            size += len(data)
            if size >= TEXT_BYTES:
                yield from ((k, b"\n".join(v).translate(_PLAIN)) for k, v in held.items())
                held, size = defaultdict(list), 0
    yield from ((k, b"\n".join(v).translate(_PLAIN)) for k, v in held.items())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, data in _stretches(batches):
        starts, ends = word_bounds(data)
        _, first, counts = np.unique(word_hashes(data), return_index=True, return_counts=True)
        words = [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
            names=["lang", "phrase", "count"],
        )


def _pack(values: np.ndarray) -> bytes:
    return zlib.compress(np.ascontiguousarray(values).tobytes(), 1)


_DEALT = "lang string, depth int, route int, n_names int, names binary, wide boolean, runs binary, counts binary"


def _deal_runs(common: set[tuple[str, str]], longest: int, routes: int):
    """Word runs by language and leading words. `depth` is the number of leading
    words that all runs of a route share out by: only phrases of so many words
    or more are counted there."""
    common = {(lang, word.encode()) for lang, word in common}
    odd = mix(np.arange(1, longest + 1, dtype=np.uint64)) | np.uint64(1)

    def routed(lang: str, data: bytes) -> Iterator[tuple]:
        starts, ends = word_bounds(data)
        lines = np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), starts)
        hashes, first, codes = np.unique(word_hashes(data), return_index=True, return_inverse=True)
        names = [b"", *(data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist()))]
        hashes = np.append(np.uint64(0), hashes)
        often = np.array([(lang, name) in common for name in names])
        runs = np.zeros((len(codes), longest), np.int32)
        for k in range(min(longest, len(codes))):
            runs[: len(codes) - k, k] = np.where(lines[k:] == lines[: len(codes) - k], codes[k:] + 1, 0)
        for depth in range(2, longest + 1):
            runs = runs[runs[:, depth - 1] > 0]
            shared = often[runs[:, :depth]].all(axis=1) if depth < longest else np.zeros(len(runs), bool)
            here = runs.copy()
            here[shared, depth:] = 0  # longer phrases of these are dealt out by one more word
            runs = runs[shared]
            _, first, counts = np.unique((mix(hashes[here] + odd) * odd).sum(axis=1), return_index=True, return_counts=True)
            here = here[first]
            route = mix((hashes[here[:, :depth]] * odd[:depth]).sum(axis=1)) % np.uint64(routes)
            order = np.lexsort((here[:, 0], route))
            here, counts, route = here[order], counts[order], route[order]
            edges = np.flatnonzero(np.append(True, route[1:] != route[:-1])) if len(route) else []
            for a, b in zip(edges, [*edges[1:], len(route)]):
                used, local = np.unique(here[a:b], return_inverse=True)
                local = local.reshape(b - a, longest) + (used[0] > 0)
                wide = len(used) >= 1 << 16
                text = b" ".join(names[code] for code in used.tolist() if code)
                sent = local.T.astype("<u4" if wide else "<u2")
                yield (lang, depth, int(route[a]), int((used > 0).sum()), zlib.compress(text, 1), wide, _pack(sent), _pack(counts[a:b].astype("<u4")))

    types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.bool_(), pa.binary(), pa.binary()]
    titles = [field.split()[0] for field in _DEALT.split(", ")]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _stretches(batches):
            if rows := list(routed(lang, data)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=titles)

    return deal


def frequent_prefixes(runs: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """`pointer, words, count` for every prefix that occurs `least` times or more.

    `runs` holds one run of word numbers per column, filled up with 0. A multikey
    quicksort of pointers to them: each part is divided by its word at one place
    into smaller, equal and larger ones, and only the equal ones go on to the next.
    """
    parts = [(np.arange(runs.shape[1]), 0)]
    while parts:
        at, place = parts.pop()
        words = runs[place][at]
        pivot = words[len(words) // 2]
        same = words == pivot
        for other in (at[words < pivot], at[words > pivot]):
            if len(other) and counts[other].sum() >= least:
                parts.append((other, place))
        equal = at[same]
        total = int(counts[equal].sum())
        if pivot and total >= least:
            yield int(equal[0]), place + 1, total
            if place + 1 < len(runs):
                parts.append((equal, place + 1))


def _words_at(tables: list[bytes], sizes: list[int], places: dict[int, int]) -> dict[int, bytes]:
    """The words at some places of all tables in a row, by the numbers given for them."""
    found, before, order = {}, 0, sorted(places)
    for table, size in zip(tables, sizes):
        here = order[bisect_left(order, before) : bisect_left(order, before + size)]
        if here:
            words = table.split(b" ")
            found |= {places[place]: words[place - before] for place in here}
        before += size
    return found


def _count_phrases(least: int, longest: int):
    def count(key: tuple, table: pa.Table) -> pa.Table:
        lang, depth, _ = (k.as_py() for k in key)
        tables, hashes, runs, counts = [], [], [], []
        for names in table["names"]:
            tables.append(zlib.decompress(names.as_buffer()))
            hashes.append(word_hashes(tables[-1]))  # one by one, since hashing takes many times the text's size
        sizes = [len(h) for h in hashes]
        _, first, codes = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        codes = (codes + 1).astype(np.int32)
        for own, wide, run, n in zip(np.split(codes, np.cumsum(sizes)[:-1]), *(table[c] for c in ("wide", "runs", "counts"))):
            local = np.frombuffer(zlib.decompress(run.as_buffer()), "<u4" if wide.as_py() else "<u2")
            runs.append(np.append(np.int32(0), own)[local.reshape(longest, -1)])
            counts.append(np.frombuffer(zlib.decompress(n.as_buffer()), "<u4"))
        runs, counts = np.concatenate(runs, axis=1), np.concatenate(counts).astype(np.int64)
        found = [x for x in frequent_prefixes(runs, counts, least) if x[1] >= depth]
        used = np.unique(np.concatenate([runs[:size, at] for at, size, _ in found])) if found else []
        words = _words_at(tables, sizes, {int(first[code - 1]): int(code) for code in used})
        phrases = [b" ".join(words[code] for code in runs[:size, at].tolist()).decode() for at, size, _ in found]
        columns = [[lang] * len(found), phrases, [x[1] for x in found], [x[2] for x in found]]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()))], names=["lang", "phrase", "size", "count"])

    return count


def count_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to `longest` words that occur `least` times or more in
    their language (`lang, phrase, size, count`), and all words per language
    (`lang, n`)."""
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    words = texts.mapInArrow(_count_words, "lang string, phrase string, count long")
    words.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    routes = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // POINTERS)
    # Fewer than eight words a route can be so common.
    common = {(r.lang, r.phrase) for r in words.where(F.col("count") > total / (8 * routes)).collect()}
    dealt = texts.mapInArrow(_deal_runs(common, longest, routes), _DEALT)
    counted = dealt.groupBy("lang", "depth", "route").applyInArrow(_count_phrases(least, longest), "lang string, phrase string, size int, count long")
    counted.write.parquet(f"{path}/phrases")
    frequent = words.where(F.col("count") >= least).select("lang", "phrase", F.lit(1).alias("size"), "count")
    return frequent.union(spark.read.parquet(f"{path}/phrases")), totals


def mine_phrases(docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000) -> DataFrame:
    """The `top` phrases of every language whose words belong together.

    A phrase has 2 to `longest` words and occurs `least` times or more (`a`). Cut
    in two at its weakest place, its parts occur `l` and `r` times; its score is
    two million times `a / (l + r)`, rounded down, so a million if its parts never
    occur apart. A phrase is left out if a longer one around it occurs at least
    `covered` percent as often. Phrases with the same score are ranked by `a`, then
    by their text.

    Words are lower-cased (A-Z) and never joined across punctuation or line breaks.
    Texts without a language count as `und`; null and empty texts have no words;
    repeated rows count again. An empty table gives an empty result. A task holds
    a few times the longest text in memory.

    Returns `lang, rank, phrase, a, l, r, n, score`; `n` is all words of the language.
    """
    counts, totals = count_phrases(docs, least, longest)
    phrases = counts.where("size > 1").withColumnRenamed("count", "a")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    for side, name in (("left", "l"), ("right", "r")):
        parts = counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
        cut = cut.join(parts, ["lang", side])
    # Decimals, since the product may need more than 64 bits.
    score = F.expr("cast(2000000 as decimal(10, 0)) * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0))")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # A phrase inside a longer one is also inside one that is a word longer and occurs as often or more.
    inner = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    around = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(F.col("around") * 100 < F.col("a") * covered, F.lit(True)))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
