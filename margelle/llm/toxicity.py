"""Toxicity scores from a learned lexicon, misspellings and context included.

Terms are word beginnings that labelled toxic texts use and others don't. The
words of a text run through Levenshtein automata intersected with the trie of
all terms, so each word is read once, whatever the size of the lexicon. A hit
counts as quoted when quotation marks or reporting words are near it. A logistic
model weighs the hits.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from margelle.llm.words import mix, shingles
from margelle.session import new_run_dir

# Labelled texts from which terms are learned, at most; they are picked by a
# hash of their id. The logistic model uses every labelled text.
LEXICON_TEXTS = 20_000
# Letters of a word beginning; shorter words can only be terms as a whole.
LEAST_PREFIX, MOST_PREFIX = 4, 12
# A term is this many times likelier in toxic texts, in this many of them at least, and chance
# alone hardly gives any of a million word beginnings such a log-likelihood ratio (G squared).
TERM_RATIO, LEAST_TEXTS, LEAST_G2 = 30.0, 3, 30.0
# Letters a term needs for one and for two edits.
ONE_EDIT, TWO_EDITS = 5, 9
CONTEXT_WORDS = 8
END = "$"

_WORD = re.compile(r"[^\W\d_]+|[\"“”«»]")
_QUOTES = set('"“”«»')
_REPORTING = frozenset("said says wrote writes quote quoted quoting called calls claimed alleged reported according".split())
FEATURES = ("plain", "misspelled", "misstarted", "quoted", "density")


def _prefix_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts have a word that starts so (`$`: ends so)."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}

    def rows() -> pa.RecordBatch:
        out = [(p, n * t, n * (1 - t)) for t, c in counts.items() for p, n in c.items()]
        for c in counts.values():
            c.clear()
        types = [pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["prefix", "toxic", "other"])

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = {w + END for w in _WORD.findall((text.as_py() or "").lower()) if w not in _QUOTES}
            short = {w for w in words if len(w) < LEAST_PREFIX}
            counts[toxic].update(short | {w[:k] for w in words for k in range(LEAST_PREFIX, min(len(w), MOST_PREFIX) + 1)})
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield rows()
    if counts[0] or counts[1]:
        yield rows()


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text with its lowest shingle hash, which near copies mostly share."""
    for batch in batches:
        lows = [mix(found).min() if len(found := shingles(text.as_py() or b"", 5)) else 0 for text in batch["text"]]
        copies = pa.array(np.array(lows, np.uint64).view(np.int64))
        yield pa.RecordBatch.from_arrays([copies, batch["toxic"], batch["text"].cast(pa.string())], names=["copy", "toxic", "text"])


def learn_terms(labelled: DataFrame) -> list[str]:
    """Word beginnings that mark toxic texts, from `text, toxic` rows.

    A term is as long as the texts using it agree; one ending in `$` is a whole
    word. Copies of a text count once, and near copies mostly do. How many texts a term needs does not grow
    with the labels, so terms of languages with few toxic texts are learned too.
    """
    rows = labelled.where("text is not null").select(F.col("text").cast("binary").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    texts = rows.mapInArrow(_sketched, "copy long, toxic int, text string").groupBy("copy").agg(
        F.max("toxic").alias("toxic"), F.first("text").alias("text")
    )
    path = new_run_dir(labelled.sparkSession, "toxic-prefixes")
    texts.select("text", "toxic").mapInArrow(_prefix_counts, "prefix string, toxic long, other long").groupBy("prefix").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    ).where(F.col("toxic") >= LEAST_TEXTS).write.parquet(path)
    sizes = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    n_toxic, n_other = sizes[0] or 0, sizes[1] or 0
    ratio = ((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("other") + 0.5) / (n_other + 1))

    def part(n, of, total):
        """What `n` texts of `of`, where chance gives a `total`-th of all, add to the log-likelihood ratio."""
        return F.when(n > 0, n * F.log(n * (n_toxic + n_other) / (of * total))).otherwise(0.0)

    toxic, other = F.col("toxic"), F.col("other")
    using, rest = toxic + other, n_toxic + n_other - toxic - other
    g2 = 2 * (part(toxic, using, n_toxic) + part(other, using, n_other) + part(n_toxic - toxic, rest, n_toxic) + part(n_other - other, rest, n_other))
    marked = labelled.sparkSession.read.parquet(path).where(
        (toxic >= LEAST_TEXTS) & (g2 >= LEAST_G2) & (ratio >= min(TERM_RATIO, max(2.0, n_other / 10)))
    )
    found = {r["prefix"]: r["toxic"] for r in marked.collect()}
    longer_ones = defaultdict(list)
    for prefix in found:
        longer_ones[prefix[:-1]].append(prefix)
    terms = set()
    for term in sorted(found, key=len):
        if term[:-1] in found:
            continue
        while longer := [p for p in longer_ones[term] if found[p] >= 0.9 * found[term]]:
            term = longer[0]
        terms.add(term)
    return sorted(terms)


class TermAutomaton(dict):
    """Maps a word to the edits that turn it into a term (None: too many).

    The states of the terms' Levenshtein automata are kept together as sets of
    (trie node, edits so far); each set met gets its row of next states once.
    """

    def __init__(self, terms: list[str], max_words: int = 500_000):
        self.children: list[dict[str, int]] = [{}]
        self.most = [0]  # edits allowed for any term below
        self.last: dict[int, tuple[int, bool]] = {}  # edits allowed, whole word
        for term in terms:
            whole, node, n = term.endswith(END), 0, len(term.rstrip(END))
            allowed = (n >= ONE_EDIT) + (n >= TWO_EDITS)
            self.most[0] = max(self.most[0], allowed)
            for letter in term.rstrip(END):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.most.append(0)
                node = self.children[node][letter]
                self.most[node] = max(self.most[node], allowed)
            self.last[node] = (allowed, whole)
        self.start = self._closed([(0, 0)])
        self.next: dict[tuple[frozenset, str], frozenset] = {}
        self.hits: dict[frozenset, tuple[int, int]] = {}
        self.max_words = max_words

    def _closed(self, nodes: list[tuple[int, int]]) -> frozenset:
        """These nodes and those that follow if letters of the term are missing."""
        reached: dict[int, int] = {}
        while nodes:
            node, edits = nodes.pop()
            if edits <= self.most[node] and edits < reached.get(node, 3):
                reached[node] = edits
                nodes += [(child, edits + 1) for child in self.children[node].values()]
        return frozenset(reached.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = [(node, edits + 1) for node, edits in state]  # a letter too many
        for node, edits in state:
            after += [(child, edits + (other != letter)) for other, child in self.children[node].items()]
        return self._closed(after)

    def _hits(self, state: frozenset) -> tuple[int, int]:
        """The fewest edits to a term in `state` (3: none), for word beginnings
        and for whole words."""
        if state not in self.hits:
            if len(self.hits) > 200_000:
                self.hits.clear()
            least = [3, 3]
            for node, edits in state:
                allowed, whole = self.last.get(node, (-1, True))
                if edits <= allowed:
                    least[whole] = min(least[whole], edits)
            self.hits[state] = tuple(least)
        return self.hits[state]

    def __missing__(self, word: str) -> int | None:
        if len(self) >= self.max_words:
            self.clear()
        best, state = None, self.start
        for letter in [*word, None]:
            found, ended = self._hits(state)
            hit = min(found, ended) if letter is None else found
            best = hit if hit < 3 and (best is None or hit < best) else best
            if letter is None or not state or best == 0:
                break
            key = (state, letter)
            if key not in self.next:
                if len(self.next) > 200_000:
                    self.next.clear()
                self.next[key] = self._step(state, letter)
            state = self.next[key]
        self[word] = best
        return best


def features(text: str, automaton: TermAutomaton) -> tuple[float, ...]:
    """Hits by kind, and their share of the words, on scales a linear model can weigh."""
    words = _WORD.findall(text.lower())
    hits = [k for k, w in enumerate(words) if w not in _QUOTES and automaton[w] is not None]
    plain = misspelled = misstarted = quoted = 0
    for k in hits:
        around = words[max(0, k - CONTEXT_WORDS) : k], words[k + 1 : k + 1 + CONTEXT_WORDS]
        if all(_QUOTES & set(side) for side in around) or _REPORTING & {*around[0], *around[1]}:
            quoted += 1
        elif automaton[words[k]] and words[k][0] not in automaton.children[0]:
            misstarted += 1  # often another word that only ends like a term
        elif automaton[words[k]]:
            misspelled += 1
        else:
            plain += 1
    scale = lambda n: math.log1p(n)
    return scale(plain), scale(misspelled), scale(misstarted), scale(quoted), scale(100 * (len(hits) - misstarted) / max(len(words), 1))


def _featured(terms: list[str]):
    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(terms)
        for batch in batches:
            out = [features(t.as_py() or "", automaton) for t in batch["text"]]
            if out:
                columns = [batch["doc_id"], *(pa.array(c, pa.float64()) for c in zip(*out))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *FEATURES])

    return featured


def _held_out(folds: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """The probability that each text is toxic; one row per row of `docs`.

    Only labels of documents outside the held-out fold are learned from; where
    there are none of both kinds, every score is the share of toxic ones. Labels
    with a null id or value are left out, repeated ones count as toxic if one
    is. A null text counts as empty; only `doc_id` and `text` are read.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.feature import VectorAssembler

    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.where(~_held_out(folds))
    n_known = known.count()
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) <= 1_000_003 * LEXICON_TEXTS / max(n_known, 1))
    terms = learn_terms(rows.join(sample, "doc_id").select("text", "toxic")) if n_known else []

    path = new_run_dir(spark, "toxicity-features")
    schema = StructType([rows.schema["doc_id"], *(StructField(name, DoubleType()) for name in FEATURES)])
    rows.mapInArrow(_featured(terms), schema).write.parquet(path)
    found = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(spark.read.parquet(path))

    training = found.join(known, "doc_id").groupBy("features", "toxic").agg(F.count(F.lit(1)).cast("double").alias("copies"))
    shares = known.agg(F.avg("toxic")).first()[0] or 0.0
    if 0 < shares < 1:
        model = LogisticRegression(labelCol="toxic", weightCol="copies", regParam=1e-4).fit(training)
        found = found.select("doc_id", "features")
        scored = model.transform(found).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    else:
        scored = found.withColumn("score", F.lit(float(shares)))
    return scored.select(
        "doc_id", F.coalesce(_held_out(folds), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
