"""Grouping of rep name keys that are word subsets of one another.

A rep typed with and without a second surname gives two keys ('ana garcia'
and 'ana garcia lopez'). Keys are linked when the word set of one is a subset
of the other's and the smaller has at least two words; groups are the
connected components of these links.

Candidate links are found without comparing all pairs: the smaller key of a
link contains at least two words, so every 2-word combination of it is also
one of the larger key. Each key is probed by one of its 2-word combinations
(its two smallest words) against every 2-word combination of the other keys,
and candidates are then checked exactly. Components are found by iterative
minimum-label propagation, with the label table checkpointed every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margelle.constants import NO_REP_KEY


def _word_pairs(words):
    """All 2-word combinations of a sorted word array, as 'a b' strings."""
    n = F.size(words)
    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    return F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.filter(idx, lambda j: j > i),
                lambda j: F.concat_ws(" ", F.get(words, i), F.get(words, j)),
            ),
        )
    )


def subset_links(keys: DataFrame) -> DataFrame:
    """Links (small, large) where the words of `small` (two or more) are a
    subset of the words of `large`."""
    words = keys.select(
        "rep_key", F.array_sort(F.array_distinct(F.split("rep_key", " "))).alias("words")
    )
    probes = words.filter(F.size("words") >= 2).select(
        F.col("rep_key").alias("small"),
        F.col("words").alias("small_words"),
        F.concat_ws(" ", F.get("words", 0), F.get("words", 1)).alias("probe"),
    )
    combos = words.select(
        F.col("rep_key").alias("large"),
        F.col("words").alias("large_words"),
        F.explode(_word_pairs(F.col("words"))).alias("probe"),
    )
    return (
        probes.join(combos, "probe")
        .filter(
            (F.col("small") != F.col("large"))
            & (F.size(F.array_except("small_words", "large_words")) == 0)
        )
        .select("small", "large")
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component, by minimum-label propagation.

    `nodes` has a `node` column, `edges` has `src` and `dst`. Each round every
    node takes the smallest label among itself and its neighbours, until no
    label changes; labels only decrease, so this always ends (after at most
    the longest shortest path of a component). Labels are checkpointed to the
    shared checkpoint folder each round so the lineage stays short.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offers = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        updated = (
            labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label")).checkpoint()
        )
        changed = updated.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")
        )
        labels = updated
        if changed.limit(1).count() == 0:
            return labels


def rep_alias_components(rep_keys: DataFrame) -> DataFrame:
    """One row per rep key (placeholder excluded): its group key (the
    smallest key of its component) and the group size."""
    keys = rep_keys.select("rep_key").filter(F.col("rep_key") != NO_REP_KEY).distinct()
    links = subset_links(keys).select(F.col("small").alias("src"), F.col("large").alias("dst"))
    labels = connected_components(keys.select(F.col("rep_key").alias("node")), links)
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("rep_key"), F.col("label").alias("group_key"), "group_size"
    )
