"""Quality rules: how far a text's histograms lie from those of its language.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from margelle.session import new_run_dir

# Frequent words that carry grammar rather than topic, by language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for was on are as with be by this at from or an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es",
    "fr": "de la le et les des en un une du que est dans par pour au sur qui pas avec ce se",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
}

_BREAKS = r"[\x20\x09-\x0D]"
_SYMBOLS = r"#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the verdict. Distances are Jensen-Shannon distances (0 to 1);
    common words may lie `slack / sqrt(words)` further, as short texts scatter."""

    least_words: int = 50
    most_repeated_pct: int = 50
    character_distance: float = 0.2
    common_word_distance: float = 0.15
    slack: float = 2.5


def _kept_length(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def document_counts(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts and both histograms of every text.

    A null text counts as empty. Columns of `docs` other than `doc_id`, `text`
    and `lang` are not read; repeated rows stay repeated.
    """
    text, words = F.col("text"), F.col("words")
    common = sorted({w for line in COMMON_WORDS.values() for w in line.split()})
    rows = docs.select("doc_id", "lang", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", _BREAKS + "+"), ""))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    rows = rows.select(
        "doc_id",
        "lang",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(text).cast("long").alias("n_chars"),
        _kept_length(text, _SYMBOLS).alias("n_symbols"),
        _kept_length(text, r"\p{Lu}").alias("n_upper"),
        _kept_length(text, r"\p{L}").alias("n_letters"),
        _kept_length(text, r"\p{N}").alias("n_digits"),
        _kept_length(text, r".,;:?'\"()-").alias("n_marks"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.filter(F.transform(words, F.lower), lambda w: w.isin(common))).alias("common"),
        # Three-word windows by content, so that equal ones are neighbours.
        F.when(
            F.size(words) >= 3,
            F.sort_array(
                F.transform(
                    F.sequence(F.lit(0), F.size(words) - 3),
                    lambda i: F.struct(
                        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("window"),
                        i.alias("at"),
                    ),
                )
            ),
        ).alias("windows"),
    )
    windows = F.col("windows")
    same = lambda w, k: w["window"] == F.get(windows, k)["window"]
    repeated = F.filter(windows, lambda w, k: same(w, k - 1) | same(w, k + 1))
    rows = rows.withColumn("repeats", F.sort_array(F.transform(repeated, lambda w: w["at"])))
    rows = rows.withColumn("common_kinds", F.array_distinct("common"))
    rows = rows.withColumn("common_at", F.transform("common_kinds", lambda w: F.array_position("common", w)))
    next_repeat = lambda at, k: F.least(F.get("repeats", k + 1) - at, F.lit(3))
    covered = F.aggregate(F.transform("repeats", next_repeat), F.lit(0), lambda total, n: total + n)
    next_kind = lambda k: F.coalesce(F.get("common_at", k + 1), F.size("common") + 1)
    counted = F.transform("common_at", lambda at, k: F.struct(F.get("common_kinds", k).alias("word"), (next_kind(k) - at).alias("n")))
    n_marks, n_letters = F.col("n_marks"), F.col("n_letters")
    other = F.col("word_chars") - n_letters - F.col("n_digits") - n_marks - F.col("n_symbols")
    classes = [n_letters - F.col("n_upper"), F.col("n_upper"), F.col("n_digits"), n_marks, F.col("n_symbols"), F.greatest(other, F.lit(0))]
    return rows.select(
        "doc_id",
        "lang",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array(*classes).alias("classes"),
        F.concat(
            counted, F.array(F.struct(F.lit("").alias("word"), (F.col("n_words") - F.size("common")).alias("n")))
        ).alias("common_words"),
    )


def _base_failed(rules: QualityRules) -> Column:
    repeated = 100 * F.col("n_repeat_words") > rules.most_repeated_pct * F.col("n_words")
    return (F.col("n_words") < rules.least_words) | repeated


def language_references(counts: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Both histograms of each language, summed over all its plain texts: those
    that pass the count rules and have fewer than one symbol in a hundred words."""
    counts = counts.where(~_base_failed(rules) & (100 * F.col("n_symbols") <= F.col("n_words")))
    n_classes = 6
    sums = [F.sum(F.get("classes", F.lit(k))).alias(f"c{k}") for k in range(n_classes)]
    total = sum((F.col(f"c{k}") for k in range(1, n_classes)), F.col("c0"))
    shares = F.array(*(F.col(f"c{k}") / F.greatest(total, F.lit(1)) for k in range(n_classes)))
    characters = counts.groupBy("lang").agg(*sums).select(F.col("lang").alias("language"), shares.alias("class_shares"))
    words = counts.select("lang", F.inline("common_words")).groupBy("lang", "word").agg(F.sum("n").alias("n"))
    all_words = F.greatest(F.aggregate("entries", F.lit(0).cast("long"), lambda t, e: t + e["n"]), F.lit(1))
    words = words.groupBy("lang").agg(F.collect_list(F.struct("word", "n")).alias("entries"))
    share = F.transform("entries", lambda e: F.struct(e["word"], e["n"] / all_words))
    words = words.select(F.col("lang").alias("words_language"), F.map_from_entries(share).alias("word_shares"))
    return characters.join(words, F.col("language").eqNullSafe(F.col("words_language"))).drop("words_language")


def _divergence(p: Column, q: Column) -> Column:
    """One term of the Jensen-Shannon divergence, in bits."""
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (part(p) + part(q)) / 2


def quality_verdicts(counts: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Judge every text by its counts and its distance from its language.

    Texts of no language are compared with each other. `references` has a row
    for each language, so its rows reach every task.
    """
    rows = counts.join(references, F.col("lang").eqNullSafe(F.col("language")), "left")
    add = lambda total, x: total + x
    characters = F.greatest(F.aggregate("classes", F.lit(0).cast("long"), add), F.lit(1))
    rows = rows.withColumn("own_shares", F.transform("classes", lambda n: n / characters))
    by_class = F.aggregate(F.zip_with("own_shares", "class_shares", _divergence), F.lit(0.0), add)
    reference = lambda e: F.coalesce(F.element_at("word_shares", e["word"]), F.lit(0.0))
    share = lambda e: e["n"] / F.greatest("n_words", F.lit(1))
    here = F.aggregate(F.transform("common_words", lambda e: _divergence(share(e), reference(e))), F.lit(0.0), add)
    missing = 1 - F.aggregate(F.transform("common_words", reference), F.lit(0.0), add)
    distance = lambda x: F.sqrt(F.greatest(x, F.lit(0.0)))
    slack = rules.slack / F.sqrt(F.greatest("n_words", F.lit(1)))
    rows = rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        _base_failed(rules).alias("base_failed"),
        distance(by_class).alias("character_distance"),
        distance(here + missing / 2).alias("common_word_distance"),
    )
    near = (F.col("character_distance") <= rules.character_distance) & (
        F.col("common_word_distance") <= rules.common_word_distance + slack
    )
    return rows.withColumn("kept", ~F.col("base_failed") & near)


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Count every text once, sum the languages' histograms and judge all texts."""
    path = new_run_dir(docs.sparkSession, "quality-counts")
    document_counts(docs).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    # Stored, so that Spark knows its size: a row per language is broadcast, not joined by language.
    language_references(counts, rules).write.parquet(f"{path}-references")
    return quality_verdicts(counts, docs.sparkSession.read.parquet(f"{path}-references"), rules)
