"""The corpus operators over a folder of stored tables, one job each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from margelle.llm.attribution import count_section_tokens
from margelle.llm.collocations import mine_phrases
from margelle.llm.divergence import judge_quality
from margelle.llm.encoding import tokenizer_file
from margelle.llm.id_files import read_id_index, write_id_files
from margelle.llm.language_model import score_texts
from margelle.llm.leakage import find_leaks
from margelle.llm.mixing import mix_sources
from margelle.llm.near_copies import find_near_copies
from margelle.llm.packing import pack_documents
from margelle.llm.passages import remove_repeated_passages
from margelle.llm.secrets import scan_secrets
from margelle.llm.toxicity import score_toxicity
from margelle.session import new_run_dir
from margelle.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the source name and of every line of every document."""
    docs = documents(spark, tables_dir)
    return count_section_tokens(docs, tokenizer_file(), fields=("source", "text"), rule="most")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of up to 1024 tokens."""
    return pack_documents(documents(spark, tables_dir), tokenizer_file(), end_id=0)


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to ORC files; return where each lies."""
    path = new_run_dir(spark, "token-ids")
    write_id_files(documents(spark, tables_dir), path, tokenizer_file(), end_id=2)
    return read_id_index(spark, path)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances from the language's histograms and a verdict for every document."""
    return judge_quality(documents(spark, tables_dir))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return scan_secrets(documents(spark, tables_dir))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return score_toxicity(documents(spark, tables_dir), labels)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, whole or edited."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return find_leaks(documents(spark, tables_dir), benchmark)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return find_near_copies(documents(spark, tables_dir), shingle_words=3, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier one has."""
    return remove_repeated_passages(documents(spark, tables_dir))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document."""
    return score_texts(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each, when the sources,
    in order of their names, weigh 1, 2, 3, 1, 2, 3 and so on."""
    docs = documents(spark, tables_dir)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select("source", (F.pmod(place - 1, F.lit(3)) + 1).alias("weight"))
    mix = mix_sources(docs, weights, share=1.0, most=3)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_phrases(documents(spark, tables_dir), least=30, longest=4, covered=80, top=2000)
