"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, stored as Parquet in the shared
folder, so a lost executor costs no more than a part of one stage. Every row is
judged by itself, also if its `doc_id` is null or that of another row; so the
stages take documents read from Parquet files, where each row has a place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margelle.llm.divergence import judge_quality
from margelle.llm.encoding import tokenizer_file
from margelle.llm.leakage import find_leaks
from margelle.llm.near_copies import find_near_copies
from margelle.llm.packing import pack_documents
from margelle.llm.secrets import redact_secrets
from margelle.session import new_run_dir
from margelle.sources.tables import table_path


def _keyed(docs: DataFrame) -> DataFrame:
    """Stored documents with a key of each row's own as `doc_id`: its file and place."""
    return docs.withColumns({"own_id": F.col("doc_id"), "doc_id": F.xxhash64("_metadata.file_path", "_metadata.row_index")})


def _without(keyed: DataFrame, rejected: DataFrame, columns: list[str]) -> DataFrame:
    kept = keyed.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")
    return kept.withColumn("doc_id", F.col("own_id")).select(columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts don't."""
    keyed = _keyed(docs)
    return _without(keyed, judge_quality(keyed).where("not kept"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.
    Null and empty texts are nobody's copies."""
    keyed = _keyed(docs)
    return _without(keyed, find_near_copies(keyed, shingle_words=5, percent=80).where("not kept"), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    keyed = _keyed(docs)
    return _without(keyed, find_leaks(keyed, spark.read.parquet(table_path(tables_dir, "benchmark"))), docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced and `n_chars` counted anew."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of up to 1024 tokens, one row per piece of a document."""
    return pack_documents(docs, tokenizer_file(), end_id=0)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of stored tables."""
    path = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return STAGES[-1][1](spark, docs, tables_dir)
