"""From raw documents to packed sequences. All texts are made up, credentials included."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from margelle.session import new_run_dir

KEY = "zX9+kLq27/Vb4TnR8sWy1"


@pytest.fixture(scope="module")
def tables(spark):
    """Documents that are clean, copied, leaked, junk or secret, some without an id or with one in common."""
    rng = random.Random(7)
    words = "the of and to in is was for that it with as his on be at by had not are river stone light house wind garden table".split()
    text = lambda n=160: " ".join(rng.choice(words) + rng.choice(["", "", "", "."]) + (rng.choice([" ", "\n"]) if rng.random() < 0.02 else "") for _ in range(n))
    item = " ".join(f"question{k}" for k in range(20))
    base, other = text(), text()
    rows = [(k, text()) for k in range(60)]
    rows += [(100, base), (101, base), (100, base), (None, base + " end"), (None, other), (None, other)]
    rows += [(200, f"{text(80)} {item} {text(80)}"), (None, f"{text(80)} {item} {text(80)}")]
    rows += [(300, "spam " * 300), (None, "too short"), (301, None), (302, ""), (400, f"{text()} password = {KEY} {text(20)}")]
    folder = new_run_dir(spark, "raw-documents")
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, base, other


def test_each_stage_does_its_work(spark, tables):
    folder, base, other = tables
    path, docs, kept = new_run_dir(spark, "stages"), spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{path}/{len(kept)}")
        before, docs = docs, spark.read.parquet(f"{path}/{len(kept)}")
        assert docs.columns == before.columns
        kept[name] = [(r.doc_id, r.text) for r in docs.collect()]
    quality, copies, leaks, secrets = kept.values()
    assert len(quality) == 60 + 6 + 2 + 1 and not {300, 301, 302} & {k for k, _ in quality}
    assert len(copies) == 60 + 1 + 1 + 2 + 1
    assert sum(t.startswith(base) for _, t in copies) == sum(t == other for _, t in copies) == 1
    assert len(leaks) == 60 + 1 + 1 + 1 and not any("question7" in t for _, t in leaks)
    assert len(secrets) == len(leaks) and not any(KEY in t for _, t in secrets)

    pieces = corpus_pipeline.run(spark, folder)
    sizes = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert sizes <= 1024 and pieces.where("start = 0").count() == len(secrets)


def test_no_documents(spark, tables):
    folder = new_run_dir(spark, "no-documents")
    spark.read.parquet(f"{tables[0]}/documents.parquet").limit(0).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{tables[0]}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
