"""Mixing sources, against a plain statement of the rules. All texts are made up."""

import pytest
from pyspark.sql import functions as F

from margelle.llm.mixing import in_training_order, mix_sources, source_targets

COLUMNS = "doc_id long, source string, text string, copies string, part string"


def _targets(sizes, weights, share, most):
    """Share by weight, again and again, until nobody is above their limit."""
    budget, capped = share * sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in capped}
        left = budget - sum(capped.values())
        shares = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: most * sizes[s] for s in rest if shares[s] > most * sizes[s]}
        if not over:
            return capped | shares
        capped |= over


@pytest.mark.parametrize("share, most", [(1.0, 3), (0.5, 1), (1.5, 2)])
def test_targets_are_shared_until_none_is_above_its_limit(spark, share, most):
    sizes, weights = {"a": 10, "b": 500, "c": 40, None: 900, "e": 0}, {"a": 5, "b": 1, "c": 2, None: 1, "e": 3}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = source_targets(rows, spark.createDataFrame(list(weights.items()), "source string, weight int"), share, most)
    assert {r.source: r.target for r in got.collect()} == pytest.approx(_targets(sizes, weights, share, most))


@pytest.fixture(scope="module")
def docs(spark):
    """A source with most documents, a small one, documents without source, odd texts, repeated rows."""
    rows = [(k, "big", "w " * (k % 9 + 1), "x", "y") for k in range(900)]
    rows += [(k, "small", "a\tb\nc", "x", "y") for k in range(900, 920)]
    rows += [(k, None, "one two", "x", "y") for k in range(920, 1100)]
    rows += [(2000, "small", None, "x", "y"), (2001, "small", " \n", "x", "y"), (2002, "big", "long " * 300, "x", "y")]
    return spark.createDataFrame(rows + [(900, "small", "a\tb\nc", "x", "y"), (None, "big", "no id", "x", "y")], COLUMNS)


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame([("big", 1), ("small", 5), (None, 2)], "source string, weight int")


def test_every_source_comes_near_its_target(docs, weights):
    rows = mix_sources(docs, weights).collect()
    assert len(rows) == docs.count()
    taken = sum(r.copies * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    assert total - 300 <= taken <= total
    for source in ("big", "small", None):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= max(r["size"] for r in own) + 10
        assert max(r.copies for r in own) <= 3
    assert {r.copies for r in rows if r["size"] == 0} == {0}


def test_the_mix_does_not_depend_on_partitions(docs, weights):
    one, other = (sorted(map(str, mix_sources(docs.repartition(n), weights).collect())) for n in (1, 7))
    assert one == other


def test_training_order_repeats_documents_evenly(docs, weights):
    mix = mix_sources(docs, weights, carry=docs.columns)
    ordered = in_training_order(mix)
    assert ordered.columns == docs.columns
    rows = ordered.collect()
    assert len(rows) == mix.agg(F.sum("copies")).first()[0]
    half = [r.source for r in rows[: len(rows) // 2]]
    assert abs(half.count(None) / len(half) - [r.source for r in rows].count(None) / len(rows)) < 0.05


def test_sources_without_weight_and_empty_tables(spark, docs, weights):
    only = mix_sources(docs, weights.where("source = 'small'")).where("copies > 0").select("source").distinct().collect()
    assert [r.source for r in only] == ["small"]
    assert mix_sources(spark.createDataFrame([], COLUMNS), weights).count() == 0
