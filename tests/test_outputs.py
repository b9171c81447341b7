"""Outputs that other tools read: each path holds one complete version."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from margelle.plans import pricing_jobs
from margelle.session import new_run_dir
from margelle.sources import sinks
from margelle.sources.tables import SCHEMAS, Tables


def _rows(spark, path):
    return sorted(r[0] for r in spark.read.parquet(path).collect())


def test_a_plain_read_gives_exactly_the_last_version(spark):
    target = f"{new_run_dir(spark, 'report')}/table"
    sinks.write_report(spark.range(5).repartition(3), target)
    sinks.write_report(spark.range(7, 9), target)
    assert _rows(spark, target) == [7, 8]
    sinks.write_report(spark.range(0), target)
    assert spark.read.parquet(target).columns == ["id"] and _rows(spark, target) == []


def test_a_failed_write_leaves_the_last_version(spark):
    folder = new_run_dir(spark, "report")
    sinks.write_report(spark.range(3), f"{folder}/table")
    with pytest.raises(Exception, match="made to fail"):
        sinks.write_report(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), f"{folder}/table")
    assert _rows(spark, f"{folder}/table") == [0, 1, 2]
    assert os.listdir(folder.replace("file:", "")) == ["table"]


def _prices(spark, sf001, out, tiers=None, start=None):
    t = Tables(spark, sf001)
    moment = start or datetime.datetime(2025, 1, 1)
    return pricing_jobs.run_pricing(spark, t.product_catalog, pricing_jobs.rules_for(t), tiers or t.discount_tiers, moment, moment, out)


def test_a_pricing_run_replaces_all_outputs_or_none(spark, sf001):
    out = f"{new_run_dir(spark, 'pricing')}/outputs"
    _prices(spark, sf001, out)
    run = _prices(spark, sf001, out, start=datetime.datetime(2025, 2, 1))
    lines = sinks.read_price_import_lines(spark, run.import_files)
    assert lines.count() > 0 and lines.where("line not like '%2025-02-01 00:00:00%'").count() == 0
    counted, ledger = spark.read.parquet(run.funnel).collect(), spark.read.parquet(run.ledger)
    assert counted == pricing_jobs.pricing.pricing_funnel(ledger).collect()
    assert spark.read.parquet(run.quarantine).count() == counted[0].quarantined > 0
    broken = spark.createDataFrame([(1, 0.0, 90.0, None)], SCHEMAS["discount_tiers"])
    with pytest.raises(Exception, match="tier 1"):
        _prices(spark, sf001, out, tiers=broken)
    assert sinks.read_price_import_lines(spark, run.import_files).count() == lines.count()


def test_import_file_and_reports_are_replaced(spark, sf001):
    out = new_run_dir(spark, "outputs")
    first = pricing_jobs.write_price_import_csv(spark, sf001, target=f"{out}/import").count()
    assert pricing_jobs.write_price_import_csv(spark, sf001, target=f"{out}/import").count() == first
    counts = [pricing_jobs.write_reports(spark, sf001, out).collect() for _ in range(2)]
    assert counts[0] == counts[1]
    today = datetime.date.today().isoformat()
    assert f";{today} 00:00:00;{today} 23:59:00;" in sinks.read_price_import_lines(spark, f"{out}/import").first()[0]
