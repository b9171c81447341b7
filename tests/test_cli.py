"""The command line lists and runs jobs."""

import os

import pytest

from margelle.__main__ import jobs, main


def test_lists_the_jobs():
    names = jobs()
    assert {"price_import_rows", "sales_report_from_lines", "export_file_summary"} <= set(names)
    assert "layout_has_default_state" not in names


def test_runs_a_job(spark, capsys):
    main(["sales_total", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "--show", "5"])
    out = capsys.readouterr().out
    assert "layout" in out and "|B " in out


def test_takes_reps_states_and_a_period(spark, capsys):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["sales_report_from_lines", tables, "--state", "annule", "--rep", "nobody of that name"])
    assert "TOTAL" not in capsys.readouterr().out
    main(["price_import_rows", tables, "--start", "2031-05-01", "--end", "2031-05-02 12:30", "--show", "1"])
    out = capsys.readouterr().out
    assert "2031-05-01 00:00:00" in out and "2031-05-02 12:30:00" in out
    with pytest.raises(SystemExit):
        main(["sales_total", tables, "--start", "2031-05-01"])
