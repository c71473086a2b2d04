"""The command-line runner lists the jobs and writes a job's result as Parquet."""

import pytest

from ledgerline.__main__ import available_jobs, main
from oracle import data_dir


def test_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == sorted(available_jobs()) and "monthly_summary" in listed


def test_runs_a_job(spark, scratch):
    out = f"{scratch}/counts"
    main(["table_counts", data_dir("sf0.001"), out])
    assert {r.table_name for r in spark.read.parquet(out).collect()} == {"Users", "Categories", "Transactions",
                                                                         "Audit Log"}


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "in", "out"])
