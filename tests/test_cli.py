"""The command-line runner lists jobs and writes a job's result."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

from martforge.__main__ import available_jobs, main

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in listed}
    assert {"mart_merchant_daily", "check_suite_report", "lineage_profile"} <= names
    assert len(names) == len(available_jobs())


def test_runs_a_job_and_writes_it(data_root, scratch):
    out = os.path.join(scratch, "summary")
    source = os.path.join(data_root, "sf0.001")
    # Its own process: the runner stops its Spark session when done.
    subprocess.run(
        [sys.executable, "-m", "martforge", "run", "revenue_summary", "--source", source, "--out", out,
         "--master", "local[2]"],
        cwd=ROOT, check=True, capture_output=True, timeout=600,
    )
    table = pq.read_table(out)
    assert table.num_rows == 1
    assert table.column_names == ["net_revenue", "settled_orders", "aov", "fact_rows"]
