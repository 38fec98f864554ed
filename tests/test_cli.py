"""The command-line entry lists jobs and runs one into a new folder."""

import os

import pyarrow.parquet as pq

from contrail.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"build_observations", "monthly_report", "top_regional_airline"} <= listed


def test_runs_a_job_into_a_new_folder(spark, data_dir, tmp_root):
    out = os.path.join(tmp_root, "q1")
    assert main(["top_airline", f"{data_dir}/sf0.001", out]) == 0
    rows = pq.read_table(out).to_pylist()
    assert len(rows) == 1 and set(rows[0]) == {"airline", "n"}
