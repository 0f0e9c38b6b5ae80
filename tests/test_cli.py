"""The command-line runner lists the jobs and writes a job's result."""

import os

from frames import diff_rows, spark_rows
from tallystream.__main__ import JOBS, main


def test_list(capsys):
    assert main(["--list"]) == 0
    printed = capsys.readouterr().out
    assert all(name in printed for name in JOBS)


def test_run_job_writes_result(spark, data_root, tmp_path):
    out = str(tmp_path / "totals")
    assert main(["channel_totals", "--input", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    from tallystream.plans import startup

    written = spark.read.parquet(out)
    want = startup.channel_totals(spark, os.path.join(data_root, "sf0.001"))
    assert not diff_rows(spark_rows(written), spark_rows(want))


def test_csv_output_flattens_lists(spark, data_root, tmp_path):
    import json

    from tallystream.sinks.files import read_csv

    out = str(tmp_path / "tokens")
    assert main(["tokenize_lines", "--input", os.path.join(data_root, "sf0.001"), "--output", out,
                 "--format", "csv"]) == 0
    from tallystream.plans.words import tokenize_lines

    back = read_csv(spark, out, "file_path string, line_no int, tokens string").collect()
    want = {(r["file_path"], r["line_no"]): r["tokens"]
            for r in tokenize_lines(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert {(r["file_path"], r["line_no"]): json.loads(r["tokens"]) for r in back} == want
