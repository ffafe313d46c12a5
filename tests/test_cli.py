"""The command-line entry lists the jobs and writes a job's result as parquet."""

import tempfile

from rillet.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == len(available_jobs()) >= 70
    assert any(line.startswith("parse_readings ") for line in printed)


def test_runs_a_job(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    main(["group_count_per_sensor", tiny_dir, out])
    written = spark.read.parquet(out)
    assert written.columns == ["id", "ct"] and written.count() > 0
