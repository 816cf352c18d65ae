"""The command-line runner."""

from __future__ import annotations

import tempfile

import pytest

from laborstat.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "employment_totals" in listed and "load_flat_files_stream" in listed
    assert len(listed) == len(available_jobs()) >= 54


def test_runs_a_job_into_a_new_folder(spark, small_dir):
    out = f"{tempfile.mkdtemp(prefix='cli-')}/result"
    assert main(["sector_ratio_to_base", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["sector_ratio_to_base", small_dir, out])


def test_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere", "/nowhere"])
