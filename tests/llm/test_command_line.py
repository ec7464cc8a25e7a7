"""Tests for running a single operator from the command line."""

import pytest

from tests.llm.samples import sort_rows
from topicloom.llm import queries
from topicloom.llm.__main__ import REPORTS, main


def test_writes_report_as_parquet(spark, sample_dir, tmp_path):
    main(
        [
            "personal_data",
            "--data-dir",
            sample_dir,
            "--output-dir",
            f"{tmp_path}/report",
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert sort_rows(report_df.collect()) == sort_rows(
        queries.personal_data(spark, sample_dir).collect()
    )


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {report.__name__ for report in REPORTS} <= set(
        capsys.readouterr().out.split()
    )
