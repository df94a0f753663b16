"""Tests for the command-line interface."""

import pytest

from stockloom.catalogue import JOBS
from stockloom.cli import build_parser, main
from tests.support.frames import collect_sorted


def test_runs_job_with_options_and_writes_output(spark, extracts, tmp_path):
    extracts.movement("2024-01-01", -1, "Sale", "_x0020_")
    output_dir = str(tmp_path / "result")

    main(
        [
            "movement_history",
            extracts.deliver(),
            "--as-of",
            "2024-01-11",
            "--output",
            output_dir,
        ]
    )

    assert collect_sorted(spark.read.parquet(output_dir), "days_since_sold") == [(10,)]


def test_prints_result_when_output_is_omitted(spark, extracts, capsys):
    extracts.unit("company", unit_name="Corner Shops")
    main(["dim_company", extracts.deliver()])
    assert "Corner Shops" in capsys.readouterr().out


def test_help_lists_every_job():
    assert set(JOBS) <= set(build_parser().format_help().split())


def test_rejects_option_from_another_job():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["dim_store", "staging", "--as-of", "2024-01-01"])
