"""Tests for the command-line interface."""

from datetime import date

from boxtally import cli
from boxtally.jobs import JOBS
from tests.tables import (
    make_box_mapping_rows,
    make_equation_rows,
    position,
    write_tables,
)


def test_every_job_has_a_subcommand():
    parser = cli.build_parser()
    assert [parser.parse_args([name, "tables"]).job for name in JOBS] == list(JOBS)


def test_options_are_parsed_as_job_parameter_types():
    argv = "reporting_run tables --dates 2024-01-01 2024-02-01 --retries 5".split()
    options = cli.build_parser().parse_args(argv)
    assert (options.dates, options.retries) == ([date(2024, 1, 1), date(2024, 2, 1)], 5)


def test_job_writes_to_namespace_and_output_directory(spark, tmp_path):
    reporting_date = date(2023, 5, 1)
    input_dir = write_tables(
        tmp_path,
        equations=make_equation_rows({"X": "[BX.A]+[BX.A]"}),
        box_mapping=make_box_mapping_rows("A"),
        bank_positions=[position(1, "A", 21, reporting_date=reporting_date)],
    )
    cli.main(
        [
            "sum_positions",
            input_dir,
            f"--reporting-date={reporting_date}",
            "--namespace=from_cli",
            f"--output={input_dir}/out",
        ]
    )
    assert spark.read.parquet(f"{input_dir}/out").collect() == [
        ("X", reporting_date, True, 42)
    ]
    assert spark.table("from_cli.summation_results").count() == 1
