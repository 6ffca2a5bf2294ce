"""Check that reporting runs, script jobs and streams resume in a new process without a metastore."""

import subprocess
import sys
from pathlib import Path

import boxtally
from boxtally.plans.defaults import QUARTER
from boxtally.plans.inputs import Inputs
from boxtally.plans.reporting_run import RunReport, run_dates
from boxtally.plans.scripts import build_summation_scripts
from boxtally.sources.warehouse import Warehouse
from boxtally.streaming.jobs import stream_box_totals
from tests.sql_checks import assert_result
from tests.tables import (
    DAY,
    RECEIVED_AT,
    make_box_mapping_rows,
    make_equation_rows,
    position,
    write_table,
    write_tables,
)

FIRST_PROCESS_SCRIPT = """
import sys
from boxtally.jobs import JOBS
from boxtally.plans.defaults import QUARTER
from boxtally.session import build_session
from boxtally.sources.warehouse import Warehouse

folder = sys.argv[1]
settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.warehouse.dir": f"{folder}/catalog"}
spark = build_session("local[2]", settings)
warehouse = Warehouse(spark, "lasting", f"{folder}/root")
JOBS["reporting_run"](spark, folder, dates=QUARTER[:1], warehouse=warehouse)
JOBS["build_summation_scripts"](spark, folder, warehouse=warehouse)
JOBS["stream_box_totals"](spark, folder, feed=f"{folder}/feed", warehouse=warehouse)
"""


def test_new_process_resumes_from_persisted_state(spark, tmp_path):
    first_row = position(1, "A", 5)
    second_row = position(2, "A", 70)
    base_dir = write_tables(
        tmp_path,
        equations=make_equation_rows({"X": "[BX.A]"}),
        box_mapping=make_box_mapping_rows("A"),
        bank_positions=[],
    )
    write_table(tmp_path / "feed" / "1.parquet", "bank_positions", [first_row])
    project_root = Path(boxtally.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", FIRST_PROCESS_SCRIPT, base_dir],
        cwd=project_root,
        check=True,
    )

    warehouse = Warehouse(spark, "lasting", f"{base_dir}/root")
    report = run_dates(Inputs(spark, base_dir), warehouse, QUARTER[:2])
    assert report == RunReport(already_stored=[QUARTER[0]], stored=[QUARTER[1]])
    assert_result(warehouse.read("reporting_runs").select("status"), [("success",)] * 2)
    build_summation_scripts(spark, base_dir, warehouse=warehouse)
    assert warehouse.read("sql_scripts").count() == 2

    write_table(
        tmp_path / "feed" / "2.parquet", "bank_positions", [first_row, second_row]
    )
    totals_df = stream_box_totals(
        spark, base_dir, feed=f"{base_dir}/feed", warehouse=warehouse
    )
    assert_result(totals_df, [("A", DAY, 2, 75, RECEIVED_AT)])
    assert warehouse.read("live_box_totals").first().batch_id == 1
