"""Test retries, status reporting and restarts of the reporting run."""

from collections import Counter

import pytest

from boxtally.plans.defaults import QUARTER
from boxtally.plans.inputs import Inputs
from boxtally.plans.reporting_run import RunReport, reporting_run, run_dates
from boxtally.sources.warehouse import Warehouse
from tests.sql_checks import assert_result
from tests.tables import (
    make_box_mapping_rows,
    make_equation_rows,
    position,
    write_tables,
)

JULY, AUGUST, SEPTEMBER = QUARTER


class FlakyWarehouse(Warehouse):
    """Warehouse that counts write attempts per date and fails a configured number of them."""

    def __init__(self, warehouse, failures):
        super().__init__(warehouse.spark, warehouse.namespace)
        self.failures, self.attempts = failures, Counter()

    def replace_partitions(self, table, df, partition_by, values):
        [day] = values
        self.attempts[day] += 1
        if self.attempts[day] <= self.failures.get(day, 0):
            raise OSError("made-up storage fault")
        return super().replace_partitions(table, df, partition_by, values)


@pytest.fixture
def inputs(spark, tmp_path):
    position_rows = [
        position(day.month, "A", day.month, reporting_date=day) for day in QUARTER
    ]
    tables = {
        "equations": make_equation_rows({"X": "-[BX.A]"}),
        "box_mapping": make_box_mapping_rows("A"),
        "bank_positions": position_rows,
    }
    return Inputs(spark, write_tables(tmp_path, **tables))


def test_restart_computes_only_missing_dates(spark, inputs, warehouse):
    spy_warehouse = FlakyWarehouse(warehouse, {})
    stopped_report = run_dates(inputs, spy_warehouse, QUARTER, stop_after=1)
    assert stopped_report == RunReport(stored=[JULY], postponed=[AUGUST, SEPTEMBER])
    resumed_report = run_dates(inputs, spy_warehouse, QUARTER)
    assert resumed_report == RunReport(
        already_stored=[JULY], stored=[AUGUST, SEPTEMBER]
    )
    assert (stopped_report.status, resumed_report.status) == ("stopped", "success")
    result_df = reporting_run(spark, inputs.data_dir, warehouse=spy_warehouse)
    assert_result(
        result_df, [("X", day, "subtraction", "stored", -day.month) for day in QUARTER]
    )
    assert spy_warehouse.attempts == dict.fromkeys(QUARTER, 1)


def test_failed_date_is_retried_twice_and_does_not_block_other_dates(inputs, warehouse):
    flaky_warehouse = FlakyWarehouse(warehouse, {JULY: 2, AUGUST: 3})
    report = run_dates(inputs, flaky_warehouse, QUARTER)
    assert flaky_warehouse.attempts == {JULY: 3, AUGUST: 3, SEPTEMBER: 1}
    assert (report.status, report.stored, list(report.failed)) == (
        "failure",
        [JULY, SEPTEMBER],
        [AUGUST],
    )
    with pytest.raises(RuntimeError, match="2024-08-01"):
        report.raise_on_failure()
    assert run_dates(inputs, flaky_warehouse, QUARTER).stored == [AUGUST]
