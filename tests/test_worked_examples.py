"""Tests that compare job output on a small dataset with hand-calculated results."""

from datetime import date, timedelta

import pytest

from boxtally.jobs import JOBS
from tests.sql_checks import assert_result
from tests.tables import DAY, RECEIVED_AT, make_equation_rows, position, write_tables

JUNE = date(2024, 6, 1)
LATER_RECEIVED_AT = RECEIVED_AT + timedelta(days=1)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write the input tables for the worked examples.

    X counts box A twice: 2 * 10 + 5 = 25 in June, and 2 * (30 - 10) = 40 in September.
    """
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        equations=make_equation_rows(
            {"X": "[BX.A]+[BX.A]+[BX.B]", "Y": "-[BX.A]"}, frequency="Q"
        ),
        box_mapping=rows(
            "box_code met table_code row_code column_code", "AAT11", "BBT12"
        ),
        bank_positions=[
            position(1, "A", 10, reporting_date=JUNE),
            position(2, "B", 5, reporting_date=JUNE, bank="B3"),
            position(3, "A", 30),
            position(4, "A", -10, bank="B2"),
        ],
        position_amendments=[
            position(3, "A", 99, amendment_id=2, change_kind="upsert"),
            position(
                3,
                "B",
                31,
                amendment_id=1,
                change_kind="upsert",
                received_at=LATER_RECEIVED_AT,
            ),
            position(2, None, None, amendment_id=3, change_kind="delete"),
            position(1, "A", 0, amendment_id=4, change_kind="other"),
        ],
        run_requests=rows(
            "request_id aggregate_name reporting_date bank_list",
            (1, "X", DAY, None),
            (2, "X", DAY, ["B2", "B2"]),
            (3, "X", DAY, []),
            (4, "X", None, None),
            (5, "Y", DAY, None),
            (6, "x", DAY, None),
        ),
        stored_scripts=rows(
            "script_id aggregate_name reporting_date sql_query created_at original_equation",
            (1, "X", DAY, "newer", LATER_RECEIVED_AT, "[BX.A]+[BX.A]+[BX.B]"),
            (2, "X", DAY, "older", RECEIVED_AT, "[BX.A]"),
            (3, "Y", None, "undated", None, "-[BX.A]"),
        ),
        flow_adjustments=rows(
            "adjustment_id box_code reporting_date adjustment_kind adjustment_value",
            (1, "A", JUNE, "break", 100),
            (2, "A", date(2024, 6, 2), "break", 3),
            (2, "A", date(2024, 6, 2), "break", 3),
            (3, "B", DAY, "revaluation", -1),
            (4, "B", date(2024, 9, 2), "revaluation", 1000),
            (5, "B", DAY, "Break", 1000),
        ),
    )


EXPECTED_ROWS_BY_JOB = {
    "aggregate_changes": [
        ("X", JUNE, "Q", 25, None, None, None),
        ("X", DAY, "Q", 40, 25, 15, 0.6),
    ],
    "transaction_flows": [
        ("X", JUNE, "Q", None, 200, 0, None),
        ("X", DAY, "Q", 15, 6, -1, 10),
    ],
    "aggregate_revisions": [("X", JUNE, 25, 20, -5), ("X", DAY, 40, 11, -29)],
    "aggregate_breakdown": [
        ("X", None, "A", 2, 2, 40, 1.0),
        ("X", None, "B", 1, 0, None, None),
    ],
    "compare_match_modes": [("X", 40, 20, 0, 20)],
    "serve_run_requests": [
        (1, "X", DAY, "ok", 40),
        (2, "X", DAY, "ok", -20),
        (3, "X", DAY, "ok", None),
        (4, "X", None, "no_date", None),
        (5, "Y", DAY, "not_plain_sum", None),
        (6, "x", DAY, "unknown_aggregate", None),
    ],
    "form_rollup": [
        (JUNE, "column", "T", "1", "1", 1, 10),
        (JUNE, "column", "T", "1", "2", 1, 5),
        (JUNE, "row", "T", "1", None, 2, 15),
        (JUNE, "table", "T", None, None, 2, 15),
        (DAY, "column", "T", "1", "1", 2, 20),
        (DAY, "row", "T", "1", None, 2, 20),
        (DAY, "table", "T", None, None, 2, 20),
    ],
    "missing_returns": [(DAY, "B3", "T", JUNE)],
    "top_box_contributors": [
        ("A", JUNE, 1, "B1", 10, 1.0),
        ("B", JUNE, 1, "B3", 5, 1.0),
        ("A", DAY, 1, "B1", 30, 0.75),
        ("A", DAY, 2, "B2", -10, 0.25),
    ],
    "latest_scripts": [("X", DAY, 1, "newer", None, LATER_RECEIVED_AT, None, 2)],
    "stale_scripts": [("X", "stale", 0, 2), ("Y", "orphan", 1, 3)],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_JOB)
def test_job_returns_expected_rows(spark, tables, name):
    assert_result(JOBS[name](spark, tables), EXPECTED_ROWS_BY_JOB[name])


def test_merge_applies_latest_amendment_by_received_at(spark, tables):
    merged_df = JOBS["merge_position_amendments"](spark, tables)
    assert_result(
        merged_df.select("position_id", "met", "position_value", "amendment_id"),
        [(1, "A", 10, None), (3, "B", 31, 1), (4, "A", -10, None)],
    )


def test_flags_outliers_beyond_ten_median_absolute_deviations(spark, tmp_path):
    # The median is 12 and the median absolute deviation is 2, so 32 is exactly at the threshold.
    values = enumerate([10, 11, 12, 12, 14, 32, 33], 1)
    records = [
        position(n, "A", value, reporting_date=date(2024, n, 1)) for n, value in values
    ]
    folder = write_tables(
        tmp_path, box_mapping=rows("box_code met", "AA"), bank_positions=records
    )
    outliers_df = JOBS["position_outliers"](spark, folder)
    assert_result(outliers_df, [("B1", "A", date(2024, 7, 1), 33, 12.0, 2.0)])
