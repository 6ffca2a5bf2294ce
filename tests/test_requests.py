"""Test run request processing with and without a bank list."""

from datetime import date
from random import Random

import pytest

from boxtally.operators import requests
from boxtally.plans.aggregates import serve_run_requests
from boxtally.scaling import BROADCAST_LIMIT_SETTING
from tests.sql_checks import assert_result
from tests.tables import (
    DAY,
    make_box_mapping_rows,
    make_equation_rows,
    position,
    write_tables,
)

EARLIER_DATE = date(2024, 8, 1)


def run_requests(*request_specs):
    return [
        {
            "request_id": i,
            "aggregate_name": name,
            "reporting_date": day,
            "bank_list": banks,
        }
        for i, (name, day, banks) in enumerate(request_specs)
    ]


def members(*pairs):
    return [{"bank_group": group, "bank": bank} for group, bank in pairs]


def test_requests_with_and_without_bank_list_share_one_scan(
    spark, tmp_path, settings, bytes_read
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = Random(1)
    unmapped_rows = [
        position(i, "A", 1, cud=rng.randbytes(500).hex()) for i in range(5000)
    ]
    input_dir = write_tables(
        tmp_path,
        equations=make_equation_rows({"X": "[B.G][BX.A]"}),
        box_mapping=make_box_mapping_rows("A"),
        bank_group_members=members(("G", "B1")),
        bank_positions=[*unmapped_rows, position(5000, "A", 7)],
        run_requests=run_requests(("X", DAY, None), ("X", DAY, ["B1"])),
    )

    def run_job():
        assert_result(
            serve_run_requests(spark, input_dir).select("aggregate_result"),
            [(7,), (7,)],
        )

    assert (
        round(
            bytes_read(run_job) / (tmp_path / "bank_positions.parquet").stat().st_size
        )
        == 1
    )


def test_bank_ids_are_shuffled_only_when_request_filters_by_bank(
    spark, tmp_path, settings, shuffled_mb
):
    settings({"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"})
    rng = Random(1)
    box_date_pairs = [("A", DAY), ("A", EARLIER_DATE), ("C", DAY)] * 2000
    unique_bank_rows = [
        position(i, box, 1, bank=rng.randbytes(500).hex(), reporting_date=day)
        for i, (box, day) in enumerate(box_date_pairs)
    ]
    input_dir = write_tables(
        tmp_path,
        equations=make_equation_rows({"ALL": "[BX.A]", "GROUP": "[B.G][BX.B]"}),
        box_mapping=make_box_mapping_rows("A", "B", "C"),
        bank_group_members=members(("G", "B1")),
        bank_positions=[
            *unique_bank_rows,
            *[position(-1, "A", 10, bank=None)] * 2,
            position(-2, "A", None),
            position(-3, "B", 7, reporting_date=EARLIER_DATE),
            position(-4, "B", 100, bank="B2", reporting_date=EARLIER_DATE),
        ],
        run_requests=run_requests(("ALL", DAY, None), ("GROUP", EARLIER_DATE, None)),
    )
    result_df = serve_run_requests(spark, input_dir)
    assert_result(
        result_df.select("request_id", "aggregate_result"), [(0, 2020), (1, 7)]
    )
    assert shuffled_mb() < 1


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_handles_bank_lists_groups_nulls_and_duplicates(
    spark, tmp_path, settings, limit
):
    settings({BROADCAST_LIMIT_SETTING: limit})
    cases = [
        (("ALL", DAY, None), "ok", 112),
        (("ALL", DAY, ["B1", None, "B1", "NOBODY"]), "ok", 2),
        (("ALL", DAY, []), "ok", None),
        (("ALL", DAY, [None]), "ok", None),
        (("ALL", DAY, ["B3"]), "ok", None),
        (("ALL", EARLIER_DATE, None), "ok", 1000),
        (("ALL", EARLIER_DATE, ["B2"]), "ok", None),
        (("GROUP", DAY, None), "ok", 10004),
        (("GROUP", DAY, ["B1"]), "ok", 4),
        (("GROUP", DAY, ["B2"]), "ok", 10000),
        (("ALL", None, ["B1"]), "no_date", None),
        (("LESS", DAY, ["B1"]), "not_plain_sum", None),
        ((None, DAY, None), "unknown_aggregate", None),
    ]
    equations = {
        "ALL": "[BX.A]",
        "GROUP": "[B.G][BX.A]+[B.G][BX.A]+[BX.B]",
        "LESS": "[BX.A]-[BX.B]",
    }
    input_dir = write_tables(
        tmp_path,
        equations=make_equation_rows(equations),
        box_mapping=make_box_mapping_rows("A", "A", "B"),
        bank_group_members=members(("G", "B1"), ("G", "B1"), ("G", None), (None, "B2")),
        bank_positions=[
            *[position(1, "A", 1)] * 2,
            position(2, "A", 10, bank="B2"),
            position(3, "A", 100, bank=None),
            position(4, "A", None, bank="B3"),
            position(5, "A", 1000, reporting_date=EARLIER_DATE),
            position(6, "B", 10000, bank="B2"),
            position(7, "A", 100000, reporting_date=None),
        ],
        run_requests=run_requests(*(request_spec for request_spec, _, _ in cases)),
    )
    assert_result(
        serve_run_requests(spark, input_dir).select(
            "request_id", "status", "aggregate_result"
        ),
        [(i, status, value) for i, (_, status, value) in enumerate(cases)],
    )


def test_drops_unrequested_positions_and_nulls_unneeded_bank_ids(spark):
    tagged_df = spark.sql(
        "VALUES ('A', 1, 'B1', 1), ('A', 2, 'B1', 2), ('B', 1, 'B1', 3), ('B', NULL, 'B1', 4)"
    ).toDF("box_code", "reporting_date", "bank", "position_value")
    requested_df = spark.sql(
        "VALUES ('A', 1, false), ('B', 1, false), ('B', 1, true)"
    ).toDF("box_code", "reporting_date", "needs_bank")
    assert_result(
        requests._filter_requested_positions(tagged_df, requested_df),
        [("A", 1, None, 1), ("B", 1, "B1", 3)],
    )
