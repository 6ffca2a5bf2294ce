"""Tests for warehouse writes and reruns of jobs that persist tables."""

from datetime import date
from random import Random

import pytest

from boxtally.operators.positions import deduplicate_positions
from boxtally.plans import aggregates, positions, positions_sql
from boxtally.scaling import BROADCAST_LIMIT_SETTING
from boxtally.sources.warehouse import Warehouse
from tests.edge_tables import CSV_HEADER
from tests.sql_checks import assert_result, assert_same_rows, run_sql
from tests.tables import (
    DAY,
    make_box_mapping_rows,
    collect_by_name,
    make_equation_rows,
    position,
    write_tables,
)

EARLIER_DATE = date(2024, 8, 1)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "id int, day date, text string"
    )


def test_append_evolves_schema_and_fills_missing_columns_with_null(spark, warehouse):
    for columns in (
        "1 AS id, 'a' AS text",
        "7 AS version, 'b' AS TEXT, 2 AS id",
        "3 AS id",
    ):
        warehouse.append("log", spark.sql(f"SELECT {columns}"))
    assert_result(warehouse.read("log"), [(1, "a", None), (2, "b", 7), (3, None, None)])


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_replace_overwrites_all_rows(warehouse, rows, partition_by):
    warehouse.replace(
        "t", rows((1, DAY, "a"), (2, EARLIER_DATE, "b"), (3, None, "c")), partition_by
    )
    assert_result(
        warehouse.replace("t", rows((4, DAY, "d")), partition_by), [(4, DAY, "d")]
    )


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_merge_upserts_moves_and_deletes_rows_idempotently(
    warehouse, rows, partition_by
):
    warehouse.replace(
        "t", rows((1, DAY, "a"), (2, EARLIER_DATE, "b"), (3, None, "c")), partition_by
    )
    upserts = rows((2, DAY, "moved"), (4, DAY, None))
    deletes = rows((3, None, None), (9, None, None))
    for _ in range(2):
        merged_df = warehouse.merge(
            "t", upserts, ["id"], remove=deletes, partition_by=partition_by
        )
        assert_result(merged_df, [(1, DAY, "a"), (2, DAY, "moved"), (4, DAY, None)])


def test_merge_does_not_rewrite_unaffected_partitions(warehouse, rows):
    def list_partition_files(day):
        return (
            warehouse.read("t")
            .filter(f"day = '{day}'")
            .select("_metadata.file_path")
            .collect()
        )

    warehouse.replace("t", rows((1, DAY, "a"), (2, EARLIER_DATE, "b")), "day")
    files_before = list_partition_files(EARLIER_DATE)
    warehouse.merge("t", rows((1, DAY, "new")), ["id"], partition_by="day")
    assert list_partition_files(EARLIER_DATE) == files_before


def test_failed_write_preserves_existing_rows(warehouse, rows):
    warehouse.replace("t", rows((1, DAY, "a")))
    with pytest.raises(Exception, match="made-up fault"):
        warehouse.replace(
            "t", rows((2, DAY, "b")).filter("raise_error('made-up fault') IS NULL")
        )
    assert_result(warehouse.read("t"), [(1, DAY, "a")])


def test_reopens_namespace_with_special_characters_in_path(spark, tmp_path, rows):
    Warehouse(spark, "found_again", f"{tmp_path}/it's a földer").replace(
        "t", rows((1, DAY, "a")), "day"
    )
    assert Warehouse(spark, "found_again").read("t").count() == 1
    assert [path.name for path in tmp_path.iterdir()] == ["it's a földer"]


def test_rejects_invalid_namespace_identifier(spark):
    with pytest.raises(ValueError, match="plain namespace"):
        Warehouse(spark, "a; b")


def test_load_positions_is_idempotent_and_preserves_all_rows(
    spark, edge_dir, warehouse
):
    source_df = spark.read.parquet(f"{edge_dir}/bank_positions.parquet")
    for _ in range(2):
        positions.load_positions(spark, edge_dir, warehouse=warehouse)
        stored_df = (
            warehouse.read("position_quarantine")
            .drop("status")
            .unionByName(warehouse.read("accepted_positions"))
        )
        assert_same_rows(
            stored_df.select(*source_df.columns).toArrow(), source_df.toArrow()
        )


def test_all_duplicates_of_skewed_position_id_are_quarantined(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        bank_positions=[position(1, "A", 1)] * 100_002,
        box_mapping=make_box_mapping_rows("A"),
        banks=[{"bank": "B1"}],
    )
    assert_result(
        positions.load_positions(spark, folder),
        [(DAY, "accepted", 1, 1), (DAY, "repeat", 100_001, 100_001)],
    )


def write_tables_with_value(folder, value, **tables):
    return write_tables(
        folder / str(value),
        equations=make_equation_rows({"X": "[BX.A]", "Y": "[BX.A]", "Z": "[BX.A]"}),
        box_mapping=make_box_mapping_rows("A"),
        bank_positions=[
            position(1, "A", value),
            position(2, "A", value, reporting_date=EARLIER_DATE),
        ],
        **tables,
    )


def test_rerunning_one_date_overwrites_only_that_date(spark, tmp_path, warehouse):
    aggregates.aggregate_history(
        spark, write_tables_with_value(tmp_path, 1), warehouse=warehouse
    )
    aggregates.aggregate_history(
        spark, write_tables_with_value(tmp_path, 2), dates=[DAY], warehouse=warehouse
    )
    stored_df = warehouse.read("aggregate_history").select(
        "reporting_date", "aggregate_result"
    )
    assert_result(stored_df, [(EARLIER_DATE, 1), (DAY, 2)] * 3)


def test_recomputing_selected_sums_preserves_other_results(spark, tmp_path, warehouse):
    aggregates.sum_positions(
        spark, write_tables_with_value(tmp_path, 1), warehouse=warehouse
    )
    selected_df = aggregates.sum_positions(
        spark, write_tables_with_value(tmp_path, 2), names=["Y"], warehouse=warehouse
    )
    assert collect_by_name(selected_df) == {"Y": 2}
    assert collect_by_name(warehouse.read("summation_results")) == {
        "X": 1,
        "Y": 2,
        "Z": 1,
    }


def test_refresh_computes_only_sums_with_new_or_changed_equations(
    spark, tmp_path, warehouse
):
    aggregates.refresh_changed_aggregates(
        spark, write_tables_with_value(tmp_path, 1), warehouse=warehouse
    )
    upload = {
        "file_id": 1,
        "csv_text": f"{CSV_HEADER}\nW,,[BX.A],,\nX,,[BX.A],,\nY,,([BX.A]),,\nZ,,-[BX.A],,",
    }
    folder = write_tables_with_value(tmp_path, 2, equation_files=[upload])
    assert_result(
        aggregates.refresh_changed_aggregates(spark, folder, warehouse=warehouse),
        [
            ("W", "[BX.A]", 2, True),
            ("X", "[BX.A]", 1, False),
            ("Y", "([BX.A])", 2, True),
        ],
    )


def test_second_merge_does_not_rewrite_unaffected_date_partitions(
    spark, tmp_path, warehouse
):
    def merge_and_list_files(value):
        amendment = position(
            1, "A", value * 10, amendment_id=value, change_kind="upsert"
        )
        folder = write_tables_with_value(
            tmp_path, value, position_amendments=[amendment]
        )
        merged_df = positions.merge_position_amendments(
            spark, folder, warehouse=warehouse
        )
        assert_result(
            merged_df.select("position_id", "position_value"), [(1, value * 10), (2, 1)]
        )
        return [file for file in merged_df.inputFiles() if str(EARLIER_DATE) in file]

    assert merge_and_list_files(1) == merge_and_list_files(2) != []


@pytest.fixture
def wide_dir(tmp_path):
    """Write 5 MB of positions, including a few duplicated or amended rows."""
    rng = Random(1)
    wide_rows = [
        position(i, "A", i, cud=rng.randbytes(500).hex(), reporting_date=day)
        for i, day in enumerate([DAY, EARLIER_DATE] * 2500)
    ]
    return write_tables(
        tmp_path,
        bank_positions=wide_rows + wide_rows[:20],
        position_amendments=[
            position(i, "A", 0, amendment_id=i, change_kind=kind)
            for i, kind in enumerate(["upsert", "upsert", "delete"] * 10)
        ],
        box_mapping=[{"box_code": "A", "met": "A", "cud": wide_rows[0]["cud"]}],
        banks=[{"bank": "B1"}],
    )


@pytest.mark.parametrize("limit", ["0", "1000"])
def test_deduplicates_by_position_id_including_nulls(spark, settings, limit):
    settings({BROADCAST_LIMIT_SETTING: limit})
    records = [(1, "a"), *[(2, "b")] * 3, *[(None, "c")] * 2]
    deduped_df = deduplicate_positions(
        spark.createDataFrame(records, "position_id long, bank string")
    )
    assert_result(deduped_df, [(1, "a", 1), (2, "b", 3), (None, "c", 2)])


def test_merge_handles_keys_exceeding_broadcast_limit(warehouse, rows, settings):
    settings({BROADCAST_LIMIT_SETTING: "300"})
    days = [DAY, DAY, DAY, EARLIER_DATE, None] * 2
    warehouse.replace(
        "t", rows(*((i, day, "old") for i, day in enumerate(days))), "day"
    )
    upserts = [(i, EARLIER_DATE, "new") for i in range(5)]
    merged_df = warehouse.merge("t", rows(*upserts), ["id"], partition_by="day")
    assert_result(merged_df, upserts + [(i, days[i], "old") for i in range(5, 10)])


def test_merge_amendments_does_not_shuffle_unchanged_positions(
    spark, wide_dir, shuffled_mb
):
    result = positions.merge_position_amendments(spark, wide_dir).toArrow()
    assert shuffled_mb() < 1
    assert_same_rows(result, run_sql(positions_sql.MERGE_POSITION_AMENDMENTS, wide_dir))


def test_load_positions_shuffles_only_duplicates(spark, wide_dir, shuffled_mb):
    result = positions.load_positions(spark, wide_dir).toArrow()
    assert shuffled_mb() < 1
    assert_same_rows(result, run_sql(positions_sql.LOAD_POSITIONS, wide_dir))
