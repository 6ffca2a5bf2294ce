"""Tests for the CSV, JSON and catalog readers."""

import csv
import io
import json
from random import Random

import pyarrow.parquet as pq
import pytest

from boxtally.plans.aggregates import sum_positions
from boxtally.plans.equations import merge_equation_uploads, preprocess_flow_files
from boxtally.plans.scripts import export_table_schemas, load_script_records
from boxtally.plans.steps import read_equations_csv
from boxtally.schemas import DEFINITION_FIELDS
from boxtally.sources import catalog, handovers, uploads
from boxtally.sources.tables import read_table, table_path
from tests.edge_tables import CSV_HEADER
from tests.sql_checks import assert_result
from tests.tables import (
    DAY,
    make_box_mapping_rows,
    make_equation_rows,
    position,
    write_tables,
)


def write_uploads(folder, csv_texts):
    return write_tables(
        folder,
        equation_files=[{"file_id": i, "csv_text": t} for i, t in enumerate(csv_texts)],
    )


def test_both_csv_readers_round_trip_csv_writer_output(spark, tmp_path):
    rng = Random(3)
    characters = ['"', '"', ",", "\n", "\r\n", " ", "\t", "\\", "#", "a", "£", "😀"]
    csv_texts, expected = [], []
    for file_id in range(20):
        records = [
            [
                "".join(rng.choices(characters, k=rng.randrange(5)))
                for _ in range(field_count)
            ]
            for field_count in rng.choices([5, 5, 5, 5, 1, 4, 6], k=50)
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=file_id % 2, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerows([CSV_HEADER.split(","), *records])
        csv_texts.append(rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue())
        expected += [
            (file_id, *(field or None for field in row))
            for row in records
            if len(row) == 5
        ]
    files_df = read_table(spark, write_uploads(tmp_path, csv_texts), "equation_files")
    uploads.write_upload_folder(files_df, f"{tmp_path}/csv")
    for records in (
        uploads.parse_upload_records(files_df),
        uploads.read_upload_folder(spark, f"{tmp_path}/csv"),
    ):
        assert_result(
            records.filter("bad_record IS NULL").select("file_id", *DEFINITION_FIELDS),
            expected,
        )


def test_reads_csv_file_from_disk(spark, tmp_path):
    path = tmp_path / "flows.csv"
    path.write_bytes(
        f'{CSV_HEADER}\r\nN£,"a, ""b""\nc",[BX.A],,M\r\n'.encode("utf-8-sig")
    )
    assert uploads.read_equations_csv(spark, str(path)).collect() == [
        ("N£", 'a, "b"\nc', "[BX.A]", None, "M", None)
    ]


def test_invalid_csv_records_are_quarantined(spark, tmp_path, warehouse):
    folder = write_uploads(
        tmp_path, [f"{CSV_HEADER}\nA,,[BX.A],,M\nB,short\n,,[BX.A],,M\nC,1,2,3,4,5"]
    )
    assert preprocess_flow_files(spark, folder, warehouse=warehouse).count() == 2
    assert_result(
        warehouse.read("flow_file_quarantine"), [(0, "B,short"), (0, "C,1,2,3,4,5")]
    )
    assert merge_equation_uploads(spark, folder, warehouse=warehouse).count() == 1
    reasons_df = warehouse.read("upload_quarantine").select("record_no", "reason")
    assert_result(reasons_df, [(2, "field_count"), (3, "no_name"), (4, "field_count")])


def test_only_strict_json_arrays_of_objects_are_loaded(spark, tmp_path, warehouse):
    # These payloads are synthetic, and most are intentionally malformed.
    valid = [
        "[]",
        '[{"aggregate_name": "A"}]',
        '\n[{"z": 1, "z": 2, "aggregate_name": "B"}] ',
    ]
    invalid = [
        None,
        "",
        "{}",
        "[{},]",
        '[{"z": NaN}]',
        '[{"z": 01}]',
        "[{z: 1}]",
        '[{"z": "\n"}]',
    ]
    invalid += ["[{}] // note", '[{}],[{"_seal":"0"}]]', "[{}, []]", "[null]", "null"]
    batches = [
        {"batch_id": i, "payload": payload} for i, payload in enumerate(valid + invalid)
    ]
    loaded_df = load_script_records(
        spark, write_tables(tmp_path, script_batches=batches), warehouse=warehouse
    )
    assert_result(loaded_df.select("batch_id", "aggregate_name"), [(1, "A"), (2, "B")])
    assert_result(
        warehouse.read("payload_quarantine").select("payload"),
        [(payload,) for payload in invalid],
    )


def test_load_records_accepts_custom_schema(spark):
    payloads_df = spark.sql(
        """SELECT '[{"n": 1, "tags": ["a"]}, {"other": true}]' AS payload"""
    )
    assert handovers.load_records(
        payloads_df, "payload", "n int, tags string"
    ).collect() == [
        (0, 1, '["a"]'),
        (1, None, None),
    ]


def test_converts_column_names_to_snake_case(spark):
    df = spark.sql(
        "SELECT 1 AS BoxCode, 2 AS `Functions used`, 3 AS SQL_Query, 4 AS MET"
    )
    assert catalog.snake_case_columns(df).columns == [
        "box_code",
        "functions_used",
        "sql_query",
        "met",
    ]


def test_jobs_read_catalog_tables_with_alternate_column_names(
    spark, tmp_path, warehouse
):
    tables = {
        "equations": make_equation_rows({"X": "[BX.A]"}),
        "box_mapping": make_box_mapping_rows("A"),
        "bank_positions": [position(1, "A", 5)],
        "bank_group_members": [],
    }
    folder = write_tables(tmp_path, **tables)
    column_aliases = {
        "box_code": "BoxCode",
        "position_value": "POSITION",
        "equation": "EQUATION",
    }
    for name in tables:
        df = read_table(spark, folder, name).drop("seq", "position_id", "received_at")
        warehouse.replace(name, df.withColumnsRenamed(column_aliases))
    assert_result(
        sum_positions(spark, f"catalog:{warehouse.namespace}"), [("X", DAY, True, 5)]
    )


def test_exports_required_table_schemas(spark, data_dir, warehouse):
    rows = export_table_schemas(spark, data_dir, warehouse=warehouse).collect()
    columns = {
        table: pq.read_schema(table_path(data_dir, table)).names
        for table in ("bank_positions", "box_mapping")
    }
    expected = [
        (table, name, i) for table in columns for i, name in enumerate(columns[table])
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert {row.data_type for row in rows} == {
        "string",
        "bigint",
        "date",
        "decimal(18,2)",
        "timestamp_ntz",
    }
    document = json.loads(warehouse.read("table_schemas").first().document)
    exported = {
        table: [column["col_name"] for column in document[table]] for table in document
    }
    assert exported == columns


@pytest.fixture
def temporary_view(spark):
    spark.range(1).createTempView("just_a_view")
    yield "just_a_view"
    spark.catalog.dropTempView("just_a_view")


def test_describe_tables_skips_views_and_partition_headers(
    spark, warehouse, temporary_view
):
    warehouse.replace(
        "dated",
        spark.sql("SELECT 1 AS n, DATE '2024-09-01' AS day"),
        partition_by="day",
    )
    columns_df = catalog.describe_tables(
        spark, warehouse.namespace, ["Dated", temporary_view, "absent"]
    )
    assert columns_df.collect() == [
        ("dated", "n", 0, "int", None),
        ("dated", "day", 1, "date", None),
    ]


def test_jobs_accept_custom_csv_path(spark, tmp_path):
    path = tmp_path / "flows_7.csv"
    path.write_text(f"{CSV_HEADER}\nA,,[BX.A],,M\nB,short\n")
    assert read_equations_csv(spark, "unused", csv_path=str(path)).count() == 1
    preprocessed_df = preprocess_flow_files(spark, "unused", csv_path=str(path))
    assert_result(preprocessed_df.select("file_id", "box_codes"), [(7, "A")])


def test_uploads_are_written_to_flat_directory(spark, tmp_path):
    files_df = read_table(
        spark, write_uploads(tmp_path, [CSV_HEADER, None, CSV_HEADER]), "equation_files"
    )
    uploads.write_upload_folder(files_df, f"{tmp_path}/it's flat")
    file_names = sorted(path.name for path in (tmp_path / "it's flat").iterdir())
    assert file_names == ["upload_0.csv", "upload_2.csv"]


def test_json_array_serialization_is_unaffected_by_duplicate_keys(spark):
    payloads = [
        (f'[{{{extra}"tags": ["😀", "é"]}}]',) for extra in ("", '"z": 1, "z": 2, ')
    ]
    df = spark.createDataFrame(payloads, "payload string")
    assert_result(
        handovers.load_records(df, "payload", "tags string"), [(0, '["😀","é"]')] * 2
    )
