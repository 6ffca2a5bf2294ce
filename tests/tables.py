"""Helpers to build small input tables from dictionaries. Omitted columns default to null."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from boxtally.schemas import TABLE_SCHEMAS

DAY = date(2024, 9, 1)
RECEIVED_AT = datetime(2024, 10, 5, 9)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_equation_rows(
    equations_by_name: dict[str, str | None], **fields
) -> list[dict]:
    """Build one equation row per aggregate name."""
    return [
        {"seq": seq, "aggregate_name": name, "equation": equation, **fields}
        for seq, (name, equation) in enumerate(equations_by_name.items())
    ]


def make_box_mapping_rows(*codes: str) -> list[dict]:
    """Build rows that map each box to the cell whose ``met`` equals the box code."""
    return [{"box_code": code, "table_code": "T", "met": code} for code in codes]


def position(
    position_id: int, met: str | None, value: int | str | None, **fields
) -> dict:
    """Build a position row, defaulting to bank B1 and reporting date ``DAY``."""
    return {
        "position_id": position_id,
        "bank": "B1",
        "reporting_date": DAY,
        "met": met,
        "position_value": None if value is None else Decimal(value),
        "received_at": RECEIVED_AT,
        **fields,
    }


def collect_by_name(df, column: str = "aggregate_result") -> dict:
    """Collect one column into a dictionary keyed by aggregate name."""
    return {row["aggregate_name"]: row[column] for row in df.collect()}
