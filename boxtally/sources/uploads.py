"""Read and write equation definitions as CSV files.

Files are comma-delimited UTF-8 with an optional byte order mark and LF or CRLF line endings. A
quoted field may contain commas, line breaks and doubled quotes. The first record is a header, and
empty lines are skipped. Empty fields are null and whitespace is not trimmed.

Both readers return the five definition fields and ``bad_record``, which holds the raw text of a
record with the wrong number of fields and is null otherwise.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from urllib.parse import quote, urlparse

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    from_csv,
    inline,
    input_file_name,
    posexplode,
    regexp_extract,
)

from boxtally.functions.columns import extract_all_matches
from boxtally.schemas import DEFINITION_FIELDS, string_columns_ddl

_RECORD_SCHEMA = string_columns_ddl((*DEFINITION_FIELDS, "bad_record"))
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "bad_record",
}

_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"\G(?:^\uFEFF)?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)


def _records(csv_column: str) -> Column:
    """Split CSV text into an array of raw records, including the header."""
    return extract_all_matches(csv_column, _RECORD_PATTERN, 1)


def read_equations_csv(
    spark: SparkSession, path: str, line_ending: str | None = None
) -> DataFrame:
    """Read definitions from a CSV file or a folder of CSV files.

    If ``line_ending`` is omitted, it is detected per file and line breaks within fields are
    normalized to LF.
    """
    # Match the column name in the CSV header, or Spark logs a warning for every file.
    schema = _RECORD_SCHEMA.replace("functions_used", "`Functions used`")
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    records = reader.csv(path, header=True, multiLine=True, lineSep=line_ending)
    return records.withColumnRenamed("Functions used", "functions_used")


def write_upload_folder(uploads: DataFrame, folder: str) -> None:
    """Write each upload to ``folder/upload_<file_id>.csv`` with LF-separated records.

    Spark cannot control output file names, so the executors write the files through pyarrow.
    Each write is atomic, and task retries are idempotent.
    """
    uri = quote(
        folder if urlparse(folder).scheme else f"file://{os.path.abspath(folder)}",
        ":/@",
    )
    filesystem, root = FileSystem.from_uri(uri)
    filesystem.create_dir(root)

    def write_partition(rows: Iterable[Row]) -> None:
        for file_id, text in rows:
            temp_path = f"{root}/_{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(text.encode())
            filesystem.move(temp_path, f"{root}/upload_{file_id}.csv")

    files = uploads.select(
        "file_id", array_join(_records("csv_text"), "\n").alias("text")
    )
    files.filter("text != ''").foreachPartition(write_partition)


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_upload_folder``, adding each record's ``file_id``."""
    return with_file_id(read_equations_csv(spark, folder, line_ending="\n"))


def with_file_id(records: DataFrame) -> DataFrame:
    """Prepend ``file_id``, the numeric suffix of the source file name, or null if there is none."""
    file_id = regexp_extract(input_file_name(), r"(?i)((?<=_)-[0-9]+|[0-9]+)\.csv$", 1)
    return records.select(file_id.try_cast("bigint").alias("file_id"), "*")


def read_files_as_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder as one upload per file, using the file path as ``file_id``."""
    files = spark.read.text(path, wholetext=True)
    return files.selectExpr("_metadata.file_path AS file_id", "value AS csv_text")


def parse_upload_records(uploads: DataFrame) -> DataFrame:
    """Parse uploads directly from ``csv_text``, keeping ``file_id`` and adding ``record_no``.

    Use this when record order matters, since the file reader does not expose it.
    """
    return (
        uploads.select(
            "file_id", posexplode(_records("csv_text")).alias("record_no", "text")
        )
        .filter("record_no > 0")
        .select(
            "file_id",
            "record_no",
            inline(array(from_csv("text", _RECORD_SCHEMA, _CSV_OPTIONS))),
        )
    )
