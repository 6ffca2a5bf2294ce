"""Read tables and table metadata from the session catalog."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)

_COLUMN_RECORD_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "col_name": pa.string(),
        "ordinal": pa.int32(),
        "data_type": pa.string(),
        "comment": pa.string(),
    }
)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Convert column names such as ``BoxCode`` and ``Functions used`` to snake case."""
    word_boundary = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|\s+")
    return df.toDF(
        *(word_boundary.sub("_", name.strip()).lower() for name in df.columns)
    )


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by its qualified name, with the snake case column names operators expect."""
    return snake_case_columns(spark.table(name))


def list_tables(spark: SparkSession, namespace: str, names: Sequence[str]) -> DataFrame:
    """Return the tables in ``names`` that exist in the namespace, excluding temporary views."""
    tables = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:namespace)", args={"namespace": namespace}
    )
    condition = ~col("isTemporary") & col("tableName").isin(
        [name.lower() for name in names]
    )
    return tables.filter(condition).select(col("tableName").alias("table_name"))


def describe_tables(
    spark: SparkSession, namespace: str, names: Sequence[str]
) -> DataFrame:
    """Return one row per column of each named table that exists, using only catalog metadata."""
    records = [
        {
            "table_name": table,
            "col_name": column.name,
            "ordinal": ordinal,
            "data_type": column.dataType,
            "comment": column.description,
        }
        for (table,) in list_tables(spark, namespace, names).take(len(names))
        for ordinal, column in enumerate(
            spark.catalog.listColumns(f"{namespace}.{table}")
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, _COLUMN_RECORD_SCHEMA))


def build_schema_document(columns_df: DataFrame) -> DataFrame:
    """Aggregate ``describe_tables`` rows into a JSON ``document`` of columns by table name."""
    record = struct("ordinal", "col_name", "data_type", "comment")
    tables = columns_df.groupBy("table_name").agg(
        sort_array(collect_list(record)).alias("records")
    )
    schema_map = map_from_entries(
        sort_array(collect_list(struct("table_name", "records")))
    )
    return tables.agg(
        to_json(schema_map, {"ignoreNullFields": "false"}).alias("document")
    )
