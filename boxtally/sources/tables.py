"""Read input tables from a folder of Parquet files or from a catalog namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boxtally.schemas import TABLE_SCHEMAS
from boxtally.sources.catalog import scan_table

CATALOG_PREFIX = "catalog:"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which is either a file or an optionally partitioned folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the column order and types of its declared schema.

    ``data_dir`` is a folder or ``catalog:NAMESPACE``. For catalog tables, column names such as
    ``BoxCode`` are converted to snake case, and ``POSITION`` is renamed to ``position_value``.
    """
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    if str(data_dir).startswith(CATALOG_PREFIX):
        df = scan_table(spark, f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}")
        df = df.withColumnRenamed("position", "position_value")
        present_fields = (field for field in schema if field.name in df.columns)
        return df.select(
            *(df[field.name].cast(field.dataType) for field in present_fields)
        )
    # An explicit schema avoids reading the file footers for schema inference.
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df if df.columns == schema.names else df.select(*schema.names)
