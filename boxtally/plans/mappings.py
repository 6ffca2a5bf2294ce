"""Jobs that resolve each aggregate's box references against the box mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, size, sort_array, transform

from boxtally.functions import notation
from boxtally.operators import book, columnwise, mapping
from boxtally.plans.inputs import Inputs
from boxtally.sources.warehouse import Warehouse


def lookup_box_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the mapping rows for the boxes that each aggregate references."""
    inputs = Inputs(spark, data_dir)
    return mapping.lookup_box_mapping(inputs.definitions, inputs.mapping)


def resolve_mappings(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each aggregate and its nested mapping rows to ``resolved_mappings``.

    Returns a flat summary with each row's form location and an error listing any unmapped boxes.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = Inputs(spark, data_dir)
    resolved = mapping.resolve_mappings(inputs.definitions, inputs.mapping)

    def format_location(row: Column) -> Column:
        fields = (
            row[name] for name in ("box_code", "table_code", "row_code", "column_code")
        )
        return array_join(array(*fields), "|", "")

    return warehouse.replace("resolved_mappings", resolved).select(
        "aggregate_name",
        "box_count",
        size("result").cast("bigint").alias("mapping_rows"),
        array_join(sort_array(transform("result", format_location)), ";").alias(
            "result"
        ),
        "error",
    )


def dimension_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each dimension across each summation's mapping rows."""
    inputs = Inputs(spark, data_dir)
    summations = inputs.definitions.filter(notation.is_summation("equation"))
    return columnwise.explode_dimension_values(
        mapping.extract_referenced_boxes(summations), inputs.mapping
    )


def box_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each box with counts of its mappings, referencing aggregates and positions."""
    inputs = Inputs(spark, data_dir)
    return book.summarize_box_usage(
        inputs.definitions, inputs.positions, inputs.mapping
    )
